"""Column expressions and argument validation shared by all operators."""
