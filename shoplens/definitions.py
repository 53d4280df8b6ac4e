"""Reference SQL definitions of the reports, in the DuckDB dialect.

Each ``sql/<name>.sql`` file specifies the report of that name and is not optimized for scale.
The tests validate the Spark jobs against these definitions. A ``-- uses: a, b`` line declares the
definitions that a file depends on.
"""

from pathlib import Path

_USES_PREFIX = "-- uses:"


def load_sql_definitions() -> dict[str, str]:
    """Return each definition as a self-contained query over the raw tables, keyed by name."""
    sql_by_name = {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.rglob("*.sql"))
    }

    def resolve_ctes(name: str) -> list[str]:
        lines = [
            line
            for line in sql_by_name[name].splitlines()
            if line.startswith(_USES_PREFIX)
        ]
        deps = [
            dep.strip()
            for line in lines
            for dep in line.removeprefix(_USES_PREFIX).split(",")
        ]
        return [cte for dep in deps for cte in resolve_ctes(dep)] + [name]

    def build_query(name: str) -> str:
        ctes = ",\n".join(
            f"{cte} AS (\n{sql_by_name[cte]})"
            for cte in dict.fromkeys(resolve_ctes(name))
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_query(name) for name in sql_by_name}
