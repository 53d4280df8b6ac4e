"""Validation helpers that fail fast at planning time, before a job uses any cluster time."""

from pyspark.sql import DataFrame


def require(condition: bool, message: str) -> None:
    """Raise ``ValueError`` if the condition is false."""
    if not condition:
        raise ValueError(message)


def require_positive(**arguments: float) -> None:
    """Raise ``ValueError`` unless every keyword argument is greater than zero."""
    for name, value in arguments.items():
        require(value > 0, f"{name} must be positive, got {value!r}")


def require_columns(df: DataFrame, *columns: str) -> None:
    """Raise ``ValueError`` listing any required columns missing from the DataFrame."""
    actual_columns = df.columns
    missing = [name for name in columns if name not in actual_columns]
    require(not missing, f"missing columns {missing}; the input has {actual_columns}")
