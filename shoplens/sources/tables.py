"""Read raw Parquet tables with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from shoplens.functions.checks import require
from shoplens.sources.schemas import SCHEMAS


def read_table(
    spark: SparkSession, folder: str, name: str, exact_types: bool = False
) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which may be a single file or a directory.

    The Parquet reader fills missing columns with nulls, which would be mistaken for dirty data,
    so the stored schema is validated first. Narrower stored types are widened on read unless
    ``exact_types`` is set, in which case any type mismatch is an error.
    """
    require(
        name in SCHEMAS, f"unknown table {name!r}; the tables are {sorted(SCHEMAS)}"
    )
    path = f"{folder}/{name}.parquet"
    schema = SCHEMAS[name]
    stored_types = dict(spark.read.parquet(path).dtypes)
    missing_cols = [field.name for field in schema if field.name not in stored_types]
    require(not missing_cols, f"table {name} lacks the columns {missing_cols}")
    if exact_types:
        type_mismatches = [
            f"{field.name} is {stored_types[field.name]}, not {field.dataType.simpleString()}"
            for field in schema
            if stored_types[field.name] != field.dataType.simpleString()
        ]
        require(not type_mismatches, f"in table {name}, {'; '.join(type_mismatches)}")
    return spark.read.schema(schema).parquet(path)
