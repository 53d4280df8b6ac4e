"""Read and parse the legacy tracker's CSV exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shoplens.functions.checks import require_columns
from shoplens.functions.parsing import (
    with_pushdown_barrier,
    price_in_cents,
    parse_utc_timestamp,
)
from shoplens.functions.text import empty_to_null

FIELDS = ("event_time", "event_type", "sku", "brand", "price", "visitor")
RECORD_SCHEMA = StructType([StructField(name, StringType()) for name in FIELDS])
EVENT_COLUMNS = ("ts", "event_type", "sku", "brand", "price_cents", "visitor")

_HEADER_START = "event_time,"
# Spark's CSV parser pads short records and closes open quotes, so validate structure separately.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"[^,]*+|(?!")[^,]*+)'
_RECORD_PATTERN = rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(FIELDS) - 1}}}\z"


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of CSV files as raw lines with the ``event_exports`` table schema.

    ``export_line_id`` is always null. ``file_name`` is the full path, because files in different
    directories may share a name. Filtering on it prunes the other files without opening them.
    """
    return spark.read.text(path).select(
        F.lit(None).cast("long").alias("export_line_id"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("value").alias("raw_line"),
    )


def parse_export_lines(lines_df: DataFrame) -> DataFrame:
    """Parse lines into typed columns with a validation ``verdict``, dropping empty and header lines.

    The verdict is the first of ``bad_shape``, ``missing_field``, ``bad_time`` and ``bad_price``
    that applies, otherwise ``ok``. The typed columns are null unless it is ``ok``. A field with
    text after its closing quote, such as ``"a"b``, is treated as unquoted and kept verbatim.
    """
    require_columns(lines_df, "raw_line")
    line = F.col("raw_line")
    record = F.from_csv(line, RECORD_SCHEMA.simpleString(), {"escape": '"'})
    string_fields = {
        name: empty_to_null(F.trim(F.col("record")[name])) for name in FIELDS
    }
    typed_fields = {
        **string_fields,
        "ts": parse_utc_timestamp(string_fields["event_time"], allow_offset=True),
        "event_type": F.lower(string_fields["event_type"]),
        "price_cents": price_in_cents(string_fields["price"]),
    }
    is_null = {name: F.isnull(F.col("event")[name]) for name in typed_fields}
    verdict = (
        F.when(F.isnull("record"), "bad_shape")
        .when(
            is_null["event_time"] | is_null["event_type"] | is_null["visitor"],
            "missing_field",
        )
        .when(is_null["ts"], "bad_time")
        .when(is_null["price_cents"] & ~is_null["price"], "bad_price")
        .otherwise("ok")
    )
    event = F.struct(*[expr.alias(name) for name, expr in typed_fields.items()])
    return (
        lines_df.filter((line != "") & ~line.startswith(_HEADER_START))
        .withColumn(
            "record", with_pushdown_barrier(F.when(line.rlike(_RECORD_PATTERN), record))
        )
        .withColumn("event", with_pushdown_barrier(event))
        .withColumn("verdict", verdict)
        .withColumn("event", F.when(F.col("verdict") == "ok", F.col("event")))
        .select(
            *lines_df.columns, "verdict", *[f"event.{name}" for name in EVENT_COLUMNS]
        )
    )
