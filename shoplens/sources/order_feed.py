"""Parse the JSON order documents pushed by marketplaces, each a full snapshot of one revision."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.checks import require_columns
from shoplens.functions.parsing import with_pushdown_barrier, parse_utc_timestamp
from shoplens.functions.text import empty_to_null

# Read values as variants to preserve their JSON type: a typed schema would coerce the number 7
# to the string "7".
PAYLOAD_FIELDS = "market variant, order_ref variant, revision variant, status variant, ordered_at variant"
PAYLOAD_LINES = "array<struct<sku variant, quantity variant, net_cents variant>>"
STATUSES = ("paid", "shipped", "delivered", "cancelled")

ORDER_KEY = ("market", "order_ref")
HEADER_FIELDS = (*ORDER_KEY, "revision", "status", "ordered_at")
DOCUMENT_SCHEMA = (
    "message_id bigint, received_at timestamp_ntz, market string, order_ref string, "
    "revision bigint, status string, ordered_at timestamp_ntz, units bigint, net_cents bigint, "
    "lines array<struct<sku string, quantity bigint, net_cents bigint>>"
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _seal() -> Column:
    return F.xxhash64("payload").cast("string")


def _parse_with_sentinel() -> Column:
    """Parse the payload wrapped in a JSON array that ends with a sentinel element.

    Spark ignores trailing content after a complete JSON value. The sentinel is the second element
    only if the payload is exactly one value.
    """
    wrapped = F.concat(
        F.lit("["), "payload", F.lit(',{"_seal":"'), _seal(), F.lit('"}]')
    )
    return F.from_json(
        wrapped, f"array<struct<{PAYLOAD_FIELDS}, _seal string>>", _STRICT_JSON_OPTIONS
    )


def _variant_to_string(value: Column) -> Column:
    return empty_to_null(
        F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))
    )


def _variant_to_long(value: Column, least: int) -> Column:
    number = value.try_cast("long")
    return F.when((F.schema_of_variant(value) == "BIGINT") & (number >= least), number)


def _cast_document(raw: Column) -> Column:
    """Cast a document to typed fields, setting missing or invalid values to null."""

    def cast_line(line: Column) -> Column:
        return F.struct(
            _variant_to_string(line["sku"]).alias("sku"),
            _variant_to_long(line["quantity"], least=1).alias("quantity"),
            _variant_to_long(line["net_cents"], least=0).alias("net_cents"),
        )

    status = _variant_to_string(raw["status"])
    # Parse the lines separately so that a schema mismatch in them does not null out the header.
    lines = F.from_json("payload", f"lines {PAYLOAD_LINES}", _STRICT_JSON_OPTIONS)[
        "lines"
    ]
    return F.struct(
        _variant_to_string(raw["market"]).alias("market"),
        _variant_to_string(raw["order_ref"]).alias("order_ref"),
        _variant_to_long(raw["revision"], least=1).alias("revision"),
        F.when(status.isin(*STATUSES), status).alias("status"),
        parse_utc_timestamp(_variant_to_string(raw["ordered_at"])).alias("ordered_at"),
        F.transform(lines, cast_line).alias("lines"),
    )


def _try_array_sum(values: Column) -> Column:
    """Sum an array, returning null if any element is null or the sum overflows."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: F.try_add(acc, x))


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse and validate each message, adding a ``verdict`` and the document's fields and totals.

    The verdict is the first of ``bad_json``, ``bad_header`` and ``bad_lines`` that applies, or
    ``ok``. Document fields are null unless the verdict is ``ok``. Unknown fields are ignored.
    """
    require_columns(messages, "message_id", "received_at", "payload")
    values = F.col("values")
    document = F.col("document")
    is_json_object = (
        (F.size(values) == 2)
        & F.get(values, 0).isNotNull()
        & (F.get(values, 1)["_seal"] == _seal())
    )
    lines = document["lines"]
    lines_are_valid = (
        ((F.size(lines) > 0) | (document["status"] == "cancelled"))
        & F.forall(lines["sku"], lambda sku: sku.isNotNull())
        & document["units"].isNotNull()
        & document["net_cents"].isNotNull()
    )
    header_is_valid = F.least(*[document[name].isNotNull() for name in HEADER_FIELDS])
    verdict = (
        F.when(~is_json_object.eqNullSafe(True), "bad_json")
        .when(~header_is_valid, "bad_header")
        .when(lines_are_valid, "ok")
        .otherwise("bad_lines")
    )
    with_totals = document.withField(
        "units", _try_array_sum(lines["quantity"])
    ).withField("net_cents", _try_array_sum(lines["net_cents"]))
    return (
        messages.withColumn("values", with_pushdown_barrier(_parse_with_sentinel()))
        .withColumn("document", with_pushdown_barrier(_cast_document(F.get(values, 0))))
        .withColumn("document", with_pushdown_barrier(with_totals))
        .withColumn("verdict", with_pushdown_barrier(verdict))
        .withColumn("document", F.when(F.col("verdict") == "ok", document))
        .select(*messages.columns, "verdict", "document.*")
    )


def valid_documents(parsed_messages: DataFrame) -> DataFrame:
    """Return the documents that passed validation."""
    return parsed_messages.filter(F.col("verdict") == "ok").drop("payload", "verdict")


def latest_documents(documents: DataFrame) -> DataFrame:
    """Return the highest revision of each order, breaking ties by the highest message id."""
    value_cols = [name for name in documents.columns if name not in ORDER_KEY]
    latest = F.max_by(F.struct(*value_cols), F.struct("revision", "message_id"))
    return (
        documents.groupBy(*ORDER_KEY)
        .agg(latest.alias("latest"))
        .select(*ORDER_KEY, "latest.*")
    )


def filter_non_cancelled_orders(latest_df: DataFrame) -> DataFrame:
    """Drop cancelled orders, given the latest document of each order."""
    return latest_df.filter(F.col("status") != "cancelled")


def explode_document_lines(documents: DataFrame) -> DataFrame:
    """Explode each document into one row per order line, numbered from 1."""
    return documents.select(
        *HEADER_FIELDS, F.posexplode("lines").alias("position", "line")
    ).select(
        *ORDER_KEY,
        (F.col("position") + 1).cast("long").alias("line_no"),
        "revision",
        "status",
        "ordered_at",
        "line.*",
    )
