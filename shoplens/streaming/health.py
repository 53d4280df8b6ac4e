"""Hourly tracker health metrics, windowed by the collector's arrival time.

The collector's clock is controlled by the shop and is monotonic, so a watermark drops no rows here
and Spark's windowed aggregation can manage the state: a few counters per open hourly window.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.functions.dates import to_zoned_timestamp, to_timestamp_ntz
from shoplens.functions.numbers import safe_divide
from shoplens.operators.prepare.events import delivery_quality_checks
from shoplens.streaming.runner import trigger


def hourly_health(
    deliveries: DataFrame, watermark_delay: str = "10 minutes"
) -> DataFrame:
    """Count deliveries and failed quality checks per arrival hour, for streaming or batch input."""
    checks = delivery_quality_checks()
    return (
        deliveries.withColumn("arrived", to_zoned_timestamp("received_at"))
        .withWatermark("arrived", watermark_delay)
        .groupBy(F.window("arrived", "1 hour"))
        .agg(
            F.count("*").alias("deliveries"),
            *[F.count_if(failed).alias(name) for name, failed in checks.items()],
            safe_divide(F.count_if(F.greatest(*checks.values())), F.count("*")).alias(
                "fault_rate"
            ),
        )
        .withColumn("hour_start", to_timestamp_ntz("window.start"))
        .select("hour_start", "deliveries", *checks, "fault_rate")
    )


def create_monitor_session(spark: SparkSession) -> SparkSession:
    """Create a dedicated session with one shuffle partition for reading the monitor's stream.

    A query has one state store per shuffle partition. One is enough here, whereas the thousands
    that suit a large shuffle would each be checkpointed on every trigger.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    return session


def start_health_monitor(
    deliveries: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that appends each hourly window to ``tracker_health`` once, after it closes."""
    return (
        hourly_health(deliveries)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{folder}/_checkpoint")
        .trigger(**trigger(every))
        .start(f"{folder}/tracker_health")
    )
