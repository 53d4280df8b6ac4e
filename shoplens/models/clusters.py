"""K-means customer segmentation on recency, frequency and monetary value (RFM)."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.checks import require, require_columns
from shoplens.operators.retention.rfm import MEASURES


def fit_clusters(customers: DataFrame, k: int = 5, seed: int = 1) -> PipelineModel:
    """Fit k-means on log-transformed, standardised RFM measures so that outliers do not dominate."""
    require_columns(customers, *MEASURES)
    require(k >= 2, "there must be at least two clusters")
    log_exprs = ", ".join(f"log1p({name}) AS log_{name}" for name in MEASURES)
    stages = [
        SQLTransformer(statement=f"SELECT *, {log_exprs} FROM __THIS__"),
        VectorAssembler(
            inputCols=[f"log_{name}" for name in MEASURES], outputCol="logs"
        ),
        StandardScaler(inputCol="logs", outputCol="features", withMean=True),
        KMeans(k=k, seed=seed, maxIter=50, tol=0.005, predictionCol="centre"),
    ]
    return Pipeline(stages=stages).fit(customers)


def cluster_profiles(model: PipelineModel, customers: DataFrame) -> DataFrame:
    """Return each cluster's size and mean measures, numbered by descending mean revenue."""
    revenue_window = Window.orderBy(F.desc("mean_net_cents"), "centre")
    return (
        model.transform(customers)
        .groupBy("centre")
        .agg(
            F.count("*").alias("customers"),
            *[F.avg(name).alias(f"mean_{name}") for name in MEASURES],
        )
        .withColumn("cluster_no", F.row_number().over(revenue_window).cast("long"))
    )


def assign_clusters(
    model: PipelineModel, customers: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Assign each customer to the nearest cluster. ``profiles`` has ``k`` rows, so it is broadcast."""
    cluster_lookup = F.broadcast(profiles.select("centre", "cluster_no"))
    assigned = model.transform(customers).join(cluster_lookup, "centre")
    return assigned.select("customer_id", *MEASURES, "cluster_no")
