"""Training, scoring and evaluation of binary classifiers."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.sources.checkpoints import materialize

_NUM_HASHED_FEATURES = 2**14
_PRIOR_WEIGHT = 0.01


def add_prior_examples(examples: DataFrame) -> DataFrame:
    """Append two low-weight pseudo-examples, labelled 0 and 1, with all other columns null.

    Their effect on real data is negligible, but they allow fitting when the training set is empty
    or has only one class, as can happen for a new shop.
    """
    prior = examples.sparkSession.range(0, 2, 1, 1).select(
        F.col("id").cast("double").alias("label"), F.lit(_PRIOR_WEIGHT).alias("weight")
    )
    return examples.unionByName(prior, allowMissingColumns=True)


def fit_classifier(
    df: DataFrame, feature_cols: Sequence[str], label_col: str, penalty: float = 0.001
) -> PipelineModel:
    """Fit a logistic regression on nullable numeric, boolean and string features.

    Feature hashing keeps the model size fixed regardless of the cardinality of string columns.
    """
    examples = df.select(
        *feature_cols,
        F.col(label_col).cast("double").alias("label"),
        F.lit(1.0).alias("weight")
    )
    stages = [
        FeatureHasher(
            inputCols=list(feature_cols),
            outputCol="features",
            numFeatures=_NUM_HASHED_FEATURES,
        ),
        LogisticRegression(weightCol="weight", regParam=penalty, maxIter=50, tol=1e-5),
    ]
    return Pipeline(stages=stages).fit(add_prior_examples(examples))


def with_probability(model: PipelineModel, df: DataFrame, output_col: str) -> DataFrame:
    """Add the positive-class probability, whether the model outputs a scalar or a vector."""
    scored = model.transform(df)
    probability = F.col("probability")
    if dict(scored.dtypes)["probability"] == "vector":
        probability = vector_to_array(probability)[1]
    return scored.select(*df.columns, probability.alias(output_col))


def evaluate_classifier(
    scored: DataFrame, label_col: str, probability_col: str
) -> DataFrame:
    """Return one row of evaluation metrics: calibration, Brier score and ROC AUC."""
    predictions = materialize(
        scored.select(
            F.col(label_col).cast("double").alias("label"),
            F.col(probability_col).alias("p"),
        )
    )
    metrics = materialize(
        predictions.agg(
            F.count("*").alias("cases"),
            F.avg("label").alias("actual_rate"),
            F.avg("p").alias("predicted_rate"),
            F.avg((F.col("p") - F.col("label")) ** 2).alias("brier_score"),
        )
    )
    has_both_classes = 0 < (metrics.first().actual_rate or 0) < 1
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="p")
    roc_auc = evaluator.evaluate(predictions) if has_both_classes else None
    return metrics.withColumn("roc_area", F.lit(roc_auc).cast("double"))
