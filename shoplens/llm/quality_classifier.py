"""A kernel classifier for document quality, fitted in three passes over the labelled data.

Random Fourier features (Rahimi and Recht, NIPS 2007) approximate a Gaussian kernel over text
statistics with a dot product. Ridge regression on these features needs only sums over the labelled
rows, and isotonic regression calibrates its scores into probabilities. Every labelled row is used,
and the data collected to the driver scales with the number of features, not with the corpus size.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.checks import require_columns, require_positive
from shoplens.llm.blocks import (
    Columns,
    RowRun,
    to_list_array,
    map_batches,
    to_single_row,
    reduce_groups,
    union_parts,
)
from shoplens.llm.corpus import materialize, select_texts
from shoplens.llm.text_statistics import compute_style_rates, text_counts

_MAX_BATCH_ROWS = 2048
_CALIBRATION_BIN_WIDTH = 1 / 256


@dataclass(frozen=True)
class FourierMap:
    """Random Fourier features that approximate a Gaussian kernel, plus an intercept term."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(cls, length_scales: np.ndarray, waves: int, seed: int) -> "FourierMap":
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.normal(size=(len(length_scales), waves)) / length_scales[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, waves))

    @property
    def size(self) -> int:
        return len(self.phases) + 1

    def __call__(self, statistics: pa.Array) -> np.ndarray:
        inputs = statistics.flatten().to_numpy().reshape(-1, len(self.frequencies))
        features = np.cos(inputs @ self.frequencies + self.phases) * np.sqrt(
            2 / len(self.phases)
        )
        return np.column_stack([features, np.ones(len(inputs))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge regression weights and a monotonic calibration curve from scores to probabilities."""

    features: FourierMap
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def probability(self, statistics: Column | str) -> Column:
        """Return the probability of label 1, given the column from ``compute_text_statistics``."""

        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in _split_batches(batches):
                scores = self.features(batch) @ self.weights
                yield pa.array(
                    np.interp(scores, self.knots, self.probabilities).clip(0, 1)
                )

        return F.arrow_udf(predict, "double")(statistics)


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the text ``statistics``, which are the classifier's only input."""
    counts = F.col("counts")
    statistics = [
        F.log1p(value)
        for value in (counts["n_words"], *compute_style_rates(counts).values())
    ]
    counts_df = select_texts(docs).select("doc_id", text_counts("text").alias("counts"))
    return counts_df.select("doc_id", F.array(*statistics).alias("statistics"))


def classify(
    docs: DataFrame, labels: DataFrame, label_col: str = "quality", **options
) -> DataFrame:
    """Train a model, passing ``options`` to ``fit``, and return ``doc_id`` and ``score`` per row.

    Labels other than 0 and 1 or with no matching document are ignored, and multiple labels for one
    id are averaged. Rows with null or duplicate ids are scored like any other, and a null text is
    treated as empty. If there are no usable labels, every score is 0.5.
    """
    require_columns(labels, "doc_id", label_col)
    statistics_df = materialize(compute_text_statistics(docs))
    numeric_labels = labels.select(
        "doc_id", F.col(label_col).cast("double").alias("mark")
    )
    targets = (
        numeric_labels.filter("mark IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("mark").alias("target"))
    )
    examples = materialize(
        statistics_df.join(targets, "doc_id").select("statistics", "target")
    )
    if examples.isEmpty():
        return statistics_df.select("doc_id", F.lit(0.5).alias("score"))
    score = fit(examples, **options).probability("statistics")
    return statistics_df.select("doc_id", score.alias("score"))


def fit(
    examples: DataFrame,
    waves: int = 384,
    bandwidth: float = 3.0,
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a model that predicts ``target`` from ``statistics``.

    ``waves`` is the number of random Fourier features, and ``bandwidth`` is the kernel width in
    standard deviations.
    """
    require_positive(waves=waves, bandwidth=bandwidth, ridge=ridge)
    by_statistic = examples.select(F.posexplode("statistics")).groupBy("pos")
    stddevs = np.array(
        [
            stddev
            for _, stddev in sorted(by_statistic.agg(F.stddev_pop("col")).collect())
        ]
    )
    feature_map = FourierMap.draw(bandwidth * np.maximum(stddevs, 0.01), waves, seed)

    equations = _compute_normal_equations(examples, feature_map)
    inverse = np.linalg.inv(equations[:, :-1] + ridge * np.eye(feature_map.size))
    weights = inverse @ equations[:, -1]
    bins = _leave_one_out_scores(examples, feature_map, inverse, weights)
    return QualityModel(feature_map, weights, *fit_isotonic_regression(*bins.T))


def fit_isotonic_regression(
    scores: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent violators over ascending scores and return each pool's mean score and target."""
    pools = []
    for pool in np.column_stack([scores * weights, targets * weights, weights]):
        while pools and pools[-1][1] / pools[-1][2] > pool[1] / pool[2]:
            pool = pool + pools.pop()
        pools.append(pool)
    score_sums, target_sums, weight_sums = np.array(pools).T
    return score_sums / weight_sums, target_sums / weight_sums


def _split_batches(batches: Iterator[pa.Array | pa.RecordBatch]) -> Iterator:
    for batch in batches:
        for start in range(0, len(batch), _MAX_BATCH_ROWS):
            yield batch[start : start + _MAX_BATCH_ROWS]


def _compute_normal_equations(
    examples: DataFrame, feature_map: FourierMap
) -> np.ndarray:
    """Compute ``Z'[Z y]``, summing within each partition, then by matrix row across partitions."""
    n_features = feature_map.size

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sums = np.zeros((n_features, n_features + 1))
        for batch in _split_batches(batches):
            features = feature_map(batch["statistics"])
            sums += features.T @ np.column_stack([features, batch["target"].to_numpy()])
        yield {
            "line": np.arange(n_features),
            "sums": to_list_array(sums.ravel(), [n_features + 1] * n_features),
        }

    def sum_matrix_row(runs: Iterator[RowRun]) -> Iterator[Columns]:
        sums = np.zeros(n_features + 1)
        for run in runs:
            sums += run.sums.reshape(-1, n_features + 1).sum(axis=0)
        yield to_single_row(line=run.key[0], sums=sums)

    schema = "line int, sums array<double>"
    partial_sums = map_batches(examples, sum_partition, schema)
    matrix_rows = reduce_groups(
        union_parts([partial_sums]), ["line"], sum_matrix_row, schema
    ).collect()
    return np.array([sums for _, sums in sorted(matrix_rows)])


def _leave_one_out_scores(
    examples: DataFrame,
    feature_map: FourierMap,
    inverse: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Bin the leave-one-out scores and return each bin's score, mean target and row count.

    An in-sample score is biased towards the row's own label. For ridge regression the row's
    leverage corrects this exactly, so calibration needs no holdout set.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in _split_batches(batches):
            features = feature_map(batch["statistics"])
            targets = batch["target"].to_numpy()
            leverage = ((features @ inverse) * features).sum(axis=1)
            loo_scores = targets - (targets - features @ weights) / (1 - leverage)
            bin_indices = np.rint(loo_scores.clip(-1, 2) / _CALIBRATION_BIN_WIDTH)
            yield {"score": bin_indices * _CALIBRATION_BIN_WIDTH, "target": targets}

    scored_df = map_batches(examples, score_batches, "score double, target double")
    return np.array(
        sorted(scored_df.groupBy("score").agg(F.avg("target"), F.count("*")).collect())
    )
