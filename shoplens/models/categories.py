"""Predict product categories with naive Bayes over the terms in each catalogue field.

The model is a table of counts. Scoring is leave-one-out: a labelled product's own contribution is
subtracted from the counts, so every labelled product serves for both training and evaluation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.checks import require_columns
from shoplens.functions.numbers import safe_divide
from shoplens.operators.common.lookups import join_lookup
from shoplens.operators.common.series import scalar_aggregate

MIN_LABELLED = 10

# The title is a stronger signal of the category than the other fields.
_TITLE_WEIGHT = 3.0
# Pseudo-count that smooths each term's category distribution towards the catalogue-wide prior.
_PRIOR_PRODUCTS = 10
# Synthetic field with one term shared by all products, so its counts are the category sizes.
_ALL = "all"


def _extract_terms(products: DataFrame) -> DataFrame:
    """Return one row per product, ``field`` and distinct ``term``."""

    def tokenize(column: str) -> Column:
        return F.regexp_extract_all(F.lower(column), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)

    require_columns(products, "product_id", "category")
    require_columns(products, "title", "blurb", "tags", "brand", "unit_cost")
    cost_bucket = F.floor(2 * F.log1p("unit_cost")).cast("string")
    fields = {
        _ALL: F.array(F.lit("")),
        "title": tokenize("title"),
        "blurb": tokenize("blurb"),
        "tags": F.transform("tags", lambda tag: F.lower(tag)),
        "brand": F.array(F.lower("brand")),
        "cost": F.array(cost_bucket),
    }
    terms_by_field = F.map_from_arrays(F.lit(list(fields)), F.array(*fields.values()))
    return (
        products.select(
            "product_id", "category", F.explode(terms_by_field).alias("field", "terms")
        )
        .withColumn("term", F.explode(F.array_distinct("terms")))
        .drop("terms")
        .dropna(subset="term")
    )


def fit_category_model(products: DataFrame) -> DataFrame:
    """Return the ``counts`` of labelled products by category for each ``field`` and ``term``."""
    return (
        _extract_terms(products.dropna(subset="category"))
        .groupBy("field", "term", "category")
        .count()
        .groupBy("field", "term")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("category", "count"))).alias(
                "counts"
            )
        )
    )


def predict_categories(products: DataFrame, model: DataFrame) -> DataFrame:
    """Return each product's ``predicted_category`` and ``confidence``.

    Both are null if fewer than ``MIN_LABELLED`` products are labelled.
    """
    category_sizes = scalar_aggregate(
        model.filter(F.col("field") == _ALL), F.first("counts")
    )
    n_labelled = scalar_aggregate(products, F.count("category"))
    own_count = F.col("candidate").eqNullSafe(F.col("category")).cast("int")
    n_other_labelled = n_labelled - F.isnotnull("category").cast("int")
    prior = safe_divide(
        category_sizes[F.col("candidate")] - own_count, n_other_labelled
    )
    log_lift = F.log1p(safe_divide("seen", _PRIOR_PRODUCTS * prior))
    evidence = F.when(F.col("field") == _ALL, F.log(prior)).otherwise(log_lift)

    matched_terms = join_lookup(
        _extract_terms(products).withColumn("key", F.struct("field", "term")),
        model.select(F.struct("field", "term").alias("key"), "counts"),
        "key",
        "inner",
    )
    term_scores = (
        matched_terms.select("*", F.explode("counts").alias("candidate", "seen"))
        .withColumn("seen", F.col("seen") - own_count)
        .filter("seen > 0")
        .select("product_id", "field", "term", "candidate", evidence.alias("evidence"))
    )
    # Terms within a field are correlated, so divide their evidence by sqrt(number of terms).
    field_lengths = term_scores.groupBy("product_id", "field").agg(
        F.count_distinct("term").alias("terms")
    )
    weight = F.when(F.col("field") == "title", _TITLE_WEIGHT).otherwise(1.0) / F.sqrt(
        "terms"
    )
    best = F.col("ranked")[0]
    softmax_denominator = F.aggregate(
        "ranked", F.lit(0.0), lambda acc, x: acc + F.exp(best["cost"] - x["cost"])
    )
    predictions = (
        term_scores.join(field_lengths, ["product_id", "field"])
        .groupBy("product_id", "candidate")
        .agg(F.round(-F.sum(weight * F.col("evidence")), 9).alias("cost"))
        .groupBy("product_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("cost", "candidate"))).alias("ranked")
        )
        .filter(n_labelled >= MIN_LABELLED)
        .select(
            "product_id",
            best["candidate"].alias("predicted_category"),
            (1 / softmax_denominator).alias("confidence"),
        )
    )
    return products.select("product_id", "category").join(
        predictions, "product_id", "left"
    )


def category_accuracy(predictions: DataFrame) -> DataFrame:
    """Return the product count, accuracy and mean confidence for each actual category."""
    is_correct = (F.col("predicted_category") == F.col("category")).cast("int")
    return (
        predictions.dropna(subset="category")
        .groupBy("category")
        .agg(
            F.count("*").alias("products"),
            F.avg(is_correct).alias("accuracy"),
            F.avg("confidence").alias("confidence"),
        )
    )


def impute_categories(products: DataFrame, predictions: DataFrame) -> DataFrame:
    """Fill null categories with predictions and flag those rows as ``category_is_predicted``."""
    predicted_categories = predictions.select("product_id", "predicted_category")
    imputed_cols = {
        "category": F.coalesce("category", "predicted_category"),
        "category_is_predicted": F.isnull("category")
        & F.isnotnull("predicted_category"),
    }
    return (
        products.join(predicted_categories, "product_id")
        .withColumns(imputed_cols)
        .drop("predicted_category")
    )
