"""Jobs that run the corpus operators on a folder of tables and return flat reports."""

import os
import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import credentials, language_model, licenses, perplexity, pseudonyms
from shoplens.llm.corpus import fold, read_corpus_table
from shoplens.llm.decontamination import find_overlaps
from shoplens.llm.jaccard import find_near_duplicate_groups
from shoplens.llm.packing import pack_pieces
from shoplens.llm.parity import SimilarityConfig
from shoplens.llm.quality_classifier import classify
from shoplens.llm.quality_rules import evaluate_quality
from shoplens.llm.tokens import tokenize_into_pieces

SECRET_CONF_KEY = "spark.shoplens.pseudonyms.secret"
DEMO_SECRET = "a public key for trials"

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a Pitman-Yor language model trained on six of seven folds."""
    docs = _read_documents(spark, folder)
    held_out = fold(7).eqNullSafe(2)
    model = language_model.fit(docs.filter(~held_out))
    return perplexity.score(model, docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece after packing into 1,024-token sequences."""
    return build_packing_manifest(_read_documents(spark, folder))


def build_packing_manifest(
    docs: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Tokenise and pack documents, replacing each piece's token ids with their CRC-32 checksum.

    The tokenizer defaults to ``$TOKENIZER_DIR/byte_bpe_50k.json``.
    """
    path = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    pieces = tokenize_into_pieces(docs, path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's licence mentions (base), notice matches and top containment score."""

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    mention_labels = F.col("mentions.label")
    notice_labels = F.col("matches.label")
    return licenses.scan(_read_documents(spark, folder)).select(
        "doc_id",
        "n_words",
        _array_size("mentions").alias("n_base"),
        F.array_min("mentions.word").alias("first_word"),
        F.array_max("mentions.word").alias("last_word"),
        format_labels(mention_labels).alias("base_labels"),
        format_labels(F.concat(mention_labels, notice_labels)).alias("labels"),
        F.coalesce(F.array_max("matches.containment"), F.lit(0.0)).alias("score"),
    )


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Report benchmark contamination per document, with the matched items and overlap size."""
    benchmark = read_corpus_table(spark, folder, "benchmark")
    item_ids = F.sort_array(F.array_distinct("overlaps.item_id"))

    def sum_overlaps(field: str) -> Column:
        return F.aggregate(
            "overlaps", F.lit(0).cast("long"), lambda acc, x: acc + x[field]
        )

    return find_overlaps(_read_documents(spark, folder), benchmark).select(
        "doc_id",
        (F.size("overlaps") > 0).alias("contaminated"),
        _array_size(item_ids).alias("n_items"),
        sum_overlaps("words").alias("n_overlap_words"),
        sum_overlaps("substitutions").alias("n_substitutions"),
        F.array_join(item_ids.cast("array<string>"), ",").alias("items"),
    )


def jaccard_components(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents linked by Jaccard similarity >= 0.9 on three-word shingles."""
    return find_near_duplicate_groups(
        _read_documents(spark, folder), SimilarityConfig(width=3, threshold=0.9)
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's counts and whether it passes the rules for its language and source."""
    return evaluate_quality(_read_documents(spark, folder)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "broken_fences",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of good quality, training on four of five label folds."""
    held_out = fold(5).eqNullSafe(0)
    train_labels = read_corpus_table(spark, folder, "labels").filter(~held_out)
    return classify(_read_documents(spark, folder), train_labels).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report credentials per document: all matches of the three base kinds, plus other live ones.

    Spans are formatted as ``kind:start:end``. Base-kind spans cover the full match, so an
    assignment starts at the variable name. Other spans, and all ``live_spans``, cover only the
    value that redaction masks.
    """

    def filter_spans(field: str, *values: str) -> Column:
        return F.filter("spans", lambda span: span[field].isin(*values))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    def expand_to_full_match(span: Column) -> Column:
        return span.withField("start", span["match_start"])

    base_value_spans = filter_spans("kind", *credentials.BASE_KINDS)
    live_spans = filter_spans("verdict", "live")
    base_spans = F.sort_array(F.transform(base_value_spans, expand_to_full_match))
    return credentials.scan(_read_documents(spark, folder)).select(
        "doc_id",
        *[
            _array_size(filter_spans("kind", kind)).alias(f"n_{kind}")
            for kind in credentials.BASE_KINDS
        ],
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(
            F.sort_array(
                F.concat(base_spans, F.array_except(live_spans, base_value_spans))
            )
        ).alias("spans"),
        _array_size(live_spans).alias("n_live"),
        _array_size(filter_spans("verdict", "example")).alias("n_examples"),
        format_spans(live_spans).alias("live_spans"),
    )


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudonymise the PII in each document and count the replacements by kind.

    The secret is read from the session config under ``SECRET_CONF_KEY``. If it is unset, the job
    warns and falls back to a public demo secret, which lets anyone reverse the pseudonyms.
    """
    secret = spark.conf.get(SECRET_CONF_KEY, DEMO_SECRET)
    if secret == DEMO_SECRET:
        warnings.warn(
            f"{SECRET_CONF_KEY} is not set, so the pseudonyms protect nothing",
            stacklevel=2,
        )
    n_replaced = _array_size("kinds")
    return pseudonyms.pseudonymise(_read_documents(spark, folder), secret).select(
        "doc_id",
        "text",
        n_replaced.alias("n_replaced"),
        *[
            (n_replaced - _array_size(F.array_remove("kinds", kind))).alias(f"n_{kind}")
            for kind in pseudonyms.KINDS
        ],
    )


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_corpus_table(spark, folder, "documents")


def _array_size(array: Column | str) -> Column:
    return F.size(array).cast("long")
