"""Find benchmark passages in training texts, even with a few words replaced.

A spaced seed (Ma, Tromp and Li, "PatternHunter", 2002) hashes the words under the ones of a mask
and ignores those under its zeros. The masks are chosen so that, wherever the substitutions fall in
a window, some mask fits between them. Joining the seeds of both sides thus finds every overlap,
and only the words around a hit are compared. All of it runs in built-in expressions.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.checks import require, require_columns
from shoplens.llm.bloom import might_contain
from shoplens.llm.corpus import materialize
from shoplens.llm.expressions import let, span

# A benchmark with more seeds than this is joined by a shuffle, with the same result. A Bloom filter
# then keeps most seeds of the corpus, of which there are several per word, out of that shuffle.
MAX_BROADCAST_SEEDS = 2_000_000

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class OverlapConfig:
    """An overlap is ``window`` words in a row, of which at most ``substitutions`` differ.

    An item shorter than the window must appear whole and unchanged. One shorter than every mask is
    too short to be evidence of anything, and never matches.
    """

    window: int = 13
    substitutions: int = 2
    masks: Sequence[str] = ("1011111", "1110001101")

    def __post_init__(self) -> None:
        require(
            0 <= self.substitutions < self.window,
            "a window needs words that are the same",
        )
        placed = [
            {shift + step for step, bit in enumerate(mask) if bit == "1"}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for replaced in combinations(range(self.window), self.substitutions):
            fits = any(seed.isdisjoint(replaced) for seed in placed)
            require(
                fits,
                f"the masks would miss substitutions at words {replaced} of a window",
            )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, tolerance: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Per row, ``doc_id`` and its ``overlaps`` with the benchmark's ``item_id`` and ``text``.

    Words are runs of letters and digits in lower case, numbered from 0. Each alignment of an item
    with a text gives one overlap: the text's words from ``start`` to before ``end``, the
    ``item_id``, the number of ``words`` in matching windows and the ``substitutions`` among them.

    Rows with null or repeated ids keep their own overlaps. A null or empty text on either side
    overlaps nothing, and a repeated item counts once.
    """
    found = _with_overlaps(docs, F.col("doc_id"), benchmark, tolerance)
    return found.select(F.col("row").alias("doc_id"), "overlaps")


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, tolerance: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """The rows in which ``find_overlaps`` finds nothing, unchanged."""
    without_text = F.struct("*").withField("text", F.lit(""))
    found = _with_overlaps(docs, without_text, benchmark, tolerance)
    clean = found.filter(F.size("overlaps") == 0)
    return clean.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def _with_overlaps(
    docs: DataFrame, carried: Column, benchmark: DataFrame, tolerance: OverlapConfig
) -> DataFrame:
    """Hits return to their row by a hash; should rows share it, verification tells them apart.

    Only the texts that may have a hit are shuffled to meet it.
    """
    require_columns(docs, "doc_id", "text")
    require_columns(benchmark, "item_id", "text")
    rows = docs.select(
        F.xxhash64("doc_id", "text").alias("document"), carried.alias("row"), "text"
    )
    hits = materialize(_find_seed_hits(rows, benchmark, tolerance))

    def verify_all(words: Column) -> Column:
        verified = F.transform("hits", lambda hit: _verify_hit(words, hit))
        return F.sort_array(F.array_compact(verified))

    overlaps = F.when(F.isnotnull("hits"), let(_hash_words(), verify_all)).otherwise(
        F.array()
    )
    suspect = might_contain("document", hits.select("document"))
    return (
        rows.filter(suspect)
        .join(hits, "document", "left")
        .select("row", "text", overlaps.alias("overlaps"))
        .union(rows.filter(~suspect).select("row", "text", F.array()))
    )


def _hash_words() -> Column:
    words = F.regexp_extract_all(F.lower("text"), F.lit(_WORD_PATTERN), 0)
    return F.transform(words, lambda word: F.xxhash64(word))


def _generate_seeds(
    texts: DataFrame, key: str, place: str, masks: Sequence[str]
) -> DataFrame:
    """The ``seed`` of every mask at every place in the ``words``."""
    words, at = F.col("words"), F.col(place)
    width = F.lit([len(mask) for mask in masks])[F.col("mask")]
    seed = F.lit(0)
    for number, mask in enumerate(masks):
        kept = [words[at + step] for step, bit in enumerate(mask) if bit == "1"]
        seed = F.when(
            F.col("mask") == number, F.xxhash64(F.lit(number), *kept)
        ).otherwise(seed)
    return (
        texts.select(
            key, "words", F.explode(F.lit(list(range(len(masks))))).alias("mask")
        )
        .select("*", F.explode(span(F.lit(0), F.size(words) - width + 1)).alias(place))
        .select(key, place, seed.alias("seed"))
    )


def _find_seed_hits(
    rows: DataFrame, benchmark: DataFrame, tolerance: OverlapConfig
) -> DataFrame:
    """Per document, every alignment that shares a seed, with the item's words around the hits."""
    window, masks = tolerance.window, tolerance.masks
    items = materialize(
        benchmark.select("item_id", _hash_words().alias("words"))
        .filter(F.size("words") >= min(map(len, masks)))
        .distinct()
        .withColumn("item", F.monotonically_increasing_id())
    )
    item_seeds = _generate_seeds(items, "item", "item_place", masks)
    strategy = "broadcast" if item_seeds.count() <= MAX_BROADCAST_SEEDS else "merge"
    seeds = _generate_seeds(
        rows.withColumn("words", _hash_words()), "document", "place", masks
    )
    if strategy == "merge":
        seeds = seeds.filter(might_contain("seed", item_seeds.select("seed")))
    alignments = (
        seeds.join(item_seeds.hint(strategy), "seed")
        .groupBy(
            "document", "item", (F.col("place") - F.col("item_place")).alias("shift")
        )
        .agg(F.min("item_place").alias("first"), F.max("item_place").alias("last"))
    )
    start = F.greatest(F.col("first") - window, -F.col("shift"), F.lit(0))
    hit = F.struct(
        "item_id",
        (start + F.col("shift")).alias("start"),
        F.slice("words", start + 1, F.col("last") + window - start).alias("words"),
        F.least(F.size("words"), F.lit(window)).alias("needed"),
        F.when(F.size("words") >= window, tolerance.substitutions)
        .otherwise(0)
        .alias("allowed"),
    )
    return (
        alignments.join(items.hint(strategy), "item")
        .groupBy("document")
        .agg(F.collect_list(hit).alias("hits"))
    )


def _verify_hit(words: Column, hit: Column) -> Column:
    """The overlap around a hit, or null.

    A stretch that begins after one difference can run on to just before the difference that would
    be one too many. The stretches that are long enough make up the overlap.
    """
    start = hit["start"]
    stop = F.least(start + F.size(hit["words"]), F.size(words))

    def overlap(differences: Column) -> Column:
        def stretch(after: Column, passed: Column) -> Column:
            end = F.coalesce(F.get(differences, passed + hit["allowed"]), stop)
            return span(after + 1, F.when(end - after > hit["needed"], end))

        def describe(covered: Column) -> Column:
            described = F.struct(
                F.array_min(covered).alias("start"),
                (F.array_max(covered) + 1).alias("end"),
                hit["item_id"].alias("item_id"),
                F.size(covered).alias("words"),
                F.size(F.array_intersect(differences, covered)).alias("substitutions"),
            )
            return F.when(F.size(covered) > 0, described)

        stretches = F.transform(F.concat(F.array(start - 1), differences), stretch)
        return let(F.array_distinct(F.flatten(stretches)), describe)

    differing = F.filter(
        span(start, stop), lambda at: words[at] != hit["words"][at - start]
    )
    return let(differing, overlap)
