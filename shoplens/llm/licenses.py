"""Detect licence notices with an exact set containment join between text blocks and templates.

Tokens are word bigrams. A block matches a template if it contains at least a given fraction of the
template's tokens. The join follows Xiao, Wang, Lin and Yu, "Efficient similarity joins for near
duplicate detection" (WWW 2008): with tokens sorted by ascending frequency, prefix, length and
positional filters prune nearly all pairs before verification, with no false negatives.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.checks import require
from shoplens.llm.blocks import Columns, to_list_array, map_blocks
from shoplens.llm.corpus import materialize, select_texts
from shoplens.llm.license_texts import PHRASES, TEMPLATES
from shoplens.llm.words import NOT_ALPHANUMERIC, TokenizedTexts

# Templates are broadcast to every task, so their total size is capped.
MAX_TEMPLATE_WORDS = 200_000

LabelledTexts = Sequence[tuple[str, str]]


def scan(
    docs: DataFrame,
    templates: LabelledTexts = TEMPLATES,
    phrases: LabelledTexts = PHRASES,
    threshold: float = 0.8,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, phrase ``mentions`` and template ``matches``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased,
    indexed from 0. A mention (``word``, ``label``) is a position where a phrase's words occur
    consecutively. A match (``word``, ``label``, ``containment``) is a block starting at that word.
    Blocks start every ``n`` words and contain the tokens that start in the next ``2n``, where ``n``
    is the length of the longest template, so a notice is fully contained in at least one block
    regardless of line wrapping.

    Rows with null or duplicate ids are scanned like any other. A null or empty text has no words,
    mentions or matches.
    """
    require(
        0 < threshold <= 1, f"threshold must be above 0 and at most 1, got {threshold}"
    )
    words = _tokenize_labelled(templates)
    require(
        len(templates) > 0 and words.counts.min() >= 2,
        "a template needs two words or more",
    )
    require(
        words.counts.sum() <= MAX_TEMPLATE_WORDS, "scan with fewer templates at a time"
    )
    require(_tokenize_labelled(phrases).counts.all(), "a phrase needs a word")

    starts, bigrams = words.windows(2)
    vocabulary, tokens = np.unique(bigrams, return_inverse=True)
    token_sets = [
        np.unique(tokens[words.owners[starts] == i]) for i in range(len(templates))
    ]
    parsed = materialize(
        _parse_texts(
            select_texts(docs), phrases, vocabulary, int(words.counts.max())
        ).withColumn("row", F.monotonically_increasing_id())
    )
    blocks = parsed.select("row", F.inline("blocks"))
    matches = _match_templates(
        blocks, token_sets, [label for label, _ in templates], Fraction(str(threshold))
    )
    match = F.struct("word", "label", "containment")
    matches_by_row = matches.groupBy("row").agg(
        F.sort_array(F.collect_set(match)).alias("matches")
    )
    return parsed.join(matches_by_row, "row", "left").select(
        "doc_id",
        "n_words",
        F.sort_array("mentions").alias("mentions"),
        F.coalesce("matches", F.array()).alias("matches"),
    )


def _tokenize_labelled(labelled_texts: LabelledTexts) -> TokenizedTexts:
    return TokenizedTexts(
        pa.array([text for _, text in labelled_texts], pa.string()), NOT_ALPHANUMERIC
    )


def _parse_texts(
    texts: DataFrame, phrases: LabelledTexts, vocabulary: np.ndarray, stride: int
) -> DataFrame:
    """Extract each text's mentions and token blocks.

    Tokens that appear in no template cannot contribute to an overlap and are dropped.
    """

    def parse_batch(batch: pa.RecordBatch) -> Columns:
        words = TokenizedTexts(batch["text"], NOT_ALPHANUMERIC)
        return {
            "doc_id": batch["doc_id"],
            "n_words": words.counts,
            "mentions": _find_mentions(words, phrases),
            "blocks": _build_token_blocks(words, vocabulary, stride),
        }

    return map_blocks(
        texts,
        parse_batch,
        "doc_id long, n_words long, mentions array<struct<word long, label string>>, "
        "blocks array<struct<word long, tokens array<int>>>",
    )


def _find_mentions(
    words: TokenizedTexts, phrases: LabelledTexts
) -> list[list[tuple[int, str]]]:
    phrase_words = _tokenize_labelled(phrases)
    mentions = [[] for _ in words.counts]
    for (label, _), phrase in zip(
        phrases, np.split(phrase_words.hashes, phrase_words.offsets[1:])
    ):
        starts = np.flatnonzero(words.hashes == phrase[0])
        starts = starts[starts + len(phrase) <= words.offsets[words.owners[starts] + 1]]
        for offset, word in enumerate(phrase):
            starts = starts[words.hashes[starts + offset] == word]
        for start, text_idx in zip(starts, words.owners[starts]):
            mentions[text_idx].append((start - words.offsets[text_idx], label))
    return mentions


def _build_token_blocks(
    words: TokenizedTexts, vocabulary: np.ndarray, stride: int
) -> pa.Array:
    starts, bigrams = words.windows(2)
    tokens = pd.Index(vocabulary).get_indexer(bigrams)
    starts = starts[tokens >= 0]
    tokens = tokens[tokens >= 0]
    text_starts = words.offsets[words.owners[starts]]
    current_block = starts - (starts - text_starts) % stride
    prev_block = np.maximum(current_block - stride, text_starts)
    entries = np.unique(
        np.concatenate([prev_block, current_block]) * len(vocabulary)
        + np.tile(tokens, 2)
    )
    block_starts, sizes = np.unique(entries // len(vocabulary), return_counts=True)
    word_offsets = block_starts - words.offsets[words.owners[block_starts]]
    block_tokens = to_list_array((entries % len(vocabulary)).astype(np.int32), sizes)
    blocks = pa.StructArray.from_arrays(
        [pa.array(word_offsets), block_tokens], ["word", "tokens"]
    )
    return to_list_array(blocks, words.per_text(block_starts))


def _rank_tokens_by_frequency(blocks: DataFrame, vocab_size: int) -> np.ndarray:
    """Rank the template tokens by the number of blocks that contain them, rarest first."""
    frequencies = np.zeros(vocab_size, np.int64)
    for token, count in (
        blocks.select(F.explode("tokens")).groupBy("col").count().collect()
    ):
        frequencies[token] = count
    return np.argsort(np.argsort(frequencies, kind="stable"))


def _match_templates(
    blocks: DataFrame,
    token_sets: list[np.ndarray],
    labels: list[str],
    threshold: Fraction,
) -> DataFrame:
    """Return one row per matching block and template, with its ``label`` and ``containment``."""
    spark = blocks.sparkSession
    ranks = _rank_tokens_by_frequency(
        blocks, max(tokens.max() for tokens in token_sets) + 1
    )
    required_overlaps = [math.ceil(threshold * len(tokens)) for tokens in token_sets]
    ranked_sets = [np.sort(ranks[tokens]).astype(np.int32) for tokens in token_sets]
    templates = spark.createDataFrame(
        pa.table(
            {
                "number": range(len(token_sets)),
                "label": labels,
                "needed": required_overlaps,
                "set": ranked_sets,
            }
        )
    )
    template_prefixes = templates.select(
        "number",
        "needed",
        F.size("set").alias("size"),
        F.posexplode(F.slice("set", 1, F.size("set") - F.col("needed") + 1)).alias(
            "at", "token"
        ),
    )

    rank_lookup = F.expr(f"array({','.join(map(str, ranks))})")
    block_size = F.size("tokens")
    min_overlap = min(required_overlaps)
    block_prefixes = (
        blocks.where(block_size >= min_overlap)
        .withColumn(
            "tokens",
            F.sort_array(F.transform("tokens", lambda token: rank_lookup[token])),
        )
        .select(
            "*",
            F.posexplode(F.slice("tokens", 1, block_size - min_overlap + 1)).alias(
                "place", "token"
            ),
        )
    )
    length_filter = block_size >= F.col("needed")
    positional_filter = F.least(
        block_size - F.col("place"), F.col("size") - F.col("at")
    ) >= F.col("needed")
    intersection = F.array_intersect("tokens", "set")
    return (
        block_prefixes.join(F.broadcast(template_prefixes), "token")
        .where(length_filter & positional_filter)
        .join(F.broadcast(templates.drop("needed")), "number")
        .where(
            (F.array_min(intersection) == F.col("token"))
            & (F.size(intersection) >= F.col("needed"))
        )
        .select(
            "row",
            "word",
            "label",
            (F.size(intersection) / F.col("size")).alias("containment"),
        )
    )
