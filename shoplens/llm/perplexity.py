"""Score texts with a fitted language model by shuffling tokens to the matching model tiles."""

from collections.abc import Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.checks import require_positive
from shoplens.llm.blocks import (
    Columns,
    RowRun,
    group_by_destination,
    map_blocks,
    reduce_groups,
    union_parts,
    sum_by_key,
)
from shoplens.llm.corpus import materialize, select_texts
from shoplens.llm.language_model import TOKEN_BLOCK_BYTES, LanguageModel, hash_tokens
from shoplens.llm.words import mix64

_NULL_ID_SENTINEL = -(2**63)
_DOCUMENTS_PER_SHARD = 20_000
_MAX_HOT_TILES = 100_000
_SUM_COLUMN_TYPES = {
    "n_tokens": "long",
    "n_known": "long",
    "base_score": "double",
    "score": "double",
}


def score(model: LanguageModel, docs: DataFrame, passes: int = 3) -> DataFrame:
    """Return ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` by ``doc_id``.

    ``score`` is the text's log10 probability, with each token's probability averaged over the
    model's sampled seating arrangements. ``base_score`` is the log10 probability under an add-one
    unigram model of the same training data, and ``n_known`` counts the in-vocabulary tokens.

    A null or empty text is scored as just the end token. Rows with the same id, including null,
    are summed as one document. Tiles are processed in ``passes`` passes. Each pass rereads the
    texts but shuffles only the tokens of its own tiles, which bounds disk usage.
    """
    require_positive(passes=passes)
    texts = select_texts(docs).withColumn(
        "doc_id", F.coalesce("doc_id", F.lit(_NULL_ID_SENTINEL))
    )
    n_shards = texts.count() // _DOCUMENTS_PER_SHARD + model.grid.stripes
    partial_dfs = [
        materialize(_score_tiles(model, texts, n_shards, passes, pass_index))
        for pass_index in range(passes)
    ]

    def sum_by_document(runs: Iterator[RowRun]) -> Iterator[Columns]:
        names = ["doc_id", *_SUM_COLUMN_TYPES]
        chunks = ([getattr(run, name) for name in names] for run in runs)
        yield dict(zip(names, sum_by_key(chunks, len(_SUM_COLUMN_TYPES))))

    schema = ", ".join(
        [
            "doc_id long",
            *(f"{name} {dtype}" for name, dtype in _SUM_COLUMN_TYPES.items()),
        ]
    )
    totals_df = reduce_groups(
        union_parts([reduce(DataFrame.union, partial_dfs)]),
        ["shard"],
        sum_by_document,
        schema,
    )
    return materialize(totals_df).withColumns(
        {
            "doc_id": F.nullif("doc_id", F.lit(_NULL_ID_SENTINEL)),
            "perplexity": F.pow(10.0, -F.col("score") / F.col("n_tokens")),
        }
    )


class _Predictor:
    """Model-wide constants that a task needs to score the tokens of one tile."""

    def __init__(self, model: LanguageModel):
        self.prior = model.contexts
        self.base_total = model.n_tokens + model.n_words + 1
        self.shared = [
            (
                model.shared.passed_up(sample.tables) / (model.n_words + 1),
                model.shared.strength + sample.customers,
            )
            for sample in model.samples
        ]

    def sums(self, runs: Iterator[RowRun]) -> Iterator[dict[str, np.ndarray]]:
        """Read the tile's model rows in ``_model_parts`` order, then sum token scores by document.

        Unseen contexts, words and pairs get index -1, which points to a zero count appended to
        each lookup array.
        """
        prior = self.prior
        context_stripe, word_stripe, tile = islice(runs, 3)
        contexts = pd.Index(context_stripe.words)
        words = pd.Index(word_stripe.words)
        pairs = pd.Index(np.concatenate([tile.once, tile.repeated]))
        context_totals = np.append(context_stripe.tokens, 0) + prior.strength
        base_log_probs = np.log10(
            (np.append(word_stripe.tokens, 0) + 1) / self.base_total
        )

        n_samples = len(self.shared)
        backoff_weights = np.empty((len(contexts) + 1, n_samples), np.float32)
        parent_probs = np.empty((len(words) + 1, n_samples), np.float32)
        mean_tables = np.zeros(len(tile.repeated))
        for sample_idx, (uniform_mass, total) in enumerate(self.shared):
            backoff_weights[:, sample_idx] = prior.passed_up(
                np.append(next(runs).context_tables, 0)
            )
            parent_probs[:, sample_idx] = (
                np.append(next(runs).weight, 0) + uniform_mass
            ) / total
            mean_tables += next(runs).tables / n_samples
        singleton_counts = np.full(len(tile.once), 1 - prior.discount)
        discounted_counts = np.concatenate(
            [singleton_counts, tile.customers - prior.discount * mean_tables, [0]]
        )

        for run in runs:
            context_idx = contexts.get_indexer(run.contexts)
            word_idx = words.get_indexer(run.words)
            is_known = word_idx >= 0
            pair_idx = pairs.get_indexer(
                np.where(is_known, context_idx * len(words) + word_idx, -1)
            )
            backoff_mass = np.einsum(
                "ij,ij->i",
                backoff_weights.take(context_idx, 0),
                parent_probs.take(word_idx, 0),
            )
            token_probs = (
                discounted_counts[pair_idx] + backoff_mass / n_samples
            ) / context_totals[context_idx]
            doc_starts = np.flatnonzero(np.r_[True, run.doc_id[1:] != run.doc_id[:-1]])
            yield {
                "doc_id": run.doc_id[doc_starts],
                "n_tokens": np.diff(doc_starts, append=len(word_idx)),
                "n_known": np.add.reduceat(is_known, doc_starts, dtype=np.int64),
                "base_score": np.add.reduceat(base_log_probs[word_idx], doc_starts),
                "score": np.add.reduceat(
                    np.log10(np.minimum(token_probs, 1)), doc_starts
                ),
            }


def _model_parts(model: LanguageModel) -> list[DataFrame]:
    grid = model.grid
    parts = [
        grid.as_contexts(model.vocabulary, "words", "tokens"),
        grid.as_words(model.vocabulary, "words", "tokens"),
        model.pairs.select("tile", "once", "repeated", "customers"),
    ]
    for sample in model.samples:
        parts += [
            grid.as_contexts(sample.stripes, "context_tables"),
            grid.as_words(sample.stripes, "weight"),
            sample.tiles.select("tile", "tables"),
        ]
    return parts


def _score_tiles(
    model: LanguageModel, texts: DataFrame, n_shards: int, passes: int, pass_index: int
) -> DataFrame:
    """Compute partial sums per document for the tiles of one pass, sharded by ``doc_id`` hash."""
    grid, predictor = model.grid, _Predictor(model)

    def route_tokens(block: pa.RecordBatch) -> Columns:
        contexts, words, counts = hash_tokens(block["text"])
        tiles = grid.tile_of(contexts, words)
        in_pass = np.flatnonzero(tiles % passes == pass_index)
        doc_id = np.repeat(block["doc_id"].to_numpy(), counts)[in_pass]
        return group_by_destination(
            "tile",
            tiles[in_pass],
            doc_id=doc_id,
            contexts=contexts[in_pass],
            words=words[in_pass],
        )

    def score_tile(runs: Iterator[RowRun]) -> Iterator[Columns]:
        for sums in predictor.sums(runs):
            yield group_by_destination(
                "shard", mix64(sums["doc_id"]) % n_shards, **sums
            )

    token_schema = (
        "tile int, doc_id array<long>, contexts array<long>, words array<long>"
    )
    tile_rows = union_parts(
        [
            *_model_parts(model),
            map_blocks(texts, route_tokens, token_schema, TOKEN_BLOCK_BYTES),
        ]
    )
    sums_schema = ", ".join(
        f"{name} array<{dtype}>" for name, dtype in _SUM_COLUMN_TYPES.items()
    )
    return reduce_groups(
        _salt_hot_tiles(tile_rows.where(F.col("tile") % passes == pass_index), model),
        ["tile", "lane"],
        score_tile,
        f"shard int, doc_id array<long>, {sums_schema}",
    )


def _salt_hot_tiles(tile_rows: DataFrame, model: LanguageModel) -> DataFrame:
    """Salt tiles skewed by a very frequent pair, replicating their model rows to each ``lane``.

    Only the hottest tiles are broadcast; no other tile can hold more than 1/100,000 of the tokens.
    """
    mean_tile_tokens = max(model.n_tokens / model.grid.stripes**2, 1)
    hot_tiles = (
        model.pairs.select(
            "tile", (F.col("n_tokens") / mean_tile_tokens).cast("int").alias("lanes")
        )
        .where("lanes > 1")
        .orderBy(F.desc("lanes"), "tile")
        .limit(_MAX_HOT_TILES)
    )
    n_salts = F.coalesce("lanes", F.lit(1))
    token_salt = F.array(F.pmod(F.hash(F.get("doc_id", 0)), n_salts))
    salts = F.when(F.isnull("doc_id"), F.sequence(F.lit(0), n_salts - 1)).otherwise(
        token_salt
    )
    return tile_rows.join(F.broadcast(hot_tiles), "tile", "left").withColumn(
        "lane", F.explode(salts)
    )
