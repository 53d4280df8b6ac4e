"""Fit a hierarchical Pitman-Yor bigram language model (Teh, ACL 2006) to a full corpus.

In Chinese restaurant process terms, each context word has a restaurant for the words that follow
it. Each of its tables contributes one customer to a shared unigram restaurant, whose base
distribution is uniform over the vocabulary plus one unknown word. A Gibbs sweep resamples the
bigram table counts per tile, sums them per word, and resamples the shared restaurant per stripe.
Nothing is pruned, and the model is stored in DataFrames.

Texts are tokenized on ASCII whitespace, with A to Z lowercased and one end-of-text token appended.
The end-of-text token is also the context of a text's first token.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.checks import require, require_positive
from shoplens.llm.blocks import (
    Columns,
    RowRun,
    group_by_destination,
    map_blocks,
    to_single_row,
    reduce_groups,
    union_parts,
    sum_by_key,
)
from shoplens.llm.corpus import materialize, select_texts
from shoplens.llm.grid import TileGrid
from shoplens.llm.seating import PitmanYorPrior
from shoplens.llm.words import TokenizedTexts

TOKEN_BLOCK_BYTES = 4 << 20

_END_TOKEN = 0
_MIN_STRIPES = 3
_TABLE_DELTAS_SCHEMA = (
    "context_places array<int>, context_gains array<long>, "
    "word_places array<int>, word_gains array<long>"
)


@dataclass(frozen=True)
class SamplerState:
    """One state of the Gibbs sampler.

    ``tiles`` holds the table count (``tables``) of every repeated pair; a pair seen once always has
    one table. ``stripes`` holds, per word, the ``context_tables`` in its own restaurant, its
    ``customers`` and their discounted ``weight`` in the shared restaurant, and the auxiliary
    variables ``urge`` and ``mass`` sampled for the next sweep. The scalar fields are totals for
    the shared restaurant.
    """

    tiles: DataFrame
    stripes: DataFrame
    customers: int
    tables: int
    mass: float


@dataclass(frozen=True)
class LanguageModel:
    """Corpus counts and posterior samples, stored as arrays per stripe or tile of the grid.

    ``vocabulary`` holds the sorted word hashes (``words``) and their counts (``tokens``). ``pairs``
    holds the pairs seen ``once``, and the ``repeated`` ones with their counts (``customers``). A
    pair is encoded as its context's index times the size of the word's stripe, plus the word's
    index.
    """

    grid: TileGrid
    contexts: PitmanYorPrior
    shared: PitmanYorPrior
    vocabulary: DataFrame
    pairs: DataFrame
    n_tokens: int
    n_words: int
    samples: Sequence[SamplerState] = ()


def hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the context hashes, the token hashes and the number of tokens per text."""
    words = TokenizedTexts(texts)
    tokens = np.insert(words.hashes, words.offsets[1:], _END_TOKEN)
    return np.roll(tokens, 1), tokens, words.counts + 1


def fit(
    docs: DataFrame,
    contexts: PitmanYorPrior = PitmanYorPrior(discount=0.9, strength=10),
    shared: PitmanYorPrior = PitmanYorPrior(discount=0.7, strength=10),
    burn_in: int = 3,
    samples: int = 3,
    tile_bytes: int = 16 << 20,
    seed: int = 0,
) -> LanguageModel:
    """Fit the model by Gibbs sampling, keeping ``samples`` states after ``burn_in`` sweeps.

    Every row is counted regardless of its id, and null texts are treated as empty. Each tile holds
    the pairs from about ``tile_bytes`` of text. Sampling depends on the seed and the grid, but not
    on partitioning or task retries. An empty corpus yields a model with only the unknown word.
    """
    require_positive(samples=samples, tile_bytes=tile_bytes)
    require(burn_in >= 0, f"burn_in must not be negative, got {burn_in}")
    texts = select_texts(docs).select("text")
    corpus_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    grid = TileGrid(max(_MIN_STRIPES, math.ceil(math.sqrt(corpus_bytes / tile_bytes))))

    vocabulary = materialize(_count_words(texts, grid))
    n_tokens, n_words = vocabulary.agg(F.sum("n_tokens"), F.sum("n_words")).first()
    pairs = materialize(_count_pairs(texts, grid, vocabulary, contexts))
    model = LanguageModel(grid, contexts, shared, vocabulary, pairs, n_tokens, n_words)

    zeros = F.array_repeat(F.lit(0).cast("long"), F.col("n_words").cast("int"))
    zeroed_stripes = vocabulary.withColumns(
        {"context_tables": zeros, "customers": zeros}
    )
    initial_state = _resample_shared_tables(
        model, zeroed_stripes, pairs, n_words, (seed, 0)
    )
    chain = [initial_state]
    for sweep in range(1, burn_in + samples + 1):
        tiles = materialize(_resample_pair_tables(model, chain[-1], (seed, sweep)))
        chain.append(
            _resample_shared_tables(
                model, initial_state.stripes, tiles, chain[-1].tables, (seed, sweep)
            )
        )
    return replace(model, samples=chain[-samples:])


def _count_words(texts: DataFrame, grid: TileGrid) -> DataFrame:
    def count_batch(batch: pa.RecordBatch) -> Columns:
        words, counts = np.unique(hash_tokens(batch["text"])[1], return_counts=True)
        return group_by_destination(
            "stripe", grid.stripe_of(words), words=words, tokens=counts
        )

    def merge_counts(runs: Iterator[RowRun]) -> Iterator[Columns]:
        (stripe,) = next(runs).key
        words, counts = sum_by_key((run.words, run.tokens) for run in runs)
        totals = {"n_words": len(words), "n_tokens": counts.sum()}
        yield to_single_row(stripe=stripe, words=words, tokens=counts, **totals)

    schema = "stripe int, words array<long>, tokens array<long>"
    all_stripes = texts.sparkSession.range(0, grid.stripes, 1, 1).selectExpr(
        "int(id) AS stripe"
    )
    partial_counts = union_parts(
        [all_stripes, map_blocks(texts, count_batch, schema, TOKEN_BLOCK_BYTES)]
    )
    return reduce_groups(
        partial_counts,
        ["stripe"],
        merge_counts,
        f"{schema}, n_words long, n_tokens long",
    )


def _count_pairs(
    texts: DataFrame, grid: TileGrid, vocabulary: DataFrame, prior: PitmanYorPrior
) -> DataFrame:
    """Count each tile's pairs and sum their initial table counts per context and per word."""

    def count_batch(batch: pa.RecordBatch) -> Columns:
        contexts, words, _ = hash_tokens(batch["text"])
        order = np.argsort((contexts << 32) + (words >> 32))
        contexts, words = contexts[order], words[order]
        run_starts = np.flatnonzero(
            np.r_[True, (np.diff(contexts) | np.diff(words)) != 0]
        )
        counts = np.diff(run_starts, append=len(order)).astype(np.int32)
        contexts = contexts[run_starts]
        words = words[run_starts]
        tiles = grid.tile_of(contexts, words)
        return group_by_destination(
            "tile", tiles, contexts=contexts, words=words, customers=counts
        )

    def merge_counts(runs: Iterator[RowRun]) -> Iterator[Columns]:
        context_stripe = next(runs)
        contexts = pd.Index(context_stripe.words)
        words = pd.Index(next(runs).words)
        pairs, counts = sum_by_key(
            (
                contexts.get_indexer(run.contexts) * len(words)
                + words.get_indexer(run.words),
                run.customers,
            )
            for run in runs
        )
        is_repeated = counts > 1
        yield to_single_row(
            tile=context_stripe.key[0],
            n_tokens=counts.sum(),
            once=pairs[~is_repeated],
            repeated=pairs[is_repeated],
            customers=counts[is_repeated],
            **_sum_table_deltas(
                *np.divmod(pairs, len(words)), _initial_table_counts(counts, prior)
            ),
        )

    partial_schema = (
        "tile int, contexts array<long>, words array<long>, customers array<int>"
    )
    parts = [
        grid.as_contexts(vocabulary, "words"),
        grid.as_words(vocabulary, "words"),
        map_blocks(texts, count_batch, partial_schema, TOKEN_BLOCK_BYTES),
    ]
    merged_schema = (
        "n_tokens long, once array<long>, repeated array<long>, customers array<long>"
    )
    return reduce_groups(
        union_parts(parts),
        ["tile"],
        merge_counts,
        f"tile int, {merged_schema}, {_TABLE_DELTAS_SCHEMA}",
    )


def _initial_table_counts(customers: np.ndarray, prior: PitmanYorPrior) -> np.ndarray:
    """Initialize table counts from their power-law growth rate, which shortens burn-in."""
    return (customers**prior.discount).astype(np.int64)


def _sum_table_deltas(
    contexts: np.ndarray, words: np.ndarray, deltas: np.ndarray
) -> dict[str, np.ndarray]:
    """Sum the table count deltas of a tile's pairs per context and per word."""
    columns = {}
    for role, indices in (("context", contexts), ("word", words)):
        sums = np.bincount(indices, deltas).astype(np.int64)
        changed = np.flatnonzero(sums)
        columns |= {
            f"{role}_places": changed.astype(np.int32),
            f"{role}_gains": sums[changed],
        }
    return columns


def _resample_pair_tables(
    model: LanguageModel, state: SamplerState, seed: tuple[int, int]
) -> DataFrame:
    """Resample each repeated pair's table count and sum the deltas from the initial state.

    The shared distribution is a Dirichlet sample: one gamma variate (``mass``) per word, plus one
    for the unoccupied tables, which is spread uniformly.
    """
    prior, grid = model.contexts, model.grid
    base_mass = np.random.default_rng([*seed, 1]).gamma(
        model.shared.passed_up(state.tables)
    )
    base_per_word = base_mass / (model.n_words + 1)
    total_mass = base_mass + state.mass

    def resample_tile(runs: Iterator[RowRun]) -> Iterator[Columns]:
        context_stripe, word_stripe, tile = runs
        contexts, words = np.divmod(tile.repeated, len(word_stripe.mass))
        weights = context_stripe.urge[contexts] * (
            (word_stripe.mass[words] + base_per_word) / total_mass
        )
        rng = np.random.default_rng([*seed, 2, *tile.key])
        tables = prior.draw_tables(tile.customers, weights, rng)
        deltas = tables - _initial_table_counts(tile.customers, prior)
        yield to_single_row(
            tile=tile.key[0],
            tables=tables,
            **_sum_table_deltas(contexts, words, deltas),
        )

    parts = [
        grid.as_contexts(state.stripes, "urge"),
        grid.as_words(state.stripes, "mass"),
        model.pairs.select("tile", "repeated", "customers"),
    ]
    schema = f"tile int, tables array<long>, {_TABLE_DELTAS_SCHEMA}"
    return reduce_groups(union_parts(parts), ["tile"], resample_tile, schema)


def _resample_shared_tables(
    model: LanguageModel,
    initial_stripes: DataFrame,
    tiles: DataFrame,
    n_tables: int,
    seed: tuple[int, int],
) -> SamplerState:
    """Apply the tiles' deltas to ``initial_stripes`` and resample the shared restaurant.

    ``n_tables`` is the shared restaurant's total table count before resampling.
    """
    context_prior = model.contexts
    shared_prior = model.shared
    grid = model.grid
    weight = shared_prior.draw_urge(n_tables, np.random.default_rng([*seed, 3])) / (
        model.n_words + 1
    )

    def resample_stripe(runs: Iterator[RowRun]) -> Iterator[Columns]:
        is_repeated = next(runs).tokens > 1
        initial = next(runs)
        context_tables = initial.context_tables.copy()
        customers = initial.customers.copy()
        for run in runs:
            np.add.at(context_tables, run.context_places, run.context_gains)
            np.add.at(customers, run.word_places, run.word_gains)
        rng = np.random.default_rng([*seed, 4, *initial.key])
        tables = shared_prior.draw_tables(
            customers, np.full(len(customers), weight), rng
        )
        discounted = customers - shared_prior.discount * tables
        mass = rng.gamma(discounted)
        # A word seen once is in no repeated pair, so its draws are zeroed to improve compression.
        yield to_single_row(
            stripe=initial.key[0],
            context_tables=context_tables,
            customers=customers,
            weight=discounted.astype(np.float32),
            urge=(context_prior.draw_urge(context_tables, rng) * is_repeated).astype(
                np.float32
            ),
            mass=(mass * is_repeated).astype(np.float32),
            n_customers=customers.sum(),
            n_tables=tables.sum(),
            total_mass=mass.sum(),
        )

    parts = [
        model.vocabulary.select("stripe", "tokens"),
        initial_stripes.select("stripe", "context_tables", "customers"),
        tiles.select(grid.context_stripe(), "context_places", "context_gains"),
        tiles.select(grid.word_stripe(), "word_places", "word_gains"),
    ]
    schema = (
        "stripe int, context_tables array<long>, customers array<long>, weight array<float>, "
        "urge array<float>, mass array<float>, n_customers long, n_tables long, total_mass double"
    )
    stripes = materialize(
        reduce_groups(union_parts(parts), ["stripe"], resample_stripe, schema)
    )
    totals = sorted(stripes.select("n_customers", "n_tables", "total_mass").collect())
    return SamplerState(tiles, stripes, *map(sum, zip(*totals)))
