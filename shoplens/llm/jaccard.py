"""Exact Jaccard similarity self-join on word shingles, using parity sketches.

1. Identical texts are deduplicated into one node, which is sketched for each of its size bands.
2. A sketch key unique to one node cannot match. Nodes with more unique keys than the threshold
   allows provably have no near duplicate and are pruned, which removes nearly all of them.
3. The remaining nodes are joined on their rarest keys. Each bucket is assigned to the
   neighbourhood of its most representative node, the pivot, so every similar pair shares a
   neighbourhood without the pairs being enumerated.
4. Members are verified against their pivot. Only those that fail are compared with the other
   members, in blocks, first by Hamming distance and then by their shingles.

Shingles are compared as 64-bit hashes and texts as 128-bit hashes; barring collisions, the result
is exact.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.blocks import (
    Columns,
    RowRun,
    group_by_destination,
    to_list_array,
    map_batches,
    map_blocks,
    reduce_groups,
    union_parts,
)
from shoplens.llm.bloom import might_contain
from shoplens.llm.corpus import materialize, select_texts
from shoplens.llm.parity import BAND_BITS, SimilarityConfig, build_parity_sketches
from shoplens.llm.words import mix64
from shoplens.operators.common.graph import connected_components
from shoplens.operators.common.lookups import join_lookup
from shoplens.operators.common.ranking import top_k_per_group

KEYS_PER_SHARD = 1_000_000
SHINGLES_PER_BLOCK = 1_000_000

# Added to each shingle set's size when sizing blocks, so the number of sets per block is bounded.
_SET_OVERHEAD = 500


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``.

    The ``component_id`` is the smallest id in the row's connected component of similar texts. A
    null text or a text without words forms its own group. A row with a null or duplicate id is
    grouped by its own text; a group whose ids are all null has a null ``component_id``.
    """
    texts = _with_digest(docs)
    groups = materialize(_assign_groups(texts, similarity))
    leader_id = F.when(F.col("n_shingles") > 0, F.col("leader.doc_id")).otherwise(
        F.col("doc_id")
    )
    return texts.join(groups, "digest").select(
        "doc_id", "n_shingles", leader_id.alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each ``find_near_duplicate_groups`` group, unchanged.

    Ties between rows with the same id and text are broken by the JSON encoding of their other
    columns. A text that occurs once and is its group's leader bypasses the shuffle.
    """
    texts = _with_digest(docs)
    groups = _assign_groups(texts, similarity).join(
        texts.groupBy("digest").count(), "digest"
    )
    duplicates = materialize(groups.where("count > 1 OR digest != leader.digest"))
    rows = docs.select(
        F.col("doc_id").cast("long"), _text_digest(), F.struct("*").alias("row")
    )
    is_candidate = might_contain("digest", duplicates.select("digest"))

    tiebreaker = F.to_json(F.col("row").dropFields("text"))
    is_leader = F.expr("digest = leader.digest AND doc_id <=> leader.doc_id")
    deduplicated = (
        top_k_per_group(rows.where(is_candidate), ["doc_id", "digest"], [tiebreaker], 1)
        .join(duplicates, "digest", "left")
        .where(F.isnull("leader") | (F.col("n_shingles") == 0) | is_leader)
    )
    return rows.where(~is_candidate).select("row.*").union(deduplicated.select("row.*"))


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts, and a mapping from each row to its text.

    A text is identified by the smallest id among its exact duplicates. Pairs are
    ``(text_a, text_b)`` with the smaller id first, and the mapping is ``(doc_id, text_id)``. Near
    duplicates of one text all pair with each other, so the output is quadratic in group size;
    ``find_near_duplicate_groups`` and ``drop_near_duplicates`` avoid enumerating the pairs.
    """
    texts = _with_digest(docs)
    nodes = _build_nodes(texts, similarity)
    edges = _find_verified_edges(texts, nodes, similarity, spanning=False)
    for side in ("a", "b"):
        edges = edges.join(
            nodes.selectExpr(f"node AS {side}", f"doc_id AS id_{side}"), side
        )
    pair_cols = F.least("id_a", "id_b").alias("text_a"), F.greatest(
        "id_a", "id_b"
    ).alias("text_b")
    members = texts.join(nodes.selectExpr("digest", "doc_id AS text_id"), "digest")
    return edges.select(*pair_cols).distinct(), members.select("doc_id", "text_id")


def _text_digest() -> Column:
    halves = F.xxhash64(F.lit(1), "text").alias("high"), F.xxhash64(
        F.lit(2), "text"
    ).alias("low")
    return F.struct(*halves).alias("digest")


def _row_identity() -> Column:
    return F.struct("doc_id", "digest").alias("identity")


def _with_digest(docs: DataFrame) -> DataFrame:
    return select_texts(docs).select("*", _text_digest())


def _assign_groups(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each distinct text with the id and digest of its group's ``leader``."""
    nodes = _build_nodes(texts, similarity)
    components = connected_components(
        _find_verified_edges(texts, nodes, similarity, spanning=True)
    )
    sort_key = F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "digest")
    members = materialize(
        nodes.join(components, "node").select(
            "node", "component", sort_key.alias("own")
        )
    )
    leaders = members.groupBy("component").agg(F.min("own").alias("leader"))
    return nodes.join(
        join_lookup(members, leaders, "component"), "node", "left"
    ).select("digest", "n_shingles", F.coalesce("leader", sort_key).alias("leader"))


def _build_nodes(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build one ``node`` per distinct text, with its smallest id and its ``sketches``."""

    def compute_sketches(batch: pa.RecordBatch) -> Columns:
        shingles, sizes = similarity.shingles(batch["text"])
        sketches = similarity.keys(shingles, sizes)
        passthrough = {name: batch[name] for name in ("doc_id", "high", "low")}
        return passthrough | {"n_shingles": sizes, "sketches": sketches}

    sketches_df = map_blocks(
        texts.select("doc_id", "digest.*", "text"),
        compute_sketches,
        "doc_id long, high long, low long, n_shingles long, "
        "sketches array<struct<band long, needed long, spare long, keys array<long>>>",
    )
    return materialize(
        top_k_per_group(
            sketches_df, ["high", "low"], [F.asc_nulls_last("doc_id")], 1
        ).select(
            F.monotonically_increasing_id().alias("node"),
            "doc_id",
            F.struct("high", "low").alias("digest"),
            "n_shingles",
            "sketches",
        )
    )


def _find_shared_keys(sketches: DataFrame, n_keys: int) -> DataFrame:
    """Return ``(node, key)`` for every key held by more than one node; a row may appear twice.

    Each key is sent to its hash shard once per batch, however many nodes in the batch have it.
    Keys repeated within a batch are already known to be shared, so their nodes are sent together
    to a shard that is salted per batch.
    """
    n_shards = max(
        n_keys // KEYS_PER_SHARD + 1,
        sketches.sparkSession.sparkContext.defaultParallelism,
    )

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            keys = batch["keys"].flatten().to_numpy()
            nodes = np.repeat(
                batch["node"].to_numpy(), batch["keys"].value_lengths().to_numpy()
            )
            is_duplicate = pd.Index(keys).duplicated()
            first_idx = np.flatnonzero(~is_duplicate)
            shared_idx = np.flatnonzero(pd.Index(keys).isin(keys[is_duplicate]))
            shard = (
                np.concatenate(
                    [keys[first_idx] >> BAND_BITS, mix64(keys[shared_idx] + nodes[0])]
                )
                % n_shards
            )
            indices = np.concatenate([first_idx, shared_idx])
            yield group_by_destination(
                "shard", shard, nodes=nodes[indices], keys=keys[indices]
            )

    def filter_shared_keys(runs: Iterator[RowRun]) -> Iterator[Columns]:
        nodes, keys = map(np.concatenate, zip(*((run.nodes, run.keys) for run in runs)))
        is_shared = pd.Index(keys).duplicated(keep=False)
        yield {"node": nodes[is_shared], "key": keys[is_shared]}

    schema = "shard int, nodes array<long>, keys array<long>"
    sharded = map_batches(sketches.select("node", "keys"), assign_shards, schema)
    return reduce_groups(
        union_parts([sharded]), ["shard"], filter_shared_keys, "node long, key long"
    )


def _find_candidate_neighbourhoods(nodes: DataFrame) -> DataFrame:
    """Return each ``node`` that may have an edge, with its ``pivots`` and an ``is_pivot`` flag.

    For any two similar nodes, either one is a pivot of the other or they share a pivot.
    """
    sketches = nodes.select("node", F.inline("sketches"))
    sizes = nodes.select(
        "node",
        F.inline(F.arrays_zip("sketches.band", "sketches.needed", "sketches.spare")),
    )
    n_keys = sizes.agg(F.sum(F.col("needed") + F.col("spare"))).first()[0] or 0
    candidates = materialize(
        _find_shared_keys(sketches, n_keys)
        .withColumn("band", F.pmod("key", F.lit(1 << BAND_BITS)))
        .repartition("node", "band")
        .groupBy("node", "band")
        .agg(F.collect_set("key").alias("keys"))
        .join(sizes, ["node", "band"])
        .withColumn("probes", F.size("keys") - F.col("spare"))
        .where("probes > 0")
        .select("node", "band", "keys", "probes", F.expr("needed - probes AS peculiar"))
    )
    postings = candidates.select(
        "node", "band", "probes", "peculiar", F.explode("keys").alias("key")
    )
    frequent_keys = postings.groupBy("key").count().where("count > 2")
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "key")))["key"]
    probes = materialize(
        join_lookup(postings, frequent_keys, "key")
        .repartition("node", "band")
        .groupBy("node", "band", "probes", "peculiar")
        .agg(rarest_first.alias("keys"))
        .select(
            "node",
            "peculiar",
            F.explode(F.slice("keys", 1, F.col("probes"))).alias("key"),
        )
    )
    pivot_node = F.min(F.struct("peculiar", "node"))["node"].alias("pivot")
    pivots = probes.groupBy("key").agg(pivot_node)
    members = join_lookup(probes, pivots, "key").where("node != pivot")
    roles = (
        members.selectExpr("stack(2, node, pivot, pivot, NULL) AS (node, pivot)")
        .groupBy("node")
        .agg(
            F.collect_set("pivot").alias("pivots"),
            F.bool_or(F.isnull("pivot")).alias("is_pivot"),
        )
    )
    return materialize(roles.join(nodes.select("node", _row_identity()), "node"))


def _find_verified_edges(
    texts: DataFrame, nodes: DataFrame, similarity: SimilarityConfig, spanning: bool
) -> DataFrame:
    """Return verified edges ``(a, b)``; with ``spanning``, only enough to preserve connectivity."""
    candidates = _find_candidate_neighbourhoods(nodes)

    def compute_shingles(batch: pa.RecordBatch) -> Columns:
        passthrough = {name: batch[name] for name in ("node", "pivots", "is_pivot")}
        return passthrough | {
            "shingles": to_list_array(*similarity.shingles(batch["text"]))
        }

    prefiltered = texts.select(_row_identity(), "text").where(
        might_contain("identity", candidates.select("identity"))
    )
    candidate_texts = (
        prefiltered.dropDuplicates(["identity"])
        .join(candidates, "identity")
        .drop("identity")
    )
    schema = "node long, pivots array<long>, is_pivot boolean, shingles array<long>"
    shingle_sets = materialize(map_blocks(candidate_texts, compute_shingles, schema))
    members = shingle_sets.select(
        "node", "shingles", F.explode("pivots").alias("pivot")
    )
    pivots = shingle_sets.where("is_pivot").selectExpr(
        "node AS pivot", "shingles AS of_pivot"
    )
    size = F.size("shingles").cast("long")
    total_size = size + F.size("of_pivot")
    is_similar = similarity.allows(
        total_size - 2 * F.size(F.array_intersect("shingles", "of_pivot")), total_size
    )
    # A pivot's shingle set is replicated to its members only after the last shuffle.
    verified = materialize(
        join_lookup(members, pivots, "pivot").select(
            "pivot", "node", size.alias("size"), is_similar.alias("near")
        )
    )
    pivot_edges = verified.where("near").selectExpr("pivot AS a", "node AS b")
    flagged_members = verified.withColumn("settled", F.col("near") & F.lit(spanning))
    return pivot_edges.union(
        _compare_blocks(_in_blocks(flagged_members), shingle_sets, similarity, spanning)
    )


def _in_blocks(members: DataFrame) -> DataFrame:
    """Split each neighbourhood into blocks and count the blocks to compare each member with.

    Members flagged as ``settled`` are already connected through their pivot, so their blocks are
    not compared with each other.
    """

    def count_blocks(condition: Column) -> Column:
        total_size = F.sum(
            F.when(condition, F.col("size") + _SET_OVERHEAD).otherwise(0)
        )
        return F.ceil(total_size / SHINGLES_PER_BLOCK)

    is_settled = F.col("settled")
    node_hash = F.xxhash64("node")
    block_counts = (
        members.groupBy("pivot")
        .agg(
            count_blocks(~is_settled).alias("open"),
            count_blocks(is_settled).alias("shut"),
            F.count("*").alias("n"),
        )
        .where("open > 0 AND n > 1")
    )
    block_id = F.when(is_settled, F.col("open") + F.pmod(node_hash, "shut")).otherwise(
        F.pmod(node_hash, "open")
    )
    n_partners = F.when(is_settled, F.col("open")).otherwise(
        F.col("open") + F.col("shut")
    )
    return join_lookup(members, block_counts, "pivot", "inner").select(
        "pivot",
        "node",
        "settled",
        block_id.alias("block"),
        n_partners.alias("partners"),
    )


def _compare_blocks(
    members: DataFrame,
    shingle_sets: DataFrame,
    similarity: SimilarityConfig,
    spanning: bool,
) -> DataFrame:
    """Find the edges in each block pair; ``spanning`` skips nodes already connected within it."""

    def compare_block_pair(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        shingles = table["shingles"].combine_chunks()
        hashes = shingles.flatten().to_numpy()
        sizes = np.int64(shingles.value_lengths().to_numpy())
        node_shingles = np.split(hashes, np.cumsum(sizes))
        widths = np.full(len(sizes), sizes.max() // 8 + 1)
        bits = (
            build_parity_sketches(hashes, sizes, widths)[0]
            .view(np.uint64)
            .reshape(len(sizes), -1)
        )
        nodes = table["node"].to_numpy()
        blocks = table["block"].to_numpy()
        left, right = (np.flatnonzero(blocks == side.as_py()) for side in key[1:])
        components = np.where(table["settled"].to_numpy(), -1, np.arange(len(nodes)))

        edges = []
        for a in left:
            candidates = right[
                (components[right] != components[a])
                & ((right > a) | (key[1] != key[2]))
            ]
            distances = np.bitwise_count(bits[candidates] ^ bits[a]).sum(
                axis=1, dtype=np.int64
            )
            for b in candidates[
                similarity.allows(distances, sizes[a] + sizes[candidates])
            ]:
                if components[a] == components[b]:
                    continue
                n_differing = len(
                    np.setxor1d(node_shingles[a], node_shingles[b], assume_unique=True)
                )
                if similarity.allows(n_differing, sizes[a] + sizes[b]):
                    edges.append((nodes[a], nodes[b]))
                    if spanning:
                        components[components == components[b]] = components[a]
        return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])

    paired = members.join(shingle_sets, "node").withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("partners") - 1))
    )
    pair_cols = {
        "left": F.least("block", "other"),
        "right": F.greatest("block", "other"),
    }
    grouped = paired.withColumns(pair_cols).groupBy("pivot", "left", "right")
    return grouped.applyInArrow(compare_block_pair, "a long, b long")
