"""Near-duplicate detection: banded MinHash, sequential Bayesian pruning and exact verification.

An LSH bucket can contain much of the corpus, so its pairs are never materialized. Instead, these
steps reduce the number of comparisons:

1. Documents with identical shingle sets are collapsed into one node.
2. Each node is compared with one pivot, the node that is most often the minimum of its buckets.
   This connects a large cluster of near-duplicates with one comparison per member.
3. Buckets that are still oversized, for example because many texts share a passage, are pruned
   of nodes that share too few shingles with other components to have an edge to them.
4. In buckets that still span several components, all cross-component pairs are checked in tiles
   of bounded size. A tile emits only the edges that connect two components.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.expressions import or_empty
from millrace.llm.joins import drop_flagged_duplicates
from millrace.llm.minhash import HASH_TYPE, SimilarityConfig
from millrace.llm.tasks import map_groups, map_rows
from millrace.operators.components import connected_components
from millrace.operators.groups import with_group_aggregates
from millrace.operators.joins import salted_join
from millrace.operators.matching import filter_by_keys
from millrace.plans.lineage import materialize

# A tile contains two blocks of about this many shingles each, which bounds per-task memory.
BLOCK_SHINGLES = 200_000
# Above this many blocks, counting a bucket's shingles is cheaper than the tiles it eliminates.
CROWDED_BLOCKS = 32
# Fixed overhead added to each node's shingle count, so blocks of short texts are bounded too.
_NODE_WEIGHT = 128
# The low bits of a bucket key store the band index.
_BAND_MASK = 0xFF
_TILE_KEYS = ["group", "low_block", "high_block"]


def find_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Assign each row of `documents` (doc_id, text) to a cluster of near-duplicates.

    Returns doc_id, n_shingles, component_id (the smallest id in the connected component) and kept
    (whether doc_id equals component_id). Every edge between distinct shingle sets is verified on
    the full sets. `block_shingles` affects the execution plan, not the result.

    Null, empty or blank text has no shingles and matches nothing. A row with a null id also
    matches nothing and is kept. Rows with duplicate ids are all returned, and the id gets the
    edges of all its texts. Other columns are ignored, and empty input produces an empty
    result.
    """
    if similarity.bands > _BAND_MASK + 1:
        raise ValueError(f"at most {_BAND_MASK + 1} bands are possible")
    texts = documents.select("doc_id", or_empty("text").cast("binary").alias("text"))
    sketches = materialize(
        map_rows(
            texts,
            lambda rows: ((doc_id, *similarity.sketch(text)) for doc_id, text in rows),
            "doc_id long, n_shingles long, digest binary, signature binary",
        )
    )
    is_eligible = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    weight = (F.col("n_shingles") + _NODE_WEIGHT).alias("weight")
    distinct_sets = sketches.filter(is_eligible).groupBy("digest", weight, "signature")
    nodes = materialize(distinct_sets.agg(F.min("doc_id").alias("node")))
    components = _find_components(
        nodes, texts.toDF("node", "text"), similarity, block_shingles
    )

    rows = sketches.drop("signature")
    clustered = salted_join(rows.filter(is_eligible), components, "digest", "doc_id")
    singletons = rows.filter(~is_eligible).withColumn("component_id", F.col("doc_id"))
    is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    return clustered.unionByName(singletons).select(
        "doc_id", "n_shingles", "component_id", is_canonical
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate `documents`, keeping the smallest id in each cluster and preserving all columns.

    Rows with identical id and text are reduced to one.
    """
    clusters = find_near_duplicates(documents, similarity)
    duplicate_flags = clusters.selectExpr("doc_id AS key", "NOT kept AS is_copy")
    return drop_flagged_duplicates(
        documents, duplicate_flags, F.col("doc_id"), F.sha2("text", 256)
    )


def _find_components(
    nodes: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
) -> DataFrame:
    """Return the `digest` and `component_id` of every node."""
    bucket_members = materialize(_find_shared_buckets(nodes, similarity))
    pivot = F.mode(
        F.when(F.col("head") < F.col("node"), F.col("head")), deterministic=True
    )
    pivots = bucket_members.groupBy("node").agg(pivot.alias("pivot"))
    candidates = materialize(nodes.drop("digest").join(pivots, "node"))
    texts = materialize(filter_by_keys(texts, candidates, ["node"], candidates.count()))

    def cluster_within_groups(groups: DataFrame) -> DataFrame:
        groups = materialize(groups)
        group_weights = materialize(_compute_group_weights(groups))
        large_groups = group_weights.filter(
            f"whole - passive.weight > {CROWDED_BLOCKS * block_shingles}"
        )
        if not large_groups.isEmpty():
            groups = materialize(
                _prune_large_groups(groups, large_groups, texts, similarity)
            )
            group_weights = _compute_group_weights(groups)
        tiles = _tiles(
            salted_join(groups, group_weights, "group", "node"),
            candidates,
            block_shingles,
        )
        return connected_components(_find_verified_edges(tiles, texts, similarity))

    pivot_components = cluster_within_groups(_group_by_pivot(candidates))
    bucket_components = cluster_within_groups(
        _with_component_labels(bucket_members, pivot_components).select(
            F.col("bucket").alias("group"),
            F.col("bucket").bitwiseAND(_BAND_MASK).alias("band"),
            F.col("label").alias("side"),
            *("node", "label", "weight"),
        )
    )
    labelled = _with_component_labels(nodes.select("digest", "node"), pivot_components)
    merged = salted_join(
        labelled, bucket_components.toDF("label", "component"), "label", "node", "left"
    )
    return merged.select(
        "digest", F.coalesce("component", "label").alias("component_id")
    )


def _find_shared_buckets(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per node and shared LSH bucket, with the bucket's minimum node as `head`."""
    band_bytes = similarity.band_hashes * HASH_TYPE.itemsize
    buckets = F.transform(
        F.sequence(F.lit(0), F.lit(similarity.bands - 1)),
        lambda band: F.xxhash64(
            F.substring("signature", band * band_bytes + 1, band_bytes)
        )
        .bitwiseAND(~_BAND_MASK)
        .bitwiseOR(band),
    )
    banded = nodes.select("node", "weight", F.explode(buckets).alias("bucket"))
    node_bounds = {"head": (F.min, "node"), "tail": (F.max, "node")}
    return (
        with_group_aggregates(banded, ["bucket"], "node", node_bounds)
        .filter("head < tail")
        .drop("tail")
    )


def _group_by_pivot(candidates: DataFrame) -> DataFrame:
    """Build one group per pivot, with the pivot on side 1 and its assigned nodes on side 0."""
    members = candidates.filter("pivot IS NOT NULL")
    pivots = candidates.join(
        members.select(F.col("pivot").alias("node")).distinct(), "node"
    )
    common_exprs = ["0 AS band", "node", "node AS label", "weight"]
    return members.selectExpr("pivot AS group", "0 AS side", *common_exprs).union(
        pivots.selectExpr("node AS group", "1 AS side", *common_exprs)
    )


def _with_component_labels(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components, "node", "left")
    return joined.select(*df.columns, F.coalesce("component", "node").alias("label"))


def _compute_group_weights(groups: DataFrame) -> DataFrame:
    """Return the total weight (`whole`) and heaviest side (`passive`) of each multi-sided group."""
    side_weights = groups.groupBy("group", "side").agg(F.sum("weight").alias("weight"))
    return (
        side_weights.groupBy("group")
        .agg(
            F.max(F.struct("weight", "side")).alias("passive"),
            F.sum("weight").alias("whole"),
        )
        .filter("whole > passive.weight")
    )


def _prune_large_groups(
    groups: DataFrame,
    large_groups: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Drop from `groups` the members of `large_groups` that cannot form an edge in their group.

    An edge requires at least `percent` percent of a node's shingles to occur in one other text, so
    pruning never loses an edge.
    """

    def hash_shingles(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (node, label, similarity.hashes(text).view(np.int64))
            for node, label, text in rows
        )

    group_flags = large_groups.selectExpr("group", "true AS crowded")
    flagged = materialize(salted_join(groups, group_flags, "group", "node", "left"))
    member_texts = (
        flagged.filter("crowded").select("node", "label").distinct().join(texts, "node")
    )
    shingles = map_rows(
        member_texts, hash_shingles, "node long, label long, hashes array<long>"
    ).selectExpr("node", "label", "size(hashes) AS size", "explode(hashes) AS shingle")
    label_bounds = {"low": (F.min, "label"), "high": (F.max, "label")}
    shared_shingles = with_group_aggregates(
        shingles, ["shingle"], "node", label_bounds
    ).filter("low < high")
    shared_counts = shared_shingles.groupBy("node", "size").count()
    eligible_nodes = shared_counts.filter(
        f"100 * count >= {similarity.percent}L * size"
    )
    eligible_members = flagged.filter("crowded").join(
        eligible_nodes, "node", "left_semi"
    )
    return (
        flagged.filter("crowded IS NULL").unionByName(eligible_members).drop("crowded")
    )


def _tiles(
    laid_out: DataFrame, candidates: DataFrame, block_shingles: int
) -> DataFrame:
    """Assign each group's signatures to tiles so that every cross-side pair is compared once.

    Blocks on a group's passive side are never paired with each other, and a small group is a
    single tile. Within a tile, each row flagged `asks` is compared with the subsequent rows
    flagged `answers`.
    """
    with_signatures = laid_out.join(candidates.select("node", "signature"), "node")

    is_active = F.col("side") != F.col("passive.side")
    is_small = F.col("whole") <= block_shingles
    n_active = F.ceil((F.col("whole") - F.col("passive.weight")) / block_shingles)
    n_passive = F.when(is_small, 0).otherwise(
        F.ceil(F.col("passive.weight") / block_shingles)
    )
    block = F.when(
        is_active | is_small, F.pmod(F.xxhash64("node"), n_active)
    ).otherwise(n_active + F.pmod(F.xxhash64("node"), n_passive))
    paired_blocks = F.sequence(
        F.lit(0), n_active + F.when(is_active, n_passive).otherwise(0) - 1
    )
    return with_signatures.select(
        "*", block.alias("block"), F.explode(paired_blocks).alias("other")
    ).select(
        "group",
        F.least("block", "other").alias("low_block"),
        F.greatest("block", "other").alias("high_block"),
        (is_active & (F.col("block") <= F.col("other"))).alias("asks"),
        (F.col("block") >= F.col("other")).alias("answers"),
        *("band", "node", "label", "signature"),
    )


def _find_verified_edges(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return verified edges as pairs of component labels.

    A text is shuffled only to tiles where at least one of its pairs passed the signature filter.
    """
    candidate_pairs = map_groups(
        tiles,
        _TILE_KEYS,
        [F.desc("asks"), "node"],
        partial(_filter_candidate_pairs, similarity),
        "node long, label long, partners array<long>",
    )
    with_texts = candidate_pairs.join(texts, "node").select(
        *candidate_pairs.columns, "text"
    )
    verify_pairs = partial(_verify_candidate_pairs, similarity)
    return map_groups(
        with_texts, _TILE_KEYS, ["node"], verify_pairs, "high long, low long"
    ).drop(*_TILE_KEYS)


def _filter_candidate_pairs(
    similarity: SimilarityConfig, tile: Iterator[tuple]
) -> Iterator[tuple]:
    """Prune a tile's pairs by signature and yield each remaining node with partners to verify."""
    *metadata, signatures = zip(*tile)
    is_query, is_target, bands, nodes, labels = map(np.array, metadata)
    signatures = np.frombuffer(b"".join(signatures), HASH_TYPE).reshape(len(nodes), -1)
    partners, in_pair = {}, np.zeros(len(nodes), bool)
    for row in np.flatnonzero(is_query):
        candidates = np.flatnonzero(is_target & (labels != labels[row]))
        candidates = similarity.survivors(
            signatures, row, candidates[candidates > row], bands[row]
        )
        if len(candidates):
            partners[row] = nodes[candidates]
            in_pair[candidates] = in_pair[row] = True
    for row in np.flatnonzero(in_pair):
        yield nodes[row], labels[row], partners.get(row, [])


def _verify_candidate_pairs(
    similarity: SimilarityConfig, tile: Iterator[tuple]
) -> Iterator[tuple]:
    """Verify a tile's pairs by exact Jaccard similarity and merge their labels with union-find.

    Returns each non-root label paired with the smallest label it is connected to.
    """
    rows = list(tile)
    shingle_sets = defaultdict(list)
    label_by_node = {}
    parent = {}
    for node, label, _, text in rows:
        shingle_sets[node].append(similarity.shingles(text))
        label_by_node[node] = parent[label] = label

    def find_root(label: int) -> int:
        while parent[label] != label:
            parent[label] = parent[parent[label]]
            label = parent[label]
        return label

    for node, label, partners, _ in rows:
        for partner in partners:
            low, high = sorted((find_root(label), find_root(label_by_node[partner])))
            if low != high and any(
                similarity.holds_for(left, right)
                for left in shingle_sets[node]
                for right in shingle_sets[partner]
            ):
                parent[high] = low
    return ((label, find_root(label)) for label in parent if find_root(label) != label)
