"""Near-duplicate detection using SimHash fingerprints and BK-trees.

Fingerprints are deduplicated first, so any number of exact copies becomes one point. The points are
then sharded so that any two within the Hamming radius share a shard: the 64 bits are split into
blocks, and such a pair differs in at most `radius` of them (Manku, Jain and Das Sarma, "Detecting
near-duplicates for web crawling", WWW 2007). Each shard is indexed as a BK-tree and queried with
its own points. An oversized shard is split into several trees, which are broadcast to its other
points. A heavily skewed shard, such as one holding variants of a template, is first resharded the
same way on the bits that vary within it. The resulting edges are grouped into connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    run_start_mask,
    slice_by_weight,
    get_value_lengths,
    lengths_to_run_ids,
    pack_lists,
    run_starts_and_lengths,
    unpack_lists,
)
from tallyhouse.llm.bk_trees import FINGERPRINT_BITS, Forest, build_trees
from tallyhouse.llm.documents import DOCUMENT_KEY, wrap_documents, unwrap_documents
from tallyhouse.llm.tasks import map_blocks, map_groups, map_values
from tallyhouse.operators.combining import (
    with_broadcast_hint,
    join_salted,
    join_aggregate,
    materialize_with_size,
    stored_lookup,
    union_all,
)
from tallyhouse.operators.components import connected_components
from tallyhouse.session import repartition_by_keys
from tallyhouse.sources.workspace import materialize, materialize_table

SEED = 42
TREE_SIZE = 512

# Up to roughly this many trees, searching all of them is cheaper than resharding their points.
MAX_TREES = 64

# Maximum number of (query, node) pairs that a task searches in memory at once.
_PAIRS_PER_SEARCH = 2**19


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash as a signed integer: the bits set in over half of the shingle hashes."""
    words = text.lower().split()
    shifted_words = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def shard_masks(radius: int, num_points: int, shard_size: int) -> list[int]:
    """Return bit masks such that any two points within `radius` are equal under at least one.

    Larger inputs get more and wider masks to keep the average shard within `shard_size`.
    """
    num_blocks = radius + 1
    while (
        num_points >> (FINGERPRINT_BITS * (num_blocks - radius) // num_blocks)
        > shard_size
    ):
        num_blocks += 1
    block_masks = [
        sum(1 << bit for bit in range(block, FINGERPRINT_BITS, num_blocks))
        for block in range(num_blocks)
    ]
    masks = [sum(subset) for subset in combinations(block_masks, num_blocks - radius)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_tree_batch(members: pa.RecordBatch) -> Iterator[list]:
    shard_ids, tree_ids, fingerprints = (
        members[name].to_numpy() for name in ("shard", "tree", "fingerprint")
    )
    starts, sizes = run_starts_and_lengths(run_start_mask(shard_ids, tree_ids))
    tree_columns = members.select(["shard", "tree", "trees"]).take(starts).columns
    yield [
        *tree_columns,
        pack_lists(fingerprints, sizes),
        pack_lists(build_trees(fingerprints, sizes), sizes),
    ]


def _assign_shards(points: DataFrame) -> DataFrame:
    """Assign each point to one sub-shard of its current `shard` for each of its `masks`."""
    exploded = points.selectExpr("shard", "fingerprint", "explode(masks) AS mask")
    return exploded.selectExpr(
        "xxhash64(shard, mask, fingerprint & mask) AS shard", "fingerprint"
    )


def _round_robin_masks(column_name: str, num_blocks: int) -> Column:
    """Distribute a column's set bits round-robin across `num_blocks` masks."""
    set_bits_sql = f"filter(sequence(0, {FINGERPRINT_BITS - 1}), bit -> getbit({column_name}, bit) = 1)"
    block_bits_sql = (
        f"filter({set_bits_sql}, (bit, place) -> place % {num_blocks} = block)"
    )
    mask_sql = (
        f"aggregate({block_bits_sql}, 0L, (mask, bit) -> mask | shiftleft(1L, bit))"
    )
    return F.expr(f"transform(sequence(0, {num_blocks - 1}), block -> {mask_sql})")


def shard_points(
    points: DataFrame, num_points: int, radius: int, tree_size: int
) -> DataFrame:
    """Replicate each `fingerprint` across shards so any two within `radius` bits share a `shard`.

    `trees` is the number of trees the shard needs. A shard that needs more than `MAX_TREES` is
    split repeatedly while its points differ in enough bits to justify the extra replication.
    """
    num_blocks = radius + 1
    shard_size = F.count("*").alias("size")
    varying_bits = F.expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS free")
    should_split = F.expr(
        f"size > {MAX_TREES * tree_size} AND bit_count(free) >= {num_blocks * num_blocks.bit_length()}"
    )
    split_masks = F.when(should_split, _round_robin_masks("free", num_blocks)).alias(
        "masks"
    )
    initial_masks = F.array(
        *map(F.lit, shard_masks(radius, num_points, tree_size // 2))
    )
    pending = points.withColumns({"shard": F.lit(0), "masks": initial_masks})
    finalized = []
    while True:
        members = _assign_shards(pending)
        oversized = (
            members.groupBy("shard")
            .agg(shard_size, varying_bits)
            .filter(F.col("size") > tree_size)
        )
        oversized = materialize_table(
            oversized.select("shard", "size", split_masks), split=F.count("masks")
        )
        with_sizes = join_salted(
            members, oversized.table, "shard", "size", F.col("fingerprint"), "left"
        )
        oversized.release()
        finalized.append(with_sizes.filter("masks IS NULL"))
        if not oversized.measures["split"]:
            break
        pending = materialize(with_sizes.filter("masks IS NOT NULL"))
    num_trees = F.coalesce(F.ceil(F.col("size") / tree_size), F.lit(1))
    return union_all(finalized).select("shard", "fingerprint", num_trees.alias("trees"))


def _build_shard_trees(members: DataFrame) -> DataFrame:
    """Build one row per BK-tree: `shard`, index `tree`, the shard's tree count `trees`, and nodes."""
    return map_groups(
        members.withColumn("tree", F.pmod(F.xxhash64("fingerprint"), "trees")),
        ["shard", "tree"],
        _build_tree_batch,
        "shard long, tree long, trees long, nodes array<long>, parents array<int>",
    )


def _spanning_forest_edges(src: np.ndarray, dst: np.ndarray) -> list[np.ndarray]:
    """Reduce the edges to a spanning forest with the same connected components, using union-find."""
    vertices, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = np.split(endpoints, 2)
    root = np.arange(len(vertices))
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root[root] != root).any():
            root = root[root]
        roots_differ = root[src] != root[dst]
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
    is_child = vertices[root] != vertices
    return [vertices[is_child], vertices[root[is_child]]]


def link_fingerprints(
    points: DataFrame, num_points: int, radius: int, tree_size: int = TREE_SIZE
) -> DataFrame:
    """Return edges that connect any two of `num_points` distinct fingerprints within `radius` bits.

    Each task emits only a spanning forest of the pairs it finds. `tree_size` bounds the work per
    task and does not affect which points are connected.
    """
    if not 0 <= radius < FINGERPRINT_BITS // 4:
        raise ValueError(
            f"The distance must be from 0 to {FINGERPRINT_BITS // 4 - 1} bits"
        )
    members = shard_points(points, num_points, radius, tree_size)
    trees = materialize_table(
        _build_shard_trees(members), divided=F.count_if(F.col("tree") > 0)
    )
    searches = trees.table.filter("size(nodes) > 1")
    searches = searches.selectExpr("nodes", "parents", "nodes AS queries")
    if trees.measures["divided"]:
        target_tree = F.explode(F.expr("sequence(tree + 1, trees - 1)")).alias("tree")
        probes = trees.table.filter("tree + 1 < trees").select(
            "shard", target_tree, F.col("nodes").alias("queries")
        )
        cross_tree_searches = repartition_by_keys(probes, "tree", "queries").join(
            stored_lookup(trees.table.filter("tree > 0")), ["shard", "tree"]
        )
        searches = searches.unionByName(cross_tree_searches.select(*searches.columns))

    def search_trees(block: pa.RecordBatch) -> Iterator[list]:
        pair_counts = get_value_lengths(block["nodes"]) * get_value_lengths(
            block["queries"]
        )
        for chunk in slice_by_weight(pair_counts, _PAIRS_PER_SEARCH):
            (nodes, sizes), (parents, _), (queries, query_counts) = map(
                unpack_lists, block[chunk].columns
            )
            forest = Forest(nodes, parents, sizes)
            yield _spanning_forest_edges(
                *forest.search(queries, lengths_to_run_ids(query_counts), radius)
            )

    return map_blocks(searches, search_trees, "one long, other long", weigh="nodes")


def _assign_components(
    keyed_docs: DataFrame, shingle_words: int, max_distance: int, tree_size: int
) -> DataFrame:
    """Return each row's `DOCUMENT_KEY`, `fingerprint`, `copies`, `component` and `component_id`."""
    fingerprint_col = map_values(
        keyed_docs.sparkSession,
        F.col("text").cast("binary"),
        lambda texts: [fingerprint(text, shingle_words) for text in texts.to_pylist()],
        "long",
    )
    fingerprints = materialize(
        keyed_docs.select(*DOCUMENT_KEY, fingerprint_col.alias("fingerprint"))
    )
    points = materialize_table(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
        )
    )
    edges = link_fingerprints(points.table, points.rows, max_distance, tree_size)
    point_components = connected_components(edges, may_broadcast=False).toDF(
        "fingerprint", "component"
    )
    duplicate_points = materialize_table(
        points.table.join(point_components, "fingerprint", "left")
        .filter("copies > 1 OR component IS NOT NULL")
        .withColumn("component", F.coalesce("component", "fingerprint"))
    )
    component_stats = duplicate_points.table.groupBy("component").agg(
        F.min("first_id").alias("component_id"), F.count("*").alias("points")
    )
    labeled_points = join_salted(
        duplicate_points.table,
        component_stats,
        "component",
        "points",
        F.col("fingerprint"),
        may_broadcast=False,
    ).select("fingerprint", "copies", "component", "component_id")
    labeled_docs = join_salted(
        fingerprints,
        labeled_points,
        "fingerprint",
        "copies",
        F.struct(*DOCUMENT_KEY),
        "left",
        may_broadcast=False,
    )
    points.release()
    duplicate_points.release()
    return labeled_docs


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tree_size: int = TREE_SIZE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (its component's smallest id).

    Text is split on ASCII whitespace, and only A-Z is lowercased. Every shingle of `shingle_words`
    words is hashed with XXH64; a shorter text is a single shingle. Documents are linked if their
    fingerprints differ in at most `max_distance` bits, and links are transitive within a component.

    A null text or one without words has fingerprint zero and is linked like any other. Null ids are
    ignored when labeling, so `component_id` is null only if every id in the component is null.
    """
    labeled_docs = _assign_components(
        wrap_documents(documents), shingle_words, max_distance, tree_size
    )
    component_id = F.coalesce("component_id", "doc_id").alias("component_id")
    return labeled_docs.select("doc_id", "fingerprint", component_id)


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tree_size: int = TREE_SIZE,
) -> DataFrame:
    """Deduplicate each `group_near_duplicates` component to the single row with the smallest id.

    Ties on id are broken by the smallest text hash.
    """
    keyed_docs = wrap_documents(documents)
    members = _assign_components(
        keyed_docs, shingle_words, max_distance, tree_size
    ).filter("component IS NOT NULL")
    has_min_id = F.col("doc_id").eqNullSafe(F.col("component_id"))
    min_id_groups = members.filter(has_min_id).groupBy("component")
    ties = materialize_with_size(
        min_id_groups.agg(
            *(F.min(name).alias(name) for name in DOCUMENT_KEY),
            F.count("*").alias("leaders"),
        )
        .filter("leaders > 1")
        .select("component", *DOCUMENT_KEY)
    )
    # If several rows share a component's smallest id, drop the whole component and add one row back.
    tie_flags = with_broadcast_hint(ties).select(
        "component", F.lit(True).alias("contested")
    )
    to_drop = members.join(tie_flags, "component", "left").filter(
        ~has_min_id | F.col("contested")
    )
    deduplicated = join_aggregate(
        keyed_docs,
        stored_lookup(to_drop.select(*DOCUMENT_KEY)),
        DOCUMENT_KEY,
        "left_anti",
    )
    if ties.rows:
        row_number = F.row_number().over(
            Window.partitionBy(*DOCUMENT_KEY).orderBy(F.col("row").cast("string"))
        )
        tied_docs = join_aggregate(
            keyed_docs, with_broadcast_hint(ties), DOCUMENT_KEY, "left_semi"
        ).withColumn("place", row_number)
        deduplicated = deduplicated.unionByName(
            tied_docs.filter("place = 1").drop("place")
        )
    return unwrap_documents(deduplicated)
