"""Approximate nearest-neighbour search by inner product over a `VectorIndex`.

Each query traverses the centroid graph and probes every posting list whose centroid is within a
given ratio of the nearest centroid's distance. The ratio is tuned by running a brute-force search
on a sample of the queries and choosing the smallest value that reaches the target recall.

Posting lists are concatenated and split into equal-sized shards, so a very long list spans several.
Duplicate queries are searched only once, and each query is routed once to every shard that contains
any of its lists.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    lengths_to_run_ids,
    pack_lists,
    concat_ranges,
    run_starts_and_lengths,
    unpack_lists,
)
from tallyhouse.llm.centroids import cosine_to_euclidean
from tallyhouse.llm.tasks import map_blocks
from tallyhouse.llm.top_products import TopKInnerProducts
from tallyhouse.llm.vector_index import (
    ROWS_PER_WALK,
    VectorIndex,
    as_matrix,
    filter_valid_vectors,
)
from tallyhouse.operators.combining import join_salted, stored_lookup
from tallyhouse.sources.workspace import materialize

log = logging.getLogger(__name__)

MIN_LISTS = 16
RECALL = 0.97

# Approximate limit on vector components per task, applied separately to postings and queries.
VALUES_PER_TASK = 2**22

_RESULT_SCHEMA = "query_id long, vec_id long, score double"


def _select_top_k(candidates_df: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked_df = candidates_df.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked_df.filter(F.col("rank") <= k)


def _brute_force_search(index: VectorIndex, queries: pa.Array, k: int) -> DataFrame:
    """Return the exact top `k` for a few queries, using their zero-based index as `query_id`."""
    width = index.sphere.width
    broadcast_queries = index.postings.sparkSession.sparkContext.broadcast(
        as_matrix(queries, width)
    )

    def scan_block(block: pa.RecordBatch) -> Iterator[list]:
        top_k = TopKInnerProducts(broadcast_queries.value, k)
        query_rows = np.arange(len(broadcast_queries.value))
        top_k.offer(
            query_rows, block["vec_id"].to_numpy(), as_matrix(block["embedding"], width)
        )
        yield top_k.found(query_rows)

    vectors = index.postings.drop("lists")
    return _select_top_k(
        map_blocks(vectors, scan_block, _RESULT_SCHEMA, "embedding", VALUES_PER_TASK), k
    )


def _min_lists_to_probe(index: VectorIndex, k: int) -> int:
    return min(max(MIN_LISTS, index.lists_holding(k + 1)), len(index.list_sizes))


def tune_distance_ratio(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    recall: float = RECALL,
    sample_size: int = 500,
) -> float:
    """Return the distance ratio that achieves the target `recall` on a sample of the queries."""
    sample = (
        queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_size).toArrow()
    )
    embeddings = sample["embedding"].combine_chunks()
    exact_df = stored_lookup(
        _brute_force_search(index, embeddings, k + 1).select("query_id", "vec_id")
    )
    ground_truth = (
        index.postings.join(exact_df, "vec_id")
        .select("query_id", "vec_id", "lists")
        .toArrow()
    )
    query_ids = ground_truth["query_id"].to_numpy()
    not_self = (
        ground_truth["vec_id"].to_numpy() != sample["vec_id"].to_numpy()[query_ids]
    )
    if not not_self.any():
        return 1.0

    distances = cosine_to_euclidean(
        index.sphere.of_queries(embeddings) @ index.graph.value.centroids.T
    )
    cutoff_rank = _min_lists_to_probe(index, k) - 1
    always_probed = (
        distances <= np.partition(distances, cutoff_rank)[:, cutoff_rank, None]
    )
    ratios = np.where(
        always_probed, 1, distances / distances.min(axis=1, keepdims=True)
    )
    list_ids, counts = unpack_lists(ground_truth["lists"].combine_chunks())
    required_ratios = np.minimum.reduceat(
        ratios[query_ids.repeat(counts), list_ids], lengths_to_offsets(counts)[:-1]
    )
    ratio = float(np.quantile(required_ratios[not_self], recall, method="higher")) * (
        1 + 1e-5
    )
    probed_fraction = np.mean(ratios <= ratio)
    achieved_recall = np.mean(required_ratios[not_self] <= ratio)
    log.info(
        "Distance ratio %.3f reads %.3f of the lists for recall %.3f",
        ratio,
        probed_fraction,
        achieved_recall,
    )
    return ratio


def _replicate_per_shard(
    block: pa.RecordBatch,
    row_ids: np.ndarray,
    shard_ids: np.ndarray,
    list_ids: np.ndarray,
) -> list:
    """Return columns with one row per (vector, shard), holding the vector's lists in that shard."""
    order = np.lexsort((shard_ids, row_ids))
    starts, counts = run_starts_and_lengths(
        run_start_mask(row_ids[order], shard_ids[order])
    )
    vectors = block.select(["vec_id", "embedding"]).take(row_ids[order[starts]])
    return [
        shard_ids[order[starts]],
        *vectors.columns,
        pack_lists(list_ids[order], counts),
    ]


def _shard_postings_and_queries(
    index: VectorIndex,
    queries: DataFrame,
    min_lists: int,
    ratio: float,
    rows_per_task: int,
) -> tuple[DataFrame, DataFrame]:
    """Shard the postings and queries, returning each as `shard`, `vec_id`, `embedding`, `lists`."""
    graph = index.graph
    projection = index.sphere
    list_sizes = index.list_sizes
    offsets = lengths_to_offsets(list_sizes)
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    shard_size = min(offsets[-1] // parallelism + 1, rows_per_task)

    def shard_postings(block: pa.RecordBatch) -> Iterator[list]:
        list_ids, counts = unpack_lists(block["lists"])
        slots = (
            offsets[list_ids]
            + block["draw"].to_numpy().repeat(counts) % list_sizes[list_ids]
        )
        yield _replicate_per_shard(
            block, lengths_to_run_ids(counts), slots // shard_size, list_ids
        )

    def route_queries(block: pa.RecordBatch) -> Iterator[list]:
        row_ids, list_ids, _ = graph.value.search(
            projection.of_queries(block["embedding"]), min_lists, ratio
        )
        first_shard = offsets[list_ids] // shard_size
        num_shards = np.where(
            list_sizes[list_ids],
            (offsets[list_ids + 1] - 1) // shard_size - first_shard + 1,
            0,
        )
        yield _replicate_per_shard(
            block,
            row_ids.repeat(num_shards),
            concat_ranges(first_shard, num_shards),
            list_ids.repeat(num_shards),
        )

    def build_schema(vectors: DataFrame) -> str:
        embedding_type = dict(vectors.dtypes)["embedding"]
        return f"shard long, vec_id long, embedding {embedding_type}, lists array<int>"

    postings = index.postings.withColumn("draw", F.xxhash64("vec_id"))
    return (
        map_blocks(
            postings, shard_postings, build_schema(postings), "embedding", 2**17
        ),
        map_blocks(queries, route_queries, build_schema(queries), budget=ROWS_PER_WALK),
    )


def _group_rows_by_list(table: pa.Table) -> dict[int, np.ndarray]:
    """Map each posting list id to the indexes of the rows that reference it."""
    list_ids, counts = unpack_lists(table["lists"].combine_chunks())
    order = np.argsort(list_ids, kind="stable")
    starts, _ = run_starts_and_lengths(run_start_mask(list_ids[order]))
    return dict(
        zip(
            list_ids[order[starts]].tolist(),
            np.split(lengths_to_run_ids(counts)[order], starts[1:]),
        )
    )


def _scan_shards(
    postings: DataFrame, probes: DataFrame, width: int, k: int, rows_per_task: int
) -> DataFrame:
    """Return each query's top `k` per shard. Shards with many queries are salted to limit skew."""

    def scan_shard(shard_postings: pa.Table, shard_queries: pa.Table) -> pa.Table:
        ids = shard_postings["vec_id"].to_numpy()
        postings_by_list = _group_rows_by_list(shard_postings)
        vectors = as_matrix(shard_postings["embedding"].combine_chunks(), width)
        top_k = TopKInnerProducts(
            as_matrix(shard_queries["embedding"].combine_chunks(), width), k
        )
        for list_id, query_rows in _group_rows_by_list(shard_queries).items():
            if list_id in postings_by_list:
                top_k.offer(
                    query_rows,
                    ids[postings_by_list[list_id]],
                    vectors[postings_by_list[list_id]],
                )
        return pa.table(
            top_k.found(shard_queries["vec_id"].to_numpy()),
            ["query_id", "vec_id", "score"],
        )

    probes = materialize(probes)
    salt_counts = F.ceil(F.count("*") / rows_per_task).alias("lanes")
    salt_counts = stored_lookup(probes.groupBy("shard").agg(salt_counts))

    def group_by_salted_shard(df: DataFrame, salt_expr: str) -> GroupedData:
        salted_df = df.join(salt_counts, "shard").selectExpr(
            *df.columns, f"{salt_expr} AS lane"
        )
        return salted_df.groupBy("shard", "lane")

    replicated_postings = group_by_salted_shard(
        postings, "explode(sequence(0, lanes - 1))"
    )
    salted_probes = group_by_salted_shard(probes, "pmod(xxhash64(vec_id), lanes)")
    return replicated_postings.cogroup(salted_probes).applyInArrow(
        scan_shard, _RESULT_SCHEMA
    )


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    recall: float = RECALL,
    ratio: float | None = None,
    values_per_task: int = VALUES_PER_TASK,
) -> DataFrame:
    """Find `k` approximate nearest neighbours per (`vec_id`, `embedding`), excluding its own id.

    Returns `query_id`, `rank` (1-based), `vec_id` and `score` (double-precision inner product).
    Ties go to the smaller id. If no distance `ratio` is given, it is tuned for the target `recall`.
    There is no limit on the number of lists probed, and each query probes enough to return `k`
    results, or all vectors if there are fewer. Queries that are not valid for indexing get no rows.
    """
    queries = materialize(filter_valid_vectors(queries))
    distinct_df = queries.groupBy("embedding").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")
    )
    ratio = ratio or tune_distance_ratio(index, queries, k, recall)
    rows_per_task = max(values_per_task // index.sphere.width, 1)
    postings, probes = _shard_postings_and_queries(
        index, distinct_df, _min_lists_to_probe(index, k), ratio, rows_per_task
    )
    # Fetch k + 1 results, since duplicate queries share them and each drops its own id afterwards.
    candidates_df = _scan_shards(
        postings, probes, index.sphere.width, k + 1, rows_per_task
    )
    neighbours = _select_top_k(candidates_df.distinct(), k + 1).groupBy(
        F.col("query_id").alias("asked_as")
    )
    neighbours = neighbours.agg(
        F.collect_list(F.struct("rank", "vec_id", "score")).alias("nearest")
    )
    neighbours = distinct_df.withColumnRenamed("vec_id", "asked_as").join(
        neighbours, "asked_as"
    )
    joined_df = join_salted(
        queries, neighbours, "embedding", size="copies", vary=F.col("vec_id")
    )
    top_k_without_self = (
        f"slice(filter(sort_array(nearest), other -> other.vec_id != vec_id), 1, {k})"
    )
    exploded_df = joined_df.selectExpr(
        "vec_id AS query_id", f"posexplode({top_k_without_self}) AS (place, other)"
    )
    return exploded_df.selectExpr(
        "query_id", "place + 1 AS rank", "other.vec_id", "other.score"
    )
