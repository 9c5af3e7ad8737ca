"""An inverted vector index for maximum inner product search (MIPS).

Based on Chen et al., "SPANN: highly-efficient billion-scale approximate nearest neighbor search"
(NeurIPS 2021). Centroids of balanced clusters are fitted on a bounded sample and stored in an
in-memory graph. Each vector is then assigned to its nearest centroid's posting list and, if it lies
near a cluster boundary, replicated to a few more. The postings are stored in a table.

MIPS is reduced to nearest-neighbour search by scaling all vectors into the unit ball and projecting
them onto the unit sphere with an extra coordinate, which is zero for queries (Neyshabur and Srebro,
ICML 2015). The projection only guides the search; scores are computed on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import pack_lists, unpack_lists
from tallyhouse.llm.centroids import CentroidGraph, fit_balanced_centroids, l2_normalize
from tallyhouse.llm.tasks import map_blocks
from tallyhouse.sources.workspace import (
    MaterializedTable,
    materialize,
    materialize_table,
)

# Number of rows per batched graph traversal.
ROWS_PER_WALK = 128


@dataclass(frozen=True)
class IndexOptions:
    """Options for building a vector index.

    There is one posting list per `list_size` vectors, up to `max_lists`, which caps the graph size.
    Centroids are fitted on a sample of at most `sample_values` components in total. A vector is
    assigned to at most `replicas` lists, whose centroids must be within `boundary_ratio` times the
    distance to its nearest centroid.
    """

    list_size: int = 64
    max_lists: int = 16_384
    sample_values: int = 2**23
    replicas: int = 8
    boundary_ratio: float = 1.15


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return `vec_id` and `embedding` of finite, non-zero vectors, one row per non-null id."""
    is_finite = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    return (
        vectors.select(F.col("vec_id").cast("long"), "embedding")
        .filter(
            f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
        )
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )


def as_matrix(embeddings: pa.Array, width: int) -> np.ndarray:
    """Convert embeddings to a float64 matrix, zero-padding or truncating each row to `width`."""
    values, lengths = unpack_lists(embeddings)
    matrix = np.zeros((len(lengths), max(width, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]


@dataclass(frozen=True)
class SphereProjection:
    """Projects vectors with dimension <= `width` and norm <= `radius` onto the unit sphere."""

    width: int
    radius: float

    def of_vectors(self, embeddings: pa.Array) -> np.ndarray:
        scaled = as_matrix(embeddings, self.width) / self.radius
        extra_coordinate = np.sqrt(np.maximum(1 - np.vecdot(scaled, scaled), 0))
        return np.column_stack([scaled, extra_coordinate]).astype(np.float32)

    def of_queries(self, embeddings: pa.Array) -> np.ndarray:
        unit_vectors = l2_normalize(as_matrix(embeddings, self.width))
        return np.pad(unit_vectors, ((0, 0), (0, 1))).astype(np.float32)


@dataclass(frozen=True)
class VectorIndex:
    """An index whose `postings` hold `vec_id`, `embedding` and `lists` (primary list first)."""

    postings: DataFrame
    sphere: SphereProjection
    graph: Broadcast[CentroidGraph]
    list_sizes: np.ndarray
    home_sizes: np.ndarray

    def lists_holding(self, num_vectors: int) -> int:
        """Return the number of lists guaranteed to contain `num_vectors` distinct vectors."""
        return int(np.searchsorted(np.sort(self.home_sizes).cumsum(), num_vectors)) + 1


def _fit_graph(
    vectors: MaterializedTable, projection: SphereProjection, options: IndexOptions
) -> CentroidGraph:
    # Sample by embedding hash so that duplicates count once, however many there are.
    sample_size = max(options.sample_values // projection.width, 1)
    embedding_hash = F.xxhash64("embedding")
    sampled_df = vectors.table.filter(
        F.pmod(embedding_hash, F.lit(max(vectors.rows, 1))) < sample_size
    )
    sample = (
        sampled_df.select("embedding")
        .distinct()
        .orderBy(embedding_hash)
        .limit(sample_size)
        .toArrow()
    )
    if not len(sample):
        return CentroidGraph(np.eye(1, projection.width + 1, dtype=np.float32))
    points = np.vstack(
        [projection.of_vectors(batch["embedding"]) for batch in sample.to_batches(4096)]
    )
    num_lists = min(
        vectors.rows // options.list_size + 1, options.max_lists, len(points)
    )
    return CentroidGraph(fit_balanced_centroids(points, num_lists))


def build_index(
    vectors: DataFrame, options: IndexOptions = IndexOptions()
) -> VectorIndex:
    """Build an index from rows of `vec_id` and `embedding`.

    Vectors that are null, empty or all zeros, contain a null or non-finite component, or have no id
    are skipped. For duplicate ids, the lexicographically smallest vector is kept. Shorter vectors
    are treated as zero-padded to the largest dimension.
    """
    norm = "sqrt(aggregate(embedding, 0D, (total, x) -> total + double(x) * double(x)))"
    valid_vectors = materialize_table(
        filter_valid_vectors(vectors),
        width=F.max(F.size("embedding")),
        radius=F.max(F.expr(norm)),
    )
    projection = SphereProjection(
        valid_vectors.measures["width"] or 1, valid_vectors.measures["radius"] or 1.0
    )
    graph = vectors.sparkSession.sparkContext.broadcast(
        _fit_graph(valid_vectors, projection, options)
    )

    def assign_to_lists(block: pa.RecordBatch) -> Iterator[list]:
        points = projection.of_vectors(block["embedding"])
        assignments = graph.value.assign(
            points, options.replicas, options.boundary_ratio
        )
        yield [*block.columns, pack_lists(*assignments)]

    schema = f"vec_id long, embedding {dict(valid_vectors.table.dtypes)['embedding']}, lists array<int>"
    postings = materialize(
        map_blocks(valid_vectors.table, assign_to_lists, schema, budget=ROWS_PER_WALK)
    )
    valid_vectors.release()
    sizes = np.zeros((2, len(graph.value)), np.int64)
    postings_by_list = postings.selectExpr(
        "posexplode(lists) AS (place, list)"
    ).groupBy("list")
    for list_id, *counts in postings_by_list.agg(
        F.count("*"), F.expr("count_if(place = 0)")
    ).collect():
        sizes[:, list_id] = counts
    return VectorIndex(postings, projection, graph, *sizes)
