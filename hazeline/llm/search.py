"""Exact top-k search by inner product, as a Voronoi kNN join (Lu, Shen, Chen and Ooi, 2012).

Adding one coordinate projects all vectors onto a unit sphere, where a larger inner product means a smaller
distance (Neyshabur and Srebro, 2015). The triangle inequality can then be used for pruning:

1. Data and queries are partitioned into the Voronoi cells of pivots sampled from both.
2. Each data cell is summarised by its size and the ``k + 1`` vectors nearest its pivot. A query's ``k``
   nearest neighbours can't be farther than its ``k`` nearest summary vectors, which gives each query cell
   a *search radius*: an upper bound on the distance from its pivot to any result.
3. Neighbouring cells are packed into groups of bounded size, and an oversized cell is split across several.
4. A data vector is replicated only to the query groups whose search radius covers it. A local top-k is
   computed for each (query group, data group) pair, and these are merged into each query's global top-k.

Pruning effectiveness depends on the data. Without clusters, every vector is within every search radius.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    forall,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sqrt,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from hazeline.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges
from hazeline.llm.tasks import make_arrow_udf
from hazeline.operators.ranking import top_n_per_key
from hazeline.sources.scratch import checkpointed

_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score long"
# Well above the rounding error of a distance on the unit sphere, so ties are never pruned.
_TOLERANCE = 1e-6
_SCORE_BATCH_SIZE = 2**21
_NO_SCORE = np.iinfo(np.int64).min


def quantize(column: str, scale: float) -> Column:
    """Quantize each component to ``floor(scale * x)``. Null and non-finite components become null."""
    return transform(
        column, lambda x: when(F.abs(x) < math.inf, floor(x.cast("double") * scale))
    )


def top_k_inner_product(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    skip_own_id: bool = True,
    max_pivots: int = 1024,
    group_rows: int = 16_384,
) -> DataFrame:
    """Return each query's top ``k`` inner products with ``data`` as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Vectors must be integer arrays, such as the output of ``quantize``, so scores are exact. Ties are broken
    by smaller id, and a query with fewer than ``k`` candidates returns all of them. With ``skip_own_id``,
    rows that have the query's id are excluded from its candidates.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded. Duplicate rows
    are kept, both as queries and as candidates. Other columns are ignored, and the result is empty if either
    input is empty. Only the pivots and cell summaries are collected and broadcast: at most
    ``max_pivots * (k + 2)`` vectors. Each task holds about ``group_rows`` vectors from each side.

    Raises:
        ValueError: if the vectors aren't integers, or are so large that a score might overflow 64 bits.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = data.sparkSession
    queries, data = (
        _filter_valid_vectors(df, id_column, vector_column) for df in (queries, data)
    )
    query_stats = _compute_vector_stats(queries)
    data_stats = _compute_vector_stats(data)
    if not (query_stats["rows"] and data_stats["rows"]):
        return spark.createDataFrame([], _RESULT_SCHEMA)
    max_score = query_stats["norm"] * data_stats["norm"]
    if max_score * (1 + _TOLERANCE) >= 2**63:
        raise ValueError("the vectors are too large for exact 64-bit scores")

    sphere = _SphereProjection(
        max(query_stats["dimensions"], data_stats["dimensions"]),
        data_stats["norm"] or 1.0,
    )
    n_samples = max(1, min(max_pivots // 2, math.isqrt(data_stats["rows"])))
    pivots = np.vstack(
        [
            sphere.of_data(_sample_vectors(data, n_samples)),
            sphere.of_queries(_sample_vectors(queries, n_samples)),
        ]
    )
    pivots = _order_by_nearest_neighbour(np.unique(pivots[pivots.any(axis=1)], axis=0))
    data = _assign_cells(
        data, partial(_assign_data_to_pivots, sphere=sphere, pivots=pivots)
    )
    summaries = (
        top_n_per_key(data, ["cell"], ["distance", "row"], k + 1, "place")
        .select("id", "vector")
        .toArrow()
    )
    query_bounds = _QueryBounds(sphere, pivots, summaries, k, skip_own_id)
    queries = _assign_cells(queries, query_bounds.place)

    data_groups, query_groups = (
        _CellGroups(df, len(pivots), group_rows) for df in (data, queries)
    )
    target_groups_udf = make_arrow_udf(
        spark,
        partial(query_groups.reaching, sphere=sphere, pivots=pivots),
        "array<long>",
    )
    replicas = checkpointed(
        data.select(
            "id",
            "vector",
            data_groups.of_row("part"),
            target_groups_udf("vector").alias("to"),
        )
    )
    replicas = replicas.select(explode("to").alias("group"), "part", "id", "vector")
    group_pairs = (
        replicas.select("group", "part").distinct().toDF("query_group", "data_group")
    )
    query_replicas = queries.select(
        "row", "id", "vector", query_groups.of_row("query_group")
    ).join(group_pairs, "query_group")

    def search_group_pair(query_table: pa.Table, candidates: pa.Table) -> pa.Table:
        exact_dtype = np.float64 if max_score < 2**52 else np.int64
        return _local_top_k(
            query_table, candidates, k, skip_own_id, sphere, exact_dtype
        )

    cogrouped = query_replicas.groupBy("query_group", "data_group").cogroup(
        replicas.groupBy("group", "part")
    )
    local_results = cogrouped.applyInArrow(
        search_group_pair, "row long, query_id long, vec_id long, score long"
    )
    top_k = top_n_per_key(local_results, ["row"], [desc("score"), "vec_id"], k, "rank")
    return top_k.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    if not isinstance(df.schema[vector_column].dataType.elementType, IntegralType):
        raise ValueError(f"{vector_column} must hold integers; quantize it first")
    vectors_df = df.select(
        col(id_column).cast("long"), col(vector_column).cast("array<long>")
    ).toDF("id", "vector")
    return vectors_df.where(col("id").isNotNull() & forall("vector", isnotnull))


def _compute_vector_stats(df: DataFrame) -> dict:
    norm = sqrt(
        aggregate("vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    stats = df.agg(count("*"), F.max(F.size("vector")), F.max(norm))
    return stats.toDF("rows", "dimensions", "norm").first().asDict()


def _sample_vectors(df: DataFrame, size: int) -> pa.Array:
    return (
        df.orderBy(xxhash64("id", "vector"))
        .limit(size)
        .toArrow()["vector"]
        .combine_chunks()
    )


def _assign_cells(
    df: DataFrame, assign_fn: Callable[[pa.Array, pa.Array], pa.Array]
) -> DataFrame:
    """Add a unique ``row`` id, the assigned ``cell`` and a ``distance`` from that cell's pivot to each row."""
    assignment = make_arrow_udf(
        df.sparkSession, assign_fn, "struct<cell: long, distance: double>"
    )("id", "vector")
    columns = {
        "cell": assignment.cell,
        "distance": assignment.distance,
        "row": monotonically_increasing_id(),
    }
    return checkpointed(df.withColumns(columns))


@dataclass(frozen=True)
class _SphereProjection:
    dimensions: int
    largest_norm: float

    def matrix(self, vectors: pa.Array, dtype: type = np.float64) -> np.ndarray:
        """Return the vectors as rows of a zero-padded matrix, including a column for the extra coordinate."""
        rows = RaggedArray.of_lists(vectors)
        matrix = np.zeros((len(rows), self.dimensions + 1), dtype)
        matrix[np.arange(self.dimensions + 1) < rows.lengths[:, None]] = rows.values
        return matrix

    def of_data(self, vectors: pa.Array) -> np.ndarray:
        """Scale data vectors by a common factor and set the extra coordinate so that each has unit norm."""
        points = self.matrix(vectors) / self.largest_norm
        points[:, -1] = np.sqrt(np.maximum(1 - (points**2).sum(axis=1), 0))
        return points

    def of_queries(self, vectors: pa.Array) -> np.ndarray:
        """Normalize queries, which preserves rankings. A zero query stays at the origin, equidistant from all data."""
        points = self.matrix(vectors)
        return points / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1)


def _pairwise_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(
        np.maximum((a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T, 0)
    )


def _order_by_nearest_neighbour(pivots: np.ndarray) -> np.ndarray:
    """Order the pivots greedily so that each is followed by its nearest unvisited neighbour."""
    distances = _pairwise_distances(pivots, pivots)
    order = [0]
    while len(order) < len(pivots):
        distances[:, order[-1]] = np.inf
        order.append(distances[order[-1]].argmin())
    return pivots[order]


def _placed(
    distances: np.ndarray, extra_distance: np.ndarray | float = 0.0
) -> pa.Array:
    return pa.StructArray.from_arrays(
        [distances.argmin(axis=1), distances.min(axis=1) + extra_distance],
        ["cell", "distance"],
    )


def _assign_data_to_pivots(
    ids: pa.Array, vectors: pa.Array, sphere: _SphereProjection, pivots: np.ndarray
) -> pa.Array:
    return _placed(_pairwise_distances(sphere.of_data(vectors), pivots))


class _QueryBounds:
    def __init__(
        self,
        sphere: _SphereProjection,
        pivots: np.ndarray,
        summaries: pa.Table,
        k: int,
        skip_own_id: bool,
    ):
        self._sphere = sphere
        self._pivots = pivots
        self._k = k
        self._skip_own_id = skip_own_id
        self._ids = summaries["id"].to_numpy()
        self._points = sphere.of_data(summaries["vector"].combine_chunks())

    def place(self, ids: pa.Array, vectors: pa.Array) -> pa.Array:
        """Return each query's cell and the radius around the cell's pivot that contains all the query's results."""
        points = self._sphere.of_queries(vectors)
        ids = ids.to_numpy()
        kth_distance = np.full(len(points), np.inf)
        for chunk in (
            _chunk_slices(len(points), len(self._ids))
            if len(self._ids) >= self._k
            else []
        ):
            distances = _pairwise_distances(points[chunk], self._points)
            if self._skip_own_id:
                distances[ids[chunk, None] == self._ids] = np.inf
            kth_distance[chunk] = np.partition(distances, self._k - 1, axis=1)[
                :, self._k - 1
            ]
        return _placed(_pairwise_distances(points, self._pivots), kth_distance)


class _CellGroups:
    """Packs the query or data cells into groups of at most roughly ``group_rows`` rows."""

    def __init__(self, df: DataFrame, n_cells: int, group_rows: int):
        sizes = np.zeros(n_cells, np.int64)
        self._reach = np.full(n_cells, -np.inf)
        for cell, size, radius in (
            df.groupBy("cell").agg(count("*"), F.max("distance")).collect()
        ):
            sizes[cell], self._reach[cell] = size, radius
        self._count = np.maximum(1, -(-sizes // group_rows))
        self._first = np.zeros(n_cells, np.int64)
        group_size = sizes[0]
        for cell in range(1, n_cells):
            fits_in_group = group_size + sizes[cell] <= group_rows
            self._first[cell] = self._first[cell - 1] + (
                0 if fits_in_group else self._count[cell - 1]
            )
            group_size = sizes[cell] + (group_size if fits_in_group else 0)

    def of_row(self, name: str) -> Column:
        """Return each row's group id as a column aliased to ``name``."""
        first_group, n_groups = (
            expr(f"array({', '.join(map(str, lookup))})[cell]")
            for lookup in (self._first, self._count)
        )
        return (first_group + pmod(xxhash64("row"), n_groups)).alias(name)

    def reaching(
        self, vectors: pa.Array, sphere: _SphereProjection, pivots: np.ndarray
    ) -> pa.Array:
        """For each data vector, return the groups that have a cell whose search radius covers it."""
        in_radius = (
            _pairwise_distances(sphere.of_data(vectors), pivots)
            <= self._reach + _TOLERANCE
        )
        group_starts = np.flatnonzero(np.diff(self._first, prepend=-1))
        group_mask = np.logical_or.reduceat(in_radius, group_starts, axis=1)
        cells = group_starts[np.nonzero(group_mask)[1]]
        groups = RaggedArray.of_lengths(
            concat_ranges(self._first[cells], self._count[cells]), self._count[cells]
        )
        return groups.joined(lengths_to_offsets(group_mask.sum(axis=1))).to_lists()


def _local_top_k(
    query_table: pa.Table,
    candidates: pa.Table,
    k: int,
    skip_own_id: bool,
    sphere: _SphereProjection,
    exact_dtype: type,
) -> pa.Table:
    """Return each query's top ``k`` candidates. Sorting by id first makes ``argmax`` break ties by smaller id."""
    candidates = candidates.sort_by("id")
    query_ids = query_table["id"].to_numpy()
    candidate_ids = candidates["id"].to_numpy()
    queries, data = (
        sphere.matrix(table["vector"].combine_chunks(), exact_dtype)
        for table in (query_table, candidates)
    )
    top_indices, top_scores = np.zeros((2, len(queries), min(k, len(data))), np.int64)
    for chunk in _chunk_slices(len(queries), len(data)):
        scores = (queries[chunk] @ data.T).astype(np.int64)
        if skip_own_id:
            scores[query_ids[chunk, None] == candidate_ids] = _NO_SCORE
        for rank in range(top_indices.shape[1]):
            max_positions = np.arange(len(scores)), scores.argmax(axis=1)
            top_indices[chunk, rank], top_scores[chunk, rank] = (
                max_positions[1],
                scores[max_positions],
            )
            scores[max_positions] = _NO_SCORE
    query_indices, _ = valid_positions = np.nonzero(top_scores != _NO_SCORE)
    columns = {
        "row": query_table["row"].take(query_indices),
        "query_id": query_ids[query_indices],
    }
    return pa.table(
        columns
        | {
            "vec_id": candidate_ids[top_indices[valid_positions]],
            "score": top_scores[valid_positions],
        }
    )


def _chunk_slices(n_rows: int, n_columns: int) -> list[slice]:
    step = max(1, _SCORE_BATCH_SIZE // max(n_columns, 1))
    return [slice(start, start + step) for start in range(0, n_rows, step)]
