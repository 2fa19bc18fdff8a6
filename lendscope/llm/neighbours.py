"""Approximate nearest neighbour search by inner product, using a forest of random-projection trees.

The forest is fitted on a bounded sample, and every vector is assigned to one leaf per tree. Each query traverses all
trees with a single priority queue, is joined to the vectors in its best leaves, and is scored against them exactly. The
number of leaves to probe is calibrated against brute-force results for a sample of the queries.

The join runs one tree at a time, so only one tree's shuffle data is on disk at once. Each query carries its current
k-th best score as a threshold, and later trees return only the candidates that reach it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendscope.llm.arrays import (
    flatten_list_array,
    sizes_to_offsets,
    concat_ranges,
    to_list_array,
)
from lendscope.llm.forest import ProjectionForest
from lendscope.llm.runtime import (
    Columns,
    StepMaterializer,
    map_chunks,
    map_groups,
    deduplicate_by_key,
)
from lendscope.sources.base import create_empty_df

# Approximate number of queries and vectors scored per task. Larger leaves are split into cells, never truncated.
CELL_QUERIES, CELL_VECTORS = 1024, 2048
# Approximate limit on the number of elements in the sample matrix and, separately, in the broadcast forest.
MAX_MATRIX_ELEMENTS = 4 * 1024**2
# Minimum number of sample rows per leaf.
MIN_SAMPLE_PER_LEAF = 4

_CANDIDATES_SCHEMA = "query_id long, vec_id long, score double"
_RANKED_SCHEMA = "query_id long, rank int, vec_id long, score double"


@dataclass(frozen=True)
class Calibration:
    """The number of ``leaves`` to probe per query, and the resulting ``recall`` measured against brute force."""

    leaves: int
    recall: float


class NeighbourIndex:
    """An index of all ``embeddings`` (``vec_id``, ``embedding``), with a forest fitted on at most ``sample_rows``.

    Rows with a null id, and vectors that are null, empty, all zero or contain a null or non-finite component, are
    dropped from both the index and the queries. Rows are deduplicated by id, keeping the greatest vector. Shorter
    vectors are zero-padded to the longest. Other columns are ignored, and searching an empty index returns no rows.
    """

    def __init__(
        self,
        embeddings: DataFrame,
        trees: int = 8,
        leaf_size: int = 512,
        sample_rows: int = 32_768,
        seed: int = 0,
    ):
        self._spark = embeddings.sparkSession
        self._work = StepMaterializer(embeddings.sparkSession)
        vectors = _clean_embeddings(embeddings)
        self._forest = self._spark.sparkContext.broadcast(
            _fit(vectors, trees, leaf_size, sample_rows, seed)
        )
        schema = f"{vectors.schema.toDDL()}, leaves array<int>"
        self._filed = self._work.keep(
            map_chunks(
                vectors, partial(_assign_leaves, self._forest), schema, "embedding"
            )
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        recall: float = 0.96,
        leaves: int | None = None,
    ) -> DataFrame:
        """Find the approximate top ``k`` for each of ``queries`` (``vec_id``, ``embedding``), excluding its own id.

        Each query probes ``leaves`` leaves, or more if those hold fewer than ``k`` other vectors. By default,
        ``calibrate`` chooses ``leaves`` for the target ``recall``.

        Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact ``score``. Ties go to the smaller id.
        """
        leaves = self.calibrate(queries, k, recall).leaves if leaves is None else leaves
        candidates = self._contenders(k)
        leaf_sizes = self._per_leaf(candidates)
        queries = _clean_embeddings(queries)
        broadcast_sizes = self._spark.sparkContext.broadcast(leaf_sizes)
        task = partial(_route_queries, self._forest, broadcast_sizes, leaves, k)
        schema = f"{queries.schema.toDDL()}, leaves array<int>"
        routed = self._work.keep(map_chunks(queries, task, schema, "embedding"))

        vector_splits = -(-leaf_sizes // CELL_VECTORS)
        query_splits = -(-self._per_leaf(routed) // CELL_QUERIES)
        grid = pa.table(
            {
                "leaf": np.arange(len(vector_splits)),
                "parts": vector_splits,
                "shifts": query_splits,
            }
        )
        top_k = create_empty_df(self._spark, StructType.fromDDL(_RANKED_SCHEMA))
        for tree_leaves in np.split(np.arange(len(grid)), self._forest.value.trees):
            if len(
                active_leaves := tree_leaves[
                    vector_splits[tree_leaves] * query_splits[tree_leaves] > 0
                ]
            ):
                thresholds = top_k.filter(f"rank = {k}").selectExpr(
                    "query_id AS vec_id", "score AS bar"
                )
                scored = _score_candidates(
                    routed.join(thresholds, "vec_id", "left"),
                    candidates,
                    grid.take(active_leaves),
                    k,
                )
                top_k = self._work.keep(
                    _merge_top_k(scored.unionByName(top_k.drop("rank")), k)
                )
        return top_k

    def calibrate(
        self, queries: DataFrame, k: int, recall: float, sample_queries: int = 200
    ) -> Calibration:
        """Estimate how many leaves to probe for ``recall``, using brute force on at most ``sample_queries`` queries."""
        queries = _clean_embeddings(queries)
        forest = self._forest.value
        sample = _sample(queries, queries.count(), sample_queries)
        broadcast_sample = self._spark.sparkContext.broadcast(sample)
        exact_scores = map_chunks(
            self._filed.drop("leaves"),
            lambda chunk: _find_top_k(k, broadcast_sample.value, chunk),
            _CANDIDATES_SCHEMA,
            "embedding",
        )
        ground_truth = (
            F.broadcast(self._work.keep(_merge_top_k(exact_scores, k)))
            .join(self._filed, "vec_id")
            .select("query_id", "leaves")
        )
        ground_truth = ground_truth.toArrow()
        if not len(ground_truth):
            return Calibration(1, 1.0)
        neighbour_leaves = flatten_list_array(ground_truth["leaves"])[1].reshape(
            len(ground_truth), -1
        )
        query_ids = ground_truth["query_id"].to_numpy()
        probe_counts = np.zeros(len(ground_truth), np.int64)
        for query_id, query in zip(
            sample["vec_id"].to_pylist(), _to_matrix(sample, forest.dimensions)
        ):
            probe_counts[query_ids == query_id] = _count_probes_to_reach(
                neighbour_leaves[query_ids == query_id], forest, query
            )
        leaves = int(np.quantile(probe_counts, recall, method="higher"))
        return Calibration(leaves, float(np.mean(probe_counts <= leaves)))

    def _contenders(self, k: int) -> DataFrame:
        """Keep the first ``k + 1`` ids per distinct vector, since duplicates tie and one may be the query itself.

        This bounds the per-query cost of heavily duplicated vectors. Spark applies the limit in every task before the
        shuffle.
        """
        row_number = F.expr(
            "row_number() OVER (PARTITION BY embedding ORDER BY vec_id)"
        )
        return self._work.keep(
            self._filed.withColumn("copy", row_number)
            .filter(f"copy <= {k + 1}")
            .drop("copy")
        )

    def _per_leaf(self, df: DataFrame) -> np.ndarray:
        leaf_counts = (
            df.select(F.explode("leaves").alias("leaf"))
            .groupBy("leaf")
            .count()
            .toArrow()
        )
        counts = np.zeros(self._forest.value.leaf_count, np.int64)
        counts[leaf_counts["leaf"].to_numpy()] = leaf_counts["count"].to_numpy()
        return counts


def _clean_embeddings(df: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, component -> coalesce(abs(component) < double('inf'), false))"
    df = df.select("vec_id", "embedding").filter(
        f"{is_finite} AND exists(embedding, component -> component <> 0)"
    )
    return deduplicate_by_key(df, "vec_id", "embedding")


def _sample(df: DataFrame, row_count: int, sample_size: int) -> pa.Table:
    """Sample the rows with the lowest id hashes. Prefilter to about twice ``sample_size`` to keep the top-k small."""
    sample_key = F.expr("shiftrightunsigned(xxhash64(vec_id), 11) / pow(2, 53)")
    return (
        df.filter(sample_key * row_count <= 2 * sample_size + 50)
        .orderBy(sample_key, "vec_id")
        .limit(sample_size)
        .toArrow()
    )


def _fit(
    vectors: DataFrame, trees: int, leaf_size: int, sample_rows: int, seed: int
) -> ProjectionForest:
    norm = "aggregate(embedding, 0D, (norm, component) -> hypot(norm, component))"
    row_count, dimensions, radius = vectors.selectExpr(
        "count(*)", "nvl(max(size(embedding)), 1)", f"max({norm})"
    ).first()
    sample = _to_matrix(
        _sample(
            vectors,
            row_count,
            max(min(sample_rows, MAX_MATRIX_ELEMENTS // dimensions), 1),
        ),
        dimensions,
    )
    max_leaves = min(
        len(sample) // MIN_SAMPLE_PER_LEAF, MAX_MATRIX_ELEMENTS // (trees * dimensions)
    )
    depth = min(
        math.ceil(math.log2(max(row_count / leaf_size, 1))),
        max(max_leaves, 1).bit_length() - 1,
    )
    return ProjectionForest.grow(sample, radius or 1.0, trees, depth, seed)


def _to_matrix(rows: pa.Table | pa.RecordBatch, dimensions: int) -> np.ndarray:
    """Build a float64 matrix, padded or truncated to ``dimensions``. Dropped components would only multiply zeros."""
    sizes, values = flatten_list_array(rows["embedding"])
    matrix = np.zeros((len(sizes), sizes.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return matrix[:, :dimensions]


def _assign_leaves(
    forest: Broadcast[ProjectionForest], chunk: pa.RecordBatch
) -> Columns:
    leaves = forest.value.leaves(_to_matrix(chunk, forest.value.dimensions))
    return *chunk.columns, to_list_array(
        np.full(len(chunk), forest.value.trees), leaves.ravel()
    )


def _count_probes_to_reach(
    neighbour_leaves: np.ndarray, forest: ProjectionForest, query: np.ndarray
) -> np.ndarray:
    """Count the leaves that ``query`` must probe to reach each neighbour, given the neighbours' leaf assignments."""
    probe_counts = np.zeros(len(neighbour_leaves), np.int64)
    target_leaves = set(neighbour_leaves.ravel().tolist())
    for num_probes, leaf in enumerate(forest.nearest_leaves(query), 1):
        if leaf in target_leaves:
            probe_counts[
                (probe_counts == 0) & (neighbour_leaves == leaf).any(axis=1)
            ] = num_probes
            if probe_counts.all():
                break
    return probe_counts


def _route_queries(
    forest: Broadcast[ProjectionForest],
    sizes: Broadcast[np.ndarray],
    leaves: int,
    k: int,
    chunk: pa.RecordBatch,
) -> Columns:
    forest = forest.value
    sizes = sizes.value.tolist()
    routes = []
    leaves_per_tree = forest.leaf_count // forest.trees
    for query in _to_matrix(chunk, forest.dimensions):
        route = []
        candidate_counts = [0] * forest.trees
        max_count = 0
        for leaf in forest.nearest_leaves(query):
            route.append(leaf)
            # A tree's leaves are disjoint, so the largest per-tree count is a lower bound on distinct candidates.
            candidate_counts[leaf // leaves_per_tree] += sizes[leaf]
            max_count = max(max_count, candidate_counts[leaf // leaves_per_tree])
            if len(route) >= leaves and max_count > k:
                break
        routes.append(np.array(route, np.int32))
    return *chunk.columns, routes


def _score_candidates(
    queries: DataFrame, vectors: DataFrame, grid: pa.Table, k: int
) -> DataFrame:
    """Score queries against the vectors in their leaves. ``grid`` defines how each leaf is split into cells.

    ``grid`` has at most one row per leaf of a single tree, so ``MAX_MATRIX_ELEMENTS`` bounds its size.
    """
    splits = F.broadcast(vectors.sparkSession.createDataFrame(grid))
    tree_leaves = F.expr(
        f"filter(leaves, leaf -> leaf BETWEEN {pc.min(grid['leaf'])} AND {pc.max(grid['leaf'])})"
    )

    def assign_cells(
        df: DataFrame, salt_column: str, replica_column: str, is_query: bool
    ) -> DataFrame:
        leaf_rows = (
            df.withColumn("leaf", F.explode(tree_leaves))
            .drop("leaves")
            .join(splits, "leaf")
        )
        cell_exprs = (
            f"pmod(xxhash64(vec_id), {salt_column}s) AS {salt_column}",
            f"explode(sequence(0L, {replica_column}s - 1)) AS {replica_column}",
        )
        return leaf_rows.selectExpr("*", f"{is_query} AS is_query", *cell_exprs)

    query_cells = assign_cells(queries, "shift", "part", True)
    cells = query_cells.unionByName(
        assign_cells(vectors, "part", "shift", False), allowMissingColumns=True
    )
    return map_groups(
        cells, ["leaf", "part", "shift"], partial(_score_cell, k), _CANDIDATES_SCHEMA
    )


def _score_cell(k: int, cell: pa.Table) -> Columns:
    queries = cell.filter(cell["is_query"])
    return _find_top_k(
        k,
        queries,
        cell.filter(pc.invert(cell["is_query"])),
        queries["bar"].fill_null(-np.inf).to_numpy(),
    )


def _find_top_k(
    k: int,
    queries: pa.Table,
    vectors: pa.Table | pa.RecordBatch,
    thresholds: np.ndarray | float = -np.inf,
) -> Columns:
    """Return each query's top ``k`` among ``vectors``, pruning those that are certain to score below its threshold.

    A matrix product selects candidates, but its rounding depends on a vector's position in the matrix. Candidates
    within the error bound of the top k are rescored component by component, so equal vectors tie across all cells.
    """
    dimensions = int(flatten_list_array(vectors["embedding"])[0].max())
    query_ids = queries["vec_id"].to_numpy()
    vector_ids = vectors["vec_id"].to_numpy()
    query_matrix = _to_matrix(queries, dimensions)
    vector_matrix = _to_matrix(vectors, dimensions)
    approx_scores = query_matrix @ vector_matrix.T
    is_not_self = query_ids[:, None] != vector_ids
    error_bound = (
        4
        * dimensions
        * np.finfo(float).eps
        * np.abs(query_matrix).sum(axis=1)
        * np.abs(vector_matrix).max()
    )
    # Take k + 1 candidates, since the query itself may be among them.
    cutoff_index = max(len(vector_ids) - k - 1, 0)
    min_scores = (
        np.maximum(
            np.partition(approx_scores, cutoff_index, axis=1)[:, cutoff_index],
            thresholds,
        )
        - error_bound
    )
    rows, columns = np.nonzero(~(approx_scores < min_scores[:, None]) & is_not_self)
    scores = np.zeros(len(rows))
    for query_components, vector_components in zip(
        query_matrix.T.copy(), vector_matrix.T.copy()
    ):
        scores += query_components.take(rows) * vector_components.take(columns)
    counts = np.bincount(rows, minlength=len(query_ids))
    top_k = np.lexsort((vector_ids[columns], -scores, rows))[
        concat_ranges(sizes_to_offsets(counts)[:-1], np.minimum(counts, k))
    ]
    return query_ids[rows[top_k]], vector_ids[columns[top_k]], scores[top_k]


def _merge_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` distinct candidates per query. Each task applies the limit before the shuffle."""
    rank = "dense_rank() OVER (PARTITION BY query_id ORDER BY nanvl(score, double('-inf')) DESC, vec_id) AS rank"
    return (
        candidates.selectExpr("query_id", rank, "vec_id", "score")
        .filter(f"rank <= {k}")
        .distinct()
    )
