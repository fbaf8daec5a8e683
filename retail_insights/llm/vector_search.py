"""Approximate nearest neighbours by an inverted multi-index.

Each half of a vector is quantised by its own few centroids, so that a pair of centroids names one
of many fine cells. A query walks cells in order of summed centroid distance, taken from a heap,
until the cells seen hold ``visit_share`` of all vectors; the vectors in them are ranked by their
exact distance.

Centroids come from at most ``SAMPLE_ROWS`` vectors; every vector is indexed. Cells are searched in
blocks of at most ``BLOCK_ROWS`` vectors and as many queries, so a cell that holds a third of all
vectors is many blocks.

Odd rows: null, zero, non-finite vectors and vectors with null components take no part, as query or
candidate. All others must have one length. A query's own id is no candidate. A row that is repeated
counts once, as query and as candidate.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_insights.sources.tables import read_table

SAMPLE_ROWS = 10_000
BLOCK_ROWS = 20_000
FOUND = "query_id long, vec_id long, score double"


def usable(vector: Column) -> Column:
    """True for vectors that can be compared: finite, without nulls, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(flat), -1) if len(flat) else np.empty((0, 0))


def _squared(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.maximum((rows**2).sum(1)[:, None] + (centres**2).sum(1) - 2 * rows @ centres.T, 0)


def train_centroids(sample: np.ndarray, count: int, rounds: int = 15) -> np.ndarray:
    """K-means on a sample, started from evenly spaced rows; at most ``count`` centroids."""
    centres = sample[np.linspace(0, len(sample) - 1, min(count, len(sample))).astype(int)].copy()
    for _ in range(rounds):
        nearest = _squared(sample, centres).argmin(1)
        for j in np.unique(nearest):
            centres[j] = sample[nearest == j].mean(0)
    return centres


def cells_by_distance(first: np.ndarray, second: np.ndarray, counts: np.ndarray, wanted: float) -> list[tuple[int, int]]:
    """Centroid pairs by rising summed distance until their cells hold ``wanted`` vectors."""
    a, b = first.argsort(kind="stable"), second.argsort(kind="stable")
    heap, seen, cells = [(first[a[0]] + second[b[0]], 0, 0)], 0, []
    while heap and seen < wanted:
        _, i, j = heapq.heappop(heap)
        if counts[a[i], b[j]]:
            cells.append((int(a[i]), int(b[j])))
            seen += counts[a[i], b[j]]
        if j + 1 < len(b):
            heapq.heappush(heap, (first[a[i]] + second[b[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (first[a[i + 1]] + second[b[0]], i + 1, 0))
    return cells


def _search_block(top: int):
    """Nearest vectors of one block for each query, among the cells that the query visits."""

    def search(key: tuple, queries: pa.Table, rows: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if queries.num_rows and rows.num_rows:
            ids, first = np.unique(rows["vec_id"].to_numpy(), return_index=True)
            vectors, second = _matrix(rows["vector"])[first], rows["second"].to_numpy()[first]
            norms = (vectors**2).sum(1)
            for start in range(0, queries.num_rows, 256):
                part = queries.slice(start, 256)
                own, asked = part["query_id"].to_numpy(), _matrix(part["vector"])
                visits = np.zeros((len(own), int(second.max()) + 1), bool)
                for i, cells in enumerate(part["seconds"].to_pylist()):
                    visits[i, [c for c in cells if c < visits.shape[1]]] = True
                rough = norms + (asked**2).sum(1)[:, None] - 2 * asked @ vectors.T
                rough[~visits[:, second] | (own[:, None] == ids)] = np.inf
                last = np.partition(rough, min(top, len(ids)) - 1, axis=1)[:, min(top, len(ids)) - 1]
                slack = 1e-9 * (1 + norms.max() + (asked**2).sum(1))
                for i in range(len(own)):
                    near = np.flatnonzero((rough[i] <= last[i] + slack[i]) & np.isfinite(rough[i]))
                    exact = np.sqrt(((vectors[near] - asked[i]) ** 2).sum(1))
                    best = np.lexsort((ids[near], exact))[:top]
                    found.append((np.full(len(best), own[i]), ids[near][best], exact[best]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0)] * 3
        kinds = (pa.int64(), pa.int64(), pa.float64())
        return pa.table([pa.array(c.astype(k.to_pandas_dtype()), k) for c, k in zip(columns, kinds)], ["query_id", "vec_id", "score"])

    return search


def nearest_vectors(
    queries: DataFrame,
    vectors: DataFrame,
    top: int = 10,
    centroids: int = 32,
    visit_share: float = 0.7,
) -> DataFrame:
    """The ``top`` nearest found of each query: ``query_id, rank, vec_id, score``.

    Both inputs hold ``vec_id`` and ``vector``. Score is the Euclidean distance in double precision;
    ties go to the smaller id. A larger ``visit_share`` finds more of the true neighbours.
    """
    queries = queries.where(usable(F.col("vector")) & F.col("vec_id").isNotNull()).select("vec_id", "vector").dropDuplicates(["vec_id"])
    vectors = vectors.where(usable(F.col("vector")) & F.col("vec_id").isNotNull()).select("vec_id", "vector")
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("vector").toArrow()
    if not sample.num_rows:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    points = _matrix(sample["vector"])
    half = points.shape[1] // 2
    books = train_centroids(points[:, :half], centroids), train_centroids(points[:, half:], centroids)

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = _matrix(batch.column("vector"))
                cells = [_squared(r, c).argmin(1).astype(np.int32) for r, c in zip((rows[:, :half], rows[:, half:]), books)]
                yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, cells)], ["vec_id", "vector", "first", "second"])

    kind = vectors.schema["vector"].dataType.simpleString()
    indexed = vectors.mapInArrow(assign, f"vec_id long, vector {kind}, first int, second int")
    counts = np.zeros((len(books[0]), len(books[1])), np.int64)
    for row in indexed.groupBy("first", "second").count().collect():
        counts[row[0], row[1]] = row[2]
    wanted = max(visit_share * counts.sum(), 2 * top)  # its own row and repeated ones aside, a query finds enough

    def visit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column("vector"))
            picked, firsts, seconds = [], [], []
            for i in range(batch.num_rows):
                near = [_squared(r[None], c)[0] for r, c in zip((rows[i, :half], rows[i, half:]), books)]
                by_first: dict[int, list[int]] = {}
                for a, b in cells_by_distance(*near, counts, wanted):
                    by_first.setdefault(a, []).append(b)
                picked += [i] * len(by_first)
                firsts += by_first.keys()
                seconds += by_first.values()
            kept = batch.take(pa.array(picked, pa.int64()))
            lists = [pa.array(firsts, pa.int32()), pa.array(seconds, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays([*kept.columns, *lists], ["query_id", "vector", "first", "seconds"])

    kind = queries.schema["vector"].dataType.simpleString()
    visits = queries.mapInArrow(visit, f"query_id long, vector {kind}, first int, seconds array<int>")
    groups = max(1, -(-queries.count() // BLOCK_ROWS))
    blocks = F.array(*[F.lit(max(1, -(-int(n) // BLOCK_ROWS))) for n in counts.sum(1)])
    per_first = F.get(blocks, F.col("first"))
    left = visits.withColumns(
        {"block": F.explode(F.sequence(F.lit(0), per_first - 1)), "part": F.pmod(F.xxhash64("query_id"), F.lit(groups)).cast("int")}
    )
    right = indexed.withColumns(
        {"block": F.pmod(F.xxhash64("vec_id"), per_first).cast("int"), "part": F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))}
    )
    keys = ["first", "block", "part"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(_search_block(top), FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def run_nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding, searched over all embeddings."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest_vectors(vectors.where(F.col("vec_id") % 100 == 0), vectors)
