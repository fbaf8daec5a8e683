"""Exact search for the vectors with the highest inner product, by a table of distances to pivots.

The inner product of a query and a vector follows from their lengths and their distance: the closer,
the higher. Distances to a set of pivots are worked out once for each vector. By the triangle
inequality, each pivot gives a lower bound on the distance from a query to a vector without touching
the vector itself, and the largest of them gives an upper bound on the product. Vectors are evaluated in
the order of that bound, until no bound reaches the scores found.

All queries meet all vectors, in blocks of at most about ``BLOCK_ROWS`` each. Pivots come from at most
``SAMPLE_ROWS`` vectors; they steer the order, not the result.

Odd rows: null and empty vectors, those with null components and rows without an id take no part, as query
or candidate. All others must have one length, and products must fit 64 bits. Of rows that share an id
one counts, the smallest vector. A query's own id is no candidate.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_insights.sources.tables import read_table

SAMPLE_ROWS = 10_000
BLOCK_ROWS = 20_000
FIRST_LOOK = 500  # vectors evaluated before the first comparison with the bounds


def _rows(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids in order and their vectors, each id once."""
    ids = table["vec_id"].to_numpy()
    flat = table["vector"].combine_chunks()
    flat = pa.concat_arrays(flat.chunks) if isinstance(flat, pa.ChunkedArray) else flat
    vectors = flat.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(ids), -1)
    if len(np.unique(ids)) < len(ids):
        order = np.lexsort((*vectors.T[::-1], ids))
        ids, vectors = ids[order], vectors[order]
    ids, first = np.unique(ids, return_index=True)
    return ids, vectors[first]


def distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distance of every vector to every pivot."""
    rows, points = vectors.astype(float), pivots.astype(float)
    return np.sqrt(np.maximum((rows**2).sum(1)[:, None] + (points**2).sum(1) - 2 * rows @ points.T, 0))


def choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Vectors far from each other: each next one is the farthest from those chosen."""
    chosen, nearest = [0], np.full(len(sample), np.inf)
    while len(chosen) < min(count, len(sample)):
        nearest = np.minimum(nearest, distances(sample, sample[chosen[-1:]])[:, 0])
        chosen.append(int(nearest.argmax()))
    return sample[chosen]


def best_products(query: np.ndarray, vectors: np.ndarray, bounds: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the ``top`` vectors, ties to the smaller place, looking at no more vectors than the bounds ask for."""
    order = np.argsort(-bounds, kind="stable")
    places, scores = np.empty(0, np.int64), np.empty(0, np.int64)
    start, stop = 0, FIRST_LOOK
    while start < len(order) and (len(scores) < top or bounds[order[start]] >= scores[-1]):
        seen = order[start:stop]
        places, scores = np.append(places, seen), np.append(scores, vectors[seen] @ query)
        best = np.lexsort((places, -scores))[:top]
        places, scores = places[best], scores[best]
        start, stop = stop, 2 * stop
    return places, scores


def highest_products(queries: DataFrame, vectors: DataFrame, top: int = 5, pivots: int = 32) -> DataFrame:
    """The ``top`` vectors of each query by inner product: ``query_id, rank, vec_id, score``.

    Both inputs hold ``vec_id`` and a ``vector`` of whole numbers. Ties go to the smaller id.
    """
    usable = F.col("vec_id").isNotNull() & (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull())
    queries, vectors = (rows.where(usable).select("vec_id", F.col("vector").cast("array<bigint>").alias("vector")) for rows in (queries, vectors))
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toArrow()
    points = choose_pivots(_rows(sample)[1], pivots) if sample.num_rows else np.empty((0, 0))

    def search(key: tuple, asked: pa.Table, rows: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = [(np.empty(0, np.int64),) * 3]
        if asked.num_rows and rows.num_rows:
            (own, questions), (ids, block) = _rows(asked), _rows(rows)
            table, lengths = distances(block, points), (block.astype(float) ** 2).sum(1)
            for query_id, query, to_pivots in zip(own, questions, distances(questions, points)):
                size = float((query.astype(float) ** 2).sum())
                least = np.abs(table - to_pivots).max(1)
                bounds = (size + lengths - least**2) / 2 + 1e-6 * (1 + size + lengths)  # room for rounding
                places, scores = best_products(query, block, np.where(ids == query_id, -np.inf, bounds), top + 1)
                other = ids[places] != query_id
                places, scores = places[other][:top], scores[other][:top]
                found.append((np.full(len(places), query_id), ids[places], scores))
        return pa.table([np.concatenate(column) for column in zip(*found)], ["query_id", "vec_id", "score"])

    blocks, groups = (max(1, -(-rows.count() // BLOCK_ROWS)) for rows in (vectors, queries))
    deal = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    left = queries.withColumns({"part": deal(groups), "block": every(blocks)})
    right = vectors.withColumns({"block": deal(blocks), "part": every(groups)})
    keys = ["block", "part"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def run_highest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest products of every fiftieth embedding with all others, in steps of 1/256."""
    rows = read_table(spark, data_dir, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.when(finite, F.transform("embedding", lambda x: F.floor(256 * x.cast("double"))))
    vectors = rows.select("vec_id", steps.alias("vector"))
    return highest_products(vectors.where(F.col("vec_id") % 50 == 0), vectors)
