"""Nearest vectors by largest inner product: a block matrix join over int8 codes.

Queries and candidates are dealt to the rows and columns of a grid of tiles, and each tile is one
task's work. There, vectors are rounded to 8-bit integers. The product of two code matrices gives all
inner products of a tile at once, each with a bound on its rounding error. A pair is
computed again from the original vectors only if, at best, it could still be among its query's
nearest. Each query keeps its nearest in a heap, and the heaps of all tiles are merged in the end.
The result is exact: recall is 1.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmfold.llm.batches import runs

#: Bytes of original vectors on one side of a tile.
TILE_BYTES = 16 << 20
#: Fewest candidates of a tile: smaller inputs are not spread over more tasks than pay off.
TILE_ROWS = 1024
#: Rows on each side of a product that is held in memory, and pairs that are computed again at once.
CHUNK = 1024


def codes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Round each vector to integers from -127 to 127 times a scale.

    Returns codes, scales, lengths of the rounded vectors and lengths of what rounding took away.
    Codes are held as 32-bit floats, in which products of up to 1,000 of them add up exactly.
    """
    scales = np.maximum(np.abs(vectors).max(1) / 127, 1e-300)
    rounded = np.rint(vectors / scales[:, None])
    lost = vectors - rounded * scales[:, None]
    return rounded.astype(np.float32), scales, np.linalg.norm(rounded, axis=1) * scales, np.linalg.norm(lost, axis=1)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Multiply two code matrices exactly."""
    return sum((a[:, k:k + 1000] @ b[:, k:k + 1000].T).astype(np.float64) for k in range(0, a.shape[1], 1000))


def inner(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the inner product of each row of ``a`` with that of ``b``, added up in order, so equal vectors give equal values."""
    total = np.zeros(len(a))
    for k in range(a.shape[1]):
        total += a[:, k] * b[:, k]
    return total


def candidates(ids: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """Return the rows that can be among some query's nearest ``k``.

    Of equal vectors, these are the ones of the k + 1 smallest ids: ties go to smaller ids, so at least k copies
    other than the query come before any further one. Of rows that share an id, one counts.
    """
    whole = np.ascontiguousarray(vectors).view(f"V{vectors.itemsize * vectors.shape[1]}")[:, 0]
    _, same = np.unique(whole, return_inverse=True)
    order = np.lexsort((same, ids))
    order = order[np.diff(ids[order], prepend=ids[order[0]] - 1) != 0]
    order = order[np.lexsort((ids[order], same[order]))]
    first = np.flatnonzero(np.diff(same[order], prepend=-1))
    copies = np.arange(len(order)) - np.repeat(first, np.diff(first, append=len(order)))
    return order[copies <= k]


def nearest_in_tile(queries: tuple[np.ndarray, np.ndarray], rows: tuple[np.ndarray, np.ndarray], k: int) -> list[list[tuple[float, int]]]:
    """Return for each query its ``k`` nearest of ``rows`` as sorted ``(-score, id)``; both are ids and vectors."""
    query_ids, query_vectors = queries
    ids, vectors = rows
    heaps: list[list[tuple[float, int]]] = [[] for _ in query_ids]
    least = np.full(len(query_ids), -np.inf)
    query_codes, row_codes = codes(query_vectors), codes(vectors)
    for c in range(0, len(ids), CHUNK):
        code, scale, length, lost = (x[c:c + CHUNK] for x in row_codes)
        # Both the original vectors' products and these estimates are rounded a little, too.
        lost = lost + 1e-9 * length
        for q in range(0, len(query_ids), CHUNK):
            own_code, own_scale, own_length, own_lost = (x[q:q + CHUNK] for x in query_codes)
            about = _products(own_code, code) * own_scale[:, None] * scale
            error = own_lost[:, None] * length + (own_length + own_lost)[:, None] * lost
            about[query_ids[q:q + CHUNK, None] == ids[c:c + CHUNK]] = -np.inf
            bound = least[q:q + CHUNK]
            if c == 0 and len(code) > k:
                bound = np.maximum(bound, -np.partition(-(about - error), k - 1, 1)[:, k - 1])
            i, j = np.nonzero(~(about + error < bound[:, None]) & (about != -np.inf))
            for at in range(0, len(i), CHUNK * 64):
                x, y = i[at:at + CHUNK * 64] + q, j[at:at + CHUNK * 64] + c
                scores = inner(query_vectors[x], vectors[y])
                close = scores >= least[x]
                for n, score, other in zip(x[close].tolist(), scores[close].tolist(), (-ids[y[close]]).tolist(), strict=True):
                    heap = heaps[n]
                    if len(heap) < k:
                        heapq.heappush(heap, (score, other))
                    elif (score, other) > heap[0]:
                        heapq.heapreplace(heap, (score, other))
                for n in np.unique(x[close]).tolist():
                    if len(heaps[n]) == k:
                        least[n] = heaps[n][0][0]
    return [sorted((-score, -other) for score, other in heap) for heap in heaps]


def _side(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return ids and vectors of one side of a tile."""
    ids, vectors = (table.column(c).combine_chunks() for c in ("id", "vector"))
    flat = (vectors.chunk(0) if isinstance(vectors, pa.ChunkedArray) else vectors).flatten().to_numpy()
    return ids.to_numpy(), flat.reshape(len(ids), -1)


def _usable(df: DataFrame, key: str, vector: str) -> DataFrame:
    """Return ``id, vector, size`` of the rows whose vector has a direction and only finite components."""
    v = F.col(vector)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return df.filter(F.col(key).isNotNull() & finite & F.exists(v, lambda x: x != 0)).select(
        F.col(key).cast("bigint").alias("id"), v.alias("vector"), F.size(v).alias("size"))


def nearest(queries: DataFrame, rows: DataFrame, k: int, key: str = "vec_id", vector: str = "embedding",
            tile_bytes: int = TILE_BYTES) -> DataFrame:
    """Return ``query_id, rank, vec_id, score``: the ``k`` rows of largest inner product for each query, all if fewer.

    A query meets every row but those of its own id. Scores are inner products in double precision of the
    vectors as given; ties go to the smaller id. Vectors that are null, empty, zero or hold null or non-finite
    components take no part, nor do products that overflow. Vectors meet others of their own size only. Of rows that share an id, the
    one with the smallest bytes counts.
    """
    queries, rows = _usable(queries, key, vector), _usable(rows, key, vector)
    (_, query_size), (n, size) = (df.agg(F.count("*"), F.coalesce(F.sum(F.col("size") * (8 if "double" in dict(df.dtypes)["vector"] else 4)), F.lit(0))).first()
                                  for df in (queries, rows))
    tall = 1 + query_size // tile_bytes
    wide = max(1 + size // tile_bytes, min(rows.sparkSession.sparkContext.defaultParallelism, n // TILE_ROWS))

    def dealt(df: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        """Deal rows to the parts of one side of the grid, with a copy for each part of the other."""
        return df.withColumns({own: F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"), other: F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))})

    def tile(a: pa.Table, b: pa.Table) -> pa.Table:
        found = []
        if a.num_rows and b.num_rows:
            a, b = _side(a), _side(b)
            own = candidates(*a, len(a[0]))
            other = candidates(*b, k)
            ids = a[0][own]
            best = nearest_in_tile((ids, a[1][own].astype(np.float64)), (b[0][other], b[1][other].astype(np.float64)), k)
            found = [{"query_id": q, "ids": [i for _, i in x], "scores": [-s for s, _ in x]} for q, x in zip(ids.tolist(), best, strict=True)]
        return pa.Table.from_pylist(found, pa.schema([("query_id", pa.int64()), ("ids", pa.list_(pa.int64())), ("scores", pa.list_(pa.float64()))]))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Merge the sorted finds of a query's tiles."""
        for run in runs(batches, ["query_id"]):
            finds = [zip([-s for s in scores], ids, strict=True) for b in run for scores, ids in zip(b.column("scores").to_pylist(), b.column("ids").to_pylist(), strict=True)]
            best = [*islice(heapq.merge(*finds), k)]
            yield pa.RecordBatch.from_arrays([pa.array([run[0].column("query_id")[0].as_py()] * len(best), pa.int64()), pa.array(range(1, len(best) + 1), pa.int32()),
                                              pa.array([i for _, i in best], pa.int64()), pa.array([-s for s, _ in best], pa.float64())], ["query_id", "rank", "vec_id", "score"])

    grid = ["size", "down", "across"]
    tiles = (dealt(queries, "down", tall, "across", wide).groupBy(*grid)
             .cogroup(dealt(rows, "across", wide, "down", tall).groupBy(*grid))
             .applyInArrow(tile, "query_id bigint, ids array<bigint>, scores array<double>"))
    return (tiles.repartition("query_id").sortWithinPartitions("query_id")
            .mapInArrow(merge, "query_id bigint, rank int, vec_id bigint, score double"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest embeddings of every one whose id is divisible by 20."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest(rows.filter("vec_id % 20 = 0"), rows, k=20)
