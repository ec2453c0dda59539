"""Nearest neighbours by inner product, from tiles of a block matrix product.

Vectors are stored in blocks, each with a copy rounded to 8-bit integers.  A
tile multiplies a block of queries with a block of candidates in that form; the
products are whole numbers and exact.  The rounding error of a pair has a known
bound, so all pairs that might be among the nearest are kept, recomputed from
the original vectors in double precision and merged by a heap per query.  The
result is exact.

Every block of queries meets every block of candidates once, in a join on the
candidate block's number.  Blocks of candidates are dealt over the tasks once
and stay there; blocks of queries are sent to them.  A tile's result is ``k``
rows a query at most, so what is merged at the end is short whatever the blocks
hold.

Odd input: vectors that are null, zero, or hold null or non-finite numbers, and
rows without an id, take no part; only vectors of the same length are compared;
ties go to the smaller id; rows with the query's own id are no candidates.  Rows
that share an id are candidates each on its own; as queries they share one list
of the ``k`` best pairs, so a candidate can stand in it once for each of them.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from courtline.plans.workspace import run_folder

#: Rows of a block of queries and of candidates.
QUERY_ROWS = 512
CANDIDATE_ROWS = 8192
#: Candidates whose products are looked at together within a tile.
STRIP = 2048

_BLOCK = "block long, size int, ids binary, vectors binary"


def _blocks(vectors: DataFrame, key: str, vector: str, rows: int) -> DataFrame:
    """Usable vectors in blocks of ``rows`` at most: ``block, size`` (numbers
    in a vector), ``ids`` (int64) and ``vectors`` (float32 or float64)."""

    def run(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa
        from pyspark import TaskContext

        part, made = TaskContext.get().partitionId(), 0
        waiting: dict[int, list] = {}

        def block(size: int) -> pa.RecordBatch:
            nonlocal made
            ids, own = zip(*waiting.pop(size))
            made += 1
            values = [(part << 32) + made, size, np.array(ids, dtype=np.int64).tobytes(), np.array(own, dtype=np.float64).tobytes()]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, (pa.int64(), pa.int32(), pa.binary(), pa.binary()))], names)

        for batch in batches:
            for i, v in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                waiting.setdefault(len(v), []).append((i, v))
                if len(waiting[len(v)]) == rows:
                    yield block(len(v))
        for size in list(waiting):
            yield block(size)

    names = ["block", "size", "ids", "vectors"]
    v = F.col(vector)
    usable = (
        F.col(key).isNotNull()
        & F.coalesce(F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
        & F.exists(v, lambda x: x != 0)
    )
    return vectors.where(usable).select(F.col(key).cast("long"), v.cast("array<double>")).mapInArrow(run, _BLOCK)


def _rounded(vectors):
    """8-bit copies (as float32, which multiplies whole numbers of this size
    exactly), the step of each, and the sum of each one's absolute values."""
    import numpy as np

    step = np.abs(vectors).max(axis=1) / 127
    small = np.rint(vectors / step[:, None]).astype(np.int8)
    return small.astype(np.float32), step, np.abs(small.astype(np.int32)).sum(axis=1)


def nearest_in_tile(query_ids, queries, ids, candidates, k: int) -> list[tuple[int, float, int]]:
    """``(query id, score, id)`` of each query's ``k`` nearest candidates."""
    import numpy as np

    q, q_step, q_sum = _rounded(queries)
    c, c_step, c_sum = _rounded(candidates)
    size = queries.shape[1]
    heaps: list[list[tuple[float, int]]] = [[] for _ in query_ids]
    for low in range(0, len(ids), STRIP):
        part = slice(low, low + STRIP)
        steps = q_step[:, None] * c_step[None, part]
        product = (q @ c[part].T).astype(np.float64)
        # Each number is off by half a step at most; a little more covers the arithmetic.
        bound = (0.5 * (q_sum[:, None] + c_sum[None, part]) + 0.25 * size) * 1.0001 + 0.001
        most, least = (product + bound) * steps, (product - bound) * steps
        own_ids = ids[part]
        itself = query_ids[:, None] == own_ids[None, :]
        least[itself] = -np.inf
        sure = np.partition(least, -k, axis=1)[:, -k] if least.shape[1] > k else np.full(len(q), -np.inf)
        for i, heap in enumerate(heaps):
            floor = max(sure[i], heap[0][0]) if len(heap) == k else sure[i]
            some = np.flatnonzero((most[i] >= floor) & ~itself[i])
            scores = np.einsum("ij,j->i", candidates[low + some], queries[i], optimize=False)
            best = np.lexsort((own_ids[some], -scores))[:k]
            for s, j in zip(scores[best].tolist(), own_ids[some[best]].tolist()):
                if len(heap) < k:
                    heapq.heappush(heap, (s, -j))
                elif (s, -j) > heap[0]:
                    heapq.heapreplace(heap, (s, -j))
    return [(query, s, -j) for query, heap in zip(query_ids.tolist(), heaps) for s, j in heap]


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows of each row for which ``is_query`` holds:
    ``query_id, rank, <key>, score``, nearest first."""
    spark = vectors.sparkSession
    path = run_folder(spark, "vectors")
    _blocks(vectors, key, vector, CANDIDATE_ROWS).write.parquet(f"{path}/candidates")
    _blocks(vectors.where(is_query), key, vector, QUERY_ROWS).write.parquet(f"{path}/queries")
    candidates = spark.read.parquet(f"{path}/candidates")
    queries = spark.read.parquet(f"{path}/queries").toDF("query_block", "query_size", "query_ids", "query_vectors")

    def run(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            for size, ids, own, query_ids, asked in zip(*(c.to_pylist() for c in batch.columns)):
                found = nearest_in_tile(
                    np.frombuffer(query_ids, np.int64), np.frombuffer(asked).reshape(-1, size), np.frombuffer(ids, np.int64), np.frombuffer(own).reshape(-1, size), k
                )
                columns = zip(*found) if found else ([], [], [])
                types = (pa.int64(), pa.float64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["query_id", "score", "id"])

    # Each block of queries is sent to every block of candidates with vectors of its length.
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    blocks = candidates.groupBy("size").agg(F.collect_list("block").alias("blocks"))
    sent = queries.join(blocks, F.col("query_size") == F.col("size")).select(F.explode("blocks").alias("block"), "query_ids", "query_vectors")
    tiles = candidates.repartition(tasks, "block").join(sent.repartition(tasks, "block").hint("shuffle_hash"), "block")
    found = tiles.select("size", "ids", "vectors", "query_ids", "query_vectors").mapInArrow(run, "query_id long, score double, id long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")
