"""Packing of tokenized documents into few training sequences of fixed capacity.

Documents are cut into pieces of at most ``capacity`` tokens.  How pieces
share sequences depends on their lengths alone, and there are no more lengths
than the capacity.  So the pieces are counted by length, the packing is worked
out on those counts (the same small work for any corpus), and each piece then
finds its place by its rank among the pieces of its length.

Pieces longer than a third of the capacity are matched first: each takes the
longest partner that still fits, two at most in a sequence.  Shorter ones go,
longest first, where the least room is left.

Odd input: null and empty texts give one piece with the end id alone;
repeated rows are packed each on its own; an empty table gives no sequences.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from courtline.llm.tokens import PartEncoder, read_tokenizer
from courtline.plans.workspace import run_folder


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go.

    Rows ``(length, first_rank, per_sequence, first_sequence, offset)``: from
    ``first_rank`` on, ``per_sequence`` pieces of that length stand one after
    another at ``offset`` in ``first_sequence``, as many in the next, and so on
    up to the next row of the same length."""
    left = {n: c for n, c in counts.items() if c}
    placed = dict.fromkeys(left, 0)
    runs: list[tuple[int, int, int, int, int]] = []
    gaps: list[int] = []  # sorted free rooms that some open sequences have
    groups: dict[int, list[tuple[int, int]]] = {}  # by free room: (first sequence, how many)
    made = 0

    def put(length: int, sequences: int, each: int, first: int, offset: int) -> None:
        runs.append((length, placed[length], each, first, offset))
        placed[length] += sequences * each
        left[length] -= sequences * each

    def leave(room: int, first: int, sequences: int) -> None:
        if room and sequences:
            if not groups.get(room):
                insort(gaps, room)
            groups.setdefault(room, []).append((first, sequences))

    large = sorted(n for n in left if 3 * n > capacity)
    for length in reversed(large):
        while left[length]:
            fits = [n for n in large[: bisect_left(large, min(capacity - length, length) + 1)] if left[n] > (n == length)]
            partner = fits[-1] if fits else 0
            if partner == length:
                n = left[length] // 2
                put(length, n, 2, made, 0)
            else:
                n = min(left[length], left[partner]) if partner else left[length]
                put(length, n, 1, made, 0)
                if partner:
                    put(partner, n, 1, made, length)
            leave(capacity - length - partner, made, n)
            made += n

    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                room, first, n = capacity, made, -(-left[length] // (capacity // length))
                made += n
            else:
                room = gaps[at]
                first, n = groups[room].pop()
                if not groups[room]:
                    gaps.pop(at)
            each = room // length
            full = min(n, left[length] // each)
            if full:
                put(length, full, each, first, capacity - room)
                leave(room - each * length, first, full)
            rest = left[length] if full < n else 0
            if rest:
                put(length, 1, rest, first + full, capacity - room)
                leave(room - rest * length, first + full, 1)
            leave(room, first + full + bool(rest), n - full - bool(rest))
    return runs


def cut(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, key: str, text: str, spaced: bool) -> DataFrame:
    """Tokenized pieces: ``key, piece, start, length, ids`` (little-endian
    unsigned 32-bit), with the task's number ``part`` and ``nth``, the piece's
    place among those of its length in that task."""
    model = read_tokenizer(docs.sparkSession, tokenizer)
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa
        from pyspark import TaskContext

        encoder, part = PartEncoder.of(model, spaced), TaskContext.get().partitionId()
        seen = [0] * (capacity + 1)
        for batch in batches:
            for low in range(0, batch.num_rows, 1000):
                some = batch.slice(low, 1000)
                rows, source = [], []
                for i, ids in enumerate(encoder.encode(some.column(1).to_pylist())):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[at : at + 4 * capacity]
                        n = len(own) // 4
                        rows.append((piece, at // 4, n, own, part, seen[n]))
                        seen[n] += 1
                        source.append(i)
                types = (pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64())
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays([some.column(0).take(pa.array(source)), *columns], names)

    names = [key, "piece", "start", "length", "ids", "part", "nth"]
    kind = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, piece int, start long, length long, ids binary, part long, nth long"
    return docs.select(key, text).mapInArrow(run, schema)


def pack(
    docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1, key: str = "doc_id", text: str = "text", spaced: bool = False
) -> DataFrame:
    """One row per piece: ``key, piece, start, length, ids, ids_crc32,
    sequence_id, offset``.

    Grouping the pieces by ``sequence_id`` and joining their ``ids`` by
    ``offset`` gives the sequences.  The tokenized pieces are written once;
    what follows reads their lengths only, unless the ids are asked for."""
    spark = docs.sparkSession
    path = run_folder(spark, "pieces")
    cut(docs, tokenizer, capacity, end_id, key, text, spaced).write.parquet(path)
    pieces = spark.read.parquet(path)

    by_part = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # capacity rows at most
    runs = sorted(plan_sequences(counts, capacity))

    @F.pandas_udf("struct<sequence_id: long, offset: long>")
    def place(length, rank):
        import numpy as np
        import pandas as pd

        table = np.array(runs, dtype=np.int64).reshape(-1, 5)
        lengths, ranks = length.to_numpy(), rank.to_numpy()
        # Runs are sorted by length and first rank; both fit one number.
        row = np.searchsorted((table[:, 0] << 48) + table[:, 1], (lengths << 48) + ranks, side="right") - 1
        _, first_rank, each, sequence, offset = table[row].T
        nth = ranks - first_rank
        return pd.DataFrame({"sequence_id": sequence + nth // each, "offset": offset + nth % each * lengths})

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = by_part.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return (
        pieces.withColumn("ids_crc32", F.crc32("ids"))
        .join(before, ["part", "length"])
        .withColumn("at", place("length", F.col("before") + F.col("nth")))
        .select(key, "piece", "start", "length", "ids", "ids_crc32", "at.sequence_id", "at.offset")
    )
