"""Documents drawn by importance, so that the drawn ones read like a target set.

A text's features are its runs of up to ``order`` words, each known by the
bucket that its CRC-32 falls in.  A bucket gains by how much more frequent it is
in the target texts than in the documents; a document weighs the sum of its
features' gains.  Weights are disturbed by Gumbel noise, derived from a seed and
the document's id, and the highest scores are drawn.  That samples without
replacement in proportion to importance, and again gives the same draw.

A batch's texts are joined by separators and searched by one regular
expression; the offsets of the documents then tell whose each word is, and runs
that reach from one document into the next are masked.

What leaves a task are bucket counts, so both passes over the texts are without
a shuffle of text.  The draw ranks documents by ranges of their scores and
holds no list of them anywhere.

Odd input: a null or empty text has no features and weighs 0; a null id counts
as an empty one; rows with equal ids are ranked one after another; without
target texts every gain follows from the documents alone; an empty table gives
no rows.  Other columns are carried in ``doc``.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.window import Window

from courtline.plans.workspace import run_folder

#: Letters, digits and everything outside ASCII make words.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
SEPARATOR = b"\n"
#: Bytes of text searched at once; a longer text is a batch of its own.
BATCH_BYTES = 1 << 20


def batches_of(texts: list[bytes | None]) -> Iterator[list[bytes]]:
    """The texts in order, in batches of bounded size; null counts as empty."""
    held: list[bytes] = []
    size = 0
    for text in texts:
        text = text or b""
        if held and size + len(text) > BATCH_BYTES:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held


def _runs(joined: bytes, order: int) -> Iterator[tuple[int, ...]]:
    """For each word its offset and the CRC-32 of every run that ends with it,
    the shortest first.  A run's words are joined by one space."""
    before: list[int] = []
    for found in _WORD.finditer(joined):
        word = found[0]
        ending = [crc32(word)]
        if before:
            spaced = b" " + word
            ending += [crc32(spaced, run) for run in before]
        yield (found.start(), *ending, *[0] * (order - len(ending)))
        before = ending[: order - 1]


def features(texts: list[bytes], order: int, buckets: int):
    """Each feature's text (by its place in the batch) and bucket, and the
    number of words of each text."""
    import numpy as np

    joined = SEPARATOR.join(texts).lower()
    runs = np.fromiter(_runs(joined, order), dtype=np.dtype((np.int64, order + 1)))
    limits = np.cumsum([len(t) + len(SEPARATOR) for t in texts])
    owner = np.searchsorted(limits, runs[:, 0], side="right")
    owners, found = [], []
    for n in range(order):
        whole = owner[n:] == owner[: max(len(owner) - n, 0)]
        owners.append(owner[n:][whole])
        found.append(runs[n:, n + 1][whole] % buckets)
    return np.concatenate(owners), np.concatenate(found), np.bincount(owner, minlength=len(texts))


def bucket_counts(docs: DataFrame, text: str, order: int, buckets: int) -> list[int]:
    """How many features of all texts fall in each bucket.

    ``buckets`` bounds what a task returns and what the driver gets."""

    def count(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for texts in batches_of(batch.column(0).to_pylist()):
                total += np.bincount(features(texts, order, buckets)[1], minlength=buckets)
        full = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(total[full])], ["bucket", "n"])

    parts = docs.select(F.col(text).cast("binary")).mapInArrow(count, "bucket long, n long")
    counts = [0] * buckets
    for row in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def gains(source: list[int], target: list[int]) -> list[int]:
    """What a feature of each bucket adds to a document's weight: 1000 times
    the logarithm of its smoothed share in the target by that in the source."""
    all_source, all_target = float(sum(source) + len(source)), float(sum(target) + len(target))
    return [math.floor(1000 * math.log(((t + 1) * all_source) / ((s + 1) * all_target))) for s, t in zip(source, target, strict=True)]


def weigh(docs: DataFrame, gain: list[int], key: str, text: str, order: int) -> DataFrame:
    """``doc``, ``id``, ``n_words``, ``n_features`` and ``weight`` of each document."""

    def run(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        value = np.array(gain, dtype=np.int64)
        for batch in batches:
            words, sizes, weights = [], [], []
            for texts in batches_of(batch.column("text").to_pylist()):
                owner, bucket, n_words = features(texts, order, len(gain))
                words.append(n_words)
                sizes.append(np.bincount(owner, minlength=len(texts)))
                # Sums of whole numbers below 2**53 are exact in doubles.
                weights.append(np.bincount(owner, weights=value[bucket], minlength=len(texts)).astype(np.int64))
            numbers = [pa.array(np.concatenate(x) if x else [], pa.int64()) for x in (words, sizes, weights)]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), batch.column("id"), *numbers], ["doc", "id", "n_words", "n_features", "weight"])

    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text]).alias("doc")
    given = docs.select(rest, F.col(key).alias("id"), F.col(text).cast("binary").alias("text"))
    numbers = [StructField(c, LongType()) for c in ("n_words", "n_features", "weight")]
    return given.mapInArrow(run, StructType([given.schema["doc"], given.schema["id"], *numbers]))


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    order: int = 2,
    buckets: int = 10_000,
    min_words: int = 20,
    seed: int = 2024,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """``doc`` (each document without its text), ``n_words``, ``n_features``,
    ``weight``, ``score`` and ``rank``.

    Of the documents with ``min_words`` words or more, ``percent`` are drawn;
    ``rank`` counts them from the highest score on and is null for the rest."""
    spark = docs.sparkSession
    folder = run_folder(spark, "importance")
    gain = gains(bucket_counts(docs, text, order, buckets), bucket_counts(target, text, order, buckets))

    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(hashed, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-1000 * F.log(-F.log(chance)))
    scored = weigh(docs, gain, key, text, order).select(
        "*", (F.col("weight") + noise).alias("score"), (F.col("n_words") >= min_words).alias("eligible"), F.monotonically_increasing_id().alias("row")
    )
    scored.write.parquet(f"{folder}/scored")
    scored = spark.read.parquet(f"{folder}/scored")
    drawn = scored.where("eligible").count() * percent // 100

    # Sorted across the cluster, a row's number tells its range and its place there.
    order_by = [F.desc("eligible"), F.desc("score"), F.asc("id"), F.asc("row")]
    ranged = scored.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    ranged.withColumn("at", F.monotonically_increasing_id()).write.parquet(f"{folder}/sorted")
    placed = spark.read.parquet(f"{folder}/sorted").withColumn("part", F.shiftright("at", 33))
    # One row for each range, however many documents it holds.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    rank = F.col("before") + F.col("at").bitwiseAND((1 << 33) - 1) + 1
    return placed.join(before, "part").select(
        "doc", "n_words", "n_features", "weight", "score", F.when(F.col("eligible") & (rank <= drawn), rank).alias("rank")
    )
