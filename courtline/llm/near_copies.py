"""Classes of documents that are copies or near copies of one another.

Two documents are linked if their sets of five-word shingles have a Jaccard
similarity of 0.8 or more; a class is what links connect.

1. Texts with equal words are one text from here on.
2. Each text gets a ProbMinHash signature.  A shingle that stands ``w`` times
   sends arrivals at rate ``w`` from a Poisson process of its own, each to a
   random register; a register keeps the shingle that came first.  Two
   registers agree with the probability Jaccard similarity of the texts, which
   counts repeats.  Links are defined on sets, so a text that repeats a shingle
   gets a second signature, in which each different shingle stands once.
   Arrivals later than a text's last register filled can't matter, so few
   shingles need more than one.
3. Texts that agree on a whole band of registers are candidates.
4. Candidates are verified on their full shingle sets.  In a band's bucket all
   texts are compared with one of them; those that end up in one class need no
   further comparison.  16 more follow, then 256, and so on, until a bucket is
   one class or all its texts have had their turn.  So a large group of
   copies costs a few comparisons a text, and no link between classes is left
   out.  Each text has an odd sketch: bit ``i`` tells whether an odd number of
   its shingles fall on ``i``.  Two sets differ in at least as many shingles as
   their sketches do in bits, so most pairs that aren't similar enough, as among
   many variants of one template, are told apart without their shingles.

With 30 bands of 6 registers, a pair whose sets have a similarity of 0.8 meets
in some band with a probability of 0.9998, however often passages repeat.

Odd input: documents without a word are alone in their class; texts of fewer
than five words have one shingle, the whole text; rows with equal ids are one
document; rows without an id have no class; an empty table gives no classes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from courtline.plans.workspace import run_folder

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 30, 6
#: Buckets of so many texts are compared pair by pair at once.
SMALL = 4
#: Bits of an odd sketch, in 64-bit words.
SKETCH_WORDS = 16
#: Texts hashed together, and their bytes.
BLOCK_DOCS, BLOCK_BYTES = 256, 1 << 20

_ODD = 0x9E3779B97F4A7C15
_BASE = 0xD1342543DE82EF95


def _mix(x):
    """Spread 64-bit numbers evenly (the finalizer of splitmix64)."""
    import numpy as np

    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(n: int):
    """The first ``n`` powers of ``_BASE`` and of its inverse, modulo 2**64."""
    import numpy as np

    found = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        factors = np.full(n, base, dtype=np.uint64)
        factors[0] = 1
        found.append(np.cumprod(factors, dtype=np.uint64))
    return found


def word_hashes(texts: list[bytes]):
    """Hashes of all words of ``texts``, and how many each text has.

    A word's hash is the difference of two running sums over the bytes, scaled
    back by its place, so all words are hashed at once."""
    import numpy as np

    data = np.frombuffer(b" " + b" ".join(texts) + b" ", dtype=np.uint8)
    gap = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.diff(gap.astype(np.int8))
    starts, ends = np.flatnonzero(edges == -1) + 1, np.flatnonzero(edges == 1) + 1
    power, back = _powers(1 << (len(data) - 1).bit_length())
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[: len(data)], dtype=np.uint64)])
    limits = np.cumsum([0] + [len(t) + 1 for t in texts]) + 1
    return _mix((sums[ends] - sums[starts]) * back[starts]), np.diff(np.searchsorted(starts, limits))


def shingles(texts: list[bytes]) -> list:
    """Each text's shingle hashes, in order and with repeats."""
    import numpy as np

    words, sizes = word_hashes(texts)
    hashes = words[: max(len(words) - SHINGLE + 1, 0)]
    for i in range(1, SHINGLE):
        hashes = _mix(hashes * np.uint64(_ODD) + words[i : i + len(hashes)])
    found, at = [], 0
    for n in sizes.tolist():
        if n >= SHINGLE or not n:
            found.append(hashes[at : at + max(n - SHINGLE + 1, 0)])
        else:
            whole = words[at : at + 1]
            for i in range(1, n):
                whole = _mix(whole * np.uint64(_ODD) + words[at + i : at + i + 1])
            found.append(whole)
        at += n
    return found


def signatures(elements: list, weights: list, registers: int):
    """ProbMinHash: for each weighted set the element that reached each
    register first.  All sets of a block go through the arrivals together."""
    import numpy as np

    n = len(elements)
    owner = np.repeat(np.arange(n), [len(e) for e in elements])
    element = np.concatenate(elements)
    weight = np.concatenate(weights).astype(np.float64)
    first = np.full(n * registers, np.inf)
    winner = np.zeros(n * registers, dtype=np.uint64)
    time, seed = np.zeros(len(element)), element
    while len(element):
        seed = _mix(seed + np.uint64(_ODD))
        time = time - np.log(((seed >> np.uint64(24)).astype(np.float64) + 0.5) / (1 << 40)) / weight
        register = owner * registers + (((seed & np.uint64(0xFFFFFF)) * np.uint64(registers)) >> np.uint64(24)).astype(np.int64)
        early = np.flatnonzero(time < first[register])
        early = early[np.argsort(-time[early], kind="stable")]  # of several for one register the first comes last and stays
        first[register[early]], winner[register[early]] = time[early], element[early]
        alive = time < first.reshape(n, registers).max(axis=1)[owner]
        owner, element, weight, time, seed = owner[alive], element[alive], weight[alive], time[alive], seed[alive]
    return winner.reshape(n, registers)


def _blocks(keys: list, texts: list[str | None]) -> Iterator[tuple[list, list[bytes]]]:
    """Ids and texts in blocks of bounded size; a longer text is a block."""
    own: list = []
    held: list[bytes] = []
    size = 0
    for key, text in zip(keys, texts):
        data = (text or "").encode("utf-8", "surrogatepass")
        if held and (len(held) == BLOCK_DOCS or size + len(data) > BLOCK_BYTES):
            yield own, held
            own, held, size = [], [], 0
        own.append(key)
        held.append(data)
        size += len(data)
    if held:
        yield own, held


def _sketch(batches: Iterator) -> Iterator:
    """``id``, two 64-bit hashes of all words (null without a word), ``bands``."""
    import numpy as np
    import pyarrow as pa

    schema = pa.schema([("id", pa.int64()), ("a", pa.int64()), ("b", pa.int64()), ("bands", pa.list_(pa.int64()))])
    for batch in batches:
        for ids, texts in _blocks(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            found = list(zip(ids, shingles(texts)))
            if rest := [i for i, s in found if not len(s)]:
                yield pa.RecordBatch.from_arrays([pa.array(rest, pa.int64()), *(pa.nulls(len(rest), f.type) for f in list(schema)[1:])], schema=schema)
            own = [(i, s) for i, s in found if len(s)]
            if not own:
                continue
            counted = [np.unique(s, return_counts=True) for _, s in own]
            # Without repeats both signatures are the same, so one will do.
            repeats = [i for i, (_, w) in enumerate(counted) if w.max() > 1]
            sets = [(counted[i][0], np.ones(len(counted[i][0]))) for i in repeats]
            winners = signatures(*zip(*counted, *sets), BANDS * ROWS).reshape(-1, BANDS, ROWS)
            band = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), winners.shape[:2])
            for i in range(ROWS):
                band = _mix(band * np.uint64(_ODD) + winners[:, :, i])
            owner = np.concatenate([np.arange(len(own)), np.array(repeats, dtype=np.int64)])
            band = band[np.argsort(owner, kind="stable")]
            ends = np.cumsum([0, *(np.bincount(owner) * BANDS)])
            # Shingles in order tell texts apart; place-dependent factors keep the order.
            place = [np.arange(1, len(s) + 1, dtype=np.uint64) for _, s in own]
            a = [int(_mix(s + p * np.uint64(_ODD)).sum(dtype=np.uint64)) for (_, s), p in zip(own, place)]
            b = [int(_mix(s ^ (p * np.uint64(_BASE))).sum(dtype=np.uint64)) for (_, s), p in zip(own, place)]
            columns = [
                pa.array([i for i, _ in own], pa.int64()),
                pa.array(np.array(a, dtype=np.uint64).view(np.int64)),
                pa.array(np.array(b, dtype=np.uint64).view(np.int64)),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(band.reshape(-1).view(np.int64))),
            ]
            yield pa.RecordBatch.from_arrays(columns, schema=schema)


def _shingle_sets(batches: Iterator) -> Iterator:
    """``id``, its different ``shingles`` and their ``odd`` sketch."""
    import numpy as np
    import pyarrow as pa

    bits = 64 * SKETCH_WORDS
    for batch in batches:
        for ids, texts in _blocks(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            sets = [np.unique(s) for s in shingles(texts)]
            odd = [np.packbits(np.bincount((s % np.uint64(bits)).astype(np.int64), minlength=bits) & 1).view(np.int64) for s in sets]
            lists = [pa.array(x, pa.list_(pa.int64())) for x in ([s.view(np.int64) for s in sets], odd)]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), *lists], ["id", "shingles", "odd"])


class _Tables:
    """Tables written to the run's shared folder and read back: they cut the
    lineage, survive lost executors and have known sizes."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark, self.folder, self.n = spark, run_folder(spark, "near-copies"), 0

    def keep(self, df: DataFrame) -> DataFrame:
        self.n += 1
        path = f"{self.folder}/{self.n}"
        df.write.parquet(path)
        return self.spark.read.parquet(path)


def connect(tables: _Tables, labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` (``id, label``) after joining the classes that ``links``
    (``x, y``, two labels) connect.

    Each class moves to the neighbour, or itself, that a hash ranks first.
    The ranking is random in effect, so long chains shrink by a constant share
    a round as well."""
    links = tables.keep(links.where("x <> y").distinct())
    rank = lambda c: F.struct(F.xxhash64(c).alias("h"), F.col(c).alias("to"))
    while not links.isEmpty():
        both = links.union(links.select("y", "x"))
        moves = tables.keep(both.groupBy(F.col("x").alias("old")).agg(F.least(F.min(rank("y")), F.first(rank("x")))["to"].alias("new")))
        new_x, new_y = moves.toDF("x", "new_x"), moves.toDF("y", "new_y")
        links = tables.keep(links.join(new_x, "x").join(new_y, "y").select(F.col("new_x").alias("x"), F.col("new_y").alias("y")).where("x <> y").distinct())
        labels = tables.keep(labels.join(moves, labels["label"] == moves["old"], "left").select("id", F.coalesce("new", "label").alias("label")))
    return labels


def _may_be_alike() -> Column:
    """False only for texts (``size, odd`` and ``x_size, x_odd``) whose sketches
    differ in more bits than similar sets can differ in shingles."""
    differ = sum((F.bit_count(F.col("odd")[i].bitwiseXOR(F.col("x_odd")[i])) for i in range(SKETCH_WORDS)), F.lit(0))
    return differ * (1 + SIMILARITY) <= (F.col("size") + F.col("x_size")) * (1 - SIMILARITY) + 1e-6


def _alike(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` (``x, y`` with their labels) that are similar enough."""
    left, right = sets.toDF("x", "x_set"), sets.toDF("y", "y_set")
    common = F.size(F.array_intersect("x_set", "y_set"))
    sized = pairs.join(left, "x").join(right, "y").withColumn("common", common)
    return sized.where(F.col("common") >= SIMILARITY * (F.size("x_set") + F.size("y_set") - F.col("common"))).select("x_label", "y_label")


def classes(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``<key>`` and ``class_id``, the smallest id of its class, for each document."""
    tables = _Tables(docs.sparkSession)
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).where("id IS NOT NULL")
    sketches = tables.keep(texts.mapInArrow(_sketch, "id long, a long, b long, bands array<long>"))

    # Equal texts, and one document to stand for each.
    equal = tables.keep(sketches.where("a IS NOT NULL").groupBy("a", "b").agg(F.min("id").alias("first_id")))
    single = sketches.join(equal.select(F.col("first_id").alias("id")).distinct(), "id", "left_semi")
    entries = tables.keep(single.select(F.explode("bands").alias("bucket"), "id").distinct())
    shared = entries.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    members = tables.keep(entries.join(shared, "bucket").select("bucket", "id"))
    labels = tables.keep(members.select("id", F.col("id").alias("label")).distinct())
    candidates = texts.join(labels.select("id"), "id", "left_semi").dropDuplicates(["id"])
    sets = tables.keep(candidates.mapInArrow(_shingle_sets, "id long, shingles array<long>, odd array<long>"))
    members = tables.keep(members.join(sets.select("id", F.size("shingles").alias("size"), "odd"), "id"))
    sets = sets.select("id", "shingles")

    turn = 0
    while True:
        placed = members.join(labels, "id")
        apart = placed.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.count("*").alias("n")).where("low <> high")
        order = Window.partitionBy("bucket").orderBy(F.xxhash64("id", F.lit(turn)), "id")
        members = placed.join(apart.select("bucket", "n"), "bucket").withColumn("nth", F.row_number().over(order))
        members = tables.keep(members)
        if members.isEmpty():
            break
        # So many texts of each open bucket are compared with all others in it and are then done.
        done = F.when(F.col("n") <= SMALL, F.col("n")).otherwise(16**turn)
        first = members.where(F.col("nth") <= done).select("bucket", *(F.col(a).alias(b) for a, b in (("id", "x"), ("label", "x_label"), ("size", "x_size"), ("odd", "x_odd"))))
        pairs = members.join(first, "bucket").where("label <> x_label").where(_may_be_alike())
        pairs = pairs.select(F.least("x", "id").alias("x"), F.greatest("x", "id").alias("y"), F.least("x_label", "label").alias("x_label"), F.greatest("x_label", "label").alias("y_label"))
        labels = connect(tables, labels, _alike(pairs.distinct(), sets).toDF("x", "y"))
        members = members.where(F.col("nth") > done).select("bucket", "id", "size", "odd")
        turn += 1

    lowest = labels.groupBy("label").agg(F.min("id").alias("class_id"))
    near = labels.join(lowest, "label").select(F.col("id").alias("first_id"), "class_id")
    by_text = equal.join(near, "first_id", "left").select("a", "b", F.coalesce("class_id", "first_id").alias("class_id"))
    return sketches.join(by_text, ["a", "b"], "left").select(F.col("id").alias(key), F.coalesce("class_id", "id").alias("class_id"))


def keep_one(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each class, that with the smallest id;
    rows without an id stay."""
    others = classes(docs, key, text).where(F.col("class_id") != F.col(key)).select(key).distinct()
    return docs.join(others, key, "left_anti")
