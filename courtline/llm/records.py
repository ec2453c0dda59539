"""Token ids in length-delimited binary record files, with an index for shuffled reads.

A record file is a run of frames::

    length   uint64   bytes of the payload
    check    uint32   masked CRC-32 of the eight length bytes
    payload  ...      one document: uint8 has_id, int64 id, then its token ids
    check    uint32   masked CRC-32 of the payload

All numbers are little-endian.  Ids take two bytes if the vocabulary has at
most 65,536 tokens, else four.  Documents stand in ascending order of their
id, within a file and from file to file.  The index is a Parquet table with
one row per record (id, file, byte offset, bytes of a token id), so records can be
fetched by id, in any order, without scanning the files.

Each task writes a file of its own under a new name and reports it in the
index.  A file left by a task that was lost or run twice is in no index, so it
is never read.

Odd input: null and empty texts give a record with the end id alone; a null id
comes first; rows with equal ids all stay; an empty table gives no records.
"""

from __future__ import annotations

import json
import struct
import zlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType
from pyspark.sql.window import Window

from courtline.llm.tokens import PartEncoder, read_tokenizer

#: Up to so many tokens, an id takes two bytes.
SHORT_IDS = 1 << 16


def masked(data: bytes) -> int:
    """CRC-32, rotated and shifted so that data holding checksums of itself
    still gets a useful one."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    size = struct.pack("<Q", len(payload))
    return b"".join((size, struct.pack("<I", masked(size)), payload, struct.pack("<I", masked(payload))))


def unframe(stream) -> Iterator[bytes]:
    """The payloads of an open record file; a damaged frame is an error."""
    while head := stream.read(12):
        size, check = struct.unpack("<QI", head)
        if masked(head[:8]) != check:
            raise ValueError("a record's length is damaged")
        payload, check = stream.read(size), stream.read(4)
        if len(payload) != size or struct.pack("<I", masked(payload)) != check:
            raise ValueError("a record's payload is damaged")
        yield payload


def _open(folder: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(folder)


def write_records(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0, key: str = "doc_id", text: str = "text", spaced: bool = True
) -> None:
    """Encode every text and write ``folder/files`` and ``folder/index``.

    ``folder`` must be new and open to all executors."""
    model = read_tokenizer(docs.sparkSession, tokenizer)
    width = 2 if len(json.loads(model)["model"]["vocab"]) <= SHORT_IDS else 4
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator) -> Iterator:
        import uuid

        import numpy as np
        import pyarrow as pa
        from pyspark import TaskContext

        encoder, part = PartEncoder.of(model, spaced), TaskContext.get().partitionId()
        store, root = _open(folder)
        store.create_dir(f"{root}/files")
        name, at, nth, out = f"{part:06d}-{uuid.uuid4().hex}.records", 0, 0, None
        for batch in batches:
            for low in range(0, batch.num_rows, 1000):
                keys = batch.column(0).slice(low, 1000).to_pylist()
                rows = []
                for k, ids in zip(keys, encoder.encode(batch.column(1).slice(low, 1000).to_pylist())):
                    ids = np.frombuffer(ids + end, dtype="<u4")
                    data = frame(struct.pack("<Bq", k is not None, k or 0) + ids.astype(f"<u{width}").tobytes())
                    out = out or store.open_output_stream(f"{root}/files/{name}")
                    out.write(data)
                    rows.append((k, part, name, nth, at, len(data), len(ids)))
                    at, nth = at + len(data), nth + 1
                types = (pa.int64(), pa.int64(), pa.string(), *[pa.int64()] * 4)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
        if out:
            out.close()

    names = ["id", "part", "file", "nth", "byte_offset", "n_bytes", "n_tokens"]
    stored_width = F.lit(width).alias("id_width")
    schema = "id long, part long, file string, nth long, byte_offset long, n_bytes long, n_tokens long"
    (
        docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
        .repartitionByRange("id")
        .sortWithinPartitions("id")
        .mapInArrow(run, schema)
        .select("*", stored_width)
        .write.option("parquet.compression", "zstd")
        .parquet(f"{folder}/index")
    )


def _record(payload: bytes, width: int) -> tuple[int | None, int, bytes]:
    """Id, number of tokens and token ids (unsigned 32-bit) of a payload."""
    import numpy as np

    has_id, key = struct.unpack_from("<Bq", payload)
    ids = np.frombuffer(payload, dtype=f"<u{width}", offset=9)
    return key if has_id else None, len(ids), ids.astype("<u4").tobytes()


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a record folder, read from its files: ``id``,
    ``start`` (tokens of all documents before it), ``n_tokens`` and ``ids``
    (little-endian unsigned 32-bit)."""
    index = spark.read.parquet(f"{folder}/index")
    files = index.groupBy("part", "file").agg(F.sum("n_tokens").alias("n"), F.first("id_width").alias("width"))
    # One row per file: a short table, even where the files are large.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), "width")

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        store, root = _open(folder)

        def batch(rows: list) -> pa.RecordBatch:
            types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["id", "start", "n_tokens", "ids"])

        for given in batches:
            for name, start, width in zip(*(c.to_pylist() for c in given.columns)):
                rows = []
                with store.open_input_stream(f"{root}/files/{name}", buffer_size=1 << 20) as stream:
                    for payload in unframe(stream):
                        key, n, ids = _record(payload, width)
                        rows.append((key, start, n, ids))
                        start += n
                        if len(rows) == 1000:
                            yield batch(rows)
                            rows = []
                if rows:
                    yield batch(rows)

    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return starts.repartition(tasks, "file").mapInArrow(run, "id long, start long, n_tokens long, ids binary")


def fetch_records(spark: SparkSession, folder: str, wanted: DataFrame, key: str = "doc_id") -> DataFrame:
    """The records named by ``wanted``, as ``id``, ``n_tokens`` and ``ids``, and
    whatever else ``wanted`` says of them in ``wanted``.

    The index tells where each record stands, so only its own bytes are read.  To
    read a corpus in shuffled order, number the ids at random and take one range
    of numbers after another.  An id that is repeated is fetched each time; one
    that isn't in the index gives no row."""
    index = spark.read.parquet(f"{folder}/index").select("id", "file", "byte_offset", "n_bytes", "id_width")
    asked = wanted.select(F.col(key).cast("long").alias("id"), F.struct(*[F.col(f"`{c}`") for c in wanted.columns]).alias("wanted"))
    places = asked.join(index, "id").select("wanted", "file", "byte_offset", "n_bytes", "id_width")

    def run(batches: Iterator) -> Iterator:
        import io

        import pyarrow as pa

        store, root = _open(folder)
        for given in batches:
            if not given.num_rows:
                continue
            found, name, file = [], None, None
            for own, offset, size, width in zip(*(c.to_pylist() for c in given.columns[1:])):
                if own != name:
                    if file:
                        file.close()
                    name, file = own, store.open_input_file(f"{root}/files/{own}")
                file.seek(offset)
                found.append(_record(next(unframe(io.BytesIO(file.read(size)))), width))
            file.close()
            columns = [pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.int64(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([given.column(0), *columns], ["wanted", "id", "n_tokens", "ids"])

    fields = [StructField("id", LongType()), StructField("n_tokens", LongType()), StructField("ids", BinaryType())]
    return places.sortWithinPartitions("file", "byte_offset").mapInArrow(run, StructType([places.schema["wanted"], *fields]))
