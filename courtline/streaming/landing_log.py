"""Incremental ingest of landed match files.

Each micro-batch (or each batch of landings applied by hand) is parsed and
reduced to the newest landing per file *within the batch*, then written as
one segment of an append-only landing log at ``<folder>/log/segment=<id>``.
Writing a segment overwrites that segment only, so replaying a batch after
a failure or restart changes nothing.

The current box-score table is the log resolved to the newest landing of
every file: a later landing replaces all rows of the earlier one, a
rejected landing removes them and records the file in the rejects, and a
later good landing removes it from the rejects again.  Batch sizes and the
order of landings within a batch do not change the result.

Log and tables are stored in buckets by a hash of the file's name.  A batch
reads and rewrites the buckets of its own files; the others stay as they are.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructField, StructType

from ..operators import boxscore
from ..operators.model import stored
from ..sources import landing


#: Buckets of the stored tables: a batch of few files rewrites few of them.  Large
#: tables need more, so that one holds a few gigabytes at most.
BUCKETS = 16


class LandingLog:
    """``buckets`` must stay the same for one ``folder``."""

    def __init__(
        self, spark: SparkSession, folder: str, team_keys: Sequence[str] | None = boxscore.DEFAULT_TEAM_KEYS, buckets: int = BUCKETS
    ):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.team_keys = team_keys
        self.buckets = buckets

    @property
    def log_path(self) -> str:
        return f"{self.folder}/log"

    def append(self, landings: DataFrame, segment: int | str) -> list[int]:
        """Parse one batch of landings and store it as segment ``segment``;
        returns the buckets that hold its files."""
        files = boxscore.resolve_files(landings, self.team_keys).select("source_file", "landed_at", "reason", "teams")
        path = f"{self.log_path}/segment={segment}"
        bucket = F.pmod(F.xxhash64("source_file"), F.lit(self.buckets)).cast("int")
        self._in_buckets(files.withColumn("bucket", bucket)).mode("overwrite").parquet(path)
        stored = self.spark.read.schema(self._schema).parquet(path)
        return sorted(r.bucket for r in stored.select("bucket").distinct().collect())

    @staticmethod
    def _in_buckets(rows: DataFrame) -> DataFrameWriter:
        """A writer of few, evenly sized files for each bucket."""
        return rows.hint("rebalance", "bucket").write.partitionBy("bucket")

    @cached_property
    def _schema(self) -> StructType:
        """The log's columns, known even if no file has landed yet."""
        none = self.spark.createDataFrame([], "source_file string, folder string, landed_at timestamp, body string")
        files = boxscore.resolve_files(none, self.team_keys).select("source_file", "landed_at", "reason", "teams")
        return StructType([*files.schema, StructField("bucket", IntegerType())])

    def files(self, buckets: Sequence[int] | None = None) -> DataFrame:
        """Newest landing of every file over all segments, with its bucket;
        only those in ``buckets`` if given."""
        if not stored(self.spark, self.log_path):
            raise ValueError(f"no landings have been ingested into {self.folder}")
        log = self.spark.read.schema(self._schema).parquet(self.log_path)
        if buckets is not None:
            log = log.where(F.col("bucket").isin(list(buckets)))
        return landing.latest_per_file(log, ["reason", "teams", "bucket"])

    def materialize(self, buckets: Sequence[int] | None = None) -> tuple[DataFrame, DataFrame]:
        """Bring the stored tables up to date in ``buckets``, or in all, and
        return the current (box rows, rejects)."""
        current = f"{self.folder}/current"
        dynamic = {"partitionOverwriteMode": "dynamic"}
        self._in_buckets(self.files(buckets)).mode("overwrite").options(**dynamic).parquet(f"{current}/files")
        files = self.spark.read.parquet(f"{current}/files")
        if buckets is not None:
            files = files.where(F.col("bucket").isin(list(buckets)))
        good = F.col("reason").isNull()
        held = files.groupBy("bucket").agg(F.bool_or(good).alias("box_rows"), F.bool_or(~good).alias("rejects")).collect()
        tables = {
            "box_rows": boxscore.box_rows(files, extra=["landed_at", "bucket"]),
            "rejects": files.where(~good).select("source_file", "reason", "bucket"),
        }
        for name, rows in tables.items():
            path = f"{current}/{name}"
            # Stored files are in buckets already, so these need no shuffle.
            rows.write.partitionBy("bucket").mode("overwrite").options(**dynamic).parquet(path)
            # A bucket without rows isn't written by that; what it held is replaced here.
            some = any(r[name] for r in held)
            for bucket in [r.bucket for r in held if not r[name]]:
                own = f"{path}/bucket={bucket}"
                if not some or stored(self.spark, own):
                    rows.drop("bucket").limit(0).write.mode("overwrite").parquet(own)
                    some = True
        return self.tables()

    def tables(self) -> tuple[DataFrame, DataFrame]:
        """The stored (box rows, rejects) as they are now."""
        rows, rejects = (self.spark.read.parquet(f"{self.folder}/current/{t}").drop("bucket") for t in ("box_rows", "rejects"))
        return rows, rejects


def landing_stream(spark: SparkSession, folder: str, table: str = "match_docs", files_per_batch: int | None = None) -> DataFrame:
    """``<folder>/<table>*.parquet``, files or folders of part files, read as
    a stream of landings; new files are picked up as they arrive.  The schema
    is taken from the files present when the stream starts.
    ``files_per_batch`` bounds a micro-batch; by default it takes all that is
    there."""
    path = f"{folder.rstrip('/')}/{table}*.parquet"
    stream = spark.readStream.schema(spark.read.parquet(path).schema)
    return (stream.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else stream).parquet(path)


def run_ingest_stream(
    spark: SparkSession,
    landings: DataFrame,
    log: LandingLog,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest stream: every micro-batch of admissible landings
    becomes one log segment named by its batch id, and the stored tables are
    brought up to date in the buckets that it touches.  Progress lives in ``checkpoint``, so a restart resumes
    after the last committed batch."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        log.materialize(log.append(landing.admissible_landings(batch), batch_id))

    writer = landings.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def apply_in_batches(landings: DataFrame, log: LandingLog, cutoffs: Sequence) -> None:
    """Apply landings in landed_at order as batches: batch i holds the
    landings after cut-off i-1 up to cut-off i; the last batch takes the
    rest.  A segment is named by the landings it holds, so re-applying a batch
    replaces its own segment and later calls add to earlier ones."""
    adm = landing.admissible_landings(landings)
    bounds = [None, *sorted(cutoffs), None]
    for i in range(len(bounds) - 1):
        lo, hi = bounds[i], bounds[i + 1]
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("landed_at") > F.lit(lo).cast("timestamp"))
        if hi is not None:
            cond = cond & (F.col("landed_at") <= F.lit(hi).cast("timestamp"))
        batch = adm.where(cond)
        one = F.xxhash64("source_file", "landed_at").cast("decimal(38,0)")
        held = batch.agg(F.sum(one).alias("sum"), F.min("landed_at").alias("from"), F.max("landed_at").alias("to")).first()
        if held["from"] is not None:
            log.append(batch, f"landed-{held['from']:%Y%m%dT%H%M%S}-{held['to']:%Y%m%dT%H%M%S}-{int(held['sum']) & (1 << 64) - 1:016x}")
