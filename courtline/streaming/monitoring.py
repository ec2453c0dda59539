"""Drift verdicts kept current as run records stream in.

Runs may arrive out of order (older start times after newer ones) and
twice.  Each micro-batch is merged with the two newest runs of every
experiment known before it, and the two newest of these are stored under the
batch's number.  So what is carried on stays bounded however many runs arrive,
and a repeated batch gives the same table again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import runs


def run_drift_stream(spark: SparkSession, run_stream: DataFrame, folder: str, checkpoint: str) -> StreamingQuery:
    """Start the stream; it stores the two newest runs of each experiment."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        known = batch.select("experiment", "run_id", "start_time", runs.nan_to_null(F.col("test_r2")).alias("test_r2"))
        if batch_id:
            known = known.unionByName(batch.sparkSession.read.parquet(f"{folder}/newest/batch={batch_id - 1}"))
        ranked = known.dropDuplicates(["run_id"]).withColumn("rank", F.row_number().over(runs.newest_first()))
        ranked.where(F.col("rank") <= 2).drop("rank").write.mode("overwrite").parquet(f"{folder}/newest/batch={batch_id}")

    return run_stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def current_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Drift, level, action and alert of every experiment, as in the batch monitor."""
    newest = spark.read.parquet(f"{folder}/newest")
    last = newest.agg(F.max("batch")).first()[0]
    return runs.model_drift_monitor(newest.where(F.col("batch") == last).drop("batch"))
