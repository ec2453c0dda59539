"""Report requests answered as they arrive.

Requests stream in and are joined with the match insights, which are
computed once and stored before the stream starts (a stream-static left
join; the static side is never recomputed per micro-batch).  Each
micro-batch's prompts are written as one segment named by its batch id, so
a replayed batch overwrites its own output and no request is answered
twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..operators import reports


def answered_prompts(requests: DataFrame, insights: DataFrame) -> DataFrame:
    """request_id, match_ref, found and prompt for every request row; every
    step is row-wise, so this works on a stream and on a table alike."""
    resolved = reports.resolve_requests(requests, insights)
    inputs = reports.report_inputs(resolved, keep=("found",))
    return reports.prompts(inputs, keep=("found",))


def run_request_stream(spark: SparkSession, requests: DataFrame, insights: DataFrame, folder: str, checkpoint: str) -> StreamingQuery:
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/prompts/segment={batch_id}")

    return (
        answered_prompts(requests, insights)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def stored_prompts(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/prompts").drop("segment")
