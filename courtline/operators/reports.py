"""Match insights, report requests, prompts and report generation.

Everything up to the prompt is built-in Spark SQL.  Turning prompts into
text is the only Python step on executors: ``mapInPandas`` hands Arrow
batches of prompts to a caller-supplied completion function.  Calls may be
paid or random, and Spark may retry tasks, so generated reports should be
written once (see :func:`store_reports`) before they are reused.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..functions import metrics

KEY_STATS_SEPARATOR = " | Key Stats: "
INSIGHT_PREFIX = "Top3: "
KEY_STATS_FALLBACK = "Team statistics are unavailable for this match."
NO_DATA_TEMPLATE = "No player data found for match %s."
TEMPERATURE = 0.3
MAX_TOKENS = 800

PROMPT_TEMPLATE = (
    "You are the analyst of a basketball coaching staff. Write the match report in French.\n"
    "Use only the data below; when a value is missing, say that the data are missing instead of guessing.\n\n"
    "Match: %s\n"
    "Top players by predicted impact: %s\n"
    "Team key statistics: %s\n\n"
    "Structure the report in three sections:\n"
    "1. The top 3 players by predicted impact, each with the reason for the ranking.\n"
    "2. A team analysis based on the key statistics.\n"
    "3. Two or three training recommendations, each with a measurable target.\n"
)

TOP3_TYPE = "array<struct<rank:int,name:string,impact_pred:double,sPoints:double,sReboundsTotal:double>>"


def stand_in_prediction(impact: Column, row_ord: Column) -> Column:
    """Deterministic stand-in for a model score: impact + ((row_ord mod 5) - 2) * 0.5.
    It lets ranking and report logic be checked without a fitted forest."""
    return impact + (F.pmod(row_ord, F.lit(5)) - F.lit(2)).cast("double") * F.lit(0.5)


def top3_predicted(scored: DataFrame, k: int = 3) -> DataFrame:
    """Top ``k`` rows per (match_id, team_key) by ``impact_pred``, ties by
    (source_file, row_ord), as an ordered list of records.

    ``row_number() <= k`` is planned with a partial WindowGroupLimit before
    the exchange, so a season-wide match id ships at most k rows per map
    task; the list is then built from at most k rows per group."""
    w = Window.partitionBy("match_id", "team_key").orderBy(F.col("impact_pred").desc(), F.col("source_file").asc(), F.col("row_ord").asc())
    top = scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    rec = F.struct(
        F.col("rank").cast("int").alias("rank"),
        F.col("name").alias("name"),
        F.col("impact_pred").cast("double").alias("impact_pred"),
        metrics.stat(F.col("stats"), "sPoints").alias("sPoints"),
        metrics.stat(F.col("stats"), "sReboundsTotal").alias("sReboundsTotal"),
    )
    return top.groupBy("match_id", "team_key").agg(F.array_sort(F.collect_list(rec)).alias("top3"))


def fixed(x: Column, decimals: int) -> Column:
    """x with ``decimals`` decimals, rounding the exact binary value half to
    even; null is written ``nan``."""
    pattern = "0." + "0" * decimals if decimals else "0"
    return F.coalesce(F.call_function("format_number", x, F.lit(pattern)), F.lit("nan"))


def key_stats_text(avg_turnovers: Column, avg_off_efficiency: Column) -> Column:
    return F.concat(F.lit("Turnovers avg: "), fixed(avg_turnovers, 1), F.lit(", Off Eff: "), fixed(avg_off_efficiency, 2))


def match_insights(top3: DataFrame, key_stats: DataFrame) -> DataFrame:
    """Per match id: top-3 records, the two key statistics and the packed
    insight line ``Top3: <records> | Key Stats: <stats>``."""
    j = key_stats.join(top3, ["match_id", "team_key"], "left")
    ks = key_stats_text(F.col("avg_turnovers"), F.col("avg_off_efficiency"))
    return j.select(
        "match_id",
        F.coalesce(F.col("top3"), F.array().cast(TOP3_TYPE)).alias("top3"),
        "avg_turnovers",
        "avg_off_efficiency",
        ks.alias("key_stats"),
    ).withColumn("insight", F.concat(F.lit(INSIGHT_PREFIX), F.to_json("top3"), F.lit(KEY_STATS_SEPARATOR), F.col("key_stats")))


def resolve_requests(
    requests: DataFrame, insights: DataFrame, no_data_template: str = NO_DATA_TEMPLATE, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Each request's insight line, or a no-data message when its match_ref
    (compared exactly, untrimmed) names no match id with insights.

    Null and empty references cannot match and skip the join, so they never
    gather in one partition of its exchange; hot references (season tokens)
    are left to adaptive execution, which broadcasts the per-match side when
    it is small and splits skewed partitions otherwise."""
    ins = insights.select(F.col("match_id").alias("_mid"), F.col("key_stats").alias("_ks"), F.col("insight").alias("_ins"))
    usable = F.coalesce(F.col("match_ref") != F.lit(""), F.lit(False))
    j = requests.where(usable).join(ins, F.col("match_ref") == ins["_mid"], "left")
    rest = requests.where(~usable).select(
        "*", F.lit(None).cast("string").alias("_mid"), F.lit(None).cast("string").alias("_ks"), F.lit(None).cast("string").alias("_ins")
    )
    both = j.unionByName(rest)
    found = F.col("_mid").isNotNull()
    return both.select(
        "request_id",
        "match_ref",
        found.alias("found"),
        F.when(found, F.col("_ks")).alias("key_stats"),
        F.when(found, F.col("_ins")).otherwise(F.format_string(no_data_template, F.coalesce(F.col("match_ref"), F.lit("")))).alias("insight"),
        *keep,
    )


def report_inputs(resolved: DataFrame, fallback: str = KEY_STATS_FALLBACK, keep: tuple[str, ...] = ()) -> DataFrame:
    """Split the insight line at the first `` | Key Stats: `` into the
    player part (leading ``Top3: `` removed) and the team part."""
    line = F.col("insight")
    pos = F.instr(line, KEY_STATS_SEPARATOR)
    has = pos > 0
    before = F.substring(line, F.lit(1), pos - 1)
    after = F.substring(line, pos + len(KEY_STATS_SEPARATOR), F.length(line))
    stripped = F.when(before.startswith(INSIGHT_PREFIX), F.substring(before, len(INSIGHT_PREFIX) + 1, F.length(before))).otherwise(before)
    ml = F.when(has, stripped).otherwise(line)
    return resolved.select(
        "request_id",
        "match_ref",
        ml.alias("ml_insights"),
        F.when(has, after).otherwise(F.lit(fallback)).alias("key_stats"),
        *keep,
    )


def prompts(inputs: DataFrame, template: str = PROMPT_TEMPLATE, keep: tuple[str, ...] = ()) -> DataFrame:
    """Fill the instruction template; match_ref, insights and key stats
    appear verbatim."""
    return inputs.select(
        "request_id",
        "match_ref",
        *keep,
        F.format_string(template, F.coalesce(F.col("match_ref"), F.lit("")), F.col("ml_insights"), F.col("key_stats")).alias("prompt"),
    )


Completion = Callable[[str, float, int], str]


def echo_completion(prompt: str, temperature: float, max_tokens: int) -> str:
    """Offline stand-in for a text-generation service: returns the data
    block of the prompt as a report skeleton, cut to ``max_tokens`` words."""
    lines = [ln for ln in prompt.splitlines() if ln.startswith(("Match:", "Top players", "Team key"))]
    words = ("Rapport (brouillon)\n" + "\n".join(lines)).split(" ")
    return " ".join(words[:max_tokens])


def generate_reports(
    prompt_rows: DataFrame,
    complete: Completion = echo_completion,
    temperature: float = TEMPERATURE,
    max_tokens: int = MAX_TOKENS,
    max_parallel_calls: int | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Report text per prompt through ``complete(prompt, temperature,
    max_tokens)``, called on executors in Arrow batches.  A failed call
    yields a null report and the error text instead of failing the job.
    ``max_parallel_calls`` bounds how many tasks call the service at once
    (the prompts are spread over that many partitions).  Columns in ``keep``
    are carried along."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            reports, errors = [], []
            for p in b["prompt"]:
                try:
                    reports.append(complete(p, temperature, max_tokens))
                    errors.append(None)
                except Exception as e:  # the error is reported per row
                    reports.append(None)
                    errors.append(f"{type(e).__name__}: {e}")
            yield b.assign(report=reports, error=errors)

    rows = prompt_rows.select("request_id", "match_ref", *keep, "prompt")
    if max_parallel_calls is not None:
        rows = rows.repartition(max_parallel_calls)
    return rows.mapInPandas(run, StructType([*rows.schema, StructField("report", StringType()), StructField("error", StringType())]))


def store_reports(reports: DataFrame, path: str) -> None:
    """Add report texts to the store.  A text takes the place of an earlier
    one of the same (run_name, request_id); other pairs are untouched.

    There are about as many run names as reports, so the name is a column and
    not a folder: the number of files follows the tasks that write.  Files are
    sorted, which lets a search for one run skip most of each."""
    (
        reports.select("run_name", "request_id", F.coalesce(F.col("report"), F.lit("")).alias("report"), F.current_timestamp().alias("stored_at"))
        .sortWithinPartitions("run_name", "request_id")
        .write.mode("append")
        .parquet(path)
    )


def read_reports(spark: SparkSession, path: str) -> DataFrame:
    """The newest stored text of each (run_name, request_id), unchanged."""
    stored = spark.read.schema("run_name string, request_id bigint, report string, stored_at timestamp").parquet(path)
    return stored.groupBy("run_name", "request_id").agg(F.max_by("report", "stored_at").alias("report"))


def report_content_check(generated: DataFrame, insights: DataFrame) -> DataFrame:
    """For every generated report of a known match: whether it names each
    of the match's top-3 players and quotes both key statistics as they
    were given in the prompt.  Reports of unknown matches are not checked."""
    ins = insights.select(
        F.col("match_id").alias("_mid"),
        "top3",
        fixed(F.col("avg_turnovers"), 1).alias("_tov"),
        fixed(F.col("avg_off_efficiency"), 2).alias("_eff"),
    )
    text = F.coalesce(F.col("report"), F.lit(""))
    j = generated.where(F.col("report").isNotNull()).join(ins, F.col("match_ref") == ins["_mid"])
    names_ok = F.forall(F.col("top3"), lambda t: F.coalesce(text.contains(t["name"]), F.lit(True)))
    stats_ok = text.contains(F.col("_tov")) & text.contains(F.col("_eff"))
    return j.select(
        "request_id",
        "match_ref",
        names_ok.alias("names_present"),
        stats_ok.alias("stats_present"),
        (names_ok & stats_ok).alias("ok"),
    )
