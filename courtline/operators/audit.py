"""Whether a box score agrees with itself.

The feed sends a team's totals next to its players' statistics and its score.
Totals are compared with what the players add up to, file by file, so nothing is
shuffled beyond finding each file's newest landing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import metrics
from .boxscore import accepted

TOLERANCE = 1e-6
#: Percentages don't add up.
LEFT_OUT = "Percentage"
#: Rebounds that are credited to the team and to none of its players.
TEAM_REBOUNDS, ALL_REBOUNDS = "tot_sReboundsTeam", "sReboundsTotal"


def box_score_audit(files: DataFrame) -> DataFrame:
    """One row per team and statistic that both the team and a player have, and
    one for the score.

    ``verdict`` is ``ok`` when both sides agree, ``incomplete`` when they don't but
    a player lacks the statistic, else ``conflict``."""
    teams = accepted(files).select("source_file", F.explode("teams").alias("t"))
    keys = F.filter(F.map_keys("t.stats"), lambda k: ~k.endswith(LEFT_OUT))
    each = teams.select("source_file", "t", F.explode(keys).alias("key")).withColumn("statistic", F.substring("key", 5, 1000))
    own = F.filter(F.transform("t.players", lambda p: metrics.stat(p["stats"], F.col("statistic"))), lambda v: v.isNotNull())
    summed = F.aggregate("own", F.lit(0.0), lambda total, v: total + v)
    team_rebounds = F.when(F.col("statistic") == ALL_REBOUNDS, metrics.stat(F.col("t.stats"), TEAM_REBOUNDS))
    compared = (
        each.withColumn("own", own)
        .where(F.size("own") > 0)
        .select(
            "source_file",
            "t.team_key",
            "statistic",
            F.col("t.stats")[F.col("key")].alias("total"),
            (summed + F.coalesce(team_rebounds, F.lit(0.0))).alias("counted"),
            (F.size("t.players") - F.size("own")).cast("bigint").alias("missing"),
        )
    )
    points = metrics.stat(F.col("t.stats"), "tot_sPoints")
    scores = teams.where(F.col("t.score").isNotNull() & points.isNotNull()).select(
        "source_file", "t.team_key", F.lit("score").alias("statistic"), points.alias("total"), F.col("t.score").alias("counted"), F.lit(0).cast("bigint").alias("missing")
    )
    agree = F.abs(F.col("total") - F.col("counted")) <= TOLERANCE
    verdict = F.when(agree, F.lit("ok")).when(F.col("missing") > 0, F.lit("incomplete")).otherwise(F.lit("conflict"))
    return compared.union(scores).withColumn("verdict", verdict)


def quarantine(audited: DataFrame) -> DataFrame:
    """Files with a conflict, and the statistics of each team that are in it."""
    conflicts = audited.where(F.col("verdict") == "conflict")
    return conflicts.groupBy("source_file").agg(F.array_sort(F.collect_list(F.struct("team_key", "statistic", "total", "counted"))).alias("conflicts"))
