"""Rankings and per-match / per-club aggregates over box-score rows.

Hot groups are expected: the default match id is the season token, so a
handful of ids hold most players, and one club plays in about a tenth of
all files.  Per-group results are therefore computed with aggregations
(partial aggregation combines map-side before the shuffle) or with
``row_number() <= k`` windows, which Spark plans with a partial
``WindowGroupLimit`` ahead of the exchange, so a hot group never ships
more than k rows per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import metrics
from .boxscore import player_filter


def top5_impact(rows: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest-impact usable players per (file, team); ties go to
    the earlier row.  No name de-duplication."""
    w = Window.partitionBy("source_file", "team_key").orderBy(F.col("player_impact").desc(), F.col("row_ord").asc())
    return (
        player_filter(rows)
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("source_file", "team_key", "rank", "row_ord", "name", "player_impact", "off_efficiency")
    )


def dedupe_players(rows: DataFrame) -> DataFrame:
    """One usable row per (match_id, team_key, name): the first by
    (source_file, row_ord).  Null names form one group.

    Written as ``min_by`` under a group-by rather than a window so that
    partial aggregation collapses hot groups map-side."""
    usable = player_filter(rows)
    payload = [c for c in usable.columns if c not in ("match_id", "team_key", "name")]
    order = F.struct("source_file", "row_ord")
    return (
        usable.groupBy("match_id", "team_key", "name")
        .agg(F.min_by(F.struct(*payload), order).alias("_first"))
        .select("match_id", "team_key", "name", *[F.col("_first")[c].alias(c) for c in payload])
    )


def match_key_stats(deduped: DataFrame) -> DataFrame:
    """Players, mean turnovers and mean per-player efficiency per match id;
    nulls are skipped, never zero-filled."""
    return deduped.groupBy("match_id", "team_key").agg(
        F.count(F.lit(1)).alias("players"),
        F.avg(metrics.stat(F.col("stats"), "sTurnovers")).alias("avg_turnovers"),
        F.avg("off_efficiency").alias("avg_off_efficiency"),
    )


def player_impact_by_club(rows: DataFrame) -> DataFrame:
    """Impact totals per (club, player name); ``rows`` carries ``club``."""
    return (
        player_filter(rows)
        .groupBy("club", "name")
        .agg(
            F.count(F.lit(1)).alias("games"),
            F.sum("player_impact").alias("total_impact"),
            F.avg("off_efficiency").alias("avg_off_efficiency"),
        )
        .select("club", "name", "games", "total_impact", (F.col("total_impact") / F.col("games")).alias("avg_impact"), "avg_off_efficiency")
    )


def club_top_players(by_club: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` names per club by total impact; ties by name in code point
    order (Spark compares strings by UTF-8 bytes, which is the same order),
    null name last."""
    w = Window.partitionBy("club").orderBy(F.col("total_impact").desc(), F.col("name").asc_nulls_last())
    return (
        by_club.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("club", "rank", "name", "total_impact", "games")
    )


def team_efficiency_by_club(rows: DataFrame) -> DataFrame:
    return (
        rows.where(F.col("row_kind") == "team")
        .groupBy("team")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.avg("possessions").alias("avg_possessions"),
            F.avg("off_efficiency").alias("avg_off_efficiency"),
            F.sum(metrics.stat(F.col("stats"), "tot_sPoints")).alias("total_points"),
        )
    )


def approx_distinct_players(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null names per club; the
    sketch is merged map-side, so a hot club costs one sketch per task."""
    return (
        player_filter(rows)
        .groupBy("club")
        .agg(F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("name", rsd).alias("approx_n"))
    )


def approx_impact_quantiles(rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of impact per club (GK
    summaries; rank error at most n / accuracy)."""
    q = F.percentile_approx("player_impact", [0.5, 0.9], accuracy)
    return (
        player_filter(rows)
        .groupBy("club")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("club", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def rejects_summary(rejected: DataFrame) -> DataFrame:
    return rejected.groupBy("reason").agg(F.count(F.lit(1)).alias("files"), F.min("source_file").alias("example"))


def match_id_file_counts(files_with_ids: DataFrame) -> DataFrame:
    """Accepted files per derived match id and the first file name of each.
    Unlike a list of names, a row stays small however many files share an id."""
    return files_with_ids.groupBy("match_id").agg(F.count(F.lit(1)).alias("files"), F.min("source_file").alias("example"))


def match_id_collisions(files_with_ids: DataFrame) -> DataFrame:
    """Accepted files sharing one derived match id.  ``file_names`` lists
    every file of the id, so a season token's row holds all of that
    season's file names."""
    return files_with_ids.groupBy("match_id").agg(
        F.count_distinct("source_file").alias("files"),
        F.sort_array(F.collect_set("source_file")).alias("file_names"),
        F.col("match_id").rlike(r"^[0-9]{4}$").alias("seasons_like"),
    )


def dataset_summary(files: DataFrame, rows: DataFrame, sample: int = 3) -> DataFrame:
    """One summary row of an ingest.

    All parts are stacked as narrow rows and reduced by one global
    aggregation; the sample ids come from a top-k (no global sort), and the
    distinct count is planned by Spark as a distributed two-level
    aggregation."""
    usable = player_filter(rows).select(F.lit(1).alias("is_player"))
    ids = rows.select("match_id").distinct().orderBy("match_id").limit(sample)
    zero = F.lit(0)
    none = F.lit(None).cast("string")
    parts = (
        files.select(F.col("reason").isNull().cast("int").alias("acc"), F.col("reason").isNotNull().cast("int").alias("rej"), zero.alias("r"), zero.alias("p"), none.alias("mid"), none.alias("s"))
        .unionByName(rows.select(zero.alias("acc"), zero.alias("rej"), F.lit(1).alias("r"), zero.alias("p"), F.col("match_id").alias("mid"), none.alias("s")))
        .unionByName(usable.select(zero.alias("acc"), zero.alias("rej"), zero.alias("r"), F.col("is_player").alias("p"), none.alias("mid"), none.alias("s")))
        .unionByName(ids.select(zero.alias("acc"), zero.alias("rej"), zero.alias("r"), zero.alias("p"), none.alias("mid"), F.col("match_id").alias("s")))
    )
    def total(c: str):
        return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")

    return parts.agg(
        total("acc").alias("files_accepted"),
        total("rej").alias("files_rejected"),
        total("r").alias("rows"),
        total("p").alias("player_rows"),
        F.count_distinct("mid").alias("matches"),
        F.sort_array(F.collect_list("s")).alias("sample_match_ids"),
    )


def team_pair_results(rows: DataFrame) -> DataFrame:
    """Team ``"1"`` and team ``"2"`` of every accepted file side by side:
    names, points, possessions, offensive efficiency and the efficiency
    margin (team 1 minus team 2).  ``rows`` are box rows of all team keys.

    One conditional aggregation per file pairs the two team rows, so no
    self-join is needed; a file whose team ``"2"`` yields no rows gets
    nulls on that side."""
    teams = rows.where(F.col("row_kind") == "team")
    pts = metrics.stat(F.col("stats"), "tot_sPoints")

    def side(key: str, c):
        return F.max(F.when(F.col("team_key") == key, c))

    out = teams.groupBy("source_file", "match_id").agg(
        side("1", F.col("team")).alias("home_team"),
        side("2", F.col("team")).alias("away_team"),
        side("1", pts).alias("home_points"),
        side("2", pts).alias("away_points"),
        side("1", F.col("possessions")).alias("home_possessions"),
        side("2", F.col("possessions")).alias("away_possessions"),
        side("1", F.col("off_efficiency")).alias("home_off_efficiency"),
        side("2", F.col("off_efficiency")).alias("away_off_efficiency"),
    )
    return out.withColumn("efficiency_margin", F.col("home_off_efficiency") - F.col("away_off_efficiency"))
