"""How players, teams and statistics develop over seasons.

``rows`` are box-score rows that carry ``club``, ``season`` and ``played_at``
(see :mod:`.calendar`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import metrics
from .boxscore import player_filter
from .running import running_totals

#: What a team is compared in: the value, and whether more of it is worse.
FOCUS_STATISTICS = {
    "turnovers": ("tot_sTurnovers", True),
    "rebounds": ("tot_sReboundsTotal", False),
    "assists": ("tot_sAssists", False),
    "off_efficiency": (None, False),
}
MICROS_PER_DAY = 86_400_000_000


def player_key(name: Column) -> Column:
    """A player's name as it is compared across matches: trimmed, lower case."""
    return F.lower(F.trim(name))


def season_player_form(rows: DataFrame) -> DataFrame:
    """Games, mean impact and trend of every player in each season and club.

    ``trend`` is the slope of a least-squares line through impact over time,
    per day; it needs matches at two times at least.  One aggregation gives
    all of it, so a club with many matches is combined before the shuffle."""
    days = F.unix_micros("played_at") / F.lit(float(MICROS_PER_DAY))
    return (
        player_filter(rows)
        .withColumn("player", player_key(F.col("name")))
        .groupBy("season", "club", "player")
        .agg(
            F.count(F.lit(1)).alias("games"),
            F.avg("player_impact").alias("avg_impact"),
            F.min("played_at").alias("first_played"),
            F.max("played_at").alias("last_played"),
            F.regr_slope("player_impact", days).alias("slope"),
        )
        .withColumn("trend", F.when(F.col("first_played") < F.col("last_played"), F.col("slope")))
        .drop("slope")
    )


def training_focus(rows: DataFrame) -> DataFrame:
    """Where each team fell short of its own season so far, match by match.

    A value is compared with the mean over the club's matches of the season
    that were played strictly earlier; ``shortfall`` is the share by which it is
    worse.  ``priority`` numbers a team's shortfalls in a match from the largest."""
    entries = F.array(
        *[
            F.struct(F.lit(name).alias("statistic"), (metrics.stat(F.col("stats"), key) if key else F.col(name)).alias("value"))
            for name, (key, _) in FOCUS_STATISTICS.items()
        ]
    )
    values = (
        rows.where(F.col("row_kind") == "team")
        .select("source_file", "team_key", F.col("club").alias("team"), "season", F.unix_micros("played_at").alias("at"), F.inline(entries))
        .where(F.col("value").isNotNull())
        .withColumn("one", F.lit(1).cast("bigint"))
    )
    summed = running_totals(values, ["team", "season", "statistic"], "at", ["one", "value"], inclusive=False)
    usual = F.when(F.col("one_so_far") > 0, F.col("value_so_far") / F.col("one_so_far"))
    less = (F.col("usual") - F.col("value")) / F.abs("usual")
    more_is_worse = F.col("statistic").isin([name for name, (_, worse) in FOCUS_STATISTICS.items() if worse])
    compared = summed.select("*", F.col("one_so_far").alias("earlier"), usual.alias("usual")).withColumn(
        "shortfall", F.when(F.col("usual") != 0, F.when(more_is_worse, -less).otherwise(less))
    )
    missing = F.col("shortfall").isNull()
    by_size = Window.partitionBy("source_file", "team_key", missing).orderBy(F.round("shortfall", 6).desc(), "statistic")
    return compared.select(
        "source_file",
        "team_key",
        "statistic",
        "team",
        "season",
        "value",
        "earlier",
        "usual",
        "shortfall",
        F.when(~missing, F.row_number().over(by_size)).alias("priority"),
    )


def feature_drift(rows: DataFrame) -> DataFrame:
    """How far each model feature has moved from one season to all before it.

    ``distance`` is the largest difference between the two distributions'
    shares of values up to any number (the Kolmogorov-Smirnov distance).  It is
    exact: equal values are counted, each count is handed to the seasons that it
    is compared in, and running sums over the ordered values give both shares.
    Missing values don't count."""
    derived = F.create_map(F.lit("off_efficiency"), F.col("off_efficiency"), F.lit("possessions"), F.col("possessions"))
    values = player_filter(rows).select("season", F.explode(F.map_concat("stats", derived)).alias("feature", "value")).where(F.col("value").isNotNull())
    counts = values.groupBy("feature", "season", "value").agg(F.count(F.lit(1)).alias("n"))

    per_season = counts.groupBy("feature", "season").agg(F.sum("n").alias("n"), F.sum(F.col("value") * F.col("n")).alias("total"))
    # One row a season and feature from here on.
    before = Window.partitionBy("feature").orderBy("season").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("feature").orderBy("season").rowsBetween(1, Window.unboundedFollowing)
    sizes = per_season.select(
        "*", F.sum("n").over(before).alias("n_earlier"), F.sum("total").over(before).alias("total_earlier"), F.collect_list("season").over(after).alias("later")
    )

    # A season's values count for itself, and as earlier ones for every later season.
    zero = F.lit(0).cast("bigint")
    own = F.array(F.struct(F.col("season").alias("season"), F.col("n").alias("own"), zero.alias("earlier")))
    later = F.transform("later", lambda s: F.struct(s.alias("season"), zero.alias("own"), F.col("n").alias("earlier")))
    handed = counts.join(sizes.select("feature", "season", "later"), ["feature", "season"]).select("feature", "value", F.inline(F.concat(own, later)))
    merged = handed.groupBy("feature", "season", "value").agg(F.sum("own").alias("own"), F.sum("earlier").alias("earlier"))
    summed = running_totals(merged, ["feature", "season"], "value", ["own", "earlier"])
    compared = summed.join(sizes.where(F.col("n_earlier") > 0), ["feature", "season"])
    gap = F.abs(F.col("own_so_far") / F.col("n") - F.col("earlier_so_far") / F.col("n_earlier"))
    return compared.groupBy("season", "feature").agg(
        F.first("n").alias("n"),
        F.first("n_earlier").alias("n_earlier"),
        F.first(F.col("total") / F.col("n")).alias("mean"),
        F.first(F.col("total_earlier") / F.col("n_earlier")).alias("mean_earlier"),
        F.max(gap).alias("distance"),
    )
