"""Box-score metrics as column expressions over a ``stats`` map.

All arithmetic is in double with double literals, evaluated left to right,
so results do not depend on decimal promotion in SQL text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FREE_THROW_WEIGHT = 0.44
POINTS_WEIGHT = 0.5

# Statistics the metrics need: team totals, then player statistics.
TEAM_REQUIRED = (
    "tot_sFieldGoalsAttempted",
    "tot_sFreeThrowsAttempted",
    "tot_sReboundsOffensive",
    "tot_sTurnovers",
    "tot_sPoints",
)
PLAYER_REQUIRED = (
    "sFieldGoalsAttempted",
    "sFreeThrowsAttempted",
    "sReboundsOffensive",
    "sTurnovers",
    "sPoints",
    "sPlusMinusPoints",
    "sReboundsTotal",
    "sAssists",
)


def stat(stats: Column, key: str) -> Column:
    """Value of one statistic, null when absent."""
    return F.try_element_at(stats, F.lit(key))


def _possessions_of(stats: Column, prefix: str) -> Column:
    fga = stat(stats, prefix + "FieldGoalsAttempted")
    fta = stat(stats, prefix + "FreeThrowsAttempted")
    oreb = stat(stats, prefix + "ReboundsOffensive")
    tov = stat(stats, prefix + "Turnovers")
    return ((fga + F.lit(FREE_THROW_WEIGHT) * fta) - oreb) + tov


def possessions(stats: Column) -> Column:
    """FGA + 0.44*FTA - OREB + TOV from the team totals when the row holds
    ``tot_sFieldGoalsAttempted``, else from the player statistics.  Any missing
    operand gives null; zero and negative values are kept."""
    return F.when(stat(stats, "tot_sFieldGoalsAttempted").isNotNull(), _possessions_of(stats, "tot_s")).otherwise(
        _possessions_of(stats, "s")
    )


def points(stats: Column) -> Column:
    return F.coalesce(stat(stats, "tot_sPoints"), stat(stats, "sPoints"))


def off_efficiency(stats: Column, poss: Column) -> Column:
    """Points per possession; null when points or possessions is missing or
    possessions is zero.  Adding 0.0 turns a negative zero into zero."""
    return F.when(poss != F.lit(0.0), points(stats) / poss + F.lit(0.0))


def player_impact(stats: Column) -> Column:
    """PlusMinus + 0.5*Points + ReboundsTotal + Assists - Turnovers; null when
    points is missing (hence for team rows), other missing terms count as 0."""
    zero = F.lit(0.0)
    pts = stat(stats, "sPoints")
    value = (
        ((F.coalesce(stat(stats, "sPlusMinusPoints"), zero) + F.lit(POINTS_WEIGHT) * pts) + F.coalesce(stat(stats, "sReboundsTotal"), zero))
        + F.coalesce(stat(stats, "sAssists"), zero)
    ) - F.coalesce(stat(stats, "sTurnovers"), zero)
    return F.when(pts.isNotNull(), value)


def with_metrics(df, stats_col: str = "stats"):
    """Add ``possessions``, ``off_efficiency`` and ``player_impact``."""
    s = F.col(stats_col)
    return (
        df.withColumn("possessions", possessions(s))
        .withColumn("off_efficiency", off_efficiency(s, F.col("possessions")))
        .withColumn("player_impact", player_impact(s))
    )
