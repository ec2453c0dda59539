"""Ratings of clubs by their results, allowing for the strength of opponents."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import metrics
from .boxscore import accepted

#: Every club's rating is drawn towards this, as by one more match with an even result.
MEAN_RATING = 100.0


def match_margins(files: DataFrame) -> DataFrame:
    """``season, club, opponent, margin``: both sides of every match.

    ``files`` are parsed with all teams and dated (see :mod:`.calendar`).  Of
    several files of one match, the newest counts."""
    team = lambda key: F.get(F.filter("teams", lambda t: t["team_key"] == key), F.lit(0))
    side = lambda key: F.struct(team(key)["team"].alias("club"), metrics.stat(team(key)["stats"], "tot_sPoints").alias("points"))
    games = accepted(files).select("match_no", "season", "landed_at", "source_file", side("1").alias("a"), side("2").alias("b"))
    complete = F.col("a.points").isNotNull() & F.col("b.points").isNotNull() & (F.col("a.club") != F.col("b.club"))
    newest = F.max_by(F.struct("season", "a", "b"), F.struct("landed_at", "source_file")).alias("g")
    held = games.where(complete).groupBy("match_no").agg(newest).select("g.*")
    one = lambda x, y: F.struct(F.col(x)["club"].alias("club"), F.col(y)["club"].alias("opponent"), (F.col(x)["points"] - F.col(y)["points"]).alias("margin"))
    return held.select("season", F.inline(F.array(one("a", "b"), one("b", "a"))))


def team_ratings(margins: DataFrame) -> DataFrame:
    """Matches, wins, mean margin and rating of every club in each season.

    A rating is the mean, over a club's matches and one imagined even result
    against an average team, of margin plus the opponent's rating.  These
    equations hold for all clubs at once and have one solution.  Matches are first
    added up for each pair of clubs, so what a season's task gets is a table of
    pairs, however many matches there are."""

    def solve(pairs: pd.DataFrame) -> pd.DataFrame:
        import numpy as np

        clubs, club = np.unique(pairs["club"].to_numpy(dtype=object), return_inverse=True)
        opponent = np.searchsorted(clubs, pairs["opponent"].to_numpy(dtype=object))
        played = pairs["matches"].to_numpy(dtype=float)
        add = lambda weights: np.bincount(club, weights=weights, minlength=len(clubs))
        matches, margin = add(played), add(pairs["margin"].to_numpy())
        # Conjugate gradients: the equations' matrix is symmetric and positive definite.
        apply = lambda x: (matches + 1) * x - add(played * x[opponent])
        above = np.zeros(len(clubs))
        rest = margin.copy()
        step, size = rest.copy(), rest @ rest
        small = 1e-22 * size
        while size > small:
            moved = apply(step)
            length = size / (step @ moved)
            above += length * step
            rest -= length * moved
            step, size = rest + (rest @ rest) / size * step, rest @ rest
        wins = add(pairs["wins"].to_numpy(dtype=float))
        return pd.DataFrame(
            {"season": pairs["season"].iloc[0], "club": clubs, "matches": matches.astype(int), "wins": wins.astype(int), "avg_margin": margin / matches, "rating": MEAN_RATING + above}
        )

    pairs = margins.groupBy("season", "club", "opponent").agg(
        F.count(F.lit(1)).alias("matches"), F.count_if(F.col("margin") > 0).alias("wins"), F.sum("margin").alias("margin")
    )
    return pairs.groupBy("season").applyInPandas(solve, "season bigint, club string, matches bigint, wins bigint, avg_margin double, rating double")
