"""Play-by-play lists: the action table, and how each match went.

A document may hold ``pbp``, a list of actions with the score after each.  An
action counts if its number and both scores are whole numbers; actions are
ordered by their number, and of several with one number the first in the list
counts.  A match has a few hundred actions, so they stay together in an array
and the match is told by going through it once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import values
from ..sources import landing
from .boxscore import parse_documents

FLOW_COLUMNS = [
    "actions", "final_1", "final_2", "lead_changes", "times_level", "max_lead_1", "max_lead_2", "longest_run_1", "longest_run_2",
]


def _whole(entry: Column, key: str) -> Column:
    """The entry's value under ``key`` if it is a JSON integer, else null."""
    v = F.try_variant_get(entry, f"$.{key}", "variant")
    return F.when(values.variant_type(v) == "BIGINT", F.try_variant_get(v, "$", "bigint"))


def counting_actions(body: Column) -> Column:
    """The document's counting actions in order: ``n``, ``s1`` and ``s2``."""
    entries = F.try_variant_get(F.try_parse_json(body), "$.pbp", "array<variant>")
    read = F.transform(entries, lambda e, i: F.struct(_whole(e, "actionNumber").alias("n"), i.alias("place"), _whole(e, "s1").alias("s1"), _whole(e, "s2").alias("s2")))
    return F.array_sort(F.filter(read, lambda a: a["n"].isNotNull() & a["s1"].isNotNull() & a["s2"].isNotNull()))


def first_of_each_number(actions: Column) -> Column:
    return F.filter(actions, lambda a, i: (i == 0) | (a["n"] != F.get(actions, i - 1)["n"]))


def accepted_actions(match_docs: DataFrame) -> DataFrame:
    """``source_file`` and ``actions`` of every accepted file that has some.

    Bodies are read where they are stored; what is shuffled to find the
    newest landing of a file are the short lists of actions."""
    given = landing.spread(landing.admissible_landings(match_docs).select("source_file", "landed_at", "body"))
    parsed = parse_documents(given.withColumn("actions", counting_actions(F.col("body"))), keep=["landed_at", "actions"])
    newest = landing.latest_per_file(parsed.withColumn("accepted", F.col("reason").isNull()), ["accepted", "actions"])
    kept = newest.where("accepted").select("source_file", first_of_each_number(F.col("actions")).alias("actions"))
    return kept.where(F.size("actions") > 0)


def action_table(with_actions: DataFrame) -> DataFrame:
    """One row per counting action: ``source_file, action_number, s1, s2``."""
    one = with_actions.select("source_file", F.explode("actions").alias("a"))
    return one.select("source_file", F.col("a")["n"].alias("action_number"), "a.s1", "a.s2")


def _step(state: Column, a: Column) -> Column:
    """The state of a match after the next action."""
    s1, s2 = a["s1"], a["s2"]
    leader = F.when(s1 > s2, F.lit(1)).when(s2 > s1, F.lit(2)).otherwise(state["leader"])
    changed = (state["leader"] != 0) & (leader != state["leader"])
    levelled = (s1 == s2) & (state["s1"] != state["s2"])
    # A run starts from the lowest score since the other team's last moved.
    low1 = F.when(s2 == state["s2"], F.least(state["low1"], s1)).otherwise(s1)
    low2 = F.when(s1 == state["s1"], F.least(state["low2"], s2)).otherwise(s2)
    return F.struct(
        s1.alias("s1"),
        s2.alias("s2"),
        leader.alias("leader"),
        (state["changes"] + changed.cast("bigint")).alias("changes"),
        (state["level"] + levelled.cast("bigint")).alias("level"),
        F.greatest(state["lead1"], s1 - s2).alias("lead1"),
        F.greatest(state["lead2"], s2 - s1).alias("lead2"),
        low1.alias("low1"),
        low2.alias("low2"),
        F.greatest(state["run1"], s1 - low1).alias("run1"),
        F.greatest(state["run2"], s2 - low2).alias("run2"),
    )


def game_flow(with_actions: DataFrame) -> DataFrame:
    """How each match went, from 0-0 to the last action: lead changes, how often
    the score was levelled, largest leads and longest scoring runs."""
    zero = F.lit(0).cast("bigint")
    names = ("s1", "s2", "leader", "changes", "level", "lead1", "lead2", "low1", "low2", "run1", "run2")
    start = F.struct(*[(F.lit(0) if n == "leader" else zero).alias(n) for n in names])
    told = with_actions.select("source_file", F.size("actions").cast("bigint").alias("actions"), F.aggregate("actions", start, _step).alias("end"))
    end = [F.col("end")[n] for n in ("s1", "s2", "changes", "level", "lead1", "lead2", "run1", "run2")]
    return told.select("source_file", "actions", *[c.alias(n) for c, n in zip(end, FLOW_COLUMNS[1:], strict=True)])
