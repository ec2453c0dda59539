"""Parsing landed match documents into box-score rows.

A document is ``{"tm": {"1": team, "2": team}, ...}``; a team carries
``tot_s*`` totals, a ``name`` and ``pl``, a map of player key to player.
Each body is parsed twice, both times inside the JVM and without a shuffle:

* ``try_parse_json`` gives a VARIANT used for validation and for typed
  access to every value (numbers, booleans, text and null stay apart);
* ``from_json`` with a map schema gives ``pl`` in document order.  VARIANT
  objects keep their keys sorted, which would change row order, top-k
  tie-breaks and name de-duplication.

Per file the parse yields a ``reason`` (null when the file is usable) and
an array of teams, each with its totals map and its ordered players.  The
box-score table is one ``inline`` of that array: the team row (``row_ord``
-1) followed by the players (``row_ord`` 0, 1, ...).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import metrics, names, values
from ..sources import landing

#: Team "1" alone is typed, so another team that is no object can't spoil it.
FIRST_TEAM_SCHEMA = "struct<tm: struct<`1`: struct<pl: map<string, variant>>>>"
#: For other teams: each team's JSON text, parsed on its own.
TEAM_TEXTS_SCHEMA = "struct<tm: map<string, string>>"
TEAM_SCHEMA = "struct<pl: map<string, variant>>"
DEFAULT_TEAM_KEYS = ("1",)
REASONS = ("malformed", "no_team", "no_players", "no_name", "missing_stat")

BOX_COLUMNS = ["source_file", "match_id", "team_key", "row_kind", "row_ord", "team", "name", "shirt", "stats"]
METRIC_COLUMNS = ["possessions", "off_efficiency", "player_impact"]


def _players(pl: Column) -> Column:
    """Ordered player structs from a ``map<string, variant>`` of players."""
    entries = F.transform(F.map_entries(pl), lambda e, i: F.struct(i.alias("row_ord"), values.as_object(e["value"]).alias("p")))
    return F.transform(
        entries,
        lambda x: F.struct(
            x["row_ord"].alias("row_ord"),
            F.coalesce(F.map_contains_key(x["p"], "name"), F.lit(False)).alias("has_name"),
            values.as_string(F.try_element_at(x["p"], F.lit("name"))).alias("name"),
            values.shirt_text(x["p"]).alias("shirt"),
            values.numeric_stats(x["p"], "s").alias("stats"),
        ),
    )


def _team(team_v: Column, ordered_pl: Column, key: Column) -> Column:
    """Team struct from its variant value and its document-order players."""
    team_obj = values.as_object(team_v)
    sorted_pl = values.as_object(F.try_element_at(team_obj, F.lit("pl")))
    pl = F.when(sorted_pl.isNotNull(), ordered_pl)
    score = F.try_element_at(team_obj, F.lit("score"))
    return F.struct(
        key.alias("team_key"),
        team_v.isNotNull().alias("present"),
        F.coalesce(F.map_contains_key(team_obj, "name"), F.lit(False)).alias("has_name"),
        values.as_string(F.try_element_at(team_obj, F.lit("name"))).alias("team"),
        sorted_pl.isNotNull().alias("has_pl"),
        F.when(values.is_numeric(score), values.as_double(score)).alias("score"),
        values.numeric_stats(team_obj, "tot_s").alias("stats"),
        _players(pl).alias("players"),
    )


def _reason(bad: Column, team1: Column) -> Column:
    players = team1["players"]
    player_keys = F.array_distinct(F.flatten(F.transform(players, lambda p: F.map_keys(p["stats"]))))
    team_ok = F.forall(F.array(*[F.lit(k) for k in metrics.TEAM_REQUIRED]), lambda k: F.map_contains_key(team1["stats"], k))
    players_ok = F.size(F.array_except(F.array(*[F.lit(k) for k in metrics.PLAYER_REQUIRED]), player_keys)) == 0
    return (
        F.when(bad, F.lit("malformed"))
        .when(~team1["present"], F.lit("no_team"))
        .when(F.coalesce(F.size(players), F.lit(0)) <= 0, F.lit("no_players"))
        .when(F.exists(players, lambda p: ~p["has_name"]), F.lit("no_name"))
        .when(~(team_ok & players_ok), F.lit("missing_stat"))
    )


def parse_documents(files: DataFrame, team_keys: Sequence[str] | None = DEFAULT_TEAM_KEYS, keep: Sequence[str] = ()) -> DataFrame:
    """Parse ``body`` of every row into ``reason`` and ``teams``.

    ``team_keys`` lists the team keys to extract (default team ``"1"``);
    ``None`` extracts every team of the document.  Acceptance is always
    decided on team ``"1"``.  Columns named in ``keep`` are carried along.

    The work is staged in successive projections so that each expensive
    value (the two text parses, the team object) is computed once per row
    and then referenced as a column."""
    keep = list(keep)
    body = F.col("body")
    # The VARIANT parser tolerates text after the closing brace.  As the only
    # item of an array, a body must be one object and nothing else.
    single = F.coalesce(F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1, F.lit(False))
    all_teams = None if team_keys is not None and tuple(team_keys) == DEFAULT_TEAM_KEYS else F.from_json(body, TEAM_TEXTS_SCHEMA)["tm"]
    step1 = files.select(
        "source_file",
        *keep,
        F.try_parse_json(body).alias("_v"),
        F.from_json(body, FIRST_TEAM_SCHEMA)["tm"]["1"]["pl"].alias("_t1pl"),
        (F.lit(None).cast("map<string,string>") if all_teams is None else all_teams).alias("_otm"),
        (single & F.rtrim(body, F.lit(" \t\n\r")).endswith("}")).alias("_closed"),
    )
    step2 = step1.select("source_file", *keep, "_closed", values.as_object(F.col("_v")).alias("_top"), "_otm", "_t1pl")
    bad = F.col("_top").isNull() | ~F.col("_closed")
    step3 = step2.select(
        "source_file", *keep, bad.alias("_bad"), values.as_object(F.try_element_at(F.col("_top"), F.lit("tm"))).alias("_tm"), "_otm", "_t1pl"
    )
    tm = F.col("_tm")
    ordered = lambda k: F.from_json(F.try_element_at(F.col("_otm"), k), TEAM_SCHEMA)["pl"]
    step4 = step3.select(
        "source_file", *keep, "_bad", "_tm", "_otm", F.try_element_at(tm, F.lit("1")).alias("_t1v"), "_t1pl"
    )
    step5 = step4.select("source_file", *keep, "_bad", "_tm", "_otm", _team(F.col("_t1v"), F.col("_t1pl"), F.lit("1")).alias("_t1"))
    if team_keys is None:
        extra = F.transform(F.array_sort(F.map_keys(tm)), lambda k: _team(F.try_element_at(tm, k), ordered(k), k))
    elif tuple(team_keys) != ("1",):
        extra = F.array(*[_team(F.try_element_at(tm, F.lit(k)), ordered(F.lit(k)), F.lit(k)) for k in team_keys])
    else:
        extra = None
    cols = ["source_file", *keep, _reason(F.col("_bad"), F.col("_t1")).alias("reason"), "_t1"]
    if extra is not None:
        cols.append(extra.alias("_teams"))
    step6 = step5.select(*cols)
    teams = F.col("_teams") if extra is not None else F.array(F.col("_t1"))
    # A team other than "1" yields rows only when it has a name and a pl object.
    teams = F.filter(teams, lambda t: t["present"] & ((t["team_key"] == F.lit("1")) | (t["has_name"] & t["has_pl"])))
    return step6.select("source_file", *keep, "reason", F.when(F.col("reason").isNull(), teams).alias("teams"))


def resolve_files(match_docs: DataFrame, team_keys: Sequence[str] | None = DEFAULT_TEAM_KEYS, keep_body: bool = False) -> DataFrame:
    """Current version of every admissible file, parsed.

    Every landing is parsed where it is read; what is shuffled by
    ``source_file`` to find the newest one are the parsed documents, a
    fraction of the bodies.  ``teams`` is null for rejected files.
    Columns: source_file, landed_at, landings, reason, teams (and body)."""
    adm = landing.spread(landing.admissible_landings(match_docs).select("source_file", "landed_at", "body"))
    keep = ["landed_at", "body"] if keep_body else ["landed_at"]
    parsed = parse_documents(adm, team_keys, keep=keep)
    return landing.latest_per_file(parsed, ["reason", "teams"] + (["body"] if keep_body else []))


def rejects(files: DataFrame) -> DataFrame:
    """Files that cannot be processed, with the first failing reason."""
    return files.where(F.col("reason").isNotNull()).select("source_file", "reason")


def accepted(files: DataFrame) -> DataFrame:
    return files.where(F.col("reason").isNull())


def box_rows(
    files: DataFrame, with_derived: bool = True, extra: Sequence[str] = (), with_club: bool = False, id_token: int = 1
) -> DataFrame:
    """Team row and player rows of every accepted file, in one table.

    Columns: source_file, match_id, team_key, row_kind, row_ord, team, name,
    shirt, stats, then possessions, off_efficiency and player_impact.  With
    ``with_club`` every row also carries ``club``, its team's name, so
    per-club rankings need no join back to the team row.  ``id_token``
    picks the name token used as match id, counted from the end (1, the
    default, is the last token; 2 gives the match number of
    ``data_<match>_<season>.json``)."""
    rows = F.flatten(
        F.transform(
            F.col("teams"),
            lambda t: F.concat(
                F.array(
                    F.struct(
                        t["team_key"].alias("team_key"),
                        F.lit("team").alias("row_kind"),
                        F.lit(-1).alias("row_ord"),
                        t["team"].alias("team"),
                        F.lit(None).cast("string").alias("name"),
                        F.lit(None).cast("string").alias("shirt"),
                        t["stats"].alias("stats"),
                        t["team"].alias("club"),
                    )
                ),
                F.transform(
                    t["players"],
                    lambda p: F.struct(
                        t["team_key"].alias("team_key"),
                        F.lit("player").alias("row_kind"),
                        p["row_ord"].alias("row_ord"),
                        F.lit(None).cast("string").alias("team"),
                        p["name"].alias("name"),
                        p["shirt"].alias("shirt"),
                        p["stats"].alias("stats"),
                        t["team"].alias("club"),
                    ),
                ),
            ),
        )
    )
    out = (
        accepted(files)
        .select("source_file", *extra, F.inline(rows))
        .withColumn("match_id", names.match_id(F.col("source_file"), id_token))
        .select(BOX_COLUMNS[:1] + list(extra) + BOX_COLUMNS[1:] + (["club"] if with_club else []))
    )
    return metrics.with_metrics(out) if with_derived else out


def team_totals(files: DataFrame) -> DataFrame:
    """One row of team ``"1"``'s feed totals per accepted file."""
    t = F.col("teams")[0]
    return accepted(files).select(
        "source_file", names.match_id(F.col("source_file")).alias("match_id"), t["team"].alias("team"), t["stats"].alias("stats")
    )


def player_rows(files: DataFrame) -> DataFrame:
    """One row per player entry of team ``"1"``, in document order."""
    return (
        accepted(files)
        .select("source_file", F.inline(F.col("teams")[0]["players"]))
        .select(
            "source_file",
            names.match_id(F.col("source_file")).alias("match_id"),
            "row_ord",
            "name",
            "shirt",
            "stats",
        )
    )


def match_ids(files: DataFrame) -> DataFrame:
    sf = F.col("source_file")
    return files.select("source_file", names.match_id(sf).alias("match_id"), names.match_number(sf).alias("match_number"))


def player_filter(rows: DataFrame) -> DataFrame:
    """Rows usable for training and scoring: an impact is present and the
    name does not contain ``tot_s`` (a null name passes)."""
    return rows.where(F.col("player_impact").isNotNull() & ~F.coalesce(F.col("name").contains("tot_s"), F.lit(False)))


def match_filter(rows: DataFrame, match_ref: str | None) -> DataFrame:
    """Rows whose text ``match_id`` equals ``match_ref`` exactly."""
    return rows.where(F.col("match_id") == F.lit(match_ref).cast("string"))


def stat_key_catalog(accepted_bodies: DataFrame) -> DataFrame:
    """Statistic keys of team ``"1"`` and its players across accepted
    documents: how many rows hold each key, as a number/boolean, as text or
    as null, and whether another key of the same kind equals it ignoring
    case.  ``accepted_bodies`` has ``source_file`` and ``body``."""
    v = F.try_parse_json(F.col("body"))
    team = values.as_object(F.try_variant_get(v, '$.tm["1"]', "variant"))
    players = F.map_values(values.as_object(F.try_variant_get(v, '$.tm["1"].pl', "variant")))
    objs = F.concat(
        F.array(F.struct(F.lit("team").alias("row_kind"), team.alias("obj"))),
        F.transform(players, lambda p: F.struct(F.lit("player").alias("row_kind"), values.as_object(p).alias("obj"))),
    )
    entries = (
        accepted_bodies.select(F.inline(objs))
        .select("row_kind", F.explode("obj").alias("key", "v"))
        .where(F.when(F.col("row_kind") == "team", F.col("key").startswith("tot_s")).otherwise(F.col("key").startswith("s")))
        .select("row_kind", "key", values.variant_type(F.col("v")).alias("t"), values.is_numeric(F.col("v")).alias("num"))
    )
    counts = entries.groupBy("row_kind", "key").agg(
        F.count(F.lit(1)).alias("rows_present"),
        F.count_if(F.col("num")).alias("rows_numeric"),
        F.count_if(F.col("t") == "STRING").alias("rows_text"),
        F.count_if(F.col("t") == "VOID").alias("rows_null"),
    )
    w = Window.partitionBy("row_kind", F.lower("key"))
    return counts.withColumn("case_clash", F.count(F.lit(1)).over(w) > 1)
