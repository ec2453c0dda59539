"""Hand-built landings covering the odd cases of the ingest rules.

Every document below is made up for the test."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from courtline.operators import boxscore, rankings

from . import brute

T0 = dt.datetime(2024, 1, 1, 12, 0, 0)

TEAM = {
    "tot_sFieldGoalsAttempted": 60,
    "tot_sFreeThrowsAttempted": 25,
    "tot_sReboundsOffensive": 10,
    "tot_sTurnovers": 14,
    "tot_sPoints": 75,
    "tot_sMinutes": "200:00",
    "tot_sSteals": "8",
}


def player(name, **stats):
    p = {"name": name} if name is not ... else {}
    p.update(stats)
    return p


FULL = dict(sFieldGoalsAttempted=10, sFreeThrowsAttempted=0, sReboundsOffensive=2, sTurnovers=2, sPoints=12, sReboundsTotal=5, sAssists=3, sPlusMinusPoints=4)


def doc(players, team_extra=None, team2_first=False):
    t1 = dict(TEAM, name="Home Ünion", **(team_extra or {}))
    t1["pl"] = players
    t2 = {"name": "Away", "pl": {"1": player("Zed", sPoints=3)}}
    tm = {"2": t2, "1": t1} if team2_first else {"1": t1, "2": t2}
    return json.dumps({"tm": tm}, ensure_ascii=False)


GOOD = doc(
    {
        "9": player("Ana", shirtNumber="7", sMinutes="25:10", starter=True, **FULL),
        "10": player("Bea", sFieldGoalsAttempted=0, sFreeThrowsAttempted=0, sReboundsOffensive=0, sTurnovers=0, sPoints=0, shirtNumber=None),
        "2": player("Cleo", sFieldGoalsAttempted=1, sFreeThrowsAttempted=0, sReboundsOffensive=3, sTurnovers=0, sPoints=2, shirtNumber=11, spoints=5),
        "4": player("Eve", sPoints="8"),
        "5": player(None, sPoints=1),
        "6": player("Ana", sFieldGoalsAttempted=4, sFreeThrowsAttempted=0, sReboundsOffensive=0, sTurnovers=1, sPoints=5, sPlusMinusPoints=-3),
    },
    team2_first=True,
)

LANDINGS = [
    ("data_1_2024.json", "raw", T0, GOOD),
    ("data_1_2024.json", "raw", T0, GOOD),
    ("data_2_2024.json", "raw", T0, doc({"1": player("Old", **FULL)})),
    ("data_2_2024.json", "raw", T0 + dt.timedelta(days=30), doc({"1": player("New", **FULL)})),
    ("data_3_2024.json", "raw/archive", T0, GOOD),
    ("data_4_2024.JSON", "raw", T0, GOOD),
    ("data_5_2024.json.tmp", "raw", T0, GOOD),
    ("empty.json", "raw", T0, ""),
    ("html.json", "raw", T0, "<html><body>502</body></html>"),
    ("cut.json", "raw", T0, GOOD[:200]),
    ("trailing.json", "raw", T0, GOOD + " xyz"),
    ("noteam.json", "raw", T0, json.dumps({"tm": {"2": {"name": "x", "pl": {}}}})),
    ("noplayers.json", "raw", T0, doc({})),
    ("noname.json", "raw", T0, doc({"1": player(..., **FULL)})),
    ("textstat.json", "raw", T0, doc({"1": player("A", **FULL)}, team_extra={"tot_sPoints": "75"})),
    ("noassists.json", "raw", T0, doc({"1": player("A", **{k: v for k, v in FULL.items() if k != "sAssists"})})),
    ("Data_6.json", "raw", T0, doc({"1": player("Solo", **FULL), "2": player("Zero", sFieldGoalsAttempted=0, sFreeThrowsAttempted=0, sReboundsOffensive=3, sTurnovers=0, sPoints=0)})),
]


@pytest.fixture(scope="module")
def files(spark):
    df = spark.createDataFrame(LANDINGS, "source_file string, folder string, landed_at timestamp, body string")
    return boxscore.resolve_files(df)


def test_reasons(files):
    got = {r.source_file: r.reason for r in files.collect()}
    assert got == {
        "data_1_2024.json": None,
        "data_2_2024.json": None,
        "empty.json": "malformed",
        "html.json": "malformed",
        "cut.json": "malformed",
        "trailing.json": "malformed",
        "noteam.json": "no_team",
        "noplayers.json": "no_players",
        "noname.json": "no_name",
        "textstat.json": "missing_stat",
        "noassists.json": "missing_stat",
        "Data_6.json": None,
    }
    want = {sf: r for sf, (_, b) in brute.current(LANDINGS).items() for r in [brute.reason(b)[0]]}
    assert got == want


def test_rows_of_one_document(files):
    rows = {(r.source_file, r.row_ord): r for r in boxscore.box_rows(files).collect()}
    team = rows[("data_1_2024.json", -1)]
    assert team.team == "Home Ünion" and team.row_kind == "team" and team.name is None
    assert "tot_sSteals" not in team.stats and "tot_sMinutes" not in team.stats
    assert team.possessions == pytest.approx(60 + 0.44 * 25 - 10 + 14)
    assert team.off_efficiency == pytest.approx(75 / (60 + 0.44 * 25 - 10 + 14))
    assert team.player_impact is None
    order = [rows[("data_1_2024.json", i)].name for i in range(6)]
    assert order == ["Ana", "Bea", "Cleo", "Eve", None, "Ana"]
    ana, bea, cleo, eve = (rows[("data_1_2024.json", i)] for i in range(4))
    assert ana.shirt == "7" and ana.stats["starter"] == 1.0 and "sMinutes" not in ana.stats
    assert bea.shirt is None and bea.possessions == 0.0 and bea.off_efficiency is None
    assert cleo.shirt == "11" and cleo.stats["spoints"] == 5.0 and cleo.stats["shirtNumber"] == 11.0
    assert cleo.possessions == pytest.approx(-2.0) and cleo.off_efficiency == pytest.approx(-1.0)
    assert eve.shirt == "N/A" and "sPoints" not in eve.stats and eve.player_impact is None
    assert ana.player_impact == 4 + 0.5 * 12 + 5 + 3 - 2
    zero = rows[("Data_6.json", 1)]
    assert zero.possessions == -3.0 and zero.off_efficiency == 0.0


def test_newest_landing_wins_and_copies_count_once(files):
    rows = boxscore.box_rows(files).where(F.col("source_file") == "data_2_2024.json").collect()
    assert sorted(r.name for r in rows if r.row_kind == "player") == ["New"]
    landings = {r.source_file: r.landings for r in files.collect()}
    assert landings["data_1_2024.json"] == 2 and landings["data_2_2024.json"] == 2


def test_rankings_on_repeated_and_null_names(files):
    rows = boxscore.box_rows(files)
    top = [(r.rank, r.row_ord) for r in rankings.top5_impact(rows).where(F.col("source_file") == "data_1_2024.json").orderBy("rank").collect()]
    # impacts by row: 16, 0, 1, none, 0.5, -1.5
    assert [o for _, o in top] == [0, 2, 4, 1, 5]
    kept = {(r.match_id, r.name): (r.source_file, r.row_ord) for r in rankings.dedupe_players(rows).collect()}
    assert kept[("2024", "Ana")] == ("data_1_2024.json", 0)
    assert kept[("2024", None)] == ("data_1_2024.json", 4)


def test_match_number_as_id_and_shirt_feature(spark, files):
    from courtline.operators import model

    rows = boxscore.box_rows(files, id_token=2)
    ids = {r.source_file: r.match_id for r in rows.where(F.col("row_kind") == "team").collect()}
    assert ids["data_1_2024.json"] == "1" and ids["Data_6.json"] == "Data"
    feats = model.feature_columns(boxscore.box_rows(files), include_shirt=True)
    assert feats[-3:] == ["off_efficiency", "possessions", "shirt"]
    vec = boxscore.box_rows(files).where((F.col("source_file") == "data_1_2024.json") & (F.col("row_ord") == 0))
    assert vec.select(model.feature_vector(feats).alias("v")).collect()[0].v[-1] == 7.0
