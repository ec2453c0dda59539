"""Season, play-by-play and freshness queries against plain Python.

The plain-Python versions go through the landed documents one by one; small
made-up tables cover what the stored ones don't hold."""

import datetime as dt
import json
import os
import re
from bisect import bisect_right
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from courtline.operators import play_by_play, runs
from courtline.plans import catalog
from tests import brute

FOLDERS = ["odd", "sf0.01"]


def table(folder, name):
    rows = pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    return [{k: v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for k, v in r.items()} for r in rows]


def landings(folder):
    return [(r["source_file"], r["folder"], r["landed_at"], r["body"]) for r in table(folder, "match_docs")]


def rounded(rows, digits=7):
    cell = lambda v: round(v, digits) + 0.0 if isinstance(v, float) else v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v
    return sorted((tuple(cell(v) for v in r) for r in rows), key=repr)


def dates(folder):
    held = {}
    for f in sorted(table(folder, "fixtures"), key=lambda f: f["fixture_id"]):
        held[str(f["match_no"])] = (f["season"], f["played_at"])
    return {no: e for no, e in held.items() if e[1] is not None}


def dated_rows(folder, all_teams=True):
    calendar = dates(folder)
    rows, _ = brute.ingest(landings(folder), all_teams)
    clubs = {(r["source_file"], r["team_key"]): r["team"] for r in rows if r["row_kind"] == "team"}
    for r in rows:
        number = next((t for t in re.split("[_.]", r["source_file"]) if re.fullmatch("[0-9]+", t)), None)
        if number in calendar:
            season, played = calendar[number]
            yield r | {"season": season, "played_at": played, "club": clubs[r["source_file"], r["team_key"]]}


def usable(rows):
    return [r for r in rows if r["player_impact"] is not None and "tot_s" not in (r["name"] or "")]


@pytest.fixture(params=FOLDERS)
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_season_player_form(spark, folder):
    groups = defaultdict(list)
    for r in usable(dated_rows(folder)):
        player = None if r["name"] is None else r["name"].strip(" ").lower()
        groups[r["season"], r["club"], player].append((r["played_at"], r["player_impact"]))
    expected = []
    for key, games in groups.items():
        days = [(t - games[0][0]) / dt.timedelta(days=1) for t, _ in games]
        impact = [i for _, i in games]
        x, y = sum(days) / len(days), sum(impact) / len(impact)
        spread = sum((d - x) ** 2 for d in days)
        trend = sum((d - x) * (i - y) for d, i in zip(days, impact)) / spread if spread else None
        expected.append((*key, len(games), y, min(games)[0], max(games)[0], trend))
    assert len(expected) > 100
    assert rounded(catalog.season_player_form(spark, folder).collect()) == rounded(expected)


def test_training_focus(spark, folder):
    keys = {"turnovers": "tot_sTurnovers", "rebounds": "tot_sReboundsTotal", "assists": "tot_sAssists"}
    teams = [r for r in dated_rows(folder) if r["row_kind"] == "team"]
    value = lambda r, s: r["stats"].get(keys[s]) if s in keys else r["off_efficiency"]
    expected = []
    for r in teams:
        found = []
        for s in [*keys, "off_efficiency"]:
            if (v := value(r, s)) is None:
                continue
            before = [value(o, s) for o in teams if (o["club"], o["season"]) == (r["club"], r["season"]) and o["played_at"] < r["played_at"]]
            before = [b for b in before if b is not None]
            usual = sum(before) / len(before) if before else None
            short = (usual - v) / abs(usual) * (-1 if s == "turnovers" else 1) if usual else None
            found.append([r["source_file"], r["team_key"], s, r["team"], r["season"], v, len(before), usual, short, None])
        for n, f in enumerate(sorted((f for f in found if f[8] is not None), key=lambda f: (-round(f[8], 6), f[2]))):
            f[9] = n + 1
        expected += found
    assert sum(f[6] > 0 for f in expected) > 50
    assert rounded(catalog.training_focus(spark, folder).collect()) == rounded(expected)


def test_feature_drift(spark, folder):
    values = defaultdict(lambda: defaultdict(list))
    for r in usable(dated_rows(folder, all_teams=False)):
        own = r["stats"] | {k: r[k] for k in ("off_efficiency", "possessions")}
        for feature, v in own.items():
            if v is not None:
                values[feature][r["season"]].append(v)
    expected = []
    for feature, seasons in values.items():
        for season, own in seasons.items():
            earlier = sorted(v for s, vs in seasons.items() if s < season for v in vs)
            if earlier:
                own = sorted(own)
                gaps = [abs(bisect_right(own, v) / len(own) - bisect_right(earlier, v) / len(earlier)) for v in {*own, *earlier}]
                expected.append((season, feature, len(own), len(earlier), sum(own) / len(own), sum(earlier) / len(earlier), max(gaps)))
    assert len(expected) > 40
    found = catalog.feature_drift(spark, folder).select("season", "feature", "n", "n_earlier", "mean", "mean_earlier", "distance").collect()
    assert rounded(found) == rounded(expected)


def flow(pbp):
    """How a match went, straight from the definitions."""
    actions = {}
    for a in pbp if isinstance(pbp, list) else []:
        if isinstance(a, dict) and all(type(a.get(k)) is int for k in ("actionNumber", "s1", "s2")):
            actions.setdefault(a["actionNumber"], (a["s1"], a["s2"]))
    if not actions:
        return None
    scores = [(0, 0)] + [actions[n] for n in sorted(actions)]
    leaders = [1 if a > b else 2 for a, b in scores if a != b]
    levelled = sum(a == b and c != d for (a, b), (c, d) in zip(scores[1:], scores))

    def run(me, other):
        best = 0
        for i in range(len(scores)):
            for j in range(i, len(scores)):
                if scores[j][other] != scores[i][other]:
                    break
                best = max(best, scores[j][me] - scores[i][me])
        return best

    changes = sum(a != b for a, b in zip(leaders, leaders[1:]))
    return (len(actions), *scores[-1], changes, levelled, max(a - b for a, b in scores), max(b - a for a, b in scores), run(0, 1), run(1, 0))


def test_game_flow(spark, folder):
    expected = []
    for name, (_, body) in brute.current(landings(folder)).items():
        reason, doc = brute.reason(body)
        if reason is None and (told := flow(doc.get("pbp"))):
            expected.append((name, *told))
    assert len(expected) > 10
    assert rounded(catalog.game_flow(spark, folder).collect()) == rounded(expected)


def _doc(pbp):
    stats = {k: 1 for k in brute.TEAM_REQUIRED}
    return json.dumps({"tm": {"1": stats | {"name": "A", "pl": {"1": {"name": "x"} | {k: 1 for k in brute.PLAYER_REQUIRED}}}}, "pbp": pbp})


def test_game_flow_of_made_up_lists(spark):
    act = lambda n, a, b: {"actionNumber": n, "s1": a, "s2": b}
    lists = [
        [act(1, 2, 0), act(2, 2, 2), act(3, 4, 2), act(4, 1, 2), act(5, 6, 2), act(6, 6, 6), act(7, 6, 9)],  # a score that falls
        [act(3, 5, 0), act(1, 0, 3), act(3, 9, 9), act(2, 3, 3), act(-1, 0, 0)],  # repeated numbers, not in order
        [act(1, 0, 0)],
        [act("1", 0, 0), act(1, 2.0, 0), act(1, None, 0), act(1, True, 0), "text", 7, None, {"s1": 1}],
        [act("1", 0, 0), act(2, 0, 7), [], act(2**40, 8, 7)],
        [],
        {"1": act(1, 2, 0)},
        "text",
        None,
    ]
    rows = [(f"m_{i}.json", "raw", dt.datetime(2024, 1, 1), _doc(x)) for i, x in enumerate(lists)]
    docs = spark.createDataFrame(rows, "source_file string, folder string, landed_at timestamp, body string")
    lists_of = play_by_play.accepted_actions(docs)
    expected = [(f"m_{i}.json", *flow(x)) for i, x in enumerate(lists) if flow(x)]
    assert len(expected) == 4
    assert rounded(play_by_play.game_flow(lists_of).collect()) == rounded(expected)
    assert play_by_play.action_table(lists_of).count() == sum(e[1] for e in expected)


def freshness(starts, landed):
    files = defaultdict(dict)
    for name, place, at, body in landed:
        if place == "raw" and name.endswith(".json"):
            files[name][at] = body
    out = []
    for run, start in starts.items():
        known = {n: v for n, v in files.items() if min(v) <= start}
        changed = sum(v[max(v)] != v[max(t for t in v if t <= start)] for v in known.values())
        out.append((run, start, len(known), len(files) - len(known), changed))
    return out


def test_run_data_freshness(spark, folder):
    starts = {r["run_id"]: r["start_time"] for r in table(folder, "train_runs")}
    found = rounded(catalog.run_data_freshness(spark, folder).collect())
    assert found == rounded(freshness(starts, landings(folder)))


def test_freshness_of_restored_and_simultaneous_landings(spark):
    at = lambda h: dt.datetime(2024, 1, 1, h)
    landed = [
        ("a.json", "raw", at(1), "x"), ("a.json", "raw", at(3), "y"), ("a.json", "raw", at(5), "x"), ("a.json", "raw", at(5), "x"),
        ("b.json", "raw", at(3), ""), ("b.json", "raw", at(4), "z"), ("c.JSON", "raw", at(1), ""), ("d.json", "raw/archive", at(1), ""),
    ]
    starts = {str(h): at(h) for h in range(7)} | {"again": at(3)}
    docs = spark.createDataFrame(landed, "source_file string, folder string, landed_at timestamp, body string")
    asked = spark.createDataFrame(list(starts.items()), "run_id string, start_time timestamp")
    assert rounded(runs.data_freshness(asked, docs).collect()) == rounded(freshness(starts, landed))


def documents(folder):
    for name, (landed, body) in brute.current(landings(folder)).items():
        reason, doc = brute.reason(body)
        if reason is None:
            usable = {k: t for k, t in doc["tm"].items() if k == "1" or isinstance(t, dict) and "name" in t and isinstance(t.get("pl"), dict)}
            yield name, landed, usable


def test_box_score_audit(spark, folder):
    expected = []
    for name, _, teams in documents(folder):
        for key, t in teams.items():
            totals, players = brute.num_stats(t, "tot_s"), [brute.num_stats(p, "s") for p in t["pl"].values()]
            rows = []
            for k, total in totals.items():
                own = [p[k[4:]] for p in players if k[4:] in p]
                if own and not k.endswith("Percentage"):
                    rows.append((k[4:], total, sum(own) + (totals.get("tot_sReboundsTeam", 0) if k == "tot_sReboundsTotal" else 0), len(players) - len(own)))
            if brute.is_num(t.get("score")) and "tot_sPoints" in totals:
                rows.append(("score", totals["tot_sPoints"], float(t["score"]), 0))
            for s, total, counted, missing in rows:
                verdict = "ok" if abs(total - counted) <= 1e-6 else "incomplete" if missing else "conflict"
                expected.append((name, key, s, total, counted, missing, verdict))
    assert len({e[-1] for e in expected}) == 3
    assert rounded(catalog.box_score_audit(spark, folder).collect()) == rounded(expected)


def test_team_ratings_solve_their_equations(spark, folder):
    calendar, games = dates(folder), {}
    for name, landed, teams in documents(folder):
        number = next((t for t in re.split("[_.]", name) if re.fullmatch("[0-9]+", t)), None)
        sides = [(t.get("name"), brute.num_stats(t, "tot_s").get("tot_sPoints")) for t in (teams.get("1", {}), teams.get("2", {}))]
        if number in calendar and None not in (*sides[0], *sides[1]) and sides[0][0] != sides[1][0]:
            games[number] = max(games.get(number, (dt.datetime.min,)), (landed, name, sides))
    results = defaultdict(list)
    for number, (_, _, ((a, x), (b, y))) in games.items():
        results[calendar[number][0], a].append((x - y, b))
        results[calendar[number][0], b].append((y - x, a))
    found = {(r.season, r.club): r for r in catalog.team_ratings(spark, folder).collect()}
    assert set(found) == set(results) and len(found) > 20
    for (season, club), own in results.items():
        r = found[season, club]
        assert (r.matches, r.wins) == (len(own), sum(m > 0 for m, _ in own)) and r.avg_margin == pytest.approx(sum(m for m, _ in own) / len(own))
        assert r.rating == pytest.approx((100 + sum(m + found[season, o].rating for m, o in own)) / (len(own) + 1), abs=1e-6)
