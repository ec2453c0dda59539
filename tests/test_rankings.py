"""Rankings and aggregates against direct Python computations."""

import collections

import pytest

from courtline.plans import catalog
from courtline.sources import tables

from . import brute


@pytest.fixture(scope="module")
def truth(spark, odd):
    md = tables.read_table(spark, odd, "match_docs")
    rows, rejects = brute.ingest([(r.source_file, r.folder, r.landed_at, r.body) for r in md.collect()])
    clubs = {r["source_file"]: r["team"] for r in rows if r["row_kind"] == "team"}
    usable = [dict(r, club=clubs[r["source_file"]]) for r in rows if r["player_impact"] is not None and "tot_s" not in (r["name"] or "")]
    return rows, rejects, usable


def test_top5(spark, odd, truth):
    _, _, usable = truth
    by = collections.defaultdict(list)
    for r in usable:
        by[r["source_file"]].append(r)
    want = set()
    for f, rs in by.items():
        rs.sort(key=lambda r: (-r["player_impact"], r["row_ord"]))
        for i, r in enumerate(rs[:5]):
            want.add((f, i + 1, r["row_ord"]))
    got = {(r.source_file, r.rank, r.row_ord) for r in catalog.top5_impact(spark, odd).collect()}
    assert got == want


def test_dedupe_and_key_stats(spark, odd, truth):
    _, _, usable = truth
    first = {}
    for r in sorted(usable, key=lambda r: (r["source_file"], r["row_ord"])):
        first.setdefault((r["match_id"], r["team_key"], r["name"]), r)
    got = {(r.match_id, r.name): (r.source_file, r.row_ord) for r in catalog.dedupe_players(spark, odd).collect()}
    assert got == {(k[0], k[2]): (r["source_file"], r["row_ord"]) for k, r in first.items()}
    per = collections.defaultdict(list)
    for r in first.values():
        per[r["match_id"]].append(r)
    stats = {r.match_id: r for r in catalog.match_key_stats(spark, odd).collect()}
    for mid, rs in per.items():
        tov = [r["stats"]["sTurnovers"] for r in rs if "sTurnovers" in r["stats"]]
        eff = [r["off_efficiency"] for r in rs if r["off_efficiency"] is not None]
        assert stats[mid].players == len(rs)
        assert stats[mid].avg_turnovers == pytest.approx(sum(tov) / len(tov) if tov else None)
        assert stats[mid].avg_off_efficiency == pytest.approx(sum(eff) / len(eff) if eff else None)


def test_club_aggregates_and_sketches(spark, odd, truth):
    _, _, usable = truth
    groups = collections.defaultdict(list)
    for r in usable:
        groups[(r["club"], r["name"])].append(r)
    got = {(r.club, r.name): r for r in catalog.player_impact_by_club(spark, odd).collect()}
    assert set(got) == set(groups)
    for k, rs in groups.items():
        assert got[k].games == len(rs)
        assert got[k].total_impact == pytest.approx(sum(r["player_impact"] for r in rs))
    top = collections.defaultdict(list)
    for r in catalog.club_top_players(spark, odd).collect():
        top[r.club].append(r)
    for club, rs in top.items():
        names = [(k[1], g) for k, g in groups.items() if k[0] == club]
        names.sort(key=lambda x: (-sum(r["player_impact"] for r in x[1]), x[0] is None, x[0] or ""))
        assert [r.name for r in sorted(rs, key=lambda r: r.rank)] == [n for n, _ in names[:10]]
    exact = collections.defaultdict(set)
    n_rows = collections.Counter()
    for r in usable:
        n_rows[r["club"]] += 1
        if r["name"] is not None:
            exact[r["club"]].add(r["name"])
    for r in catalog.approx_distinct_players(spark, odd).collect():
        assert r.rows == n_rows[r.club]
        assert abs(r.approx_n - len(exact[r.club])) <= 0.05 * len(exact[r.club]) + 1
    for r in catalog.approx_impact_quantiles(spark, odd).collect():
        vals = sorted(u["player_impact"] for u in usable if u["club"] == r.club)
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)


def test_summary_collisions_and_rejects(spark, odd, truth):
    rows, rejects, usable = truth
    s = catalog.dataset_summary(spark, odd).collect()[0]
    files = {r["source_file"] for r in rows}
    ids = sorted({r["match_id"] for r in rows})
    assert (s.files_accepted, s.files_rejected, s.rows, s.player_rows, s.matches) == (len(files), len(rejects), len(rows), len(usable), len(ids))
    assert list(s.sample_match_ids) == ids[:3]
    by_reason = collections.Counter(rejects.values())
    got = {r.reason: (r.files, r.example) for r in catalog.rejects_summary(spark, odd).collect()}
    assert got == {k: (v, min(f for f, x in rejects.items() if x == k)) for k, v in by_reason.items()}
    col = {r.match_id: list(r.file_names) for r in catalog.match_id_collisions(spark, odd).collect()}
    want = collections.defaultdict(set)
    for f in files:
        want[brute.match_id(f)].add(f)
    assert col == {k: sorted(v) for k, v in want.items()}


def test_team_pair_results(spark, odd):
    md = tables.read_table(spark, odd, "match_docs")
    rows, _ = brute.ingest([(r.source_file, r.folder, r.landed_at, r.body) for r in md.collect()], all_teams=True)
    teams = {(r["source_file"], r["team_key"]): r for r in rows if r["row_kind"] == "team"}
    got = {r.source_file: r for r in catalog.team_pair_results(spark, odd).collect()}
    assert set(got) == {f for f, _ in teams}
    for f, g in got.items():
        h, a = teams.get((f, "1")), teams.get((f, "2"))
        assert g.home_team == h["team"] and g.home_points == h["stats"].get("tot_sPoints")
        assert g.away_team == (a["team"] if a else None)
        if a and h["off_efficiency"] is not None and a["off_efficiency"] is not None:
            assert g.efficiency_margin == pytest.approx(h["off_efficiency"] - a["off_efficiency"])
