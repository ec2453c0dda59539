"""Ingest against the plain-Python restatement of the rules (brute.py)."""

import math

import pytest

from courtline.operators import boxscore
from courtline.plans import catalog
from courtline.sources import tables

from . import brute


def _landings(spark, folder):
    md = tables.read_table(spark, folder, "match_docs")
    return [(r.source_file, r.folder, r.landed_at, r.body) for r in md.collect()]


def _same(a, b):
    if isinstance(b, float) and a is not None:
        return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)
    return a == b


@pytest.mark.parametrize("which", ["odd", "sf001"])
@pytest.mark.parametrize("all_teams", [False, True])
def test_box_rows_and_rejects_match_brute_force(spark, request, which, all_teams):
    folder = request.getfixturevalue(which)
    want_rows, want_rejects = brute.ingest(_landings(spark, folder), all_teams=all_teams)
    files = boxscore.resolve_files(tables.read_table(spark, folder, "match_docs"), None if all_teams else ("1",))
    assert {r.source_file: r.reason for r in boxscore.rejects(files).collect()} == want_rejects
    got = {(r.source_file, r.team_key, r.row_ord): r.asDict() for r in boxscore.box_rows(files).collect()}
    want = {(r["source_file"], r["team_key"], r["row_ord"]): r for r in want_rows}
    assert set(got) == set(want)
    for k, w in want.items():
        for c, v in w.items():
            assert _same(got[k][c], v), (k, c, got[k][c], v)


def test_batch_job_writes_tables_and_fails_without_files(spark, odd):
    rows = catalog.match_ingest_batch(spark, odd)
    want_rows, _ = brute.ingest(_landings(spark, odd))
    assert rows.count() == len(want_rows)
    empty = tables.read_table(spark, odd, "match_docs").where("folder = 'nowhere'")
    from courtline.plans import jobs

    with pytest.raises(ValueError):
        jobs.ingest(spark, empty, "/tmp/unused-never-written")


def test_stream_equals_batch_and_restart_adds_nothing(spark, odd, tmp_path):
    from courtline.streaming import landing_log

    # The landing table is split into three files so that the stream sees
    # several micro-batches and landings arrive out of landed_at order.
    md = tables.read_table(spark, odd, "match_docs")
    src = tmp_path / "landing"
    for i, part in enumerate(md.randomSplit([1.0, 1.0, 1.0], seed=7)):
        part.coalesce(1).write.parquet(str(src / f"tmp{i}"))
        (f,) = [p for p in (src / f"tmp{i}").iterdir() if p.name.endswith(".parquet")]
        f.rename(src / f"match_docs_{i}.parquet")
    log = landing_log.LandingLog(spark, str(tmp_path / "out"))
    stream = (
        spark.readStream.schema(md.schema).option("pathGlobFilter", "match_docs*.parquet").option("maxFilesPerTrigger", 1).parquet(str(src))
    )
    q = landing_log.run_ingest_stream(spark, stream, log, str(tmp_path / "ck"))
    q.awaitTermination()
    rows, rejects = log.materialize()
    batch = catalog.match_ingest_batch(spark, odd).drop("stats")
    cols = batch.columns
    assert sorted(map(tuple, rows.select(cols).collect()), key=repr) == sorted(map(tuple, batch.collect()), key=repr)
    segments = sorted(p.name for p in (tmp_path / "out" / "log").iterdir() if p.name.startswith("segment="))
    assert len(segments) == 3
    q2 = landing_log.run_ingest_stream(spark, stream, log, str(tmp_path / "ck"))
    q2.awaitTermination()
    again = sorted(p.name for p in (tmp_path / "out" / "log").iterdir() if p.name.startswith("segment="))
    assert again == segments


def test_upsert_in_batches_equals_batch(spark, odd):
    got = catalog.box_rows_upsert(spark, odd).drop("landed_at")
    want = catalog.match_ingest_batch(spark, odd).select(got.columns)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_stat_key_catalog_matches_brute_force(spark, odd):
    from courtline.sources import tables as t

    md = t.read_table(spark, odd, "match_docs")
    cur = brute.current([(r.source_file, r.folder, r.landed_at, r.body) for r in md.collect()])
    want = {}
    for _, body in cur.values():
        reason, doc = brute.reason(body)
        if reason:
            continue
        team = doc["tm"]["1"]
        objs = [("team", team)] + [("player", p) for p in team["pl"].values() if isinstance(p, dict)]
        for kind, obj in objs:
            for k, v in obj.items():
                if not k.startswith("tot_s" if kind == "team" else "s"):
                    continue
                c = want.setdefault((kind, k), [0, 0, 0, 0])
                c[0] += 1
                c[1] += brute.is_num(v)
                c[2] += isinstance(v, str)
                c[3] += v is None
    got = {(r.row_kind, r.key): r for r in catalog.stat_key_catalog(spark, odd).collect()}
    assert set(got) == set(want)
    for k, c in want.items():
        g = got[k]
        assert [g.rows_present, g.rows_numeric, g.rows_text, g.rows_null] == c
        clash = any(o[0] == k[0] and o[1] != k[1] and o[1].lower() == k[1].lower() for o in want)
        assert g.case_clash == clash


def test_ingest_by_config_applies_each_selector(spark, odd):
    from courtline.sources import tables as t

    rows = [r for r in brute.ingest(_landings(spark, odd))[0]]
    configs = t.read_table(spark, odd, "job_configs").collect()
    want = set()
    for c in configs:
        sel = c.selected_match
        for r in rows:
            if not sel or sel in r["source_file"]:
                want.add((c.config_id, r["source_file"], r["team_key"], r["row_ord"]))
    got = {(r.config_id, r.source_file, r.team_key, r.row_ord) for r in catalog.ingest_by_config(spark, odd).collect()}
    assert got == want
