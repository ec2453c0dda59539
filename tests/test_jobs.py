"""Whole jobs: report batch and daily run."""

from pyspark.sql import functions as F

from courtline.operators import reports, runs
from courtline.plans import catalog, jobs
from courtline.sources import tables


def test_report_batch_answers_and_stores_every_request(spark, odd):
    out = catalog.coaching_report_batch(spark, odd)
    req = tables.read_table(spark, odd, "report_requests")
    rows = out.collect()
    assert len(rows) == req.count() == len({r.request_id for r in rows})
    for r in rows:
        assert r.run_name == "run_" + (r.run_id or "none")
        assert r.error is None and r.report
        assert r.run_verdict in ("no_run", "unknown_run", "not_finished", "ok")
        assert (r.run_verdict == "no_run") == (r.run_id is None)
    assert out.where(F.col("found")).count() > 0


def test_daily_run_gates_on_the_settings_threshold(spark, odd, tmp_path):
    docs, configs = (tables.read_table(spark, odd, t) for t in ("match_docs", "job_configs"))
    work = str(tmp_path / "work")
    row = jobs.daily_run(spark, docs, configs, 1, work, str(tmp_path / "models"), str(tmp_path / "history"), lambda p, *_: f"about {p}").collect()[0]
    written = spark.read.parquet(f"{work}/reports").collect()
    assert len({r.match_id for r in written}) == len(written) == row.reports
    assert all(r.report == f"about {r.prompt}" for r in written)
    logged = runs.run_history(spark.read.parquet(str(tmp_path / "history")))
    assert [r.latest_run_id for r in runs.model_drift_monitor(logged).collect()] == [row.run_id]
    cfg = tables.read_table(spark, odd, "job_configs").where("config_id = 1").collect()[0]
    assert row.files_accepted > 0 and row.files_rejected >= 0
    assert row.reports == catalog.match_insights(spark, odd).count()
    ok = cfg.min_r2_threshold is not None and cfg.min_r2_threshold == cfg.min_r2_threshold and row.test_r2 >= cfg.min_r2_threshold
    assert row.success == ok and row.status == ("production_ready" if ok else "needs_tuning")


def test_run_log_stores_each_run_once(spark, odd):
    n = catalog.run_log(spark, odd).count()
    catalog.run_log(spark, odd)
    ids = spark.read.parquet(catalog.history_folder(spark, odd)).select("run_id")
    assert ids.count() == ids.distinct().count() >= n


def test_echo_stand_in_keeps_within_token_budget():
    text = reports.echo_completion("Match: 1\nTop players by predicted impact: x\nTeam key statistics: y\n" + "w " * 2000, 0.3, 5)
    assert len(text.split(" ")) <= 5


def test_report_content_check_passes_for_the_stand_in(spark, odd):
    checked = catalog.report_content_check(spark, odd).collect()
    assert checked and all(r.ok for r in checked)


def test_report_content_check_flags_missing_names(spark):
    # Made-up report texts and insight rows for the test.
    gen = spark.createDataFrame([(1, "7", "Ana 1.0 0.50"), (2, "7", "nothing")], "request_id bigint, match_ref string, report string")
    ins = spark.createDataFrame(
        [("7", [(1, "Ana", 3.0, 1.0, 1.0)], 1.0, 0.5)],
        "match_id string, top3 array<struct<rank:int,name:string,impact_pred:double,sPoints:double,sReboundsTotal:double>>, avg_turnovers double, avg_off_efficiency double",
    )
    got = {r.request_id: (r.names_present, r.stats_present) for r in reports.report_content_check(gen, ins).collect()}
    assert got == {1: (True, True), 2: (False, False)}
