"""Insight formatting, request resolution, prompts and stored reports."""

import json

from pyspark.sql import functions as F

from courtline.operators import reports
from courtline.plans import catalog


def test_fixed_decimals_round_half_even_on_exact_value(spark):
    vals = [0.35, 0.25, 1.05, 2.675, -0.04, None]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r.a for r in df.select(reports.fixed(F.col("x"), 1).alias("a")).collect()]
    want = [f"{v:.1f}" if v is not None else "nan" for v in vals]
    assert got == want
    got2 = [r.a for r in df.select(reports.fixed(F.col("x"), 2).alias("a")).collect()]
    assert got2 == [f"{v:.2f}" if v is not None else "nan" for v in vals]


def test_split_of_insight_lines(spark):
    rows = [
        (1, "2024", "Top3: [x] | Key Stats: Turnovers avg: 1.0, Off Eff: 0.50"),
        (2, "9", "No player data found for match 9."),
        (3, "7", "Top3: a | Key Stats: b | Key Stats: c"),
    ]
    df = spark.createDataFrame(rows, "request_id bigint, match_ref string, insight string")
    got = {r.request_id: (r.ml_insights, r.key_stats) for r in reports.report_inputs(df).collect()}
    assert got[1] == ("[x]", "Turnovers avg: 1.0, Off Eff: 0.50")
    assert got[2] == ("No player data found for match 9.", reports.KEY_STATS_FALLBACK)
    assert got[3] == ("a", "b | Key Stats: c")


def test_resolution_and_prompts_keep_values_verbatim(spark, sf001):
    res = catalog.report_request_resolution(spark, sf001)
    ins = {r.match_id for r in catalog.match_insights(spark, sf001).collect()}
    for r in res.collect():
        assert r.found == (r.match_ref in ins and r.match_ref != "")
        if not r.found:
            assert " | Key Stats: " not in r.insight and r.key_stats is None
    inputs = {r.request_id: r for r in catalog.report_inputs(spark, sf001).collect()}
    for p in catalog.report_prompts(spark, sf001).collect():
        i = inputs[p.request_id]
        assert (p.match_ref or "") in p.prompt and i.ml_insights in p.prompt and i.key_stats in p.prompt
        assert "French" in p.prompt


def test_generation_uses_the_callers_function(spark, sf001):
    prompts = catalog.report_prompts(spark, sf001).limit(5)

    def fake(prompt, temperature, max_tokens):
        if temperature != 0.3 or max_tokens != 800:
            raise RuntimeError("unexpected settings")
        return "R:" + prompt[:10]

    out = reports.generate_reports(prompts, fake).collect()
    assert all(r.report.startswith("R:") and r.error is None for r in out)

    def broken(prompt, temperature, max_tokens):
        raise RuntimeError("service down")

    out = reports.generate_reports(prompts, broken).collect()
    assert all(r.report is None and "service down" in r.error for r in out)


def test_stored_reports_read_back_byte_identical(spark, tmp_path):
    # Made-up report texts with non-ASCII letters, spaces and line breaks.
    texts = [("run_a", 1, "Équipe très solide\nligne 2  \n"), ("run_a", 2, "  "), ("run_b", 1, "Žiga Đorđević — ok\n\nfin")]
    df = spark.createDataFrame(texts, "run_name string, request_id bigint, report string")
    path = str(tmp_path / "reports")
    reports.store_reports(df, path)
    got = {(r.run_name, r.request_id): r.report for r in reports.read_reports(spark, path).collect()}
    assert got == {(a, b): c for a, b, c in texts}
    reports.store_reports(spark.createDataFrame([("run_a", 1, "nouveau")], df.schema), path)
    got = {(r.run_name, r.request_id): r.report for r in reports.read_reports(spark, path).collect()}
    assert got[("run_a", 1)] == "nouveau" and got[("run_b", 1)] == texts[2][2]
    assert got[("run_a", 2)] == texts[1][2]


def test_the_report_store_has_no_file_for_each_run_name(spark, tmp_path):
    df = spark.range(0, 500, 1, 2).selectExpr("concat('run_', id) AS run_name", "id AS request_id", "'text' AS report")
    reports.store_reports(df, str(tmp_path / "reports"))
    assert len(list((tmp_path / "reports").rglob("*.parquet"))) <= 2
    assert {r.run_name for r in reports.read_reports(spark, str(tmp_path / "reports")).collect()} == {f"run_{i}" for i in range(500)}


def test_top3_and_insights_match_a_plain_ranking(spark):
    # Made-up players: a tie within a file, a tie between files, and a match with two players only.
    players = [
        ("m1", "b.json", 0, "Ann", 9.0, {"sPoints": 7.0}),
        ("m1", "a.json", 4, "Bea", 9.0, {"sPoints": 5.0, "sReboundsTotal": 2.0}),
        ("m1", "a.json", 1, "Cleo", 9.0, {}),
        ("m1", "a.json", 0, "Dot", 8.5, {"sPoints": 30.0}),
        ("m2", "c.json", 3, "Eve", -1.0, {"sPoints": 0.0}),
        ("m2", "c.json", 2, "Fay", 2.0, {"sPoints": 4.0}),
    ]
    schema = "match_id string, source_file string, row_ord int, name string, impact_pred double, stats map<string,double>"
    scored = spark.createDataFrame(players, schema).withColumn("team_key", F.lit("1"))
    want = {}
    for p in sorted(players, key=lambda p: (-p[4], p[1], p[2])):
        own = want.setdefault(p[0], [])
        if len(own) < 3:
            own.append((len(own) + 1, p[3], p[4], p[5].get("sPoints"), p[5].get("sReboundsTotal")))
    top3 = reports.top3_predicted(scored)
    assert {r.match_id: [tuple(t) for t in r.top3] for r in top3.collect()} == want

    stats = spark.createDataFrame(
        [("m1", "1", 2.25, 1.005), ("m2", "1", None, 0.5), ("m3", "1", 1.0, None)],
        "match_id string, team_key string, avg_turnovers double, avg_off_efficiency double",
    )
    got = {r.match_id: r for r in reports.match_insights(top3, stats).collect()}
    texts = {"m1": "Turnovers avg: 2.2, Off Eff: 1.00", "m2": "Turnovers avg: nan, Off Eff: 0.50", "m3": "Turnovers avg: 1.0, Off Eff: nan"}
    for match_id, text in texts.items():
        row = got[match_id]
        assert [tuple(t) for t in row.top3] == want.get(match_id, [])
        assert row.key_stats == text
        head, tail = row.insight.removeprefix("Top3: ").rsplit(" | Key Stats: ", 1)
        assert [r["name"] for r in json.loads(head)] == [t[1] for t in want.get(match_id, [])] and tail == text
