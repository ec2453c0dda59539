"""Plan properties: no row-at-a-time Python, partitioned windows, one parse,
and results that do not depend on the partitioning."""

import pytest

from courtline.plans import catalog

PLAN_QUERIES = [
    "box_score_union",
    "top5_impact",
    "dedupe_players",
    "match_key_stats",
    "club_top_players",
    "approx_impact_quantiles",
    "latest_runs",
    "drift_history",
    "relative_drift",
    "quality_gate_report",
    "report_prompts",
    "ingest_by_config",
    "team_pair_results",
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAN_QUERIES)
def test_no_python_udf_and_partitioned_windows(spark, odd, name):
    plan = _plan(getattr(catalog, name)(spark, odd))
    for op in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert op not in plan
    for line in plan.splitlines():
        if "windowspecdefinition(" in line:
            # The specification lists partition keys first; an unpartitioned
            # window starts directly with a sort order.
            first = line.split("windowspecdefinition(", 1)[1].split(",", 1)[0]
            assert " ASC" not in first and " DESC" not in first, line


def test_each_document_is_parsed_once(spark, odd):
    plan = _plan(catalog.top5_impact(spark, odd))
    assert plan.count("parseJson") == 1


def test_results_do_not_depend_on_partitioning(spark, odd):
    key = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        out = {}
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            out[n] = sorted(map(tuple, catalog.top5_impact(spark, odd).collect()), key=repr), sorted(
                map(tuple, catalog.match_key_stats(spark, odd).collect()), key=repr
            )
        assert out["3"][0] == out["17"][0]
        for a, b in zip(out["3"][1], out["17"][1], strict=True):
            assert a[:3] == b[:3] and a[3] == pytest.approx(b[3]) and a[4] == pytest.approx(b[4])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", key)
