"""Quality gates and drift rules at their boundaries, on hand-built runs."""

import datetime as dt

import pytest

from courtline.operators import runs

T = dt.datetime(2025, 1, 1)
NAN = float("nan")

# Made-up run records: (run_id, experiment, minutes after T, lifecycle, test_r2).
RUNS = [
    ("r1", "e", 0, "FINISHED", 0.7),
    ("r2", "e", 1, "FINISHED", 0.69),
    ("r3", "e", 2, "FINISHED", 0.75),
    ("r4", "e", 3, "FINISHED", 0.8),
    ("r5", "e", 4, "FINISHED", NAN),
    ("r6", "e", 5, "FAILED", None),
    ("r7", "e", 6, "RUNNING", 0.9),
    ("n1", "neg", 0, "FINISHED", -0.5),
    ("n2", "neg", 1, "FINISHED", -0.5),
    ("s1", None, 0, "FINISHED", 0.9),
]


@pytest.fixture(scope="module")
def history(spark):
    rows = [
        (rid, exp, "x", T + dt.timedelta(minutes=m), None, life, None, r2, None, None, [], None)
        for rid, exp, m, life, r2 in RUNS
    ]
    schema = (
        "run_id string, experiment string, run_name string, start_time timestamp, end_time timestamp, lifecycle string, "
        "train_r2 double, test_r2 double, mae double, status string, features array<string>, model_path string"
    )
    return runs.run_history(spark.createDataFrame(rows, schema))


def test_each_gate_at_its_boundaries(history):
    got = {r.run_id: r for r in runs.quality_gate_report(history).collect()}
    want = {
        "r1": ("production_ready", "warning", "QUALITY_WARNING", True),
        "r2": ("needs_tuning", "alert", "QUALITY_FAIL", False),
        "r3": ("production_ready", "ok", "QUALITY_WARNING", True),
        "r4": ("production_ready", "ok", "QUALITY_EXCELLENT", True),
        "r5": ("needs_tuning", "alert", "QUALITY_FAIL", False),
        "r6": ("needs_tuning", "alert", "QUALITY_FAIL", False),
        "r7": ("production_ready", "ok", "QUALITY_EXCELLENT", False),
    }
    for rid, (status, level, tier, success) in want.items():
        g = got[rid]
        assert (g.status, g.level, g.tier, g.success) == (status, level, tier, success), rid
        assert g.action == ("send_alert" if level == "alert" else "end_pipeline")
        assert g.status_mismatch  # no stored tag on these made-up runs


def test_relative_drift_rules(history):
    got = {r.experiment: r for r in runs.relative_drift(history).collect()}
    # Newest two runs of "e" are r7 (0.9) and r6 (no score): no verdict.
    assert got["e"].latest_run_id == "r7" and got["e"].drift is False
    # An unchanged negative score counts as drift.
    assert got["neg"].drift is True
    # A single run never drifts; null experiments form one group.
    assert got[None].drift is False and got[None].previous_r2 is None
    hist = {r.run_id: r for r in runs.drift_history(history).collect()}
    # 0.69 is not below 0.7 * 0.9 = 0.63, so no drift.
    assert hist["r2"].previous_run_id == "r1" and hist["r2"].drift is False
    assert hist["r1"].previous_run_id is None and hist["r1"].drift is False
    assert hist["n2"].previous_run_id == "n1" and hist["n2"].drift is True


def test_alerts_only_for_finished_runs(history):
    got = {r.run_id: r.reason for r in runs.drift_alerts(history).collect()}
    assert got == {"r2": "below_threshold", "r5": "no_score", "n1": "below_threshold", "n2": "below_threshold"}


def test_drift_history_of_one_long_experiment(spark):
    # Made-up runs of one experiment that start within a minute, with ties.
    start = dt.datetime(2024, 1, 1)
    made = [(f"r{i:03}", "one", start + dt.timedelta(seconds=i // 3), (i * 37 % 100) / 100) for i in range(200)]
    history = spark.createDataFrame(made, "run_id string, experiment string, start_time timestamp, test_r2 double")
    got = {r.run_id: (r.previous_run_id, r.previous_r2, r.drift) for r in runs.drift_history(history).collect()}
    for before, own in zip([None, *made], made):
        want = (before[0], before[3], own[3] < before[3] * 0.9) if before else (None, None, False)
        assert got[own[0]] == want
