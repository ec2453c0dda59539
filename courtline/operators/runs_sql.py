"""SQL statements of the run-monitoring queries, for checking the
DataFrame implementation with an independent engine (DuckDB) over the
same tables registered as views under their own names."""

# Run history with repeats collapsed and NaN scores as null.
RUNS_CTE = """
WITH runs AS (
  SELECT run_id,
         any_value(experiment) AS experiment, any_value(run_name) AS run_name,
         any_value(start_time) AS start_time, any_value(end_time) AS end_time,
         any_value(lifecycle) AS lifecycle,
         CASE WHEN isnan(any_value(train_r2)) THEN NULL ELSE any_value(train_r2) END AS train_r2,
         CASE WHEN isnan(any_value(test_r2)) THEN NULL ELSE any_value(test_r2) END AS test_r2,
         CASE WHEN isnan(any_value(mae)) THEN NULL ELSE any_value(mae) END AS mae,
         any_value(status) AS status, any_value(model_path) AS model_path,
         count(*) AS copies
  FROM train_runs GROUP BY run_id
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY experiment ORDER BY start_time DESC, run_id DESC) AS rk FROM runs
),
gates AS (
  SELECT *,
    CASE WHEN test_r2 >= 0.7 THEN 'production_ready' ELSE 'needs_tuning' END AS gate_status,
    CASE WHEN test_r2 IS NULL OR test_r2 < 0.7 THEN 'alert' WHEN test_r2 < 0.75 THEN 'warning' ELSE 'ok' END AS gate_level,
    CASE WHEN test_r2 IS NULL OR test_r2 < 0.7 THEN 'QUALITY_FAIL' WHEN test_r2 < 0.8 THEN 'QUALITY_WARNING' ELSE 'QUALITY_EXCELLENT' END AS gate_tier,
    coalesce(lifecycle = 'FINISHED' AND test_r2 >= 0.7, false) AS gate_success
  FROM runs
),
top2 AS (
  SELECT experiment,
         max(CASE WHEN rk = 1 THEN run_id END) AS latest_run_id,
         max(CASE WHEN rk = 1 THEN test_r2 END) AS latest_r2,
         max(CASE WHEN rk = 2 THEN test_r2 END) AS previous_r2
  FROM ranked WHERE rk <= 2 GROUP BY experiment
)
"""

RUN_LOG_SQL = RUNS_CTE + """
SELECT run_id, experiment, run_name, start_time, end_time, lifecycle, train_r2, test_r2, mae, status, copies FROM runs
"""

LATEST_RUNS_SQL = RUNS_CTE + """
SELECT experiment, rk AS rank, run_id, start_time, test_r2 FROM ranked WHERE rk <= 10
"""

RELATIVE_DRIFT_SQL = RUNS_CTE + """
SELECT experiment, latest_run_id, latest_r2, previous_r2,
       coalesce(latest_r2 < previous_r2 * CAST(0.9 AS DOUBLE), false) AS drift
FROM top2
"""

DRIFT_HISTORY_SQL = RUNS_CTE + """
SELECT run_id, experiment, start_time, test_r2, previous_run_id, previous_r2,
       coalesce(test_r2 < previous_r2 * CAST(0.9 AS DOUBLE), false) AS drift
FROM (
  SELECT run_id, experiment, start_time, test_r2,
         lag(run_id) OVER w AS previous_run_id, lag(test_r2) OVER w AS previous_r2
  FROM runs WINDOW w AS (PARTITION BY experiment ORDER BY start_time, run_id)
)
"""

MODEL_DRIFT_MONITOR_SQL = RUNS_CTE + """
SELECT experiment, latest_run_id, latest_r2, previous_r2, drift,
       level, CASE WHEN level = 'alert' THEN 'send_alert' ELSE 'end_pipeline' END AS action,
       drift OR level = 'alert' AS alert
FROM (
  SELECT *, coalesce(latest_r2 < previous_r2 * CAST(0.9 AS DOUBLE), false) AS drift,
         CASE WHEN latest_r2 IS NULL OR latest_r2 < 0.7 THEN 'alert' WHEN latest_r2 < 0.75 THEN 'warning' ELSE 'ok' END AS level
  FROM top2
)
"""

RUN_HISTORY_DEDUPE_SQL = """
SELECT run_id, count(*) AS copies,
       count(DISTINCT row(experiment, run_name, start_time, end_time, lifecycle, params, train_r2, test_r2, mae, status, features, model_path)) = 1 AS identical
FROM train_runs GROUP BY run_id HAVING count(*) > 1
"""

EXPERIMENT_LEADERBOARD_SQL = RUNS_CTE + """
SELECT experiment, run_id AS best_run_id, test_r2 AS best_test_r2, mae AS best_mae, finished_runs
FROM (
  SELECT *, row_number() OVER (PARTITION BY experiment ORDER BY test_r2 DESC, start_time ASC, run_id ASC) AS b,
         count(*) OVER (PARTITION BY experiment) AS finished_runs
  FROM runs WHERE lifecycle = 'FINISHED' AND test_r2 IS NOT NULL
) WHERE b = 1
"""

PROMOTION_STATUS_SQL = RUNS_CTE + "SELECT run_id, test_r2, gate_status AS status FROM gates"

ABSOLUTE_DRIFT_SQL = RUNS_CTE + """
SELECT run_id, test_r2, gate_level AS level,
       CASE WHEN gate_level = 'alert' THEN 'send_alert' ELSE 'end_pipeline' END AS action
FROM gates
"""

QUALITY_TIER_SQL = RUNS_CTE + "SELECT run_id, test_r2, gate_tier AS tier FROM gates"

RUN_SUCCESS_GATE_SQL = RUNS_CTE + "SELECT run_id, lifecycle, test_r2, gate_success AS success FROM gates"

QUALITY_GATE_REPORT_SQL = RUNS_CTE + """
SELECT run_id, experiment, test_r2, gate_status AS status, gate_level AS level,
       CASE WHEN gate_level = 'alert' THEN 'send_alert' ELSE 'end_pipeline' END AS action,
       gate_tier AS tier, gate_success AS success, status AS stored_status,
       coalesce(status <> gate_status, true) AS status_mismatch
FROM gates
"""

CONFIG_THRESHOLD_GATES_SQL = RUNS_CTE + """
SELECT c.config_id, r.run_id, c.min_r2_threshold, r.test_r2,
       CASE WHEN r.test_r2 >= c.min_r2_threshold AND NOT isnan(c.min_r2_threshold) THEN 'production_ready' ELSE 'needs_tuning' END AS status
FROM runs r CROSS JOIN job_configs c
"""

DRIFT_ALERTS_SQL = RUNS_CTE + """
SELECT run_id, experiment, start_time, test_r2,
       CASE WHEN test_r2 IS NULL THEN 'no_score' ELSE 'below_threshold' END AS reason
FROM gates WHERE lifecycle = 'FINISHED' AND gate_level = 'alert'
"""

STATUS_TAG_AUDIT_SQL = RUNS_CTE + """
SELECT experiment, count(*) AS runs,
       count(*) FILTER (WHERE coalesce(status <> gate_status, true)) AS mismatches,
       count(*) FILTER (WHERE test_r2 IS NULL) AS nan_scores
FROM gates WHERE lifecycle = 'FINISHED' GROUP BY experiment
"""

REQUEST_RUN_VALIDATION_SQL = RUNS_CTE + """
SELECT q.request_id, q.run_id,
       CASE WHEN q.run_id IS NULL THEN 'no_run'
            WHEN r.run_id IS NULL THEN 'unknown_run'
            WHEN r.lifecycle IS DISTINCT FROM 'FINISHED' OR r.model_path IS NULL THEN 'not_finished'
            ELSE 'ok' END AS verdict
FROM report_requests q LEFT JOIN runs r ON q.run_id = r.run_id
"""
