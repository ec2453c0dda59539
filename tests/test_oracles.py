"""Each query against its SQL statement run by DuckDB on the same tables."""

import pytest

from courtline.operators import boxscore_sql, model_sql, reports_sql, runs_sql
from courtline.plans import catalog
from courtline.sources import landing_sql

from .compare import duck, rows_of

CASES = {
    "run_log": runs_sql.RUN_LOG_SQL,
    "latest_runs": runs_sql.LATEST_RUNS_SQL,
    "relative_drift": runs_sql.RELATIVE_DRIFT_SQL,
    "drift_history": runs_sql.DRIFT_HISTORY_SQL,
    "model_drift_monitor": runs_sql.MODEL_DRIFT_MONITOR_SQL,
    "run_history_dedupe": runs_sql.RUN_HISTORY_DEDUPE_SQL,
    "experiment_leaderboard": runs_sql.EXPERIMENT_LEADERBOARD_SQL,
    "promotion_status": runs_sql.PROMOTION_STATUS_SQL,
    "absolute_drift": runs_sql.ABSOLUTE_DRIFT_SQL,
    "quality_tier": runs_sql.QUALITY_TIER_SQL,
    "run_success_gate": runs_sql.RUN_SUCCESS_GATE_SQL,
    "quality_gate_report": runs_sql.QUALITY_GATE_REPORT_SQL,
    "config_threshold_gates": runs_sql.CONFIG_THRESHOLD_GATES_SQL,
    "drift_alerts": runs_sql.DRIFT_ALERTS_SQL,
    "status_tag_audit": runs_sql.STATUS_TAG_AUDIT_SQL,
    "request_run_validation": runs_sql.REQUEST_RUN_VALIDATION_SQL,
    "scan_match_json": landing_sql.SCAN_MATCH_JSON_SQL,
    "select_match_files": landing_sql.SELECT_MATCH_FILES_SQL,
    "match_id_from_name": landing_sql.MATCH_ID_FROM_NAME_SQL,
    "current_file_versions": landing_sql.CURRENT_FILE_VERSIONS_SQL,
    "duplicate_delivery_audit": landing_sql.DUPLICATE_DELIVERY_AUDIT_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["odd", "sf001"])
def test_query_matches_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    got = rows_of(getattr(catalog, name)(spark, folder))
    want = duck(folder, CASES[name])
    assert got == want


BOX_CASES = {
    "reject_bad_files": boxscore_sql.REJECT_BAD_FILES_SQL,
    "team_totals": boxscore_sql.TEAM_TOTALS_SQL,
    "player_rows": boxscore_sql.PLAYER_ROWS_SQL,
    "box_score_union": boxscore_sql.BOX_SCORE_UNION_SQL,
    "possessions": boxscore_sql.POSSESSIONS_SQL,
    "off_efficiency": boxscore_sql.OFF_EFFICIENCY_SQL,
    "player_impact": boxscore_sql.PLAYER_IMPACT_SQL,
    "player_filter": boxscore_sql.PLAYER_FILTER_SQL,
    "match_filter": boxscore_sql.MATCH_FILTER_SQL,
    "top5_impact": boxscore_sql.TOP5_IMPACT_SQL,
    "dedupe_players": boxscore_sql.DEDUPE_PLAYERS_SQL,
    "match_key_stats": boxscore_sql.MATCH_KEY_STATS_SQL,
    "player_impact_by_club": boxscore_sql.PLAYER_IMPACT_BY_CLUB_SQL,
    "club_top_players": boxscore_sql.CLUB_TOP_PLAYERS_SQL,
    "team_efficiency_by_club": boxscore_sql.TEAM_EFFICIENCY_BY_CLUB_SQL,
    "rejects_summary": boxscore_sql.REJECTS_SUMMARY_SQL,
    "match_id_collisions": boxscore_sql.MATCH_ID_COLLISIONS_SQL,
    "match_id_file_counts": boxscore_sql.MATCH_ID_FILE_COUNTS_SQL,
    "dataset_summary": boxscore_sql.DATASET_SUMMARY_SQL,
    "all_team_rows": boxscore_sql.ALL_TEAM_ROWS_SQL,
    "team_pair_results": boxscore_sql.TEAM_PAIR_RESULTS_SQL,
    "match_ingest_batch": boxscore_sql.MATCH_INGEST_BATCH_SQL,
    "match_ingest_stream": boxscore_sql.MATCH_INGEST_STREAM_SQL,
    "sink_merged_table": boxscore_sql.SINK_MERGED_TABLE_SQL,
    "box_rows_upsert": boxscore_sql.BOX_ROWS_UPSERT_SQL,
    "ingest_by_config": boxscore_sql.INGEST_BY_CONFIG_SQL,
    "stat_key_catalog": boxscore_sql.STAT_KEY_CATALOG_SQL,
    "train_test_split": model_sql.TRAIN_TEST_SPLIT_SQL,
    "feature_columns": model_sql.FEATURE_COLUMNS_SQL,
    "feature_matrix": model_sql.FEATURE_MATRIX_SQL,
    "standard_scale": model_sql.STANDARD_SCALE_SQL,
    "r2_score": model_sql.R2_SCORE_SQL,
    "mean_abs_error": model_sql.MEAN_ABS_ERROR_SQL,
    "training_set_build": model_sql.TRAINING_SET_BUILD_SQL,
    "sink_match_csv": boxscore_sql.SINK_MATCH_CSV_SQL,
    "sink_reports": reports_sql.SINK_REPORTS_SQL,
}


@pytest.mark.parametrize("name", sorted(BOX_CASES))
@pytest.mark.parametrize("which", ["odd", "sf001"])
def test_box_query_matches_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    got = rows_of(getattr(catalog, name)(spark, folder))
    want = duck(folder, BOX_CASES[name])
    assert got == want
