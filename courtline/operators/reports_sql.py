"""SQL statements of report queries whose result SQL can state, for
checking the DataFrame implementation with DuckDB."""

# Stand-in report texts stored per (run name, request) and read back.
SINK_REPORTS_SQL = """
SELECT 'run_' || coalesce(run_id, 'none') AS run_name, request_id,
       'report ' || CAST(request_id AS VARCHAR) || ' ' || coalesce(match_ref, '') AS report
FROM report_requests
"""
