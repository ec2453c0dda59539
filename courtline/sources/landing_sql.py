"""SQL statements of the landing-file queries, for checking the DataFrame
implementation with DuckDB over the same tables."""

SCAN_MATCH_JSON_SQL = """
SELECT source_file, max(landed_at) AS landed_at, arg_max(body, landed_at) AS body, count(*) AS landings
FROM match_docs WHERE folder = 'raw' AND ends_with(source_file, '.json')
GROUP BY source_file
"""

SELECT_MATCH_FILES_SQL = """
SELECT DISTINCT source_file FROM match_docs WHERE folder = 'raw' AND ends_with(source_file, '.json')
"""

MATCH_ID_FROM_NAME_SQL = """
SELECT source_file,
       parts[len(parts)] AS match_id,
       CASE WHEN len(parts) >= 3 THEN parts[len(parts) - 1] END AS match_number
FROM (
  SELECT DISTINCT source_file, string_split(regexp_replace(source_file, '\\.json$', ''), '_') AS parts
  FROM match_docs WHERE folder = 'raw' AND ends_with(source_file, '.json')
)
"""

CURRENT_FILE_VERSIONS_SQL = """
SELECT source_file,
       arg_max(folder, landed_at) AS folder,
       max(landed_at) AS current_landed_at,
       arg_max(body, landed_at) AS current_body,
       count(*) AS landings,
       count(DISTINCT body) AS distinct_bodies,
       count(*) - count(*) FILTER (WHERE landed_at = cur) AS superseded
FROM (SELECT *, max(landed_at) OVER (PARTITION BY source_file) AS cur FROM match_docs)
GROUP BY source_file
"""

DUPLICATE_DELIVERY_AUDIT_SQL = """
SELECT source_file, count(*) AS landings,
       count(*) - count(DISTINCT row(landed_at, body)) AS exact_repeats,
       count(DISTINCT body) AS versions,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
       count(DISTINCT body) > 1 AS changed
FROM match_docs GROUP BY source_file HAVING count(*) >= 2
"""
