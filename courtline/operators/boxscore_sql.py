"""SQL statements of the box-score queries, for checking the DataFrame
implementation with DuckDB's JSON functions over the same tables.

``BOX_CTE`` restates the ingest: newest admissible landing per file, the
first failing reason, numeric-only statistics (JSON numbers and booleans),
players in document order, and the three derived metrics.
"""

# A JSON value is numeric when it is a number or a boolean.
_NUM = "(json_type({v}) IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE', 'BOOLEAN'))"
_DBL = "(CASE WHEN json_type({v}) = 'BOOLEAN' THEN CASE WHEN CAST({v} AS BOOLEAN) THEN 1.0 ELSE 0.0 END ELSE CAST({v} AS DOUBLE) END)"


def _stats(obj: str, prefix: str) -> str:
    v = f"({obj}->sk)"
    return (
        f"map_from_entries([struct_pack(key := sk, value := {_DBL.format(v=v)}) "
        f"for sk in coalesce(json_keys({obj}), []) if starts_with(sk, '{prefix}') and {_NUM.format(v=v)}])"
    )


def _st(k: str) -> str:
    return f"stats['{k}']"


_TEAM_POSS = (
    f"((({_st('tot_sFieldGoalsAttempted')} + CAST(0.44 AS DOUBLE) * {_st('tot_sFreeThrowsAttempted')}) - {_st('tot_sReboundsOffensive')}) + {_st('tot_sTurnovers')})"
)
_PLAYER_POSS = (
    f"((({_st('sFieldGoalsAttempted')} + CAST(0.44 AS DOUBLE) * {_st('sFreeThrowsAttempted')}) - {_st('sReboundsOffensive')}) + {_st('sTurnovers')})"
)
_IMPACT = (
    f"CASE WHEN {_st('sPoints')} IS NOT NULL THEN "
    f"((((coalesce({_st('sPlusMinusPoints')}, 0.0) + CAST(0.5 AS DOUBLE) * {_st('sPoints')}) + coalesce({_st('sReboundsTotal')}, 0.0)) "
    f"+ coalesce({_st('sAssists')}, 0.0)) - coalesce({_st('sTurnovers')}, 0.0)) END"
)

_TEAM_KEYS = ["tot_sFieldGoalsAttempted", "tot_sFreeThrowsAttempted", "tot_sReboundsOffensive", "tot_sTurnovers", "tot_sPoints"]
_PLAYER_KEYS = ["sFieldGoalsAttempted", "sFreeThrowsAttempted", "sReboundsOffensive", "sTurnovers", "sPoints", "sPlusMinusPoints", "sReboundsTotal", "sAssists"]

_TEAM_ONE = "SELECT source_file, '1' AS team_key, team AS tobj FROM accepted"
_ALL_TEAMS = (
    "SELECT source_file, tk AS team_key, j->'tm'->tk AS tobj "
    "FROM (SELECT source_file, j, unnest(json_keys(j->'tm')) AS tk FROM accepted) "
    "WHERE tk = '1' OR (json_type(j->'tm'->tk) = 'OBJECT' AND json_exists(j->'tm'->tk, '$.name') "
    "AND json_type(j->'tm'->tk->'pl') = 'OBJECT')"
)


def _box_cte(all_teams: bool) -> str:
    """The ingest as SQL; team "1" only, or every team key of the document."""
    return f"""
WITH cur AS (
  SELECT source_file, arg_max(body, landed_at) AS body
  FROM match_docs WHERE folder = 'raw' AND ends_with(source_file, '.json')
  GROUP BY source_file
),
doc AS (
  SELECT source_file, CASE WHEN json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT' THEN CAST(body AS JSON) END AS j FROM cur
),
t1 AS (
  SELECT source_file, j,
         CASE WHEN json_type(j->'tm') = 'OBJECT' THEN j->'tm'->'1' END AS team
  FROM doc
),
t2 AS (
  SELECT *, CASE WHEN json_type(team) = 'OBJECT' AND json_type(team->'pl') = 'OBJECT' THEN team->'pl' END AS pl FROM t1
),
t3 AS (
  SELECT *, coalesce(json_keys(pl), []) AS pkeys,
         {_stats('team', 'tot_s')} AS team_stats
  FROM t2
),
checked AS (
  SELECT *,
    CASE
      WHEN j IS NULL THEN 'malformed'
      WHEN team IS NULL THEN 'no_team'
      WHEN len(pkeys) = 0 THEN 'no_players'
      WHEN len([pk for pk in pkeys if json_type(pl->pk) <> 'OBJECT' OR NOT json_exists(pl->pk, '$.name')]) > 0 THEN 'no_name'
      WHEN NOT ({' AND '.join(f"team_stats['{k}'] IS NOT NULL" for k in _TEAM_KEYS)}) THEN 'missing_stat'
      WHEN NOT ({' AND '.join(f"len([pk for pk in pkeys if {_NUM.format(v=f'(pl->pk->' + chr(39) + key + chr(39) + ')')}]) > 0" for key in _PLAYER_KEYS)}) THEN 'missing_stat'
    END AS reason
  FROM t3
),
accepted AS (SELECT * FROM checked WHERE reason IS NULL),
teams AS ({_ALL_TEAMS if all_teams else _TEAM_ONE}),
team_rows AS (
  SELECT source_file, team_key, 'team' AS row_kind, -1 AS row_ord,
         tobj->>'name' AS team, CAST(NULL AS VARCHAR) AS name, CAST(NULL AS VARCHAR) AS shirt,
         {_stats('tobj', 'tot_s')} AS stats, tobj->>'name' AS club
  FROM teams
),
player_keys AS (
  SELECT source_file, team_key, tobj AS team, tobj->'pl' AS pl,
         unnest(coalesce(json_keys(tobj->'pl'), [])) AS k,
         unnest(range(len(coalesce(json_keys(tobj->'pl'), [])))) AS row_ord
  FROM teams
),
player_rows AS (
  SELECT source_file, team_key, 'player' AS row_kind, CAST(row_ord AS INTEGER) AS row_ord,
         CAST(NULL AS VARCHAR) AS team,
         CASE WHEN json_type(pl->k->'name') = 'VARCHAR' THEN pl->k->>'name' END AS name,
         CASE WHEN NOT json_exists(pl->k, '$.shirtNumber') THEN 'N/A'
              WHEN json_type(pl->k->'shirtNumber') = 'NULL' THEN NULL
              WHEN {_NUM.format(v="(pl->k->'shirtNumber')")} THEN CAST(CAST({_DBL.format(v="(pl->k->'shirtNumber')")} AS BIGINT) AS VARCHAR)
              ELSE pl->k->>'shirtNumber' END AS shirt,
         {_stats('(pl->k)', 's')} AS stats,
         team->>'name' AS club
  FROM player_keys
),
unioned AS (SELECT * FROM team_rows UNION ALL SELECT * FROM player_rows),
box AS (
  SELECT source_file,
         string_split(regexp_replace(source_file, '\\.json$', ''), '_')[-1] AS match_id,
         team_key, row_kind, row_ord, team, name, shirt, stats, club,
         CASE WHEN {_st('tot_sFieldGoalsAttempted')} IS NOT NULL THEN {_TEAM_POSS} ELSE {_PLAYER_POSS} END AS possessions
  FROM unioned
),
metrics AS (
  SELECT *,
         CASE WHEN possessions <> 0 THEN coalesce({_st('tot_sPoints')}, {_st('sPoints')}) / possessions + 0.0 END AS off_efficiency,
         {_IMPACT} AS player_impact
  FROM box
),
usable AS (SELECT * FROM metrics WHERE player_impact IS NOT NULL AND NOT coalesce(contains(name, 'tot_s'), false)),
deduped AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY match_id, team_key, name ORDER BY source_file, row_ord) AS first_rank FROM usable
  ) WHERE first_rank = 1
)
"""


BOX_CTE = _box_cte(False)
ALL_TEAMS_CTE = _box_cte(True)

REJECT_BAD_FILES_SQL = BOX_CTE + "SELECT source_file, reason FROM checked WHERE reason IS NOT NULL"

TEAM_TOTALS_SQL = BOX_CTE + "SELECT source_file, match_id, team, stats FROM metrics WHERE row_kind = 'team'"

PLAYER_ROWS_SQL = BOX_CTE + "SELECT source_file, match_id, row_ord, name, shirt, stats FROM metrics WHERE row_kind = 'player'"

BOX_SCORE_UNION_SQL = BOX_CTE + "SELECT source_file, match_id, team_key, row_kind, row_ord, team, name, shirt, stats FROM metrics"

POSSESSIONS_SQL = BOX_CTE + "SELECT source_file, team_key, row_ord, possessions FROM metrics"

OFF_EFFICIENCY_SQL = BOX_CTE + "SELECT source_file, team_key, row_ord, off_efficiency FROM metrics"

PLAYER_IMPACT_SQL = BOX_CTE + "SELECT source_file, team_key, row_ord, player_impact FROM metrics"

PLAYER_FILTER_SQL = BOX_CTE + "SELECT source_file, team_key, row_ord, match_id, name, player_impact FROM usable"

MATCH_FILTER_SQL = BOX_CTE + "SELECT source_file, team_key, row_ord, match_id, name FROM metrics WHERE match_id = '2024'"

TOP5_IMPACT_SQL = BOX_CTE + """
SELECT source_file, team_key, rank, row_ord, name, player_impact, off_efficiency FROM (
  SELECT *, row_number() OVER (PARTITION BY source_file, team_key ORDER BY player_impact DESC, row_ord ASC) AS rank FROM usable
) WHERE rank <= 5
"""

DEDUPE_PLAYERS_SQL = BOX_CTE + "SELECT match_id, team_key, name, source_file, row_ord, player_impact FROM deduped"

MATCH_KEY_STATS_SQL = BOX_CTE + """
SELECT match_id, team_key, count(*) AS players, avg(stats['sTurnovers']) AS avg_turnovers, avg(off_efficiency) AS avg_off_efficiency
FROM deduped GROUP BY match_id, team_key
"""

PLAYER_IMPACT_BY_CLUB_SQL = BOX_CTE + """
SELECT club, name, count(*) AS games, sum(player_impact) AS total_impact, sum(player_impact) / count(*) AS avg_impact,
       avg(off_efficiency) AS avg_off_efficiency
FROM usable GROUP BY club, name
"""

CLUB_TOP_PLAYERS_SQL = BOX_CTE + """
SELECT club, rank, name, total_impact, games FROM (
  SELECT *, row_number() OVER (PARTITION BY club ORDER BY total_impact DESC, name ASC NULLS LAST) AS rank
  FROM (SELECT club, name, count(*) AS games, sum(player_impact) AS total_impact FROM usable GROUP BY club, name)
) WHERE rank <= 10
"""

TEAM_EFFICIENCY_BY_CLUB_SQL = BOX_CTE + """
SELECT team, count(*) AS matches, avg(possessions) AS avg_possessions, avg(off_efficiency) AS avg_off_efficiency,
       sum(stats['tot_sPoints']) AS total_points
FROM metrics WHERE row_kind = 'team' GROUP BY team
"""

REJECTS_SUMMARY_SQL = BOX_CTE + """
SELECT reason, count(*) AS files, min(source_file) AS example FROM checked WHERE reason IS NOT NULL GROUP BY reason
"""

MATCH_ID_COLLISIONS_SQL = BOX_CTE + """
SELECT match_id, count(DISTINCT source_file) AS files, list_sort(list(DISTINCT source_file)) AS file_names,
       regexp_full_match(match_id, '[0-9]{4}') AS seasons_like
FROM metrics WHERE row_kind = 'team' GROUP BY match_id
"""

MATCH_ID_FILE_COUNTS_SQL = BOX_CTE + """
SELECT match_id, count(DISTINCT source_file) AS files, min(source_file) AS example
FROM metrics WHERE row_kind = 'team' GROUP BY match_id
"""

DATASET_SUMMARY_SQL = BOX_CTE + """
SELECT (SELECT count(*) FROM checked WHERE reason IS NULL) AS files_accepted,
       (SELECT count(*) FROM checked WHERE reason IS NOT NULL) AS files_rejected,
       (SELECT count(*) FROM metrics) AS rows,
       (SELECT count(*) FROM usable) AS player_rows,
       (SELECT count(DISTINCT match_id) FROM metrics) AS matches,
       (SELECT list_sort(list(match_id)) FROM (SELECT DISTINCT match_id FROM metrics ORDER BY match_id LIMIT 3)) AS sample_match_ids
"""

ALL_TEAM_ROWS_SQL = ALL_TEAMS_CTE + """
SELECT source_file, match_id, team_key, row_kind, row_ord, team, name, possessions, off_efficiency, player_impact FROM metrics
"""

TEAM_PAIR_RESULTS_SQL = ALL_TEAMS_CTE + """
SELECT source_file, match_id,
       max(team) FILTER (WHERE team_key = '1') AS home_team,
       max(team) FILTER (WHERE team_key = '2') AS away_team,
       max(stats['tot_sPoints']) FILTER (WHERE team_key = '1') AS home_points,
       max(stats['tot_sPoints']) FILTER (WHERE team_key = '2') AS away_points,
       max(possessions) FILTER (WHERE team_key = '1') AS home_possessions,
       max(possessions) FILTER (WHERE team_key = '2') AS away_possessions,
       max(off_efficiency) FILTER (WHERE team_key = '1') AS home_off_efficiency,
       max(off_efficiency) FILTER (WHERE team_key = '2') AS away_off_efficiency,
       max(off_efficiency) FILTER (WHERE team_key = '1') - max(off_efficiency) FILTER (WHERE team_key = '2') AS efficiency_margin
FROM metrics WHERE row_kind = 'team' GROUP BY source_file, match_id
"""

MATCH_INGEST_BATCH_SQL = BOX_CTE + """
SELECT source_file, match_id, team_key, row_kind, row_ord, team, name, shirt, stats, possessions, off_efficiency, player_impact
FROM metrics
"""

# The stream's final table is the batch table over all landings.
MATCH_INGEST_STREAM_SQL = MATCH_INGEST_BATCH_SQL

SINK_MERGED_TABLE_SQL = BOX_CTE + """
SELECT source_file, match_id, team_key, row_ord, name, possessions, off_efficiency, player_impact FROM metrics
"""

BOX_ROWS_UPSERT_SQL = BOX_CTE + """
SELECT m.source_file, c.landed_at, m.match_id, m.team_key, m.row_kind, m.row_ord, m.name,
       m.possessions, m.off_efficiency, m.player_impact
FROM metrics m
JOIN (SELECT source_file, max(landed_at) AS landed_at FROM match_docs
      WHERE folder = 'raw' AND ends_with(source_file, '.json') GROUP BY source_file) c
  ON m.source_file = c.source_file
"""

INGEST_BY_CONFIG_SQL = BOX_CTE + """
SELECT c.config_id, m.source_file, m.match_id, m.team_key, m.row_kind, m.row_ord, m.name,
       m.possessions, m.off_efficiency, m.player_impact
FROM metrics m
JOIN job_configs c ON coalesce(c.selected_match, '') = '' OR contains(m.source_file, c.selected_match)
"""

STAT_KEY_CATALOG_SQL = BOX_CTE + """,
entries AS (
  SELECT 'team' AS row_kind, k AS key, json_type(team->k) AS t
  FROM (SELECT team, unnest(json_keys(team)) AS k FROM accepted)
  WHERE starts_with(k, 'tot_s')
  UNION ALL
  SELECT 'player' AS row_kind, k2 AS key, json_type(pl->pk->k2) AS t
  FROM (
    SELECT pl, pk, unnest(json_keys(pl->pk)) AS k2
    FROM (SELECT pl, unnest(pkeys) AS pk FROM accepted)
    WHERE json_type(pl->pk) = 'OBJECT'
  )
  WHERE starts_with(k2, 's')
),
counted AS (
  SELECT row_kind, key, count(*) AS rows_present,
         count(*) FILTER (WHERE t IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE', 'BOOLEAN')) AS rows_numeric,
         count(*) FILTER (WHERE t = 'VARCHAR') AS rows_text,
         count(*) FILTER (WHERE t = 'NULL') AS rows_null
  FROM entries GROUP BY row_kind, key
)
SELECT *, count(*) OVER (PARTITION BY row_kind, lower(key)) > 1 AS case_clash FROM counted
"""

SINK_MATCH_CSV_SQL = BOX_CTE + "SELECT match_id, source_file, team_key, row_ord FROM metrics"
