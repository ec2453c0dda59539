"""SQL statements of the model-preparation queries, for checking the
DataFrame implementation with DuckDB.  They extend the box-score statement
with the hash split, the ordered feature list and the feature vectors."""

from .boxscore_sql import BOX_CTE

# usable rows with their split side, stand-in prediction and feature vector
MODEL_CTE = BOX_CTE + """,
split_rows AS (
  SELECT *,
         CASE WHEN md5('42|' || source_file || '|' || team_key || '|' || CAST(row_ord AS VARCHAR)) < '33333333'
              THEN 'test' ELSE 'train' END AS split,
         player_impact AS label,
         player_impact + CAST((row_ord % 5) - 2 AS DOUBLE) * CAST(0.5 AS DOUBLE) AS pred
  FROM usable
),
feature_keys AS (
  SELECT list_concat(list_sort(list(DISTINCT k)), ['off_efficiency', 'possessions']) AS features
  FROM (SELECT unnest(map_keys(stats)) AS k FROM metrics)
),
vectors AS (
  SELECT s.*,
         [CASE WHEN f = 'off_efficiency' THEN coalesce(s.off_efficiency, 0.0)
               WHEN f = 'possessions' THEN coalesce(s.possessions, 0.0)
               ELSE coalesce(s.stats[f], 0.0) END
          for f in fk.features] AS features
  FROM split_rows s CROSS JOIN feature_keys fk
)
"""

TRAIN_TEST_SPLIT_SQL = MODEL_CTE + "SELECT source_file, team_key, row_ord, split FROM split_rows"

FEATURE_COLUMNS_SQL = MODEL_CTE + """
SELECT CAST(i - 1 AS INTEGER) AS position, features[i] AS feature
FROM feature_keys, range(1, len(features) + 1) AS r(i)
"""

FEATURE_MATRIX_SQL = MODEL_CTE + "SELECT source_file, team_key, row_ord, features, label FROM vectors"

STANDARD_SCALE_SQL = MODEL_CTE + """
SELECT CAST(i - 1 AS INTEGER) AS position, any_value(fk.features[i]) AS feature,
       avg(v.features[i]) AS mean, stddev_pop(v.features[i]) AS sd,
       CASE WHEN stddev_pop(v.features[i]) = 0 THEN 1.0 ELSE stddev_pop(v.features[i]) END AS scale_sd
FROM vectors v, feature_keys fk, range(1, len(fk.features) + 1) AS r(i)
WHERE v.split = 'train'
GROUP BY i
"""

R2_SCORE_SQL = MODEL_CTE + """
SELECT split, n,
       CASE WHEN n < 2 THEN NULL
            WHEN sst = 0 THEN CASE WHEN sse = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1.0 - sse / sst END AS r2
FROM (
  SELECT split, count(*) AS n, sum((label - pred) * (label - pred)) AS sse,
         sum((label - mean_label) * (label - mean_label)) AS sst
  FROM (SELECT *, avg(label) OVER (PARTITION BY split) AS mean_label FROM split_rows)
  GROUP BY split
)
"""

MEAN_ABS_ERROR_SQL = MODEL_CTE + """
SELECT count(*) AS n, avg(abs(label - pred)) AS mae FROM split_rows WHERE split = 'test'
"""

TRAINING_SET_BUILD_SQL = MODEL_CTE + """,
moments AS (
  SELECT list(scale_mean ORDER BY i) AS means, list(scale_sd ORDER BY i) AS sds
  FROM (
    SELECT i, avg(v.features[i]) AS scale_mean,
           CASE WHEN stddev_pop(v.features[i]) = 0 THEN 1.0 ELSE stddev_pop(v.features[i]) END AS scale_sd
    FROM vectors v, feature_keys fk, range(1, len(fk.features) + 1) AS r(i)
    WHERE v.split = 'train'
    GROUP BY i
  )
)
SELECT source_file, team_key, row_ord, split, label, features AS raw,
       [(features[i] - means[i]) / sds[i] for i in range(1, len(features) + 1)] AS scaled
FROM vectors, moments
"""
