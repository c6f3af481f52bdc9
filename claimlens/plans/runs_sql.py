"""Reference SQL (DuckDB dialect) for the run-log queries, over the view ``model_runs``."""

from __future__ import annotations

from claimlens.plans.claims_sql import sql_round

_GOOD_R2 = "status = 'FINISHED' AND r2 IS NOT NULL AND NOT isnan(r2)"

BEST_MODEL_SQL = f"""
SELECT experiment_name, run_id, model, r2, start_time FROM (
  SELECT *, row_number() OVER (PARTITION BY experiment_name ORDER BY r2 DESC, start_time DESC, run_id DESC) AS rn
  FROM model_runs WHERE {_GOOD_R2}
) WHERE rn = 1
"""

LATEST_RUN_PER_MODEL_SQL = """
SELECT experiment_name, model, run_id, start_time, r2, rmse, mae, finished_runs FROM (
  SELECT *, row_number() OVER (PARTITION BY experiment_name, model ORDER BY start_time DESC, run_id DESC) AS rn,
    CAST(count(*) OVER (PARTITION BY experiment_name, model) AS BIGINT) AS finished_runs
  FROM model_runs WHERE status = 'FINISHED' AND model IS NOT NULL
) WHERE rn = 1
"""

RUN_HISTORY_BY_QUARTER_SQL = f"""
SELECT experiment_name, model, strftime(start_time, '%Y') || '-Q' || CAST(quarter(start_time) AS VARCHAR) AS quarter,
  CAST(count(*) AS BIGINT) AS runs,
  CAST(count(*) FILTER (WHERE status = 'FINISHED') AS BIGINT) AS finished,
  CAST(count(*) FILTER (WHERE status IN ('FAILED', 'KILLED')) AS BIGINT) AS failed,
  max(r2) FILTER (WHERE {_GOOD_R2}) AS best_r2,
  avg(r2) FILTER (WHERE {_GOOD_R2}) AS mean_r2,
  avg((epoch_us(end_time) - epoch_us(start_time)) / 60000000.0) AS mean_minutes
FROM model_runs GROUP BY 1, 2, 3
"""

R2_TREND_BY_QUARTER_SQL = f"""
SELECT experiment_name, model, quarter, best_r2,
  lag(quarter) OVER w AS previous_quarter, lag(best_r2) OVER w AS previous_best_r2,
  best_r2 - lag(best_r2) OVER w AS change
FROM ({RUN_HISTORY_BY_QUARTER_SQL}) h WHERE best_r2 IS NOT NULL
WINDOW w AS (PARTITION BY experiment_name, model ORDER BY quarter)
"""

ML_RESULTS_FEED_SQL = f"""
SELECT model, run_id, r2, rmse, mae,
  row_number() OVER (ORDER BY (r2 IS NOT NULL AND NOT isnan(r2)) DESC, r2 DESC NULLS LAST,
    CASE model WHEN 'linear_regression' THEN 0 WHEN 'random_forest' THEN 1 ELSE 2 END DESC) = 1 AS is_best
FROM (
  SELECT model, run_id, {sql_round("r2", 4)} AS r2, {sql_round("rmse", 4)} AS rmse, {sql_round("mae", 4)} AS mae FROM (
    SELECT *, row_number() OVER (PARTITION BY model ORDER BY start_time DESC, run_id DESC) AS rn
    FROM model_runs WHERE experiment_name = 'payment-model-quarterly' AND status = 'FINISHED'
      AND model IN ('linear_regression', 'random_forest', 'gradient_boosting')
  ) WHERE rn = 1
) l
"""
