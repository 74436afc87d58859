"""Reference SQL (DuckDB) for summary statistics, segments and drift over the loan applications.
Tests compare the Spark results with these."""

from tabsmith.operators.table_checks_sql import CATEGORICAL, FLOATING, NUMERIC


def _value(c: str) -> str:
    return f"CASE WHEN NOT isnan({c}) THEN {c} END" if c in FLOATING else c


SUMMARY_STATISTICS_SQL = "\nUNION ALL ".join(
    [
        f"""SELECT '{c}' AS "column", count(v) AS n, count(*) - count(v) AS n_null, count(DISTINCT v) AS n_distinct, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q75, max(v) AS max FROM (SELECT CAST({_value(c)} AS DOUBLE) AS v FROM applications)"""
        for c in NUMERIC
    ]
    + [f"SELECT '{c}', count({c}), count(*) - count({c}), count(DISTINCT {c}), NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM applications" for c in CATEGORICAL]
)

SEGMENT_PERFORMANCE_SQL = """
WITH s AS (SELECT DISTINCT ON (run_id, record_id) run_id, record_id, CAST(predicted = actual AS INTEGER) AS hit FROM class_scores),
a AS (SELECT DISTINCT ON (app_id) app_id, nfc_normalize(lower(trim(channel))) AS channel, nfc_normalize(lower(trim(region))) AS region, CAST(branch_id AS VARCHAR) AS branch_id FROM applications),
j AS (SELECT run_id, hit, channel, region, branch_id, avg(hit) OVER (PARTITION BY run_id) AS run_accuracy FROM s LEFT JOIN a ON record_id = app_id),
l AS (SELECT run_id, run_accuracy, hit, 'channel' AS dimension, channel AS segment FROM j
      UNION ALL SELECT run_id, run_accuracy, hit, 'region', region FROM j
      UNION ALL SELECT run_id, run_accuracy, hit, 'branch_id', branch_id FROM j)
SELECT run_id, dimension, coalesce(nullif(segment, ''), '(missing)') AS segment, count(*) AS n, avg(hit) AS accuracy, any_value(run_accuracy) AS run_accuracy
FROM l GROUP BY 1, 2, 3"""

_CELLS = "\n  UNION ALL ".join(
    [f"SELECT month, '{c}' AS \"column\", CAST({_value(c)} AS DOUBLE) AS x, NULL AS t FROM a" for c in NUMERIC]
    + [f"SELECT month, '{c}', NULL, CAST({c} AS VARCHAR) FROM a" for c in CATEGORICAL]
)

PREDICTOR_DRIFT_SQL = f"""
WITH a AS (SELECT DISTINCT ON (app_id) *, CAST(date_trunc('month', loaded_at) AS DATE) AS month FROM applications),
cells AS (
  {_CELLS}
),
pairs AS (SELECT month, lag(month) OVER (ORDER BY month) AS earlier FROM (SELECT DISTINCT month FROM a)),
sides AS (
  SELECT p.month, c."column", x, t, 1 AS now FROM cells c JOIN pairs p ON c.month = p.month WHERE p.earlier IS NOT NULL
  UNION ALL SELECT p.month, c."column", x, t, 0 FROM cells c JOIN pairs p ON c.month = p.earlier
),
sizes AS (
  SELECT month, "column", count(*) FILTER (WHERE now = 1) AS n, count(*) FILTER (WHERE now = 0) AS m,
         count(coalesce(CAST(x AS VARCHAR), t)) FILTER (WHERE now = 1) AS kn, count(coalesce(CAST(x AS VARCHAR), t)) FILTER (WHERE now = 0) AS km
  FROM sides GROUP BY month, "column"
),
per AS (SELECT month, "column", x, t, sum(now) AS cn, sum(1 - now) AS cm FROM sides WHERE x IS NOT NULL OR t IS NOT NULL GROUP BY month, "column", x, t),
run AS (SELECT *, sum(cn) OVER w AS rn, sum(cm) OVER w AS rm FROM per WINDOW w AS (PARTITION BY month, "column" ORDER BY x, t)),
d AS (
  SELECT month, "column", CASE WHEN any_value(t) IS NULL THEN max(abs(rn / nullif(kn, 0) - rm / nullif(km, 0))) ELSE sum(abs(cn / nullif(kn, 0) - cm / nullif(km, 0))) / 2 END AS distance
  FROM run JOIN sizes USING (month, "column") GROUP BY month, "column"
)
SELECT month, "column", n, (n - kn) / n AS null_share, (m - km) / m AS earlier_null_share, distance FROM sizes LEFT JOIN d USING (month, "column")"""

QUERY_SQL = {
    "summary_statistics": SUMMARY_STATISTICS_SQL,
    "segment_performance": SEGMENT_PERFORMANCE_SQL,
    "predictor_drift": PREDICTOR_DRIFT_SQL,
}
