"""Reference SQL (DuckDB) for the stored-run evaluation queries, over views named model_runs,
class_scores and value_preds. Tests compare the Spark results with these."""

_CLASS_RUNS = """
runs AS (
  SELECT run_id, model_name, target, started_at, classes, interest_classes, has_probabilities,
         coalesce(len(interest_classes) > 0, false) AS has_interest,
         coalesce(len(interest_classes) > 0, false) AND has_probabilities AS is_binary,
         json_extract_string(settings, '$.threshold_metric') AS metric
  FROM model_runs WHERE task = 'classification'
),
scores AS (SELECT DISTINCT ON (run_id, record_id) * FROM class_scores),
scored AS (
  SELECT s.*, r.has_interest, r.is_binary, r.interest_classes,
         CASE WHEN list_contains(r.interest_classes, s.actual) THEN 1 ELSE 0 END AS y,
         CASE WHEN s.probs IS NOT NULL AND len(list_filter(range(1, len(r.classes) + 1),
           lambda i: list_contains(r.interest_classes, r.classes[i]) AND s.probs[i] IS NULL)) = 0 THEN list_sum(list_transform(range(1, len(r.classes) + 1),
           lambda i: CASE WHEN list_contains(r.interest_classes, r.classes[i]) THEN coalesce(s.probs[i], 0.0) ELSE 0.0 END)) END AS score
  FROM scores s JOIN runs r USING (run_id)
),
bin AS (SELECT run_id, record_id, y, score FROM scored WHERE is_binary AND score IS NOT NULL),
per AS (SELECT run_id, score, sum(y) AS pos, count(*) - sum(y) AS neg FROM bin GROUP BY run_id, score),
tot AS (SELECT run_id, sum(y) AS positives, count(*) AS n FROM bin GROUP BY run_id),
counts AS (
  SELECT p.run_id, p.score AS threshold,
         row_number() OVER w AS position,
         sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, t.positives, t.n - t.positives AS negatives, t.n AS n
  FROM per p JOIN tot t USING (run_id)
  WINDOW w AS (PARTITION BY p.run_id ORDER BY p.score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
sweep AS (
  SELECT run_id, threshold, position, tp, fp, negatives - fp AS tn, positives - tp AS fn, positives, negatives, n,
         coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision,
         coalesce(tp / nullif(tp + (positives - tp), 0), 0.0) AS recall,
         coalesce((tp + negatives - fp) / nullif(n, 0), 0.0) AS accuracy
  FROM counts
),
sweep_f AS (SELECT *, 2.0 * precision * recall / (precision + recall + 1e-10) AS f1 FROM sweep),
best AS (
  SELECT s.run_id,
         arg_max(s.threshold, struct_pack(v := CASE r.metric WHEN 'f1' THEN f1 WHEN 'precision' THEN precision WHEN 'recall' THEN recall ELSE accuracy END, t := -s.threshold)) AS threshold,
         max(CASE r.metric WHEN 'f1' THEN f1 WHEN 'precision' THEN precision WHEN 'recall' THEN recall ELSE accuracy END) AS value
  FROM sweep_f s JOIN runs r USING (run_id) GROUP BY s.run_id
),
final AS (
  SELECT s.run_id, s.record_id,
    CASE WHEN s.has_interest THEN (CASE WHEN s.y = 1 THEN '1' ELSE '0' END) ELSE s.actual END AS truth,
    CASE WHEN s.is_binary AND s.score IS NOT NULL THEN (CASE WHEN s.score >= b.threshold THEN '1' ELSE '0' END)
         WHEN s.has_interest THEN (CASE WHEN list_contains(s.interest_classes, s.predicted) THEN '1' ELSE '0' END)
         ELSE s.predicted END AS pred
  FROM scored s LEFT JOIN best b USING (run_id)
)"""

_REG = """
rruns AS (SELECT run_id, model_name, target, started_at FROM model_runs WHERE task = 'regression'),
pairs AS (
  SELECT v.run_id, r.model_name, v.record_id, v.actual,
         CASE WHEN isnan(v.predicted) THEN NULL ELSE v.predicted END AS predicted
  FROM (SELECT DISTINCT ON (run_id, record_id) * FROM value_preds) v JOIN rruns r USING (run_id)
),
means AS (SELECT run_id, avg(actual) AS m FROM pairs WHERE predicted IS NOT NULL GROUP BY run_id),
metrics AS (
  SELECT p.run_id, p.model_name,
         count(*) FILTER (WHERE p.predicted IS NOT NULL) AS n,
         count(*) FILTER (WHERE p.predicted IS NULL) AS n_missing,
         sum((p.actual - p.predicted) ^ 2) AS sse, sum(abs(p.actual - p.predicted)) AS sae,
         sum(CASE WHEN p.predicted IS NOT NULL THEN (p.actual - m.m) ^ 2 END) AS sst
  FROM pairs p JOIN means m USING (run_id) GROUP BY p.run_id, p.model_name
),
reg AS (
  SELECT run_id, model_name, n, n_missing, sse / n AS mse, sqrt(sse / n) AS rmse, sae / n AS mae,
         CASE WHEN sst = 0 THEN (CASE WHEN sse = 0 THEN 1.0 ELSE 0.0 END) ELSE 1.0 - sse / sst END AS r2
  FROM metrics
)"""

REGRESSION_METRICS_SQL = "WITH " + _REG.strip() + "\nSELECT run_id, model_name, n, n_missing, mse, rmse, mae, r2 FROM reg"

METRIC_EXTREMES_SQL = (
    "WITH "
    + _REG.strip()
    + """,
long AS (
  SELECT run_id, model_name, 'mse' AS metric, mse AS value FROM reg UNION ALL
  SELECT run_id, model_name, 'rmse', rmse FROM reg UNION ALL
  SELECT run_id, model_name, 'mae', mae FROM reg UNION ALL
  SELECT run_id, model_name, 'r2', r2 FROM reg
)
SELECT run_id, model_name, metric, value,
       value = max(value) OVER (PARTITION BY metric) AS is_max,
       value = min(value) OVER (PARTITION BY metric) AS is_min
FROM long"""
)

ERROR_COMPARISON_SQL = (
    "WITH "
    + _REG.strip()
    + """,
ranked AS (SELECT *, CAST(row_number() OVER (ORDER BY rmse, run_id) AS INTEGER) AS position FROM reg)
SELECT run_id, model_name, 'rmse' AS metric, rmse AS value, position FROM ranked
UNION ALL SELECT run_id, model_name, 'mae', mae, position FROM ranked"""
)

ACTUAL_VS_PREDICTED_SQL = (
    "WITH "
    + _REG.strip()
    + """,
with_pred AS (SELECT * FROM pairs WHERE predicted IS NOT NULL),
bounds AS (SELECT run_id, least(min(actual), min(predicted)) AS lo, greatest(max(actual), max(predicted)) AS hi FROM with_pred GROUP BY run_id),
cells AS (
  SELECT s.run_id,
    CASE WHEN b.hi = b.lo THEN 1 ELSE least(CAST(floor((s.actual - b.lo) / (b.hi - b.lo) * 50) AS INTEGER) + 1, 50) END AS ax,
    CASE WHEN b.hi = b.lo THEN 1 ELSE least(CAST(floor((s.predicted - b.lo) / (b.hi - b.lo) * 50) AS INTEGER) + 1, 50) END AS py,
    b.lo, b.hi
  FROM with_pred s JOIN bounds b USING (run_id)
)
SELECT run_id, ax, py, count(*) AS count, lo, hi FROM cells GROUP BY run_id, ax, py, lo, hi"""
)

THRESHOLD_SWEEP_SQL = (
    "WITH "
    + _CLASS_RUNS.strip()
    + "\nSELECT run_id, threshold, tp, fp, tn, fn, precision, recall, accuracy, f1 FROM sweep_f"
)

OPTIMAL_THRESHOLD_SQL = (
    "WITH "
    + _CLASS_RUNS.strip()
    + """
SELECT r.run_id, r.metric,
       CASE WHEN r.is_binary THEN b.threshold WHEN r.has_interest THEN 0.5 ELSE NULL END AS threshold,
       CASE WHEN r.is_binary THEN b.value ELSE NULL END AS value
FROM runs r LEFT JOIN best b USING (run_id)"""
)

APPLY_THRESHOLD_SQL = "WITH " + _CLASS_RUNS.strip() + "\nSELECT run_id, record_id, truth, pred FROM final"

ACCURACY_SQL = (
    "WITH " + _CLASS_RUNS.strip() + "\nSELECT run_id, count(*) AS n, avg(CASE WHEN truth = pred THEN 1.0 ELSE 0.0 END) AS accuracy FROM final GROUP BY run_id"
)

_LABELS = """,
cm_counts AS (SELECT run_id, truth, pred, count(*) AS count FROM final GROUP BY run_id, truth, pred),
labels AS (SELECT DISTINCT run_id, truth AS label FROM cm_counts UNION SELECT DISTINCT run_id, pred FROM cm_counts)"""

CONFUSION_MATRIX_SQL = (
    "WITH "
    + _CLASS_RUNS.strip()
    + _LABELS
    + """
SELECT a.run_id, a.label AS truth, b.label AS pred, coalesce(c.count, 0) AS count
FROM labels a JOIN labels b USING (run_id)
LEFT JOIN cm_counts c ON c.run_id = a.run_id AND c.truth = a.label AND c.pred = b.label"""
)

WEIGHTED_PRF_SQL = (
    "WITH "
    + _CLASS_RUNS.strip()
    + _LABELS
    + """,
per_label AS (
  SELECT l.run_id, l.label,
         coalesce((SELECT sum(count) FROM cm_counts c WHERE c.run_id = l.run_id AND c.truth = l.label), 0) AS n_true,
         coalesce((SELECT sum(count) FROM cm_counts c WHERE c.run_id = l.run_id AND c.pred = l.label), 0) AS n_pred,
         coalesce((SELECT sum(count) FROM cm_counts c WHERE c.run_id = l.run_id AND c.pred = l.label AND c.truth = l.label), 0) AS tp
  FROM labels l
),
prf AS (
  SELECT *, coalesce(tp / nullif(n_pred, 0), 0.0) AS p, coalesce(tp / nullif(n_true, 0), 0.0) AS r FROM per_label
)
SELECT run_id,
       sum(n_true * p) / sum(n_true) AS precision,
       sum(n_true * r) / sum(n_true) AS recall,
       sum(n_true * coalesce(2 * p * r / nullif(p + r, 0), 0.0)) / sum(n_true) AS f1
FROM prf GROUP BY run_id"""
)

_ROC_POINTS = """,
roc AS (
  SELECT run_id, position, threshold, fp / nullif(negatives, 0) AS fpr, tp / nullif(positives, 0) AS tpr FROM counts
  UNION ALL
  SELECT run_id, 0, NULL, CASE WHEN negatives > 0 THEN 0.0 END, CASE WHEN positives > 0 THEN 0.0 END
  FROM (SELECT DISTINCT run_id, positives, negatives FROM counts)
),
roc_auc AS (
  SELECT a.run_id, sum((a.fpr - b.fpr) * (a.tpr + b.tpr) / 2.0) AS roc_auc
  FROM roc a JOIN roc b ON a.run_id = b.run_id AND b.position = a.position - 1 GROUP BY a.run_id
)"""

ROC_AUC_SQL = "WITH " + _CLASS_RUNS.strip() + _ROC_POINTS + "\nSELECT r.run_id, a.roc_auc FROM runs r LEFT JOIN roc_auc a USING (run_id)"

ROC_COMPARISON_SQL = (
    "WITH "
    + _CLASS_RUNS.strip()
    + _ROC_POINTS
    + """
SELECT p.run_id, r.model_name,
       array_to_string(list_filter(r.classes, lambda c: list_contains(r.interest_classes, c)), ', ') AS interest,
       array_to_string(list_filter(r.classes, lambda c: NOT list_contains(r.interest_classes, c)), ', ') AS complement,
       a.roc_auc AS auc, CAST(p.position AS INTEGER) AS step, p.fpr, p.tpr
FROM roc p JOIN roc_auc a USING (run_id) JOIN runs r USING (run_id)"""
)

ROC_CURVE_SQL = (
    "WITH "
    + _CLASS_RUNS.strip()
    + """,
nb AS (
  SELECT c.*, lag(fp) OVER w AS fp_prev, lead(fp) OVER w AS fp_next, lag(tp) OVER w AS tp_prev, lead(tp) OVER w AS tp_next,
         max(position) OVER (PARTITION BY run_id) AS last
  FROM counts c WINDOW w AS (PARTITION BY run_id ORDER BY position)
),
kept AS (
  SELECT * FROM nb
  WHERE position = 1 OR position = last
     OR NOT coalesce(2 * fp = fp_prev + fp_next AND 2 * tp = tp_prev + tp_next, false)
)
SELECT run_id, CAST(row_number() OVER (PARTITION BY run_id ORDER BY threshold DESC) AS INTEGER) AS step, threshold,
       fp / nullif(negatives, 0) AS fpr, tp / nullif(positives, 0) AS tpr
FROM kept
UNION ALL
SELECT DISTINCT run_id, 0, NULL, CASE WHEN negatives > 0 THEN 0.0 END, CASE WHEN positives > 0 THEN 0.0 END FROM counts"""
)

_PR_POINTS = """,
pr AS (
  SELECT run_id, position, threshold, CASE WHEN positives = 0 THEN 1.0 ELSE tp / positives END AS recall,
         tp / (tp + fp) AS precision, positives / n AS baseline
  FROM counts
  UNION ALL
  SELECT DISTINCT run_id, 0, NULL, 0.0, 1.0, positives / n FROM counts
)"""

PR_CURVE_SQL = "WITH " + _CLASS_RUNS.strip() + _PR_POINTS + "\nSELECT run_id, threshold, recall, precision, baseline FROM pr"

PR_AUC_SQL = (
    "WITH "
    + _CLASS_RUNS.strip()
    + _PR_POINTS
    + """,
area AS (
  SELECT a.run_id, abs(sum((a.recall - b.recall) * (a.precision + b.precision) / 2.0)) AS pr_auc
  FROM pr a JOIN pr b ON a.run_id = b.run_id AND b.position = a.position + 1 GROUP BY a.run_id
)
SELECT r.run_id, a.pr_auc FROM runs r LEFT JOIN area a USING (run_id)"""
)

BINARIZE_INTEREST_CLASSES_SQL = """
WITH runs AS (SELECT * FROM model_runs WHERE task = 'classification' AND coalesce(len(interest_classes) > 0, false))
SELECT s.run_id, s.record_id,
       CASE WHEN list_contains(r.interest_classes, s.actual) THEN 1 ELSE 0 END AS y,
       CASE WHEN s.probs IS NULL THEN NULL ELSE list_sum(list_transform(range(1, len(r.classes) + 1),
         lambda i: CASE WHEN list_contains(r.interest_classes, r.classes[i]) THEN coalesce(s.probs[i], 0.0) ELSE 0.0 END)) END AS score
FROM class_scores s JOIN runs r USING (run_id)"""

_BOARD = (
    "WITH "
    + _CLASS_RUNS.strip()
    + ",\n"
    + _REG.strip()
    + """,
run_values AS (
  SELECT run_id, 'accuracy' AS metric, avg(CASE WHEN truth = pred THEN 1.0 ELSE 0.0 END) AS value FROM final GROUP BY run_id
  UNION ALL SELECT run_id, 'r2', r2 FROM reg
),
board AS (
  SELECT s.run_id, m.model_name, m.task, m.target, s.metric, s.value,
         CAST(row_number() OVER (PARTITION BY m.task, m.target ORDER BY s.value DESC, m.started_at, s.run_id) AS INTEGER) AS rank
  FROM run_values s JOIN model_runs m USING (run_id)
)"""
)

LEADERBOARD_SQL = _BOARD + "\nSELECT run_id, model_name, task, target, metric, value, rank FROM board"

BEST_MODEL_SQL = _BOARD + "\nSELECT task, target, run_id, model_name, value FROM board WHERE rank = 1"

QUERY_SQL = {
    "regression_metrics": REGRESSION_METRICS_SQL,
    "metric_extremes": METRIC_EXTREMES_SQL,
    "error_comparison": ERROR_COMPARISON_SQL,
    "actual_vs_predicted": ACTUAL_VS_PREDICTED_SQL,
    "threshold_sweep": THRESHOLD_SWEEP_SQL,
    "optimal_threshold": OPTIMAL_THRESHOLD_SQL,
    "apply_threshold": APPLY_THRESHOLD_SQL,
    "accuracy": ACCURACY_SQL,
    "confusion_matrix": CONFUSION_MATRIX_SQL,
    "weighted_prf": WEIGHTED_PRF_SQL,
    "roc_auc": ROC_AUC_SQL,
    "roc_comparison": ROC_COMPARISON_SQL,
    "roc_curve": ROC_CURVE_SQL,
    "pr_curve": PR_CURVE_SQL,
    "pr_auc": PR_AUC_SQL,
    "binarize_interest_classes": BINARIZE_INTEREST_CLASSES_SQL,
    "leaderboard": LEADERBOARD_SQL,
    "best_model": BEST_MODEL_SQL,
}
