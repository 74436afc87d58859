"""Reference SQL (DuckDB) for the table-level preparation and profiling queries over the loan
applications and the workbook tables. Tests compare the Spark results with these."""

NUMERIC = ["age", "income", "income_monthly", "loan_amount", "term_months", "monthly_payment", "debt_ratio", "credit_score", "n_accounts", "form_version"]
CATEGORICAL = ["channel", "region", "employment", "purpose", "has_cosigner"]
FLOATING = {"income", "income_monthly", "loan_amount", "monthly_payment", "debt_ratio", "rate_offered"}


def _missing(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))" if c in FLOATING else f"({c} IS NULL)"


def _complete(cols: list[str]) -> str:
    return " AND ".join(f"NOT {_missing(c)}" for c in cols)


_CHOSEN = NUMERIC + CATEGORICAL + ["defaulted"]

MISSING_REPORT_SQL = (
    "WITH t AS (SELECT count(*) AS rows_before, count(*) FILTER (WHERE "
    + _complete(_CHOSEN)
    + ") AS rows_after FROM applications),\nc AS (\n"
    + "\n  UNION ALL ".join(f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {_missing(c)}) AS n_null FROM applications" for c in _CHOSEN)
    + "\n)\nSELECT c.\"column\", c.n_null, t.rows_before, t.rows_after, t.rows_before - t.rows_after AS rows_removed FROM c, t"
)

DROP_INCOMPLETE_ROWS_SQL = (
    "SELECT app_id, " + ", ".join(NUMERIC + CATEGORICAL) + ", rate_offered FROM applications WHERE " + _complete(NUMERIC + CATEGORICAL + ["rate_offered"])
)

DROP_CONSTANT_COLUMNS_SQL = (
    "WITH rows AS (SELECT * FROM applications WHERE "
    + _complete(NUMERIC)
    + ")\n"
    + "\nUNION ALL ".join(
        f"SELECT '{c}' AS \"column\", count(DISTINCT {c}) AS n_distinct, count(DISTINCT {c}) > 1 AS keep FROM rows" for c in NUMERIC
    )
)

_WORKING_DEFAULTED = "SELECT * FROM applications WHERE " + _complete(NUMERIC + CATEGORICAL + ["defaulted"])

STANDARDIZE_SQL = (
    "WITH rows AS (" + _WORKING_DEFAULTED + ")\n"
    + "\nUNION ALL ".join(
        f"SELECT '{c}' AS \"column\", avg({c}::DOUBLE) AS mean, stddev_pop({c}::DOUBLE) AS sd, "
        f"CASE WHEN stddev_pop({c}::DOUBLE) = 0 THEN 1.0 ELSE stddev_pop({c}::DOUBLE) END AS scale FROM rows"
        for c in NUMERIC
    )
)

ONE_HOT_SQL = (
    "WITH rows AS (" + _WORKING_DEFAULTED + "),\nlevels AS (\n"
    + "\n  UNION ALL ".join(f"SELECT DISTINCT '{c}' AS \"column\", CAST({c} AS VARCHAR) AS category FROM rows" for c in CATEGORICAL)
    + """
),
ranked AS (SELECT "column", category, CAST(row_number() OVER (PARTITION BY "column" ORDER BY category COLLATE "binary") - 1 AS INTEGER) AS position FROM levels)
SELECT "column", category, position, CASE WHEN position = 0 THEN NULL ELSE position - 1 END AS cls_slot, position AS reg_slot FROM ranked"""
)

ENCODE_LABELS_SQL = """
SELECT 'defaulted' AS target, CAST(defaulted AS VARCHAR) AS label, CAST(row_number() OVER (ORDER BY defaulted) - 1 AS INTEGER) AS code
FROM (SELECT DISTINCT defaulted FROM applications WHERE defaulted IS NOT NULL)
UNION ALL
SELECT 'risk_grade', risk_grade, CAST(row_number() OVER (ORDER BY risk_grade COLLATE "binary") - 1 AS INTEGER)
FROM (SELECT DISTINCT risk_grade FROM applications WHERE risk_grade IS NOT NULL)"""

BALANCED_CLASS_WEIGHTS_SQL = """
WITH c AS (SELECT risk_grade AS class, count(*) AS count FROM applications WHERE risk_grade IS NOT NULL GROUP BY risk_grade)
SELECT class, count, (SELECT sum(count) FROM c) / ((SELECT count(*) FROM c) * count) AS weight FROM c"""

POSITIVE_CLASS_WEIGHT_SQL = """
WITH c AS (SELECT count(*) FILTER (WHERE defaulted = 0) AS negatives, count(*) FILTER (WHERE defaulted = 1) AS positives
           FROM applications WHERE defaulted IS NOT NULL)
SELECT negatives, positives, CASE WHEN negatives > 0 AND positives > 0 THEN negatives / positives END AS weight FROM c"""

CLASS_DISTRIBUTION_SQL = """
WITH d AS (SELECT 'defaulted' AS target, CAST(defaulted AS VARCHAR) AS class FROM applications WHERE defaulted IS NOT NULL
           UNION ALL SELECT 'risk_grade', risk_grade FROM applications WHERE risk_grade IS NOT NULL),
c AS (SELECT target, class, count(*) AS count FROM d GROUP BY target, class)
SELECT target, class, count, count / sum(count) OVER (PARTITION BY target) AS share FROM c"""

TOP_CATEGORIES_SQL = (
    "WITH v AS (\n"
    + "\n  UNION ALL ".join(f"SELECT '{c}' AS \"column\", CAST({c} AS VARCHAR) AS value FROM applications WHERE {c} IS NOT NULL" for c in CATEGORICAL)
    + """
),
c AS (SELECT "column", value, count(*) AS count FROM v GROUP BY "column", value),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY "column" ORDER BY count DESC, value COLLATE "binary") AS INTEGER) AS rank FROM c)
SELECT "column", value, count, rank FROM r WHERE rank <= 20"""
)

HISTOGRAM_SQL = (
    "WITH v AS (\n"
    + "\n  UNION ALL ".join(
        f"SELECT '{c}' AS \"column\", CAST({c} AS DOUBLE) AS value FROM applications WHERE NOT {_missing(c)}" for c in NUMERIC
    )
    + """
),
st AS (SELECT "column", min(value) AS lo0, max(value) AS hi0 FROM v GROUP BY "column" HAVING max(value) - min(value) <= 1e6),
b AS (SELECT "column", CASE WHEN hi0 = lo0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             ((CASE WHEN hi0 = lo0 THEN hi0 + 0.5 ELSE hi0 END) - (CASE WHEN hi0 = lo0 THEN lo0 - 0.5 ELSE lo0 END)) / 50 AS width FROM st),
raw AS (SELECT v."column", v.value, b.lo, b.width, least(greatest(CAST(floor((v.value - b.lo) / b.width) AS INTEGER) + 1, 1), 50) AS b0
        FROM v JOIN b USING ("column")),
fixed AS (SELECT "column",
            CASE WHEN value < lo + (b0 - 1) * width AND b0 > 1 THEN b0 - 1
                 WHEN value >= lo + b0 * width AND b0 < 50 THEN b0 + 1 ELSE b0 END AS bin FROM raw),
counts AS (SELECT "column", bin, count(*) AS count FROM fixed GROUP BY "column", bin),
grid AS (SELECT b."column", CAST(g.bin AS INTEGER) AS bin, b.lo, b.width FROM b, range(1, 51) g(bin))
SELECT g."column", g.bin, g.lo + (g.bin - 1) * g.width AS lower, g.lo + g.bin * g.width AS upper, coalesce(c.count, 0) AS count
FROM grid g LEFT JOIN counts c USING ("column", bin)"""
)

_PAIRS = [(a, b) for i, a in enumerate(NUMERIC) for b in NUMERIC[i:]]

CORRELATION_MATRIX_SQL = (
    "WITH p AS (\n"
    + "\n  UNION ALL ".join(
        f"SELECT '{a}' AS col_a, '{b}' AS col_b, count(*) AS n_pairs, corr(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)) AS r, "
        f"var_pop(CAST({a} AS DOUBLE)) AS va, var_pop(CAST({b} AS DOUBLE)) AS vb FROM applications "
        f"WHERE NOT {_missing(a)} AND NOT {_missing(b)}"
        for a, b in _PAIRS
    )
    + """
),
q AS (SELECT col_a, col_b, n_pairs,
             CASE WHEN n_pairs < 2 OR va = 0 OR vb = 0 THEN NULL WHEN col_a = col_b THEN 1.0 ELSE greatest(-1.0, least(1.0, r)) END AS r FROM p)
SELECT col_a, col_b, n_pairs, r FROM q
UNION ALL SELECT col_b, col_a, n_pairs, r FROM q WHERE col_a <> col_b"""
)

LIST_SHEETS_SQL = """
WITH s AS (SELECT book_path, sheet_index, count(*) AS n_cells, max(row_num) AS n_rows FROM sheet_cells GROUP BY book_path, sheet_index)
SELECT w.book_path, w.sheet_index, w.sheet_name, coalesce(s.n_cells, 0) AS n_cells, CAST(coalesce(s.n_rows, 0) AS INTEGER) AS n_rows,
       coalesce(s.n_cells, 0) = 0 AS is_empty
FROM workbook_sheets w LEFT JOIN s USING (book_path, sheet_index)"""

QUERY_SQL = {
    "missing_report": MISSING_REPORT_SQL,
    "drop_incomplete_rows": DROP_INCOMPLETE_ROWS_SQL,
    "drop_constant_columns": DROP_CONSTANT_COLUMNS_SQL,
    "standardize": STANDARDIZE_SQL,
    "one_hot": ONE_HOT_SQL,
    "encode_labels": ENCODE_LABELS_SQL,
    "balanced_class_weights": BALANCED_CLASS_WEIGHTS_SQL,
    "positive_class_weight": POSITIVE_CLASS_WEIGHT_SQL,
    "class_distribution": CLASS_DISTRIBUTION_SQL,
    "top_categories": TOP_CATEGORIES_SQL,
    "histogram": HISTOGRAM_SQL,
    "correlation_matrix": CORRELATION_MATRIX_SQL,
}
