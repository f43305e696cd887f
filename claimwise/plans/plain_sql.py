"""Plain SQL statements of what some queries return, for cross-checking in another engine.

Each constant is standard SQL over views named after the tables
(``claims_train``, ``claims_score``, ``claim_files``) and states the result
of the query of the same name without any Spark code; tests run them in
DuckDB and compare. Long column lists are spelled out by the helpers below.
"""

from __future__ import annotations

from claimwise.sources.tables import CAT_COLUMNS, CONT_COLUMNS
from claimwise.spec import DEFAULT_EXCLUDED

TRAIN_COLUMNS = ["id", *CAT_COLUMNS, *CONT_COLUMNS, "loss"]
SCORE_COLUMNS = ["id", *CAT_COLUMNS, *CONT_COLUMNS]
FLOATING = set(CONT_COLUMNS) | {"loss"}
RETAINED_CATS = [c for c in CAT_COLUMNS if c not in DEFAULT_EXCLUDED]
COLUMN = '"column"'


def _nan(col: str) -> str:
    # Matched through the text form, which also catches NaN with the sign bit set.
    return f"(CAST({col} AS VARCHAR) ILIKE '%nan')"


def _missing(col: str) -> str:
    return f"({col} IS NULL OR {_nan(col)})" if col in FLOATING else f"({col} IS NULL)"


def _complete(cols: list[str]) -> str:
    return " AND ".join(f"NOT {_missing(c)}" for c in cols)


def _any_missing(cols: list[str]) -> str:
    return "(" + " OR ".join(_missing(c) for c in cols) + ")"


TRAIN_COMPLETE = _complete(TRAIN_COLUMNS)
SCORE_COMPLETE = _complete(SCORE_COLUMNS)

DROP_INCOMPLETE_SQL = f"""
SELECT 'train' AS source, id FROM claims_train WHERE {TRAIN_COMPLETE}
UNION ALL
SELECT 'score' AS source, id FROM claims_score WHERE {SCORE_COMPLETE}
"""


def _stand_in_metric(expr: str) -> str:
    return f"""
SELECT count(*) AS rows, {expr} AS value
FROM (SELECT CAST(loss AS DOUBLE) AS y, 1000 + 4000 * cont2 AS p FROM claims_train WHERE {TRAIN_COMPLETE})
"""


METRIC_MSE_SQL = _stand_in_metric("avg((y - p) * (y - p))")
METRIC_RMSE_SQL = _stand_in_metric("sqrt(avg((y - p) * (y - p)))")
METRIC_MAE_SQL = _stand_in_metric("avg(abs(y - p))")
METRIC_R2_SQL = _stand_in_metric("1 - avg((y - p) * (y - p)) / nullif(var_pop(y), 0)")
METRIC_EXPLAINED_VARIANCE_SQL = _stand_in_metric("var_pop(p) + (avg(p) - avg(y)) * (avg(p) - avg(y))")

LABEL_SUMMARY_SQL = f"""
SELECT count(*) AS rows, avg(y) AS mean, stddev_samp(y) AS stddev, min(y) AS min, max(y) AS max,
       count(*) FILTER (WHERE y = floor(y)) AS whole_numbers, count(*) FILTER (WHERE y < 1) AS below_one
FROM (SELECT CAST(loss AS DOUBLE) AS y FROM claims_train WHERE {TRAIN_COMPLETE})
"""


def _null_profile(table: str, cols: list[str]) -> str:
    parts = []
    for c in cols:
        nans = f"count(*) FILTER (WHERE {_nan(c)})" if c in FLOATING else "0"
        parts.append(f"SELECT '{table}' AS table_name, '{c}' AS {COLUMN}, count(*) AS rows, "
                     f"count(*) FILTER (WHERE {c} IS NULL) AS nulls, {nans} AS nans FROM {table}")
    return "\nUNION ALL\n".join(parts)


NULL_PROFILE_SQL = _null_profile("claims_train", TRAIN_COLUMNS) + "\nUNION ALL\n" + _null_profile(
    "claims_score", SCORE_COLUMNS)


def _incomplete(table: str, cols: list[str], labeled: bool) -> str:
    excluded = [c for c in cols if c in DEFAULT_EXCLUDED]
    others = [c for c in cols if c not in DEFAULT_EXCLUDED]
    rest = [c for c in cols if c != "loss"]
    label_only = f"count(*) FILTER (WHERE {_missing('loss')} AND NOT {_any_missing(rest)})" if labeled else "0"
    return (f"SELECT '{table}' AS table_name, count(*) AS rows, "
            f"count(*) FILTER (WHERE {_any_missing(cols)}) AS incomplete_rows, "
            f"count(*) FILTER (WHERE {_any_missing(excluded)} AND NOT {_any_missing(others)}) AS excluded_only, "
            f"{label_only} AS label_only FROM {table}")


INCOMPLETE_ROW_REPORT_SQL = (_incomplete("claims_train", TRAIN_COLUMNS, True) + "\nUNION ALL\n"
                             + _incomplete("claims_score", SCORE_COLUMNS, False))

DUPLICATE_ROW_REPORT_SQL = """
SELECT 'claims_train' AS table_name, (SELECT count(*) FROM claims_train) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM claims_train)) AS distinct_rows,
       (SELECT count(*) FROM claims_train) - (SELECT count(*) FROM (SELECT DISTINCT * FROM claims_train)) AS repeated_rows
UNION ALL
SELECT 'claims_score', (SELECT count(*) FROM claims_score),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM claims_score)),
       (SELECT count(*) FROM claims_score) - (SELECT count(*) FROM (SELECT DISTINCT * FROM claims_score))
"""

DUPLICATE_ID_REPORT_SQL = """
SELECT 'claims_train' AS table_name, id, sum(n) AS copies, count(*) AS versions
FROM (SELECT *, count(*) AS n FROM claims_train GROUP BY ALL) GROUP BY id HAVING sum(n) >= 2
UNION ALL
SELECT 'claims_score', id, sum(n), count(*)
FROM (SELECT *, count(*) AS n FROM claims_score GROUP BY ALL) GROUP BY id HAVING sum(n) >= 2
"""


def _stacked(table: str, complete: str) -> str:
    cols = ", ".join(RETAINED_CATS)
    return (f"SELECT {COLUMN}, value FROM (UNPIVOT (SELECT {cols} FROM {table} WHERE {complete}) "
            f"ON {cols} INTO NAME {COLUMN} VALUE value)")


CATEGORY_UNION_SQL = f"""
SELECT "column", value, count(*) FILTER (WHERE src = 'train') AS train_rows,
       count(*) FILTER (WHERE src = 'score') AS score_rows
FROM (SELECT 'train' AS src, * FROM ({_stacked('claims_train', TRAIN_COMPLETE)})
      UNION ALL
      SELECT 'score' AS src, * FROM ({_stacked('claims_score', SCORE_COMPLETE)}))
GROUP BY "column", value
"""

CATEGORY_VOCABULARY_SQL = f"""
SELECT "column", value, train_rows + score_rows AS count,
       CAST(row_number() OVER (PARTITION BY "column" ORDER BY train_rows + score_rows DESC, value) - 1 AS INTEGER) AS code
FROM ({CATEGORY_UNION_SQL})
"""

CARDINALITY_CHECK_SQL = f"""
SELECT c.name AS "column", CAST(count(u.value) AS INTEGER) AS codes, count(u.value) <= 23 AS within_limit
FROM (VALUES {", ".join(f"('{c}')" for c in RETAINED_CATS)}) AS c(name)
LEFT JOIN ({CATEGORY_UNION_SQL}) AS u ON u."column" = c.name GROUP BY c.name
"""

UNSEEN_CATEGORY_CHECK_SQL = f"""
SELECT "column", value, score_rows FROM ({CATEGORY_UNION_SQL}) WHERE train_rows = 0 AND score_rows > 0
"""


def _summary(table: str, complete: str) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, '{c}' AS {COLUMN}, count(*) AS rows, avg({c}) AS mean, "
        f"stddev_samp({c}) AS stddev, min({c}) AS min, max({c}) AS max FROM {table} WHERE {complete}"
        for c in CONT_COLUMNS)


FEATURE_SUMMARY_SQL = _summary("claims_train", TRAIN_COMPLETE) + "\nUNION ALL\n" + _summary(
    "claims_score", SCORE_COMPLETE)

FILE_LATENESS_SQL = """
WITH files AS (
  SELECT file_name, max(received_at) AS received_at,
         CAST(strptime(regexp_extract(file_name, '_([0-9]{8})_', 1), '%Y%m%d') AS DATE) AS export_date
  FROM claim_files GROUP BY file_name)
SELECT f.file_name, f.export_date, f.received_at,
       CAST(CAST(f.received_at AS DATE) - f.export_date AS INTEGER) AS days_late,
       EXISTS (SELECT 1 FROM files g WHERE g.export_date > f.export_date AND g.received_at < f.received_at)
         AS out_of_order
FROM files f
"""

RESENT_FILE_REPORT_SQL = """
WITH files AS (
  SELECT file_name, max(received_at) AS received_at, count(*) AS lines,
         string_agg(CAST(line_no AS VARCHAR) || chr(1) || line, chr(2) ORDER BY line_no) AS content
  FROM claim_files GROUP BY file_name),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY lines, content ORDER BY received_at, file_name) AS k FROM files)
SELECT r.file_name, o.file_name AS original, r.lines
FROM ranked r JOIN ranked o ON o.lines = r.lines AND o.content = r.content AND o.k = 1
WHERE r.k > 1
"""


def _correlations() -> str:
    cols = [*CONT_COLUMNS, "loss"]
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    return "\nUNION ALL\n".join(
        f"SELECT '{a}' AS column_a, '{b}' AS column_b, corr({a}, {b}) AS correlation "
        f"FROM claims_train WHERE {TRAIN_COMPLETE}" for a, b in pairs)


FEATURE_CORRELATION_SQL = _correlations()

CATEGORY_LOSS_PROFILE_SQL = f"""
SELECT {COLUMN}, value, count(*) AS rows, avg(y) AS mean_loss, stddev_samp(y) AS stddev_loss
FROM (SELECT y, {COLUMN}, value FROM (UNPIVOT (SELECT CAST(loss AS DOUBLE) AS y, {", ".join(RETAINED_CATS)}
      FROM claims_train WHERE {TRAIN_COMPLETE}) ON {", ".join(RETAINED_CATS)} INTO NAME {COLUMN} VALUE value))
GROUP BY {COLUMN}, value
"""
