"""Reference SQL (DuckDB dialect) for the table jobs and the closed-form model jobs.

Naive Bayes and the isotonic fit have closed forms, so their SQL states the fitted
values directly from the table. Doubles are compared within a small tolerance.
"""

_TRAINING = ["binary_rows", "multiclass_rows", "regression_rows", "cluster_points"]
_SHAPES = [
    "binary_rows", "multiclass_rows", "regression_rows", "cluster_points",
    "binary_scores", "class_scores", "value_scores", "run_plan",
]

TABLE_SHAPE = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name,
           CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = '{t}') AS INTEGER)
             AS n_columns,
           CAST((SELECT count(*) FROM {t}) AS BIGINT) AS n_rows"""
    for t in _SHAPES
)

SELECT_FEATURES = f"""
SELECT table_name,
       CAST(row_number() OVER (PARTITION BY table_name ORDER BY ordinal_position) - 1 AS INTEGER)
         AS feature_index,
       column_name AS feature
FROM information_schema.columns
WHERE table_name IN ({", ".join(repr(t) for t in _TRAINING)})
  AND column_name IN ('col_0', 'col_1', 'col_2', 'col_3')
"""

CLASS_LABELS = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, label,
           CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS class_index,
           CAST(count(*) AS BIGINT) AS n_rows
        FROM {t} WHERE label IS NOT NULL AND NOT isnan(label) GROUP BY label"""
    for t in ("binary_rows", "multiclass_rows")
)

_DOUBLES = {
    "binary_rows": [f"col_{i}" for i in range(8)] + ["label"],
    "multiclass_rows": [f"col_{i}" for i in range(8)] + ["label"],
    "regression_rows": ["col_0", "col_1", "col_3", "col_4", "col_5", "label"],
    "cluster_points": ["col_0", "col_1", "col_2", "col_3"],
}


def _clean(c: str) -> str:
    return f"CASE WHEN NOT isnan({c}) THEN {c} END"


def _double(expr: str) -> str:
    return f"CAST({expr} AS DOUBLE)"


FEATURE_PROFILE = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS n_rows,
           CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS n_null,
           CAST(count(*) FILTER (WHERE isnan({c})) AS BIGINT) AS n_nan,
           CAST(count(*) FILTER (WHERE {c} < 0) AS BIGINT) AS n_negative,
           {_double(f"min({_clean(c)})")} AS min_value, {_double(f"max({_clean(c)})")} AS max_value,
           {_double(f"avg({_clean(c)})")} AS mean, {_double(f"stddev_samp({_clean(c)})")} AS stddev
        FROM {t}"""
    for t, cols in _DOUBLES.items()
    for c in cols
)

_KEYS = {"binary_rows": "row_id", "multiclass_rows": "row_id", "regression_rows": "row_id",
         "cluster_points": "point_id"}
_FEATURES = {t: [c for c in cols if c in ("col_0", "col_1", "col_2", "col_3")] for t, cols in _DOUBLES.items()}


def _any(cols, cond):
    return " OR ".join(cond.format(c=c) for c in cols)


def _validate(t: str) -> str:
    f = _FEATURES[t]
    key = _KEYS[t]
    checks = [
        ("missing_feature", _any(f, "{c} IS NULL OR isnan({c})")),
        ("negative_feature", _any(f, "coalesce({c} < 0, false)")),
    ]
    if t != "cluster_points":
        checks.append(("missing_label", "label IS NULL OR isnan(label)"))
    flagged = " UNION ALL ".join(
        f"SELECT DISTINCT {key} AS row_key, '{name}' AS reason FROM {t} WHERE {cond}"
        for name, cond in checks
    )
    return f"""
      SELECT '{t}' AS table_name, CAST(r.row_key AS BIGINT) AS row_key, r.reason,
             CAST(c.copies AS BIGINT) AS copies
      FROM ({flagged}
            UNION ALL SELECT {key}, 'repeated' FROM {t} GROUP BY {key} HAVING count(*) > 1) r
      JOIN (SELECT {key} AS row_key, count(*) AS copies FROM {t} GROUP BY {key}) c
        ON c.row_key = r.row_key"""


VALIDATE_FEATURE_ROWS = " UNION ALL ".join(_validate(t) for t in _TRAINING)

_USABLE_BINARY = """
  SELECT * FROM binary_rows
  WHERE label IS NOT NULL AND NOT isnan(label)
    AND col_0 IS NOT NULL AND NOT isnan(col_0) AND col_1 IS NOT NULL AND NOT isnan(col_1)
    AND col_2 IS NOT NULL AND NOT isnan(col_2) AND col_3 IS NOT NULL AND NOT isnan(col_3)
"""

ASSEMBLE_FEATURES = f"""
SELECT row_id, label, [col_0, col_1, col_2, col_3] AS features FROM ({_USABLE_BINARY}) u
"""

# Multinomial naive Bayes with smoothing 1 over rows without negative features.
_NB_ROWS = f"""
  SELECT * FROM ({_USABLE_BINARY}) u WHERE col_0 >= 0 AND col_1 >= 0 AND col_2 >= 0 AND col_3 >= 0
"""
_NB_FIT = f"""
  WITH r AS ({_NB_ROWS}),
  k AS (SELECT count(DISTINCT label) AS k, count(*) AS n FROM r),
  s AS (SELECT label, count(*) AS n_c, sum(col_0) AS s0, sum(col_1) AS s1, sum(col_2) AS s2,
               sum(col_3) AS s3 FROM r GROUP BY label)
  SELECT label,
         ln((n_c + 1.0) / (n + k)) AS prior,
         ln((s0 + 1) / (s0 + s1 + s2 + s3 + 4)) AS w0,
         ln((s1 + 1) / (s0 + s1 + s2 + s3 + 4)) AS w1,
         ln((s2 + 1) / (s0 + s1 + s2 + s3 + 4)) AS w2,
         ln((s3 + 1) / (s0 + s1 + s2 + s3 + 4)) AS w3
  FROM s, k
"""

NAIVE_BAYES_PARAMETERS = f"""
WITH f AS ({_NB_FIT})
SELECT label, 'prior' AS term, {_double('prior')} AS value FROM f
UNION ALL SELECT label, 'col_0', {_double('w0')} FROM f
UNION ALL SELECT label, 'col_1', {_double('w1')} FROM f
UNION ALL SELECT label, 'col_2', {_double('w2')} FROM f
UNION ALL SELECT label, 'col_3', {_double('w3')} FROM f
"""

NAIVE_BAYES_SCORES = f"""
WITH f AS ({_NB_FIT}),
f0 AS (SELECT * FROM f WHERE label = 0.0), f1 AS (SELECT * FROM f WHERE label = 1.0),
s AS (
  SELECT r.row_id, r.label,
         f0.prior + r.col_0 * f0.w0 + r.col_1 * f0.w1 + r.col_2 * f0.w2 + r.col_3 * f0.w3 AS raw_0,
         f1.prior + r.col_0 * f1.w0 + r.col_1 * f1.w1 + r.col_2 * f1.w2 + r.col_3 * f1.w3 AS raw_1
  FROM ({_NB_ROWS}) r, f0, f1
)
SELECT row_id, label, {_double('raw_0')} AS raw_0, {_double('raw_1')} AS raw_1,
       {_double('1 / (1 + exp(raw_0 - raw_1))')} AS probability_1,
       CASE WHEN raw_1 > raw_0 THEN 1.0 ELSE 0.0 END AS prediction
FROM s
"""

# fit(x) = max over a <= x of min over b >= x of the mean label of rows with col_0 in [a, b].
ISOTONIC_FIT_POINTS = f"""
WITH r AS (
  SELECT col_0, label FROM regression_rows
  WHERE label IS NOT NULL AND NOT isnan(label)
    AND col_0 IS NOT NULL AND NOT isnan(col_0) AND col_1 IS NOT NULL AND NOT isnan(col_1)
    AND col_3 IS NOT NULL AND NOT isnan(col_3)
), d AS (
  SELECT col_0 AS x, count(*) AS n, sum(label) AS s FROM r GROUP BY col_0
), c AS (
  SELECT x, n, sum(n) OVER o AS cn, sum(s) OVER o AS cs FROM d
  WINDOW o AS (ORDER BY x ROWS UNBOUNDED PRECEDING)
), pairs AS (
  SELECT a.x AS a, b.x AS b, (b.cs - a.cs + a.s0) / (b.cn - a.cn + a.n0) AS m
  FROM (SELECT x, cn, cs, n AS n0, (SELECT s FROM d WHERE d.x = c.x) AS s0 FROM c) a
  JOIN c b ON b.x >= a.x
), suffix AS (
  SELECT a, b, min(m) OVER (PARTITION BY a ORDER BY b DESC ROWS UNBOUNDED PRECEDING) AS g FROM pairs
)
SELECT x AS col_0, {_double('max(g)')} AS fitted, CAST(any_value(n) AS BIGINT) AS n_rows
FROM suffix JOIN d ON d.x = suffix.b AND suffix.a <= d.x
GROUP BY x
"""
