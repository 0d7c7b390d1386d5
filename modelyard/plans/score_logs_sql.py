"""Reference SQL (DuckDB dialect) for the score-log jobs.

Each constant states what the job of the same name returns, written independently of
the Spark plan (brute-force class lists, ``lag`` over fully sorted curves), over views
named after the tables. Tests run them in DuckDB and compare. Doubles are compared
within a small tolerance.
"""


def _double(expr: str) -> str:
    return f"CAST({expr} AS DOUBLE)"


def _div(num: str, den: str) -> str:
    return f"CASE WHEN {den} = 0 THEN NULL ELSE CAST({num} AS DOUBLE) / ({den}) END"


def _rates(tp="tp", fp="fp", fn="fn", tn="tn") -> dict:
    return {
        "specificity": _div(tn, f"{fp} + {tn}"),
        "precision": _div(tp, f"{tp} + {fp}"),
        "npv": _div(tn, f"{tn} + {fn}"),
        "fpr": _div(fp, f"{fp} + {tn}"),
        "fdr": _div(fp, f"{fp} + {tp}"),
        "fnr": _div(fn, f"{fn} + {tp}"),
        "accuracy": _div(f"{tp} + {tn}", f"{tp} + {fp} + {fn} + {tn}"),
        "recall": _div(tp, f"{tp} + {fn}"),
        "f1": _div(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}"),
    }


_BINARY_MATRIX = """
  SELECT model_name,
         count(*) FILTER (WHERE label = 1.0 AND prediction = 1.0) AS tp,
         count(*) FILTER (WHERE label <> 1.0 AND prediction = 1.0) AS fp,
         count(*) FILTER (WHERE label = 1.0 AND prediction <> 1.0) AS fn,
         count(*) FILTER (WHERE label <> 1.0 AND prediction <> 1.0) AS tn
  FROM binary_scores WHERE label IS NOT NULL GROUP BY model_name
"""

BINARY_CONFUSION = f"""
SELECT model_name, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
       CAST(fn AS BIGINT) AS fn, CAST(tn AS BIGINT) AS tn
FROM ({_BINARY_MATRIX}) m
"""

BINARY_RATES = (
    "SELECT model_name, "
    + ", ".join(f"{_double(e)} AS {k}" for k, e in _rates().items())
    + f" FROM ({_BINARY_MATRIX}) m"
)

CONFUSION_COUNTS = """
SELECT 'binary_scores' AS table_name, model_name, label, prediction, CAST(count(*) AS BIGINT) AS n
FROM binary_scores WHERE label IS NOT NULL GROUP BY model_name, label, prediction
UNION ALL
SELECT 'class_scores' AS table_name, model_name, label, prediction, CAST(count(*) AS BIGINT) AS n
FROM class_scores WHERE label IS NOT NULL GROUP BY model_name, label, prediction
"""

# One-vs-rest counts for every class that occurs as a label or a prediction of a model.
_PER_CLASS = """
  WITH c AS (
    SELECT model_name, label, prediction, count(*) AS n
    FROM class_scores WHERE label IS NOT NULL GROUP BY model_name, label, prediction
  ), k AS (
    SELECT DISTINCT model_name, label AS class_label FROM c
    UNION
    SELECT DISTINCT model_name, prediction AS class_label FROM c
  )
  SELECT k.model_name, k.class_label,
         coalesce(sum(n) FILTER (WHERE label = class_label AND prediction = class_label), 0) AS tp,
         coalesce(sum(n) FILTER (WHERE label <> class_label AND prediction = class_label), 0) AS fp,
         coalesce(sum(n) FILTER (WHERE label = class_label AND prediction <> class_label), 0) AS fn,
         coalesce(sum(n) FILTER (WHERE label <> class_label AND prediction <> class_label), 0) AS tn
  FROM k JOIN c ON c.model_name = k.model_name
  GROUP BY k.model_name, k.class_label
"""

PER_CLASS_CONFUSION = f"""
SELECT model_name, class_label, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
       CAST(fn AS BIGINT) AS fn, CAST(tn AS BIGINT) AS tn
FROM ({_PER_CLASS}) pc
"""

PER_CLASS_RATES = (
    "SELECT model_name, class_label, "
    + ", ".join(f"{_double(e)} AS {k}" for k, e in _rates().items())
    + f" FROM ({_PER_CLASS}) pc"
)

# Label-weighted means; a class never predicted has precision 0, F1 is 0 when tp is 0.
_WEIGHTED = f"""
  SELECT model_name,
         CAST(max(tp + fp + fn + tn) AS BIGINT) AS n_rows,
         CAST(sum(tp) AS DOUBLE) / max(tp + fp + fn + tn) AS accuracy,
         sum(CAST(tp + fn AS DOUBLE) / (tp + fp + fn + tn)
             * coalesce({_div('tp', 'tp + fp')}, 0)) AS weighted_precision,
         sum(CAST(tp + fn AS DOUBLE) / (tp + fp + fn + tn)
             * coalesce({_div('tp', 'tp + fn')}, 0)) AS weighted_recall,
         sum(CAST(tp + fn AS DOUBLE) / (tp + fp + fn + tn)
             * coalesce({_div('2 * tp', '2 * tp + fp + fn')}, 0)) AS weighted_f1
  FROM ({_PER_CLASS}) pc GROUP BY model_name
"""

MULTICLASS_ACCURACY = f"SELECT model_name, n_rows, {_double('accuracy')} AS accuracy FROM ({_WEIGHTED}) w"
WEIGHTED_F1 = f"SELECT model_name, {_double('weighted_f1')} AS weighted_f1 FROM ({_WEIGHTED}) w"
WEIGHTED_PRECISION = (
    f"SELECT model_name, {_double('weighted_precision')} AS weighted_precision FROM ({_WEIGHTED}) w"
)
WEIGHTED_RECALL = f"SELECT model_name, {_double('weighted_recall')} AS weighted_recall FROM ({_WEIGHTED}) w"

_RATE_UNION = " UNION ALL ".join(
    f"SELECT model_name, '{k}' AS metric, CAST(class_label AS VARCHAR) AS item, {e} AS value FROM pc"
    for k, e in {**{c: c for c in ("tp", "fp", "fn", "tn")}, **_rates()}.items()
)

MULTICLASS_REPORT = f"""
WITH pc AS ({_PER_CLASS}), w AS ({_WEIGHTED}), parts AS (
  SELECT model_name, 'count' AS metric,
         CAST(label AS VARCHAR) || '/' || CAST(prediction AS VARCHAR) AS item,
         CAST(count(*) AS DOUBLE) AS value
  FROM class_scores WHERE label IS NOT NULL GROUP BY model_name, label, prediction
  UNION ALL {_RATE_UNION}
  UNION ALL SELECT model_name, 'rows', '', n_rows FROM w
  UNION ALL SELECT model_name, 'accuracy', '', accuracy FROM w
  UNION ALL SELECT model_name, 'weighted_precision', '', weighted_precision FROM w
  UNION ALL SELECT model_name, 'weighted_recall', '', weighted_recall FROM w
  UNION ALL SELECT model_name, 'weighted_f1', '', weighted_f1 FROM w
)
SELECT model_name, metric, item, {_double('CAST(value AS DOUBLE)')} AS value FROM parts
"""

# The exact curve: one point per distinct score, sorted over the whole model.
_CURVE = """
  WITH v AS (
    SELECT model_name, score, CASE WHEN label = 1.0 THEN 1 ELSE 0 END AS pos
    FROM binary_scores
    WHERE label IS NOT NULL AND score IS NOT NULL AND NOT isnan(score)
  ), h AS (
    SELECT model_name, score, sum(pos) AS pos, sum(1 - pos) AS neg FROM v GROUP BY model_name, score
  )
  SELECT model_name, score, pos, neg,
         row_number() OVER w AS point,
         sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
         sum(pos) OVER (PARTITION BY model_name) AS p,
         sum(neg) OVER (PARTITION BY model_name) AS n
  FROM h
  WINDOW w AS (PARTITION BY model_name ORDER BY score DESC ROWS UNBOUNDED PRECEDING)
"""

ROC_CURVE = f"""
WITH c AS ({_CURVE})
SELECT model_name, CAST(point AS BIGINT) AS point, {_double('score')} AS threshold,
       CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
       {_double(_div('fp', 'n'))} AS fpr, {_double(_div('tp', 'p'))} AS tpr
FROM c
UNION ALL
SELECT model_name, CAST(0 AS BIGINT), CAST(NULL AS DOUBLE), CAST(0 AS BIGINT), CAST(0 AS BIGINT),
       0.0, 0.0
FROM c GROUP BY model_name
"""

# Trapezoids between each point and the one before it, taken with lag.
_AREAS = f"""
  WITH c AS ({_CURVE}), s AS (
    SELECT model_name, p, n,
           CAST(fp AS DOUBLE) / n AS fpr, CAST(tp AS DOUBLE) / p AS tpr,
           CAST(tp AS DOUBLE) / (tp + fp) AS prec,
           lag(CAST(fp AS DOUBLE) / n, 1, 0.0) OVER o AS prev_fpr,
           lag(CAST(tp AS DOUBLE) / p, 1, 0.0) OVER o AS prev_tpr,
           lag(CAST(tp AS DOUBLE) / (tp + fp)) OVER o AS prev_prec
    FROM c WINDOW o AS (PARTITION BY model_name ORDER BY point)
  )
  SELECT model_name,
         CASE WHEN max(p) > 0 AND max(n) > 0
              THEN sum((fpr - prev_fpr) * (tpr + prev_tpr) / 2) END AS area_under_roc,
         CASE WHEN max(p) > 0
              THEN sum((tpr - prev_tpr) * (prec + coalesce(prev_prec, prec)) / 2) END AS area_under_pr
  FROM s GROUP BY model_name
"""

AREA_UNDER_ROC = f"SELECT model_name, {_double('area_under_roc')} AS area_under_roc FROM ({_AREAS}) a"
AREA_UNDER_PR = f"SELECT model_name, {_double('area_under_pr')} AS area_under_pr FROM ({_AREAS}) a"

BINARY_REPORT = f"""
WITH m AS ({_BINARY_MATRIX}), a AS ({_AREAS}), parts AS (
  SELECT model_name, 'rows' AS metric, CAST(tp + fp + fn + tn AS DOUBLE) AS value FROM m
  UNION ALL SELECT model_name, 'tp', tp FROM m
  UNION ALL SELECT model_name, 'fp', fp FROM m
  UNION ALL SELECT model_name, 'fn', fn FROM m
  UNION ALL SELECT model_name, 'tn', tn FROM m
  UNION ALL {" UNION ALL ".join(f"SELECT model_name, '{k}', {e} FROM m" for k, e in _rates().items())}
  UNION ALL SELECT model_name, 'area_under_roc', area_under_roc FROM m LEFT JOIN a USING (model_name)
  UNION ALL SELECT model_name, 'area_under_pr', area_under_pr FROM m LEFT JOIN a USING (model_name)
)
SELECT model_name, metric, '' AS item, {_double('CAST(value AS DOUBLE)')} AS value FROM parts
"""

_ERRORS = """
  SELECT model_name, count(*) AS n_rows,
         avg((label - prediction) * (label - prediction)) AS mse,
         avg(abs(label - prediction)) AS mae,
         sum((label - prediction) * (label - prediction)) AS sse,
         sum((label - m) * (label - m)) AS sst
  FROM (SELECT *, avg(label) OVER (PARTITION BY model_name) AS m
        FROM value_scores WHERE label IS NOT NULL AND prediction IS NOT NULL) v
  GROUP BY model_name
"""

REGRESSION_RMSE = f"SELECT model_name, CAST(n_rows AS BIGINT) AS n_rows, {_double('sqrt(mse)')} AS rmse FROM ({_ERRORS}) e"
REGRESSION_MSE = f"SELECT model_name, CAST(n_rows AS BIGINT) AS n_rows, {_double('mse')} AS mse FROM ({_ERRORS}) e"
REGRESSION_MAE = f"SELECT model_name, CAST(n_rows AS BIGINT) AS n_rows, {_double('mae')} AS mae FROM ({_ERRORS}) e"
REGRESSION_R2 = (
    f"SELECT model_name, CAST(n_rows AS BIGINT) AS n_rows, {_double('1 - ' + _div('sse', 'sst'))} AS r2"
    f" FROM ({_ERRORS}) e"
)

REGRESSION_REPORT = f"""
WITH e AS ({_ERRORS}), parts AS (
  SELECT model_name, 'rows' AS metric, CAST(n_rows AS DOUBLE) AS value FROM e
  UNION ALL SELECT model_name, 'rmse', sqrt(mse) FROM e
  UNION ALL SELECT model_name, 'mse', mse FROM e
  UNION ALL SELECT model_name, 'mae', mae FROM e
  UNION ALL SELECT model_name, 'r2', 1 - {_div('sse', 'sst')} FROM e
)
SELECT model_name, metric, '' AS item, {_double('value')} AS value FROM parts
"""

MODEL_LEADERBOARD = f"""
WITH m AS ({_BINARY_MATRIX}), a AS ({_AREAS})
SELECT m.model_name, CAST(tp + fp + fn + tn AS BIGINT) AS n_rows,
       {_double(_div('tp + tn', 'tp + fp + fn + tn'))} AS accuracy,
       {_double('a.area_under_roc')} AS area_under_roc,
       CASE WHEN a.area_under_roc IS NOT NULL
            THEN CAST(rank() OVER (PARTITION BY a.area_under_roc IS NULL
                                   ORDER BY a.area_under_roc DESC) AS INTEGER) END AS rank
FROM m LEFT JOIN a ON a.model_name = m.model_name
"""

THRESHOLD_SWEEP = f"""
WITH t AS (SELECT unnest([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS threshold),
c AS (
  SELECT model_name, threshold,
         count(*) FILTER (WHERE score > threshold AND label = 1.0) AS tp,
         count(*) FILTER (WHERE score > threshold AND label <> 1.0) AS fp,
         count(*) FILTER (WHERE NOT score > threshold AND label = 1.0) AS fn,
         count(*) FILTER (WHERE NOT score > threshold AND label <> 1.0) AS tn
  FROM binary_scores, t
  WHERE label IS NOT NULL AND score IS NOT NULL AND NOT isnan(score)
  GROUP BY model_name, threshold
)
SELECT model_name, CAST(threshold AS DOUBLE) AS threshold, CAST(tp AS BIGINT) AS tp,
       CAST(fp AS BIGINT) AS fp, CAST(fn AS BIGINT) AS fn, CAST(tn AS BIGINT) AS tn,
       {_double(_div('tp', 'tp + fp'))} AS precision, {_double(_div('tp', 'tp + fn'))} AS recall,
       {_double(_div('2 * tp', '2 * tp + fp + fn'))} AS f1
FROM c
"""

HOURLY_MODEL_ACCURACY = f"""
SELECT model_name, date_trunc('hour', scored_at) AS hour_start,
       CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE prediction = label) AS BIGINT) AS correct,
       {_double(_div('count(*) FILTER (WHERE prediction = label)', 'count(*)'))} AS accuracy
FROM binary_scores WHERE label IS NOT NULL
GROUP BY model_name, date_trunc('hour', scored_at)
"""

LATEST_SCORE_PER_ROW = """
SELECT model_name, row_id, label, score, prediction, scored_at
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY model_name, row_id
           ORDER BY scored_at DESC, score DESC NULLS LAST, prediction DESC, label DESC NULLS LAST) AS rn
  FROM binary_scores
) ranked
WHERE rn = 1
"""

SCORE_LABEL_CONSISTENCY = """
WITH t AS (SELECT DISTINCT row_id, label AS true_label, true AS matched FROM binary_rows)
SELECT s.model_name,
       CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE t.matched IS NULL) AS BIGINT) AS orphan_rows,
       CAST(count(*) FILTER (WHERE t.matched AND s.label IS NOT NULL AND t.true_label IS NOT NULL
                             AND s.label <> t.true_label) AS BIGINT) AS label_mismatch,
       CAST(count(*) FILTER (WHERE s.label IS NULL) AS BIGINT) AS null_label,
       CAST(count(*) FILTER (WHERE s.score IS NULL) AS BIGINT) AS null_score
FROM binary_scores s LEFT JOIN t ON t.row_id = s.row_id
GROUP BY s.model_name
"""

STREAM_REGRESSION_ERRORS = f"""
SELECT model_name, CAST(n_rows AS BIGINT) AS n_rows, {_double('sqrt(mse)')} AS rmse, {_double('mae')} AS mae
FROM ({_ERRORS}) e
"""


def _mean_rank_area(period: str) -> str:
    """The ROC area per model and ``period`` from the mean ranks of the positive rows."""
    return f"""
  SELECT model_name, {period} AS period,
         CASE WHEN count(*) FILTER (WHERE label = 1.0) > 0 AND count(*) FILTER (WHERE label <> 1.0) > 0
              THEN (sum(mean_rank) FILTER (WHERE label = 1.0)
                    - count(*) FILTER (WHERE label = 1.0) * (count(*) FILTER (WHERE label = 1.0) + 1) / 2)
                   / (CAST(count(*) FILTER (WHERE label = 1.0) AS DOUBLE) * count(*) FILTER (WHERE label <> 1.0))
         END AS area
  FROM (SELECT *, rank() OVER (PARTITION BY model_name, {period} ORDER BY score)
                  + (count(*) OVER (PARTITION BY model_name, {period}, score) - 1) / 2 AS mean_rank
        FROM dated WHERE score IS NOT NULL AND NOT isnan(score)) ranked
  GROUP BY model_name, {period}
"""


MODEL_DRIFT_BY_DAY = f"""
WITH labelled AS (SELECT *, CAST(floor(epoch(scored_at) / 86400) AS INTEGER) AS d
                  FROM binary_scores WHERE label IS NOT NULL),
dated AS (SELECT *, d < min(d) OVER (PARTITION BY model_name) + 7 AS early FROM labelled),
day_area AS ({_mean_rank_area('d')}),
week_area AS ({_mean_rank_area('early')}),
days AS (SELECT model_name, d, count(*) AS n_rows, avg(CAST(prediction = label AS INTEGER)) AS accuracy
         FROM dated GROUP BY model_name, d),
weeks AS (SELECT model_name, avg(CAST(prediction = label AS INTEGER)) AS accuracy
          FROM dated WHERE early GROUP BY model_name)
SELECT days.model_name, DATE '1970-01-01' + days.d AS day, days.n_rows, days.accuracy, day_area.area,
       weeks.accuracy, week_area.area, days.accuracy - weeks.accuracy, day_area.area - week_area.area
FROM days JOIN weeks USING (model_name)
LEFT JOIN day_area ON day_area.model_name = days.model_name AND day_area.period = days.d
LEFT JOIN week_area ON week_area.model_name = days.model_name AND week_area.period
"""

PAIRED_MODEL_COMPARISON = f"""
WITH latest AS ({LATEST_SCORE_PER_ROW}),
truth AS (SELECT DISTINCT row_id, label AS truth FROM binary_rows WHERE label IS NOT NULL AND NOT isnan(label)),
judged AS (SELECT model_name, row_id, prediction = truth AS correct FROM latest JOIN truth USING (row_id))
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS n_rows,
       count(*) FILTER (WHERE a.correct AND b.correct) AS both_right,
       count(*) FILTER (WHERE a.correct AND NOT b.correct) AS a_only_right,
       count(*) FILTER (WHERE NOT a.correct AND b.correct) AS b_only_right,
       count(*) FILTER (WHERE NOT a.correct AND NOT b.correct) AS both_wrong
FROM judged a JOIN judged b ON a.row_id = b.row_id AND a.model_name < b.model_name
GROUP BY a.model_name, b.model_name
"""

ROC_AREA_INTERVALS = f"""
WITH latest AS ({LATEST_SCORE_PER_ROW}),
scored AS (SELECT model_name, score, label = 1.0 AS positive FROM latest
           WHERE label IS NOT NULL AND score IS NOT NULL AND NOT isnan(label) AND NOT isnan(score)),
levels AS (SELECT model_name, score, count(*) FILTER (WHERE positive) AS pos, count(*) FILTER (WHERE NOT positive) AS neg
           FROM scored GROUP BY model_name, score),
placed AS (SELECT *, sum(neg) OVER below - neg / 2 AS beaten, sum(pos) OVER model - sum(pos) OVER below + pos / 2 AS beating,
                  sum(pos) OVER model AS p, sum(neg) OVER model AS n
           FROM levels WINDOW below AS (PARTITION BY model_name ORDER BY score), model AS (PARTITION BY model_name)),
worth AS (SELECT s.model_name, s.positive,
                 CASE WHEN p > 0 AND n > 0 THEN CASE WHEN s.positive THEN beaten / n ELSE beating / p END END AS w
          FROM scored s JOIN placed USING (model_name, score)),
models AS (SELECT model_name, count(*) FILTER (WHERE positive) AS positives, count(*) FILTER (WHERE NOT positive) AS negatives,
                  avg(w) FILTER (WHERE positive) AS area,
                  sqrt(var_samp(w) FILTER (WHERE positive) / count(*) FILTER (WHERE positive)
                       + var_samp(w) FILTER (WHERE NOT positive) / count(*) FILTER (WHERE NOT positive)) AS error
           FROM worth GROUP BY model_name)
SELECT model_name, positives, negatives, area, error,
       CASE WHEN error IS NOT NULL THEN greatest(area - 1.959964 * error, 0) END AS low,
       CASE WHEN error IS NOT NULL THEN least(area + 1.959964 * error, 1) END AS high
FROM models
"""

DISPUTED_LABELS = f"""
WITH latest AS ({LATEST_SCORE_PER_ROW}),
truth AS (SELECT DISTINCT row_id, label FROM binary_rows WHERE label IS NOT NULL AND NOT isnan(label))
SELECT row_id, truth.label, count(*) AS n_models, count(*) FILTER (WHERE prediction <> truth.label) AS n_against
FROM latest JOIN truth USING (row_id)
GROUP BY row_id, truth.label
HAVING 2 * count(*) FILTER (WHERE prediction <> truth.label) > count(*)
"""
