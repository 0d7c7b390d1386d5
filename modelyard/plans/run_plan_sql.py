"""Reference SQL (DuckDB dialect) for validating the run plan."""

VALIDATE_RUN_PLAN = """
WITH plan AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY submitted_at) AS copy FROM run_plan
  ) p WHERE copy = 1
), two_class AS (
  SELECT 'binary_rows' AS t, bool_and(label IN (0.0, 1.0)) AS ok FROM binary_rows WHERE label IS NOT NULL
  UNION ALL
  SELECT 'multiclass_rows', bool_and(label IN (0.0, 1.0)) FROM multiclass_rows WHERE label IS NOT NULL
  UNION ALL
  SELECT 'regression_rows', bool_and(label IN (0.0, 1.0)) FROM regression_rows WHERE label IS NOT NULL
), checked AS (
  SELECT p.run_id, lower(trim(p.estimator)) AS estimator, p.table_name,
         CAST(coalesce(p.n_features, 4) AS INTEGER) AS n_features, p.params,
         coalesce(tc.ok, false) AS two_class
  FROM plan p LEFT JOIN two_class tc ON tc.t = p.table_name
), reasons AS (
  SELECT *, CASE
    WHEN estimator NOT IN ('logistic_regression', 'linear_svc', 'random_forest_classifier',
                           'decision_tree_classifier', 'gbt_classifier', 'naive_bayes', 'glm',
                           'decision_tree_regressor', 'gbt_regressor', 'isotonic_regression',
                           'linear_regression', 'random_forest_regressor', 'kmeans',
                           'bisecting_kmeans', 'gaussian_mixture') THEN 'unknown_estimator'
    WHEN table_name NOT IN ('binary_rows', 'multiclass_rows', 'regression_rows', 'cluster_points')
      THEN 'unknown_table'
    WHEN params IS NOT NULL AND NOT (CASE WHEN json_valid(params) THEN json_type(params) = 'OBJECT' ELSE false END)
      THEN 'bad_params'
    WHEN (estimator IN ('linear_svc', 'gbt_classifier') AND NOT two_class)
      OR (estimator NOT IN ('kmeans', 'bisecting_kmeans', 'gaussian_mixture')
          AND table_name = 'cluster_points') THEN 'bad_labels'
  END AS reason
  FROM checked
)
SELECT run_id, estimator, table_name, n_features,
       CASE WHEN reason IS NULL THEN 'ok' ELSE 'rejected' END AS status, reason
FROM reasons
"""
