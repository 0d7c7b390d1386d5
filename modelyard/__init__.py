"""modelyard: train, score, evaluate and compare models on large tables with Spark.

Every result is a DataFrame. Training uses Spark MLlib estimators; every metric,
curve, report and data-quality check is a DataFrame aggregation, so the heavy work
stays on the executors and only model-sized values ever reach the driver.

Subpackages
-----------
sources    reading the training tables and score logs with their expected schemas
functions  column expressions shared by the operators (rates, vector elements)
operators  metrics, curves, quality checks and long-form reports over DataFrames
plans      the jobs: one function per report, taking (spark, data_dir)
streaming  Structured Streaming versions of the score-log jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
