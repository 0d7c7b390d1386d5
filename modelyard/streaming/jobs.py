"""Streaming versions of the score-log jobs and of naive Bayes scoring.

Each job reads its table as a stream, keeps its state in a checkpoint under the
job's folder, processes everything available and stops; run again, it resumes from
the checkpoint and only reads what has arrived since. Aggregations run in update
mode, so a micro-batch touches only the groups it changed, and no watermark is
set: a late row is never dropped, however late, because the groups it can land in
(models, hours) are few.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.operators import scorelog
from modelyard.operators.drift_alarms import drift_alarms
from modelyard.operators.quality import split_usable
from modelyard.plans.estimators import build_estimator
from modelyard.sources.tables import read_named, select_features
from modelyard.streaming.sinks import BatchFilesSink, BatchSink, merge_batches, UpsertSink
from modelyard.streaming.sources import stream_table
from modelyard.workspace import VersionedTable, ensure_checkpoint_dir, job_dir, path_exists, write_table


def _run(stream: DataFrame, sink, checkpoint: str, mode: str = "update") -> None:
    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _kept_table(spark: SparkSession, table: VersionedTable, schema: str) -> DataFrame:
    current = table.read()
    return current if current is not None else spark.createDataFrame([], schema)


def stream_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each two-class model's running confusion matrix, kept current as scores arrive."""
    folder = job_dir(spark, "stream_confusion_counts", data_dir)
    scores = stream_table(spark, data_dir, "binary_scores").where(F.col("label").isNotNull())
    is_label = F.col("label") == 1.0
    is_pred = F.col("prediction") == 1.0
    counts = scores.groupBy("model_name").agg(
        F.count_if(is_label & is_pred).cast("bigint").alias("tp"),
        F.count_if(~is_label & is_pred).cast("bigint").alias("fp"),
        F.count_if(is_label & ~is_pred).cast("bigint").alias("fn"),
        F.count_if(~is_label & ~is_pred).cast("bigint").alias("tn"),
    )
    table = VersionedTable(spark, f"{folder}/result")
    _run(counts, UpsertSink(table, ["model_name"]), f"{folder}/checkpoint")
    return _kept_table(
        spark, table, "model_name string, tp bigint, fp bigint, fn bigint, tn bigint"
    )


def stream_hourly_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-model hourly accuracy kept current as scores arrive, late rows included."""
    folder = job_dir(spark, "stream_hourly_accuracy", data_dir)
    scores = stream_table(spark, data_dir, "binary_scores").where(F.col("label").isNotNull())
    hourly = scores.groupBy("model_name", scorelog.utc_hour("scored_at").alias("hour_start")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_if(F.col("prediction") == F.col("label")).cast("bigint").alias("correct"),
    )
    hourly = hourly.withColumn("accuracy", F.col("correct") / F.col("n_rows"))
    table = VersionedTable(spark, f"{folder}/result")
    _run(hourly, UpsertSink(table, ["model_name", "hour_start"]), f"{folder}/checkpoint")
    return _kept_table(
            spark,
            table,
            "model_name string, hour_start timestamp, n_rows bigint, correct bigint, accuracy double",
        )


def stream_drift_alarms(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Stretches of days on which a two-class model does clearly worse than in its first week.

    Each micro-batch updates the counts of its days and then stores the alarms that follow from
    all days, so an alarm is out as soon as its rows are in, and late rows correct it. Both tables
    have a version per batch; a repeated batch writes the same versions again.
    """
    folder = job_dir(spark, "stream_drift_alarms", data_dir)
    scores = stream_table(spark, data_dir, "binary_scores", files_per_batch).where(F.col("label").isNotNull())
    counts = scores.groupBy("model_name", scorelog.utc_day("scored_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("prediction") == F.col("label")).alias("correct")
    )
    days, alarms = VersionedTable(spark, f"{folder}/days"), VersionedTable(spark, f"{folder}/alarms")
    update_days = UpsertSink(days, ["model_name", "day"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        update_days(batch, batch_id)
        alarms.write(drift_alarms(days.read()), version=batch_id)

    _run(counts, sink, f"{folder}/checkpoint")
    return _kept_table(
        spark,
        alarms,
        "model_name string, first_day date, last_day date, bad_days bigint, n_rows bigint, accuracy double,"
        " first_week_accuracy double, is_open boolean",
    )


def stream_latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current score per (model_name, row_id), merged in as scoring rows arrive.

    Each micro-batch adds its newest row per key as a small table of its own. When the run
    has taken all files, these are folded into the current-scores table at once, where
    only a newer score wins; so the table is rewritten once a run and not once a batch.
    """
    folder = job_dir(spark, "stream_latest_scores", data_dir)
    scores = stream_table(spark, data_dir, "binary_scores")
    table = VersionedTable(spark, f"{folder}/current")
    newest = VersionedTable(spark, f"{folder}/newest")
    _run(scores, BatchSink(newest, scorelog.latest_scores), f"{folder}/checkpoint", mode="append")
    merge_batches(table, newest, scorelog.merge_latest)
    return _kept_table(
        spark,
        table,
        "model_name string, row_id bigint, label double, score double, prediction double,"
        " scored_at timestamp",
    )


def stream_regression_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each regression model's row count, RMSE and MAE, kept current as predictions arrive."""
    folder = job_dir(spark, "stream_regression_errors", data_dir)
    preds = stream_table(spark, data_dir, "value_scores").where(
        F.col("label").isNotNull() & F.col("prediction").isNotNull()
    )
    e = F.col("label") - F.col("prediction")
    errors = preds.groupBy("model_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"),
    )
    table = VersionedTable(spark, f"{folder}/result")
    _run(errors, UpsertSink(table, ["model_name"]), f"{folder}/checkpoint")
    return _kept_table(spark, table, "model_name string, n_rows bigint, rmse double, mae double")


def _naive_bayes_model(spark: SparkSession, data_dir: str, folder: str, features: list[str]):
    """Naive Bayes fitted once on the whole table, stored beside the stream's output."""
    path = f"{folder}/model"
    if path_exists(spark, path + "/complete/_SUCCESS"):
        return PipelineModel.load(path)
    ensure_checkpoint_dir(spark)
    rows, _ = split_usable(read_named(spark, data_dir, "binary_rows"), features, "label", True)
    assembled = VectorAssembler(inputCols=features, outputCol="features").transform(rows)
    model = PipelineModel(
        stages=[VectorAssembler(inputCols=features, outputCol="features"), build_estimator("naive_bayes").fit(assembled)]
    )
    model.write().overwrite().save(path)
    # Written last: a model folder without it was left by a run that stopped while saving.
    write_table(spark.range(1), f"{path}/complete")
    return model


def stream_naive_bayes_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score arriving training rows with naive Bayes fitted on the whole table.

    Rows with missing or negative features are written to a quarantine folder; the
    scores of each micro-batch go to their own folder, so a replayed batch replaces
    its output instead of duplicating it.
    """
    folder = job_dir(spark, "stream_naive_bayes_scoring", data_dir)
    columns = read_named(spark, data_dir, "binary_rows").columns
    features = select_features(columns, 4)
    model = _naive_bayes_model(spark, data_dir, folder, features)
    rows = stream_table(spark, data_dir, "binary_rows")

    def split(batch: DataFrame) -> dict[str, DataFrame]:
        usable, rejected = split_usable(batch, features, "label", True)
        raw = vector_to_array("rawPrediction")
        scored = model.transform(usable).select(
            "row_id", "label", raw[0].alias("raw_0"), raw[1].alias("raw_1"),
            vector_to_array("probability")[1].alias("probability_1"), "prediction",
        )
        return {"scores": scored, "quarantine": rejected}

    _run(rows, BatchFilesSink(f"{folder}/output", split), f"{folder}/checkpoint", mode="append")
    scores = f"{folder}/output/scores"
    if not path_exists(spark, scores):
        return spark.createDataFrame(
            [], "row_id bigint, label double, raw_0 double, raw_1 double, probability_1 double, prediction double"
        )
    return spark.read.parquet(scores).drop("batch")
