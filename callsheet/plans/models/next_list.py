"""Predict the next daily list: each person's score and dropout risk.

Both models are trained on transitions between earlier snapshots. The latest snapshot is held out
before any features are computed, and is used only for evaluation.
"""

import datetime
from collections.abc import Sequence

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callsheet.operators.aggregates import distinct_dates
from callsheet.operators.regression import (
    LinearModel,
    fit_least_squares,
    fit_logistic,
    probability,
)
from callsheet.plans.archive.snapshots import DAY, latest_entry_per_day, with_calendar
from callsheet.sources.tables import read_table
from callsheet.workspace import checkpoint, output_folder

# A double overflows a little above e^709.
MAX_LOG_SCORE = 700.0

# Scores are mean-reverting, so the next change tends towards the person's historical mean.
SCORE_FEATURES = ("log_score", "gap_to_mean", "gap_if_new", "last_step")
# Dropout is more likely for people with a low score or a history of intermittent presence.
DROPOUT_FEATURES = (
    "log_score",
    "mean_log_score",
    "never_scored",
    "presence",
    "just_joined",
)


def build_person_day_features(
    daily: DataFrame, days: Sequence[datetime.date]
) -> DataFrame:
    """Build historical features and next-snapshot labels for each person on each of ``days``.

    The labels ``leaves`` and ``next_step`` (the change in log score) are null on the last day.
    """
    snapshot_no = F.col("snapshot_no")
    log_score = F.when(F.col("popularity") > 0, F.log("popularity"))
    person_window = Window.partitionBy("person_id").orderBy(snapshot_no)
    history_window = person_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_mean = F.avg(log_score).over(history_window)
    is_retained = F.lead(snapshot_no).over(person_window).eqNullSafe(snapshot_no + 1)
    features = {
        "log_score": F.coalesce(log_score, running_mean),
        "mean_log_score": running_mean,
        "gap_to_mean": running_mean - log_score,
        "gap_if_new": F.try_divide(
            running_mean - log_score, F.count(log_score).over(history_window)
        ),
        "last_step": log_score - F.lag(log_score).over(person_window),
        "never_scored": running_mean.isNull(),
        "presence": F.count("*").over(history_window) / (snapshot_no + 1),
        "just_joined": ~F.lag(snapshot_no)
        .over(person_window)
        .eqNullSafe(snapshot_no - 1),
    }
    return with_calendar(latest_entry_per_day(daily, "popularity"), days).select(
        "person_id",
        "popularity",
        *(
            F.coalesce(value.cast("double"), F.lit(0.0)).alias(name)
            for name, value in features.items()
        ),
        F.when(F.col("next_date").isNotNull(), ~is_retained).alias("leaves"),
        F.when(is_retained, F.lead(log_score).over(person_window) - log_score).alias(
            "next_step"
        ),
    )


def fit_score_model(history: DataFrame) -> LinearModel:
    """Fit a linear model of the next change in log score on :func:`build_person_day_features` output."""
    return fit_least_squares(
        history.dropna(subset="next_step"), SCORE_FEATURES, "next_step"
    )


def fit_dropout_model(history: DataFrame) -> LinearModel:
    """Fit a model of the log odds of dropout on :func:`build_person_day_features` output."""
    return fit_logistic(history.dropna(subset="leaves"), DROPOUT_FEATURES, "leaves")


def predicted_score(model: LinearModel) -> Column:
    """Predict the next score for a :func:`build_person_day_features` row; always positive and finite."""
    log_prediction = F.col("log_score") + model.score()
    return F.exp(
        F.greatest(F.least(log_prediction, F.lit(MAX_LOG_SCORE)), F.lit(-MAX_LOG_SCORE))
    )


def next_day_popularity_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Forecast each score in the latest list from the earlier lists, and print the error."""
    history, held_out = _hold_out_latest(read_table(spark, tables, "people_daily"))
    model = fit_score_model(history)
    model.save(spark, output_folder(spark, "score-model"))

    forecasts = checkpoint(
        history.filter(F.col("leaves").isNull() & (F.col("popularity") > 0))
        .join(held_out.filter(F.col("actual_popularity") > 0), "person_id")
        .select(
            "person_id",
            F.col("popularity").alias("previous_popularity"),
            "actual_popularity",
            predicted_score(model).alias("predicted_popularity"),
        )
    )
    errors = (
        F.avg((F.log(prediction_col) - F.log("actual_popularity")) ** 2)
        for prediction_col in ("predicted_popularity", "previous_popularity")
    )
    model_error, baseline_error = forecasts.agg(*errors).first()
    print(
        f"Held-out squared log error: {model_error}; repeating the last score: {baseline_error}"
    )
    return forecasts


def list_dropout_risk(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each person's probability of dropping out of the latest list, using the earlier lists."""
    history, held_out = _hold_out_latest(read_table(spark, tables, "people_daily"))
    model = fit_dropout_model(history)
    model.save(spark, output_folder(spark, "dropout-model"))

    risks = checkpoint(
        history.filter(F.col("leaves").isNull())
        .join(held_out, "person_id", "left")
        .select(
            "person_id",
            F.col(DAY).isNull().alias("dropped"),
            probability(model.score()).alias("dropout_probability"),
        )
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="dropout_probability")
    auc = evaluator.evaluate(risks.withColumn("label", F.col("dropped").cast("double")))
    print(f"Held-out area under the ROC curve: {auc}")
    return risks


def _hold_out_latest(daily: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return :func:`build_person_day_features` for all earlier snapshots, and the latest snapshot's scores."""
    days = distinct_dates(daily, DAY)
    is_latest = F.col(DAY).isin(days[-1:])
    history = checkpoint(build_person_day_features(daily.filter(~is_latest), days[:-1]))
    held_out = latest_entry_per_day(daily.filter(is_latest), "popularity")
    return history, held_out.withColumnRenamed("popularity", "actual_popularity")
