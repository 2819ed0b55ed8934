"""Predict a repair's issue type from the sensor wear observed before it."""

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    lead,
    least,
    lit,
    lower,
    sequence,
    to_date,
    trim,
)

from millwright.fleet import Fleet, dated_logs
from millwright.functions.calendar import midnight
from millwright.models.classifier import Classifier
from millwright.models.features import FAILURE_WEAR, feature_columns, wear_features
from millwright.models.registry import model_table, publish_predictions
from millwright.operators.picks import last_by
from millwright.settings import HOLDOUT_START
from millwright.signals.wear import history_window, sensor_days, with_wear
from millwright.sources.lake import Lake
from millwright.sources.scratch import stage

ISSUE_MODEL = "issue_type"

# Maximum number of days to forward-fill wear for a machine with no newer readings.
WEAR_VALID_DAYS = 3

FEATURES = {
    **{
        name: sql
        for channel in FAILURE_WEAR
        for name, sql in wear_features(f"{channel}_wear", channel).items()
    },
    "unobserved": "double(readings IS NULL)",
}


def logs_with_symptoms(readings: DataFrame, logs: DataFrame) -> DataFrame:
    """Join each dated log to the FEATURES of its machine's last day with readings before the repair day."""
    next_day = lead("day").over(Window.partitionBy("machine_id").orderBy("day"))
    wear_df = (
        with_wear(sensor_days(readings), history_window())
        .withColumn("valid_until", least(next_day, date_add("day", WEAR_VALID_DAYS)))
        .withColumn("day", explode(sequence(date_add("day", 1), "valid_until")))
    )
    repairs_df = dated_logs(logs).withColumn("day", to_date("maintenance_date"))
    return repairs_df.join(wear_df, ["machine_id", "day"], "left").select(
        "log_id",
        "machine_id",
        "issue_type",
        "maintenance_date",
        *feature_columns(FEATURES),
    )


def get_canonical_labels(logs: DataFrame) -> dict[str, str]:
    """Map each trimmed, lowercased issue type to its most frequent spelling, which is used as the model label."""
    counts_df = logs.where("issue_type IS NOT NULL").groupBy("issue_type").count()
    canonical_df = counts_df.groupBy(_normalised_cause()).agg(
        last_by(col("issue_type"), ["count", "issue_type"])
    )
    return dict(sorted(canonical_df.collect()))


def issue_type_model(
    spark: SparkSession,
    folder: str,
    lake: Lake | None = None,
    holdout_start: date = HOLDOUT_START,
) -> DataFrame:
    """Return the logged and predicted issue type for each repair on or after `holdout_start`.

    The model is trained on all earlier logs that have an issue type, including rare classes.
    """
    fleet = Fleet(spark, folder)
    lake = lake or Lake.temporary(spark)
    is_training = col("maintenance_date") < midnight(holdout_start)
    repairs_df = stage(logs_with_symptoms(fleet.readings, fleet.logs))

    labels = get_canonical_labels(fleet.logs.where(is_training))
    predicted_issue = lit(None).cast("string")
    if labels:
        train_df = repairs_df.where(is_training).withColumn(
            "cause", _normalised_cause()
        )
        model = replace(
            Classifier.fit(train_df, list(FEATURES), "cause", list(labels)),
            labels=list(labels.values()),
        )
        predicted_issue = model.store(model_table(lake, ISSUE_MODEL)).most_likely()

    holdout_df = repairs_df.where(~is_training)
    predictions = holdout_df.select(
        "log_id", "machine_id", "issue_type", predicted_issue.alias("predicted_issue")
    )
    return publish_predictions(lake, ISSUE_MODEL, predictions, _quality)


def _normalised_cause() -> Column:
    return lower(trim("issue_type"))


def _quality(predictions: DataFrame) -> DataFrame:
    return predictions.selectExpr(
        "count(issue_type) AS rows",
        "avg(double(predicted_issue = issue_type)) AS accuracy",
    )
