"""Maintenance risk and remaining useful life models, with per-signal risk explanations.

To prevent label leakage, a day is used for training only if its entire prediction horizon ends
before the holdout period starts.
"""

from datetime import date, timedelta

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    expr,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
)

from millwright.fleet import Fleet
from millwright.models.classifier import Classifier
from millwright.models.features import FEATURES, SIGNALS, machine_days
from millwright.models.registry import model_table, publish_predictions
from millwright.operators.picks import first_per_key, top_per_key
from millwright.reports.production import median_daily_output
from millwright.settings import HOLDOUT_START, REPORTING_DAY
from millwright.sources.lake import Lake
from millwright.sources.scratch import stage

RISK_MODEL = "maintenance_risk"
RISK_HORIZON_DAYS = 3
LIFE_MODEL = "remaining_life"
LIFE_HORIZON_DAYS = 10


def labelled_days(fleet: Fleet) -> DataFrame:
    """Return `machine_days` with the labels for both models, staged because training makes many passes."""
    label_cols = {
        "label": coalesce(col("days_to_repair") <= RISK_HORIZON_DAYS, lit(False)),
        "actual_days": least("days_to_repair", lit(LIFE_HORIZON_DAYS)),
    }
    return stage(
        machine_days(fleet.readings, fleet.logs, fleet.production).withColumns(
            label_cols
        )
    )


def train_risk(
    lake: Lake, days_df: DataFrame, holdout_start: date = HOLDOUT_START
) -> Classifier:
    """Train the risk model on `labelled_days` rows, store it and return the reloaded model."""
    train_df = days_df.where(_is_outcome_known(RISK_HORIZON_DAYS, holdout_start))
    return Classifier.fit(train_df, list(FEATURES), "label", [False, True]).store(
        model_table(lake, RISK_MODEL)
    )


def train_remaining_life(
    lake: Lake, days_df: DataFrame, holdout_start: date = HOLDOUT_START
) -> Classifier:
    """Train a classifier over remaining days on `labelled_days` rows, store it and return the reloaded model."""
    train_df = days_df.where(_is_outcome_known(LIFE_HORIZON_DAYS, holdout_start))
    model = Classifier.fit(
        train_df, list(FEATURES), "actual_days", range(1, LIFE_HORIZON_DAYS + 1)
    )
    return model.store(model_table(lake, LIFE_MODEL))


def score_risk(model: Classifier, days_df: DataFrame) -> DataFrame:
    """Add `risk`, the probability of maintenance within the horizon, to rows of `machine_days`."""
    return (
        model.with_probabilities(days_df)
        .withColumn("risk", col("probabilities")[1])
        .drop("probabilities")
    )


def score_remaining_life(model: Classifier, days_df: DataFrame) -> DataFrame:
    """Add `predicted_days`, the median of the predicted distribution, which minimises expected absolute error."""
    cdf_exprs = [
        " + ".join(f"probabilities[{index}]" for index in range(end))
        for end in range(1, len(model.labels))
    ]
    median = expr(
        " + ".join(["1D", *[f"double({cdf_expr} < 0.5)" for cdf_expr in cdf_exprs]])
    )
    return (
        model.with_probabilities(days_df)
        .withColumn("predicted_days", median)
        .drop("probabilities")
    )


def maintenance_risk_model(
    spark: SparkSession,
    folder: str,
    lake: Lake | None = None,
    holdout_start: date = HOLDOUT_START,
    as_of: date = REPORTING_DAY,
) -> DataFrame:
    """Return the predicted three-day maintenance risk and the actual label for each holdout machine-day."""
    lake = lake or Lake.temporary(spark)
    days_df = labelled_days(Fleet(spark, folder))
    scored_df = score_risk(
        train_risk(lake, days_df, holdout_start),
        _filter_holdout(days_df, RISK_HORIZON_DAYS, holdout_start, as_of),
    )
    return publish_predictions(
        lake,
        RISK_MODEL,
        scored_df.select("machine_id", "day", "label", "risk"),
        _evaluate_risk,
    )


def maintenance_risk_reasons(
    spark: SparkSession,
    folder: str,
    lake: Lake | None = None,
    holdout_start: date = HOLDOUT_START,
    as_of: date = REPORTING_DAY,
) -> DataFrame:
    """Break down each machine's risk by signal, for its latest day with readings before `as_of`.

    `contribution` is the signal's effect on the log-odds relative to an average machine-day, so a
    machine's contributions sum to its difference from that baseline. Rank 1 increases the risk most.
    """
    days_df = labelled_days(Fleet(spark, folder))
    model = train_risk(lake or Lake.temporary(spark), days_df, holdout_start)
    ranked_reasons = posexplode(_signal_contributions(model)).alias("index", "reason")
    return (
        score_risk(model, _latest_day_per_machine(days_df, as_of))
        .select("machine_id", "day", "risk", ranked_reasons)
        .selectExpr(
            "machine_id",
            "day",
            "risk",
            "index + 1 AS reason_rank",
            "reason.signal",
            "reason.signal_value",
            "reason.contribution",
        )
    )


def maintenance_worklist(
    spark: SparkSession,
    folder: str,
    lake: Lake | None = None,
    as_of: date = REPORTING_DAY,
    top: int = 10,
) -> DataFrame:
    """Return each plant's `top` machines to inspect on `as_of`, along with their main risk signal.

    Machines are ranked by risk times median daily output. Uses the risk model stored in the lake,
    or trains one on all outcomes known by `as_of` if none exists. Machines with no readings within
    the model's horizon cannot be scored and are excluded.
    """
    fleet = Fleet(spark, folder)
    lake = lake or Lake.temporary(spark)
    days_df = labelled_days(fleet)
    table = model_table(lake, RISK_MODEL)
    model = (
        Classifier.load(table) if table.exists() else train_risk(lake, days_df, as_of)
    )
    scored_df = (
        score_risk(
            model,
            _latest_day_per_machine(
                days_df.where(~_is_outcome_known(RISK_HORIZON_DAYS, as_of)), as_of
            ),
        )
        .select(
            "machine_id",
            "day",
            "risk",
            _signal_contributions(model)[0]["signal"].alias("main_signal"),
        )
        .join(median_daily_output(fleet.production), "machine_id", "left")
        .withColumn("units_at_risk", col("risk") * col("usual_units"))
    )
    with_plant_df = scored_df.join(
        fleet.machines.select("machine_id", "plant_location"), "machine_id"
    )
    order_by = [desc_nulls_last("units_at_risk"), desc("risk"), "machine_id"]
    ranked_df = top_per_key(
        with_plant_df, ["plant_location"], order_by, top, rank="priority"
    )
    return ranked_df.select("plant_location", "priority", *scored_df.columns)


def remaining_life_model(
    spark: SparkSession,
    folder: str,
    lake: Lake | None = None,
    holdout_start: date = HOLDOUT_START,
    as_of: date = REPORTING_DAY,
) -> DataFrame:
    """Return the predicted and actual days until maintenance, capped at ten, for each holdout machine-day."""
    lake = lake or Lake.temporary(spark)
    days_df = labelled_days(Fleet(spark, folder))
    model = train_remaining_life(lake, days_df, holdout_start)
    scored_df = score_remaining_life(
        model, _filter_holdout(days_df, LIFE_HORIZON_DAYS, holdout_start, as_of)
    )
    predictions = scored_df.select("machine_id", "day", "actual_days", "predicted_days")
    return publish_predictions(lake, LIFE_MODEL, predictions, _evaluate_remaining_life)


def _is_outcome_known(horizon_days: int, cutoff: date) -> Column:
    return col("day") < cutoff - timedelta(days=horizon_days)


def _filter_holdout(
    days_df: DataFrame, horizon_days: int, holdout_start: date, as_of: date
) -> DataFrame:
    return days_df.where(
        (col("day") >= holdout_start) & _is_outcome_known(horizon_days, as_of)
    )


def _latest_day_per_machine(days_df: DataFrame, as_of: date) -> DataFrame:
    return first_per_key(
        days_df.where(col("day") < as_of), ["machine_id"], [desc("day")]
    )


def _signal_contributions(model: Classifier) -> Column:
    """Return an array of signals with their values and contributions, sorted by descending contribution."""
    contributions = [
        struct(
            model.contribution(list(features)).alias("contribution"),
            lit(signal).alias("signal"),
            col(signal).cast("double").alias("signal_value"),
        )
        for signal, features in SIGNALS.items()
    ]
    return sort_array(array(*contributions), asc=False)


def _evaluate_risk(predictions: DataFrame) -> DataFrame:
    scored_df = predictions.withColumn("label", col("label").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(scored_df)
    return scored_df.agg(
        count("*").alias("rows"),
        lit(auc).alias("area_under_roc"),
        expr("avg(pow(risk - label, 2)) AS brier_score"),
    )


def _evaluate_remaining_life(predictions: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the model and of the best constant baseline."""
    baseline_errors = [
        avg(F.abs(col("actual_days") - baseline))
        for baseline in range(1, LIFE_HORIZON_DAYS + 1)
    ]
    return predictions.agg(
        count("*").alias("rows"),
        expr("avg(abs(predicted_days - actual_days)) AS mean_absolute_error"),
        least(*baseline_errors).alias("baseline_error"),
    )
