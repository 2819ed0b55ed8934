"""Survival analysis of the time between repairs, by machine type."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    product,
    struct,
    when,
)

from millwright.fleet import Fleet, dated_logs
from millwright.functions.calendar import midnight, seconds_between
from millwright.operators.iteration import iterate_until_converged
from millwright.operators.joins import lookup_join, with_machine
from millwright.operators.series import Series
from millwright.settings import DAY, REPORTING_DAY
from millwright.sources.scratch import stage

# The solver converges quadratically, so after a relative step this small the error is about its square.
SHAPE_TOLERANCE = 1e-5
MAX_SOLVER_STEPS = 100


def build_survival_spells(
    machines: DataFrame,
    logs: DataFrame,
    as_of: date,
    planned_issues: Sequence[str] = (),
) -> DataFrame:
    """Return the spells between consecutive repairs of each registered machine, with their duration in `seconds`.

    A machine's last spell is still open at `as_of`, so it is right-censored and `ended` is false. A spell
    closed only by logs of `planned_issues` is also censored.
    """
    repairs = dated_logs(logs).where(col("maintenance_date") < midnight(as_of))
    is_planned = coalesce(col("issue_type").isin(list(planned_issues)), lit(False))
    spell_starts = stage(
        repairs.groupBy("machine_id", "maintenance_date").agg(
            bool_or(~is_planned).alias("failed")
        )
    )
    series = Series.of(spell_starts, "machine_id", ["maintenance_date"])
    spells = series.reversed().previous(
        end=col("maintenance_date"), ended=col("failed")
    )
    return with_machine(
        spells.rows, machines, ["machine_type"], "maintenance_date", "inner"
    ).select(
        "machine_type",
        seconds_between("maintenance_date", coalesce("end", midnight(as_of))).alias(
            "seconds"
        ),
        coalesce("ended", lit(False)).alias("ended"),
    )


def kaplan_meier(spells: DataFrame) -> DataFrame:
    """Estimate survival per machine type by spell duration in days. The date range bounds each window partition."""
    durations = spells.groupBy(
        "machine_type", ceil(col("seconds") / DAY).cast("int").alias("spell_days")
    ).agg(count_if("ended").alias("events"), count_if(~col("ended")).alias("censored"))
    type_window = Window.partitionBy("machine_type")
    at_risk = F.sum(col("events") + col("censored")).over(
        type_window.orderBy(desc("spell_days"))
    )
    survival = product(expr("(at_risk - events) / at_risk")).over(
        type_window.orderBy("spell_days")
    )
    counts = durations.select(
        "machine_type", "spell_days", at_risk.alias("at_risk"), "events", "censored"
    )
    return counts.withColumn("survival", survival)


def fit_weibull(spells: DataFrame, max_steps: int = MAX_SOLVER_STEPS) -> DataFrame:
    """Fit the Weibull shape and scale per machine type by maximum likelihood, accounting for censoring.

    The scale is derived from the shape, which is the root of a monotonically increasing function. All types
    are solved together, with one aggregation over the distinct spell durations per iteration. Emits a
    `NotConverged` if the fit does not converge within `max_steps`.
    """
    # Wrap the join key in a struct to make the join on machine type null-safe.
    durations = stage(
        spells.groupBy(struct("machine_type").alias("kind"), "seconds").agg(
            count("*").alias("spells"), count_if("ended").alias("ended")
        )
    )
    uncensored_duration = when(col("ended") > 0, col("seconds"))
    solvable_types = (
        durations.groupBy("kind")
        .agg(
            F.sum("ended").alias("events"),
            F.sum(col("spells") - col("ended")).alias("censored"),
            F.max("seconds").alias("longest"),
            (F.min(uncensored_duration) < F.max(uncensored_duration)).alias("solvable"),
        )
        .where("solvable")
        .drop("solvable")
    )
    initial = solvable_types.selectExpr(
        "*",
        "1D AS shape",
        "0D AS low",
        "double('inf') AS high",
        "double(NULL) AS scale_days",
        "false AS converged",
    )
    fit = iterate_until_converged(
        initial,
        lambda state: _solver_step(durations, state),
        col("converged"),
        max_steps,
    )
    return fit.select("kind.machine_type", "events", "censored", "shape", "scale_days")


def maintenance_survival_curve(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Estimate each machine type's probability of running a given number of days without further maintenance."""
    fleet = Fleet(spark, folder)
    return kaplan_meier(build_survival_spells(fleet.machines, fleet.logs, as_of))


def weibull_life_fit(
    spark: SparkSession,
    folder: str,
    as_of: date = REPORTING_DAY,
    max_steps: int = MAX_SOLVER_STEPS,
) -> DataFrame:
    """Fit a Weibull distribution to each machine type's time between repairs, for setting service intervals."""
    fleet = Fleet(spark, folder)
    return fit_weibull(
        build_survival_spells(fleet.machines, fleet.logs, as_of), max_steps
    )


def _solver_step(durations: DataFrame, state: DataFrame) -> DataFrame:
    """Move each shape k one iteration towards the root of tilted_mean(k) - ended_mean = 1/k.

    Both are means of log durations: the first over all spells weighted by duration**k, the second over
    uncensored spells. Linearising the tilted mean in k gives a quadratic equation. If the proposed
    value is outside the bracket [low, high] known to contain the root, the step falls back to bisection.
    Durations are normalised by the longest one to avoid overflow in the exponentiation.
    """
    fixed_columns = ["kind", "events", "censored", "longest"]
    return (
        lookup_join(durations, state, ["kind"], "seconds", "inner")
        .selectExpr(
            "*",
            "ln(seconds / longest) AS log_length",
            "spells * pow(seconds / longest, shape) AS weight",
        )
        .groupBy(*fixed_columns, "shape", "low", "high")
        .agg(
            expr("sum(weight) AS mass"),
            expr("sum(weight * log_length) / sum(weight) AS tilted_mean"),
            expr(
                "sum(weight * log_length * log_length) / sum(weight) AS tilted_square"
            ),
            expr("sum(ended * log_length) / sum(ended) AS ended_mean"),
        )
        .withColumn(
            "slope", expr("greatest(tilted_square - tilted_mean * tilted_mean, 0)")
        )
        .withColumn("too_small", expr("tilted_mean - ended_mean < 1 / shape"))
        .withColumns(
            {
                "low": expr("IF(too_small, shape, low)"),
                "high": expr("IF(too_small, high, shape)"),
            }
        )
        .withColumn("offset", expr("tilted_mean - ended_mean - slope * shape"))
        .withColumn(
            "proposal",
            expr("try_divide(2, offset + sqrt(offset * offset + 4 * slope))"),
        )
        .withColumn(
            "converged", expr(f"abs(proposal - shape) < {SHAPE_TOLERANCE} * shape")
        )
        .withColumn("bisection", expr("least((low + high) / 2, 4 * shape)"))
        .withColumn(
            "next",
            expr("IF(converged OR proposal BETWEEN low AND high, proposal, bisection)"),
        )
        .withColumn(
            "log_mass", expr("ln(mass / events) + tilted_mean * (next - shape)")
        )
        .withColumn("scale_days", expr(f"longest / {DAY} * exp(log_mass / next)"))
        .select(
            *fixed_columns,
            col("next").alias("shape"),
            "low",
            "high",
            "scale_days",
            "converged",
        )
    )
