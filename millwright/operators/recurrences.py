"""Recurrence relations, implemented with window functions so that they run in the JVM.

Each recurrence is computed independently within every slice of a `Series`, then corrected using
the final state of the preceding slices for the same key.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, row_number

from millwright.operators.series import Series

_LAGS_PER_PASS = 8


def exponential_average(
    series: Series, value_col: str, weight: float, output_col: str
) -> Series:
    """Add an exponentially weighted moving average (EWMA) with smoothing factor `weight`, seeded with the first value.

    The average differs from the current value by a decayed sum of all first differences so far. Each
    pass of lags multiplies the number of terms in that sum, until the next weight underflows a double.
    """
    if not 0 < weight <= 1:
        raise ValueError(f"weight must be above 0 and at most 1, not {weight}")
    decay = 1 - weight
    window = series.window
    current = col(value_col)
    series = series.with_columns(
        _trail=coalesce(
            decay * F.lag(value_col).over(window) - decay * current, lit(0.0)
        ),
        _memory=F.pow(lit(decay), row_number().over(window)),
        _first=F.first(value_col).over(series.so_far),
    )
    stride = 1
    while decay**stride > 0:
        lags = range(stride, stride * _LAGS_PER_PASS, stride)
        lagged_terms = [
            decay**lag * F.lag("_trail", lag, 0.0).over(window) for lag in lags
        ]
        series = series.with_columns(_trail=sum(lagged_terms, col("_trail")))
        stride *= _LAGS_PER_PASS

    local_avg = current + col("_trail")
    cum_decay = col("_memory")
    first = col("_first")
    state = {
        "_before": series.final(local_avg - cum_decay * first),
        "_kept": F.min(cum_decay),
        "_start": F.min(first),
    }
    series = series.carry(state, _carry_in_average)
    ewma = series.with_columns(
        **{
            output_col: local_avg
            + cum_decay * coalesce(col("_before") - first, lit(0.0))
        }
    )
    return ewma.drop("_trail", "_memory", "_first", *state)


def floored_running_sum(series: Series, increment: Column, output_col: str) -> Series:
    """Add a running sum of `increment` that starts at 0 and resets to 0 whenever it would go negative.

    This equals the ordinary running sum minus its running minimum, including the initial 0.
    """
    series = series.with_columns(_sum=F.sum(increment).over(series.so_far))
    series = series.carry(
        {"_before": F.sum(increment), "_dip": F.min("_sum")}, _carry_in_floored_sum
    )
    running_min = least(
        -coalesce("_before", lit(0.0)), F.min("_sum").over(series.so_far)
    )
    return series.with_columns(**{output_col: col("_sum") - running_min}).drop(
        "_sum", "_before", "_dip"
    )


def _carry_in_average(slices: Series) -> Series:
    """Compute the average carried into each slice using a prefix scan.

    A slice maps its incoming average x to `_before + _kept * x`. Composing two such affine maps
    gives another, so each pass doubles the number of slices that a row covers.
    """
    offset = col("_before")
    scale = col("_kept")
    window = slices.window
    for power in range(slices.slice_count.bit_length()):
        slices = slices.with_columns(
            _before=offset + scale * F.lag(offset, 2**power, 0.0).over(window),
            _kept=scale * F.lag(scale, 2**power, 1.0).over(window),
        )
    slices = slices.with_columns(
        _before=offset + scale * F.first("_start").over(slices.so_far)
    )
    return slices.with_columns(_before=F.lag("_before").over(window))


def _carry_in_floored_sum(slices: Series) -> Series:
    """Compute the floored sum carried into each slice from slice totals (`_before`) and prefix-sum minima (`_dip`)."""
    slices = slices.with_columns(
        _before=coalesce(F.sum("_before").over(slices.before), lit(0.0))
    )
    running_min = least(
        F.min(col("_before") + col("_dip")).over(slices.before), lit(0.0)
    )
    return slices.with_columns(_before=col("_before") - running_min)
