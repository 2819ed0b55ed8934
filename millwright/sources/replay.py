"""Split an archived feed into batches by arrival time so that it can be replayed."""

import calendar
import json
import logging
from collections.abc import Sequence
from datetime import date
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    from_json,
    lit,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

from millwright.sources.tables import Table

logger = logging.getLogger(__name__)


class Load(NamedTuple):
    """A load of the rows received in (`after`, `until`], in epoch microseconds. `after=None` means a full reload."""

    number: int
    after: int | None
    until: int

    def select(self, df: DataFrame) -> DataFrame:
        after, until = (
            timestamp_micros(lit(micros)) for micros in (self.after, self.until)
        )
        return df.where(
            (after.isNull() | (col("received_at") > after))
            & (col("received_at") <= until)
        )


def plan_loads(
    ledger: Table, last_applied: int, source_df: DataFrame, start_dates: Sequence[date]
) -> list[Load]:
    """Plan the loads after `last_applied` that catch a table up with `source_df`. Each start date begins a new load.

    Loads are recorded in `ledger` before they are applied, so a later call resumes pending loads and continues
    from their high-water mark. If late rows have appeared at or before that mark, a full reload is planned.
    """
    recorded_loads, recorded_count = (
        ledger.read().first() if ledger.exists() else ([], 0)
    )
    loads = [Load(*load) for load in recorded_loads]
    next_number, watermark = (
        (loads[-1].number + 1, loads[-1].until) if loads else (0, None)
    )
    loads, arrival = [
        load for load in loads if load.number > last_applied
    ], unix_micros("received_at")
    row_count, covered_count, latest = source_df.agg(
        count("*"), count_if(arrival <= watermark), F.max(arrival)
    ).first()
    if covered_count != recorded_count:
        logger.warning(
            "%s covers %d rows, but %d arrived in its time: starting anew",
            ledger.path,
            recorded_count,
            covered_count,
        )
        loads, watermark = [], None
    latest = max(micros for micros in (latest or 0, watermark) if micros is not None)
    cutoffs = [
        calendar.timegm(day.timetuple()) * 10**6 - 1 for day in sorted(start_dates)
    ]
    cutoffs = [
        cutoff
        for cutoff in cutoffs
        if cutoff < latest and (watermark is None or cutoff > watermark)
    ]
    loads += [
        Load(number, *span)
        for number, span in enumerate(
            pairwise([watermark, *cutoffs, latest]), next_number
        )
    ]
    loads_col = from_json(lit(json.dumps(loads)), "array<array<bigint>>")
    ledger_cols = [
        loads_col.alias("loads"),
        lit(row_count).cast("bigint").alias("covered"),
    ]
    ledger.replace(ledger.spark.range(1, numPartitions=1).select(*ledger_cols))
    return loads


def split_at(
    df: DataFrame, boundaries: Sequence[Column], time_col: str = "received_at"
) -> list[DataFrame]:
    """Split `df` into consecutive batches that cover every row. Each boundary starts a new batch."""
    arrival = col(time_col)
    start_filters = [lit(True), *[arrival >= boundary for boundary in boundaries]]
    end_filters = [*[arrival < boundary for boundary in boundaries], lit(True)]
    return [
        df.where(start_filter & end_filter)
        for start_filter, end_filter in zip(start_filters, end_filters)
    ]


def split_evenly(
    df: DataFrame, num_batches: int, time_col: str = "received_at"
) -> list[DataFrame]:
    """Split `df` into `num_batches` consecutive batches of similar size. Rows with equal timestamps stay together."""
    probabilities = [index / num_batches for index in range(1, num_batches)]
    seconds = df.select(unix_seconds(time_col).alias("second")).approxQuantile(
        "second", probabilities, 0.01
    )
    return split_at(
        df,
        [
            timestamp_seconds(lit(second))
            for second in seconds or [0] * len(probabilities)
        ],
        time_col,
    )
