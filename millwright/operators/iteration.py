"""Iteratively update per-group state on Spark until every group converges."""

import warnings
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, count_if, lit

from millwright.sources.scratch import stage_with_metrics


class NotConverged(RuntimeWarning):
    """A fit reached its iteration limit without converging, so the result is only its last estimate."""


def iterate_until_converged(
    state_df: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    converged: Column,
    max_steps: int,
) -> DataFrame:
    """Repeatedly apply `step` to rows that are not `converged`, and warn if any remain after `max_steps`.

    The state is staged after every step. This truncates the lineage, limits recomputation after an
    executor loss to one step, and gives the next step's join accurate size statistics.
    """
    converged = coalesce(converged, lit(False))
    state_df, num_unconverged = stage_with_metrics(state_df, count_if(~converged))
    for _ in range(max_steps):
        if not num_unconverged:
            break
        next_state_df = state_df.where(converged).unionByName(
            step(state_df.where(~converged))
        )
        state_df, num_unconverged = stage_with_metrics(
            next_state_df, count_if(~converged)
        )
    if num_unconverged:
        warnings.warn(
            f"{num_unconverged} groups have not settled after {max_steps} steps",
            NotConverged,
            stacklevel=2,
        )
    return state_df
