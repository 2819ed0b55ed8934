"""Record boundary validation: a candidate is a real record only if it is reachable from the start of its file."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from millwright.llm.workspace import Workspace

CANDIDATE_SCHEMA = "file string, split long, at long, size long, successor long"


def mark_reachable(work: Workspace, candidates: DataFrame) -> DataFrame:
    """Add `reached` to the staged candidates: whether following `successor` from offset 0 leads to `at`.

    Uses pointer doubling at two levels. Each task first finds where chains exit its split. Spark then doubles
    the exit pointers across splits, in a number of iterations logarithmic in the number of splits per file.
    """
    exits = work.stage(
        candidates.groupBy("file", "split").applyInArrow(
            _find_split_exits, CANDIDATE_SCHEMA
        )
    )
    targets = exits.selectExpr("file", "explode(array(0, successor)) AS at").distinct()
    edges = exits.join(targets, ["file", "at"], "left_semi").withColumn(
        "reached", col("at") == 0
    )
    while True:
        edges, n_active = work.measure(
            edges, count_if(col("reached") & col("successor").isNotNull())
        )
        if not n_active:
            break
        frontier = edges.where("reached").selectExpr(
            "file", "successor AS at", "true AS landed"
        )
        next_edges = edges.selectExpr("file", "at AS successor", "successor AS further")
        edges = edges.join(frontier, ["file", "at"], "left").join(
            next_edges, ["file", "successor"], "left"
        )
        edges = edges.selectExpr(
            "file",
            "split",
            "at",
            "further AS successor",
            "coalesce(landed, reached) AS reached",
        )
    entry_points = edges.where("reached").selectExpr("file", "split", "at AS entry")
    by_split = candidates.join(entry_points, ["file", "split"], "left").groupBy(
        "file", "split"
    )
    return work.stage(
        by_split.applyInArrow(_mark, f"{CANDIDATE_SCHEMA}, reached boolean")
    )


def _resolve_successors(split: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Return the candidates sorted by offset and each one's successor index (its own if not in this split)."""
    split = split.sort_by("at")
    offsets = split["at"].to_numpy()
    successors = split["successor"].fill_null(-1).to_numpy()
    indices = np.minimum(np.searchsorted(offsets, successors), len(offsets) - 1)
    return split, np.where(
        offsets[indices] == successors, indices, np.arange(len(offsets))
    )


def _find_split_exits(split: pa.Table) -> pa.Table:
    split, pointers = _resolve_successors(split)
    for _ in range(len(pointers).bit_length()):
        pointers = pointers[pointers]
    return split.drop_columns("successor").append_column(
        "successor", split["successor"].take(pointers)
    )


def _mark(split: pa.Table) -> pa.Table:
    split, pointers = _resolve_successors(split)
    reached = split["at"].to_numpy() == split["entry"].fill_null(-1).to_numpy()
    for _ in range(len(pointers).bit_length()):
        reached[pointers[reached]] = True
        pointers = pointers[pointers]
    return split.drop_columns("entry").append_column("reached", pa.array(reached))
