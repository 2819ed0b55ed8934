"""Link similar members within arbitrarily large groups without materialising all pairs."""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftleft,
    when,
    xxhash64,
)

from millwright.llm.arrays import slice_batches, iter_group_batches
from millwright.llm.components import label_local_components
from millwright.llm.workspace import Workspace

BLOCK_ROWS = 256
BLOCK_BYTES = 4 << 20
ANCHOR_FRACTION = 1 / 8

# Takes a batch's payloads and returns a function that maps a row range to its symmetric adjacency matrix.
Matcher = Callable[[pa.Array], Callable[[int, int], np.ndarray]]


def build_group_edges(
    work: Workspace, members: DataFrame, matcher: Matcher, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Build edges (`node`, `parent`) with the same connected components as all-pairs matching within each group.

    `members` is a materialised table of `group`, `node` and `payload`. Groups are split into blocks of about
    `block_rows` rows or `BLOCK_BYTES`. A task processes at most two blocks of a group at a time and
    emits a spanning forest rather than every matching pair.

    The first pass matches each block against itself and a few anchors replicated to all blocks of its group.
    Members connected to the highest-degree anchor share a component and need not be compared with each
    other again, so a large cluster of near duplicates takes linear time. The second pass compares only the
    remaining unmatched members (column `stray`) against every other block.
    """
    groups = work.summarise(
        members, "group", F.sum(octet_length("payload")).alias("group_bytes")
    )
    n_blocks = ceil(
        greatest(col("group_size") / block_rows, col("group_bytes") / BLOCK_BYTES)
    )
    row_hash = xxhash64("group", "node")
    block = pmod(row_hash, n_blocks)
    is_anchor = pmod(row_hash, ceil(n_blocks / ANCHOR_FRACTION)) == 0
    tile_ids = when(is_anchor, _index_range(n_blocks)).otherwise(array(block))
    tiles = groups.attach(members, "node").withColumn("tile", explode(tile_ids))
    tiles = tiles.withColumns(
        {"anchor": is_anchor, "may_stray": (n_blocks > 1) & (col("tile") == block)}
    )
    forest, n_unmatched = work.measure(_link_tiles(tiles, matcher), count_if("stray"))
    if n_unmatched:
        split_rows = groups.where(n_blocks > 1).attach(members, "node")
        split_rows = split_rows.select(
            *members.columns,
            n_blocks.alias("n_blocks"),
            col("group_size").alias("size"),
        )
        unmatched = forest.where("stray").select("group", "node", "stray").distinct()
        forest = forest.union(
            work.stage(
                _link_tiles(
                    _build_unmatched_tiles(work, split_rows, unmatched), matcher
                )
            )
        )
    return forest.where("node != parent").select("node", "parent")


def _build_unmatched_tiles(
    work: Workspace, members: DataFrame, unmatched: DataFrame
) -> DataFrame:
    """Build tiles pairing each unmatched block with itself and every later block. Unmatched blocks come first."""
    df = work.summarise(unmatched, "group").table.withColumnRenamed(
        "group_size", "n_strays"
    )
    counts = df.join(members.select("group", "n_blocks").distinct(), "group")
    counts = counts.select(
        "group", "n_strays", explode(_index_range(col("n_blocks"))).alias("home")
    )
    row_hash = xxhash64("node", "group")
    df = members.withColumn("home", pmod(row_hash, "n_blocks")).join(
        work.stage(counts), ["group", "home"]
    )
    df = df.join(unmatched, ["group", "node"], "left")

    unmatched_blocks = ceil(col("n_blocks") * col("n_strays") / col("size"))
    matched_blocks = ceil(
        col("n_blocks") * (col("size") - col("n_strays")) / col("size")
    )
    block = when(col("stray"), pmod(row_hash, unmatched_blocks)).otherwise(
        unmatched_blocks + pmod(row_hash, matched_blocks)
    )
    paired_blocks = _index_range(
        when(col("stray"), unmatched_blocks + matched_blocks).otherwise(
            unmatched_blocks
        )
    )
    df = df.withColumn("block", block).withColumn("partner", explode(paired_blocks))
    tile = shiftleft(least("block", "partner"), 32) + greatest("block", "partner")
    return df.withColumns({"tile": tile, "anchor": lit(False), "may_stray": lit(False)})


def _index_range(count: Column) -> Column:
    return sequence(lit(0), count - 1)


def _link_tiles(tiles: DataFrame, matcher: Matcher) -> DataFrame:
    df = tiles.select("group", "tile", "node", "anchor", "may_stray", "payload")
    df = df.repartition("group", "tile").sortWithinPartitions("group", "tile", "node")
    return df.mapInArrow(
        partial(_build_spanning_forests, matcher),
        "group long, node long, parent long, stray boolean",
    )


def _build_spanning_forests(
    matcher: Matcher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, bounds in iter_group_batches(
        slice_batches(batches, "payload"), ["group", "tile"]
    ):
        nodes, is_anchor, needs_anchor = (
            np.asarray(batch[name]) for name in ("node", "anchor", "may_stray")
        )
        build_adjacency = matcher(batch["payload"])
        pairs = []
        best_anchors = np.full(len(nodes), -1)
        split_flags = np.logical_or.reduceat(needs_anchor, bounds[:-1])
        for (start, end), is_split in zip(
            pairwise(bounds.tolist()), split_flags.tolist()
        ):
            adjacency = build_adjacency(start, end)
            pairs.append(np.add(adjacency.nonzero(), start))
            if is_split and len(anchors := np.flatnonzero(is_anchor[start:end])):
                best_anchors[start:end] = (
                    start
                    + anchors[adjacency[np.ix_(anchors, anchors)].sum(axis=1).argmax()]
                )
        labels = label_local_components(len(nodes), *np.concatenate(pairs, axis=1))
        unmatched = needs_anchor & (
            (best_anchors < 0) | (labels != labels[best_anchors])
        )
        edges = pa.record_batch(
            [batch["group"], nodes, nodes[labels], unmatched],
            ["group", "node", "parent", "stray"],
        )
        yield edges.filter(pa.array(unmatched | (nodes != nodes[labels])))
