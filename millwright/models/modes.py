"""Detect operating modes with k-means clustering on readings standardised per machine."""

import warnings
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from millwright.fleet import Fleet, complete_readings
from millwright.models.registry import model_table
from millwright.operators.iteration import NotConverged
from millwright.operators.joins import lookup_join
from millwright.settings import CHANNELS
from millwright.sources.lake import Lake
from millwright.sources.scratch import stage

MODES_MODEL = "operating_modes"

# K-means has converged once no centroid moves by more than this many standard deviations.
TOLERANCE = 0.01
MAX_STEPS = 100


def standardise_readings(readings: DataFrame) -> DataFrame:
    """Convert each channel of complete readings to a per-machine z-score, or 0 if the channel is constant."""
    aggs = [
        expr(sql)
        for name in CHANNELS
        for sql in (
            f"avg({name}) AS mean_{name}",
            f"IF(min({name}) < max({name}), stddev_pop({name}), 0) AS sd_{name}",
        )
    ]
    joined_df = lookup_join(
        readings,
        stage(readings.groupBy("machine_id").agg(*aggs)),
        ["machine_id"],
        "reading_id",
    )
    z_scores = [
        f"nanvl(coalesce(try_divide({name} - mean_{name}, sd_{name}), 0D), 0D) AS {name}"
        for name in CHANNELS
    ]
    return joined_df.selectExpr("reading_id", "machine_id", *z_scores)


def nearest_centroid(centroids: Sequence[Sequence[float]]) -> Column:
    """Return the index of the centroid nearest to a standardised reading. Ties go to the lowest index."""
    distances = [
        " + ".join(
            f"pow({name} - {float(x)!r}D, 2)" for name, x in zip(CHANNELS, centroid)
        )
        for centroid in centroids
    ]
    distances = f"array({', '.join(distances)})"
    return expr(f"int(array_position({distances}, array_min({distances})) - 1)")


def fit_centroids(
    points_df: DataFrame, modes: int, max_steps: int = MAX_STEPS
) -> np.ndarray:
    """Run Lloyd's algorithm with one aggregation per iteration and return centroids sorted by cluster mean rpm.

    All channels increase with load, so the centroids are initialised along that diagonal. Unlike
    random initialisation, this is deterministic and avoids wasting a cluster on a few outliers.
    """
    new_centroids = np.outer(np.linspace(-1.5, 1.0, modes), np.ones(len(CHANNELS)))
    for _ in range(max_steps):
        centroids = new_centroids
        new_centroids = new_centroids.copy()
        for mode, *mean in (
            points_df.groupBy(nearest_centroid(centroids)).avg(*CHANNELS).collect()
        ):
            new_centroids[mode] = mean
        if np.abs(new_centroids - centroids).max() <= TOLERANCE:
            break
    else:
        warnings.warn(
            f"the modes' centres still move after {max_steps} steps",
            NotConverged,
            stacklevel=2,
        )
    return centroids[np.argsort(new_centroids[:, CHANNELS.index("rpm")], kind="stable")]


def operating_modes(
    spark: SparkSession,
    folder: str,
    lake: Lake | None = None,
    modes: int = 3,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Assign each complete reading an operating mode, numbered from 0 (idle) in order of increasing load."""
    points_df = stage(standardise_readings(complete_readings(Fleet(spark, folder))))
    table = model_table(lake or Lake.temporary(spark), MODES_MODEL)
    centroids = fit_centroids(points_df, modes, max_steps)
    table.replace(
        spark.createDataFrame(
            pa.table(
                {"operating_mode": range(modes), **dict(zip(CHANNELS, centroids.T))}
            )
        )
    )
    stored_centroids = [centroid for _, *centroid in sorted(table.read().collect())]
    return points_df.select(
        "reading_id",
        "machine_id",
        nearest_centroid(stored_centroids).alias("operating_mode"),
    )
