"""Tables for models, predictions and evaluation metrics in the lake's `models` layer."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from millwright.sources.lake import Lake
from millwright.sources.tables import Table

logger = logging.getLogger(__name__)


def model_table(lake: Lake, model_name: str) -> Table:
    return lake.table("models", model_name)


def quality_table(lake: Lake, model_name: str) -> Table:
    return lake.table("models", f"{model_name}_quality")


def publish_predictions(
    lake: Lake,
    model_name: str,
    predictions: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Store and return holdout predictions. Also store and log the single metrics row computed by `evaluate`."""
    predictions_table = lake.table("models", f"{model_name}_predictions")
    predictions_table.replace(predictions)
    metrics_table = quality_table(lake, model_name)
    metrics_table.replace(evaluate(predictions_table.read()))
    if logger.isEnabledFor(logging.INFO):
        logger.info(
            "%s on held-out rows: %s", model_name, metrics_table.read().first().asDict()
        )
    return predictions_table.read()
