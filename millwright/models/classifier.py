"""Multinomial logistic regression, trained with MLlib, stored as a lake table and scored with column expressions.

A linear model has a single optimum regardless of input partitioning, can be scored in Spark's
generated code, and decomposes each prediction exactly into feature contributions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    col,
    element_at,
    expr,
    lit,
)

from millwright.sources.tables import Table

REG_PARAM = 0.002
TOLERANCE = 1e-4


@dataclass(frozen=True)
class Classifier:
    """A fitted model with one intercept and weight vector per label. `centres` holds the training feature means."""

    labels: list
    features: list[str]
    centres: list[float]
    intercepts: list[float]
    weights: list[list[float]]

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], label_col: str, labels: Sequence
    ) -> "Classifier":
        """Train on the rows whose `label_col` value is in `labels`. Features must be finite.

        One all-zero row per label is added as a weak prior. This keeps the model well defined when
        a label never occurs or the training set is empty.
        """
        num_classes = max(len(labels), 2)
        label_index = array_position(lit(list(labels)), col(label_col)) - 1
        labelled_df = df.select(label_index.alias("label"), *features).where(
            "label >= 0"
        )
        prior_df = df.sparkSession.range(0, num_classes, 1, 1).select(
            col("id").alias("label")
        )
        train_df = labelled_df.unionByName(prior_df, allowMissingColumns=True).fillna(
            0.0, list(features)
        )
        model = LogisticRegression(
            family="multinomial", regParam=REG_PARAM, tol=TOLERANCE
        ).fit(
            train_df.select(
                "label", array_to_vector(array(*features)).alias("features")
            )
        )
        return cls(
            labels=list(labels),
            features=list(features),
            centres=list(train_df.agg(*map(avg, features)).first()),
            intercepts=model.interceptVector.toArray().tolist()[: len(labels)],
            weights=model.coefficientMatrix.toArray().tolist()[: len(labels)],
        )

    @classmethod
    def load(cls, table: Table) -> "Classifier":
        return cls(**table.read().first().asDict())

    def store(self, table: Table) -> "Classifier":
        """Overwrite the table with the model as a single row and reload it. Earlier versions remain readable."""
        table.replace(table.spark.createDataFrame(pa.Table.from_pylist([vars(self)])))
        return self.load(table)

    def scores(self) -> Column:
        """Return an array of per-label logits, defined up to a shared constant."""
        logit_exprs = [
            " + ".join(
                [
                    f"{intercept!r}D",
                    *[
                        f"{weight!r}D * {name}"
                        for weight, name in zip(weights, self.features)
                    ],
                ]
            )
            for intercept, weights in zip(self.intercepts, self.weights)
        ]
        return expr(f"array({', '.join(logit_exprs)})")

    def with_probabilities(self, df: DataFrame) -> DataFrame:
        """Add a `probabilities` array column with the softmax of the scores, in label order."""
        exp_scores = [
            f"exp(_scores[{index}] - array_max(_scores))"
            for index in range(len(self.labels))
        ]
        return (
            df.withColumn("_scores", self.scores())
            .withColumn("_total", expr(" + ".join(exp_scores)))
            .withColumn(
                "probabilities",
                array(*[expr(f"{exp_score} / _total") for exp_score in exp_scores]),
            )
            .drop("_scores", "_total")
        )

    def most_likely(self) -> Column:
        scores = self.scores()
        return element_at(
            lit(self.labels), array_position(scores, array_max(scores)).cast("int")
        )

    def contribution(self, features: Sequence[str]) -> Column:
        """Return the mean-centred contribution of `features` to the log-odds of the second label versus the first."""
        terms = [
            f"{positive_weight - negative_weight!r}D * ({name} - {mean!r}D)"
            for name, mean, negative_weight, positive_weight in zip(
                self.features, self.centres, *self.weights[:2]
            )
            if name in features
        ]
        return expr(" + ".join(terms))
