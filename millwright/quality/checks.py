"""Data quality checks that run on a table's written files and block publishing on failure."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, count_distinct, count_if, isnull
from pyspark.sql.types import IntegralType

from millwright.operators.sifting import build_id_bitmaps


class QualityError(ValueError):
    """Raised when written data violates a constraint that downstream consumers rely on."""


def require_files(written: DataFrame) -> None:
    if not written.inputFiles():
        raise QualityError("the write left no data files")


def validate_constraints(
    written: DataFrame, name: str, not_null: Iterable[str], unique: str | None = None
) -> None:
    """Validate in a single pass that the `not_null` columns have no nulls and `unique` has no duplicates."""
    violations = {
        f"null values in {column}": count_if(isnull(column)) for column in not_null
    }
    unique_rule = f"repeated values of {unique}"
    if unique and isinstance(written.select(unique).schema[0].dataType, IntegralType):
        null_counts = [
            count.alias(f"_nulls_{index}")
            for index, count in enumerate(violations.values())
        ]
        written = build_id_bitmaps(
            written.withColumn("_unique", col(unique)), "_unique", *null_counts
        )
        violations = {
            rule: F.sum(f"_nulls_{index}") for index, rule in enumerate(violations)
        }
        violations[unique_rule] = F.sum(col("_rows") - bit_count("_seen"))
    elif unique:
        violations[unique_rule] = F.count(unique) - count_distinct(unique)
    errors = [
        f"{count} {rule}"
        for rule, count in zip(violations, written.agg(*violations.values()).first())
        if count
    ]
    if errors:
        raise QualityError(f"{name} has {', '.join(errors)}")
