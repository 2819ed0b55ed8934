"""Column expressions shared by the corpus operators."""

import json
import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    lit,
    sha2,
    struct,
    substring,
    transform,
    translate,
    unhex,
    xxhash64,
)

MAX_ID = 2**63 - 1


def coalesce_to_empty(name: str) -> Column:
    """Cast a column to string and replace nulls with the empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def constant(value: list, data_type: str) -> Column:
    """Build a nested literal as a single expression that the optimiser constant-folds."""
    return from_json(lit(json.dumps(value)), data_type)


def materialize_before_explode(value: Column) -> Column:
    """Force `value` and the other columns in its row to be evaluated before a downstream explode.

    Whole-stage codegen evaluates a column at its first use, which after an explode means once per element. That
    is quadratic for an expression that reads a whole text. A higher-order function forces a codegen boundary.
    """
    return transform(array(value), lambda x: x)[0]


def fingerprint(content: Column | str) -> Column:
    """Return SHA-256 truncated to 128 bits, for use in place of the content in equality comparisons."""
    return unhex(substring(sha2(content, 256), 1, 32))


def document_key() -> Column:
    """Build a composite key from the document id and text hash. It sorts by id, with null ids last."""
    doc_id = coalesce(col("doc_id").cast("long"), lit(MAX_ID))
    return struct(doc_id.alias("id"), xxhash64("text").alias("version"))
