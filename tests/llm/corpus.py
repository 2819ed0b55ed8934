"""Builders for small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ne",
    "ru",
    "sa",
    "ti",
    "vo",
    "é",
    "ßen",
    "ñu",
    "bra",
    "dor",
    "quin",
]
COMMON_WORDS = ["the", "of", "and", "to", "in", "is"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\v\f\r ",
    "one",
    "  Two  words  ",
    "line\r\nbreaks\n\nand\ttabs\n",
    "no\u00a0break \u2003em\u0085space ▁marker▁ ▁▁",
    "İSTANBUL Straße ÀÉ ﬁ 漢字かな 🙂🙂 e\u0301",
    "nul\x00byte <s> </s> <unk> <|endoftext|> it's 'll 12345",
    " " * 40 + "x" * 300 + " " * 19,
]

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = [
    "row",
    "doc",
    "key",
    "kept",
    "verdict",
    "lines",
    "removed",
    "words",
    "salt",
    "host",
    "ids",
    "score",
]


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    words = [
        (
            rng.choice(COMMON_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(SYLLABLES, k=3))
        )
        for _ in range(n_words)
    ]
    return " ".join(
        f"{word.capitalize()}." if index % 12 == 11 else word
        for index, word in enumerate(words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words with unique tokens."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Build a DataFrame with up to three partitions and extra columns whose names collide with operator columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )
    table = spark.createDataFrame(table).coalesce(3)
    return table.withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS if name not in table.columns}
    )
