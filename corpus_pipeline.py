"""Five-stage pipeline from raw documents to training tokens, materialized as Parquet after each stage.

Every stage takes (spark, docs, sf_dir), where `sf_dir` is the corpus directory. All but the last
preserve the input columns, including any extra ones. Each stage's operator defines how it handles
nulls, empty or very long texts, ties, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from millwright.llm.decontamination import drop_contaminated
from millwright.llm.lines import drop_repeated_lines
from millwright.llm.near_duplicates import drop_near_duplicates
from millwright.llm.quality import drop_low_quality
from millwright.llm.queries import PIECE_MODEL, read_table, tokenizer_file
from millwright.llm.sentence_pieces import encode_pieces
from millwright.sources.scratch import stage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, too short, repetitive or unlike any language in the corpus."""
    return drop_low_quality(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first of each set of exact or near-duplicate lines, drop blank documents and recompute `n_chars`."""
    return drop_repeated_lines(docs).withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate rows and keep the lowest id in each near-duplicate cluster (80% five-word shingle overlap)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the corpus's benchmark. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `n_tokens`, packed SentencePiece `ids` and `decoded` text per row, treating null as empty."""
    return encode_pieces(docs, tokenizer_file(PIECE_MODEL), with_decoded=True)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus and return the tokens of the remaining documents."""
    docs = read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
