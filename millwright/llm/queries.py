"""Corpus queries that run each operator on a full table with production settings.

A corpus directory contains `documents.parquet`, `pages.parquet` and `benchmark.parquet`. Results contain
counts and digests instead of token ids and text, so that two runs are cheap to compare.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2, size

from millwright.llm.byte_pairs import encode_byte_pairs
from millwright.llm.decontamination import contamination_report
from millwright.llm.licenses import scan_licenses
from millwright.llm.lines import dedupe_lines
from millwright.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from millwright.llm.passages import remove_repeated_passages
from millwright.llm.quality import quality_report
from millwright.llm.sentence_pieces import encode_pieces
from millwright.llm.token_files import read_token_files, write_token_files
from millwright.llm.urls import classify_urls, label_by_terms, train_url_model
from millwright.llm.warc import payload_index, read_warc, write_warc
from millwright.sources.scratch import create_scratch_folder

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_PAIR_VOCABULARY = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def read_table(spark: SparkSession, corpus: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in `tokenizer_dir`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def sentence_piece_digests(
    spark: SparkSession, corpus: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and the digests of its token ids and decoded text."""
    model_path = tokenizer_file(PIECE_MODEL, tokenizer_dir)
    return encode_pieces(
        read_table(spark, corpus, "documents"), model_path, with_decoded=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_index(
    spark: SparkSession,
    corpus: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write and read back Huffman-coded token files, returning each document's offset, length and checksum."""
    output = output or create_scratch_folder(spark, "tokens").uri
    vocab_path = tokenizer_file(BYTE_PAIR_VOCABULARY, tokenizer_dir)
    write_token_files(
        encode_byte_pairs(
            read_table(spark, corpus, "documents"), vocab_path, END_OF_DOCUMENT
        ),
        output,
    )
    return read_token_files(spark, output).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def license_scan(spark: SparkSession, corpus: str) -> DataFrame:
    """Detect the licenses and rights reservations declared in each document."""
    return scan_licenses(read_table(spark, corpus, "documents")).drop("detections")


def near_duplicate_components(spark: SparkSession, corpus: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster using two-word shingles."""
    return find_near_duplicates(
        read_table(spark, corpus, "documents"), SimilarityConfig(shingle_words=2)
    )


def url_verdicts(spark: SparkSession, corpus: str) -> DataFrame:
    """Allow or block each page by URL rules, falling back to a model trained on hosts labeled by abuse terms."""
    pages = read_table(spark, corpus, "pages")
    return classify_urls(pages, URL_RULES, train_url_model(label_by_terms(pages)))


def quality_verdicts(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter."""
    return quality_report(read_table(spark, corpus, "documents"))


def deduplicated_lines(spark: SparkSession, corpus: str) -> DataFrame:
    """Remove duplicate lines from the documents, keeping the first occurrence."""
    return dedupe_lines(read_table(spark, corpus, "documents"))


def benchmark_contamination(spark: SparkSession, corpus: str) -> DataFrame:
    """Report whether each document contains a benchmark item."""
    return contamination_report(
        read_table(spark, corpus, "documents"), read_table(spark, corpus, "benchmark")
    )


def warc_index(
    spark: SparkSession, corpus: str, output: str | None = None
) -> DataFrame:
    """Write the pages as WARC and read them back, returning each page's payload size, digest and record type."""
    output = output or f"{create_scratch_folder(spark, 'warc').uri}/archives"
    write_warc(read_table(spark, corpus, "pages"), output)
    return payload_index(read_warc(spark, output))


def repeated_passages(spark: SparkSession, corpus: str) -> DataFrame:
    """Return the amount of duplicated text in each document and a digest of the remaining text."""
    return remove_repeated_passages(read_table(spark, corpus, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
