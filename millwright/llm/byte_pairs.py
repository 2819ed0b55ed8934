"""Byte-pair encoding (BPE) with a vocabulary from the `tokenizers` library."""

import codecs
import re
import string
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from millwright.llm.arrays import slice_batches
from millwright.llm.chunk_table import (
    TABLE_CHUNKS,
    TEXT_SLICE_BYTES,
    build_chunk_table,
    encode_texts,
)
from millwright.llm.columns import coalesce_to_empty

IS_VISIBLE_BYTE = np.isin(np.arange(256), range(0x21, 0x7F))
IS_ALPHANUMERIC_BYTE = np.isin(
    np.arange(256), list((string.ascii_letters + string.digits).encode())
)
SPLIT_BEFORE_CHARS = " \n.,"
# Scan in blocks small enough for the boolean masks to fit in the CPU cache.
SCAN_BYTES = 1 << 16

# An optional space followed by Latin, Greek or Cyrillic letters. The byte-level pre-tokenizer never splits a match.
WORD_PATTERN = re.compile(
    " ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f\u0391-\u03a1\u03a3-\u03ce\u0400-\u0481]+"
)
# Byte-level vocabularies map printable bytes to Latin-1 and non-printable bytes to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_TO_UNICODE = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)


class ByteLevelSegmenter:
    """Splits text at boundaries where a standard byte-level pre-tokenizer splits regardless of context.

    Boundaries fall before a space or newline that follows a visible character, after such a newline if a
    visible character follows, and before a period or comma that follows a letter or digit. For any other
    tokenizer configuration, texts are not split.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        tokenizer = tokenizers.Tokenizer.from_str(tokenizer_json)
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._is_plain = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(
                token.lstrip
                or token.rstrip
                or set(token.content) & set(SPLIT_BEFORE_CHARS)
                for token in added_tokens
            )
        )
        self._words_stay_whole = self._is_plain and not any(
            WORD_PATTERN.fullmatch(token.content) for token in added_tokens
        )

    @cached_property
    def _tokenizer(self) -> tokenizers.Tokenizer:
        """Load the tokenizer lazily, since tasks that only split text do not need it."""
        tokenizer = tokenizers.Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def prepare(self, texts: pa.Array) -> pa.Array:
        return texts

    def cuts(self, data: np.ndarray) -> np.ndarray:
        block_starts = range(0, len(data) - 3, SCAN_BYTES) if self._is_plain else ()
        boundaries = [
            _find_interior_boundaries(data[start : start + SCAN_BYTES + 3]) + start
            for start in block_starts
        ]
        return np.concatenate([np.empty(0, np.int64), *boundaries])

    def segment(self, chunks: list[str]) -> list[list[int]]:
        """Encode chunks as token ids. Single words skip pre-tokenization, which would only map their bytes to Unicode."""
        tokenize = self._tokenizer.model.tokenize
        encode = self._tokenizer.encode
        return [
            (
                [
                    token.id
                    for token in tokenize(
                        codecs.charmap_decode(
                            chunk.encode(), "strict", BYTE_TO_UNICODE
                        )[0]
                    )
                ]
                if self._words_stay_whole and WORD_PATTERN.fullmatch(chunk)
                else encode(chunk, add_special_tokens=False).ids
            )
            for chunk in chunks
        ]


def _find_interior_boundaries(data: np.ndarray) -> np.ndarray:
    """Return split offsets for delimiters that have two bytes of lookbehind and one byte of lookahead."""
    lead_byte = data[:-3]
    prev_byte = data[1:-2]
    byte = data[2:-1]
    next_byte = data[3:]
    # UTF-8 lead byte 0xC3 covers the accented Latin-1 letters. Exclude the multiplication and division signs in that range.
    after_accented = (lead_byte == 0xC3) & (prev_byte != 0x97) & (prev_byte != 0xB7)
    after_visible = after_accented | ((prev_byte > 0x20) & (prev_byte < 0x7F))
    spaces, newlines = (
        np.flatnonzero(after_visible & (byte == ord(delimiter))) for delimiter in " \n"
    )
    before_visible = IS_VISIBLE_BYTE[next_byte[newlines]] | (
        next_byte[newlines] == 0xC3
    )
    punct = np.flatnonzero((byte == ord(".")) | (byte == ord(",")))
    return (
        np.concatenate(
            [
                spaces,
                newlines,
                newlines[before_visible] + 1,
                punct[after_accented[punct] | IS_ALPHANUMERIC_BYTE[prev_byte[punct]]],
            ]
        )
        + 2
    )


def encode_byte_pairs(
    docs: DataFrame, tokenizer_path: str, end_id: int, table_chunks: int = TABLE_CHUNKS
) -> DataFrame:
    """Return `doc_id` and packed token `ids` for each row.

    The ids match the `tokenizers` encoding of the full text, without truncation, followed by `end_id`.
    Null or empty text produces only `end_id`. Rows with a null or duplicate `doc_id` are encoded
    normally, and empty input returns an empty DataFrame. Other columns are ignored.
    """
    segmenter_bc = docs.sparkSession.sparkContext.broadcast(
        ByteLevelSegmenter(Path(tokenizer_path).read_text(encoding="utf-8"))
    )
    texts_df = docs.select(
        col("doc_id").cast("long"), coalesce_to_empty("text").alias("text")
    )
    # Many words occur only once per batch, and shuffling them costs more than tokenizing them locally.
    chunk_table = build_chunk_table(
        texts_df, lambda: segmenter_bc.value, table_chunks, min_batch_uses=2
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", TEXT_SLICE_BYTES):
            token_ids = encode_texts(
                batch["text"], segmenter_bc.value, chunk_table, [], [end_id]
            )
            yield pa.record_batch([batch["doc_id"], token_ids], ["doc_id", "ids"])

    return texts_df.mapInArrow(encode_batches, "doc_id long, ids binary")
