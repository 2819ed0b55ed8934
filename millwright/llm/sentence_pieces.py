"""SentencePiece encoding and decoding. Encoding uses a lookup table of distinct marker-prefixed words."""

import re
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from millwright.llm.arrays import slice_batches
from millwright.llm.chunk_table import (
    TABLE_CHUNKS,
    TEXT_SLICE_BYTES,
    build_chunk_table,
    encode_texts,
    unpack_ids,
)
from millwright.llm.columns import coalesce_to_empty

WHITESPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
# The protobuf message normalizer_spec { add_dummy_prefix: false remove_extra_whitespaces: false }.
# Appending it to a serialized model overrides those two fields.
PRESERVE_MARKERS_SPEC = bytes.fromhex("1a04 1800 2000")


class SentencePieceSegmenter:
    """Splits normalized text before each run of whitespace markers, unless any model piece spans such a boundary."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._of_marked_text = sentencepiece.SentencePieceProcessor(
            model_proto=model + PRESERVE_MARKERS_SPEC
        )
        pieces = self.processor.id_to_piece(
            list(range(self.processor.get_piece_size()))
        )
        self._pieces_cross_words = any(
            map(re.compile(f"[^{WHITESPACE_MARKER}]{WHITESPACE_MARKER}").search, pieces)
        )

    def prepare(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [self.processor.normalize(text) for text in texts.to_pylist()],
            pa.large_string(),
        )

    def cuts(self, data: np.ndarray) -> np.ndarray:
        if self._pieces_cross_words:
            return np.empty(0, np.int64)
        first, second, third = WHITESPACE_MARKER.encode()
        markers = np.flatnonzero(
            (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
        )
        return markers[
            np.diff(markers, prepend=markers[:1]) != len(WHITESPACE_MARKER.encode())
        ]

    def segment(self, chunks: list[str]) -> list[list[int]]:
        return self._of_marked_text.encode(chunks, num_threads=1)


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    with_decoded: bool = False,
    table_chunks: int = TABLE_CHUNKS,
) -> DataFrame:
    """Tokenize each document, returning `doc_id`, `n_tokens` and packed `ids`.

    The ids match the SentencePiece library's output exactly, wrapped in the model's BOS and EOS ids.
    Distinct marker-prefixed words are tokenized once and their ids are joined back by position in the
    tasks that read the text, so no text is shuffled. `with_decoded` adds the decoded text as `decoded`.

    Null or empty text yields only the BOS and EOS ids. Text is never truncated. Each input row produces
    one output row, even with a null or duplicate id, and empty input returns an empty result. Other
    columns are ignored.
    """
    model = docs.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())
    texts = docs.select(
        col("doc_id").cast("long"), coalesce_to_empty("text").alias("text")
    )
    chunk_table = build_chunk_table(
        texts, lambda: SentencePieceSegmenter(model.value), table_chunks
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = SentencePieceSegmenter(model.value)
        bos, eos = (
            [token] if token >= 0 else []
            for token in (segmenter.processor.bos_id(), segmenter.processor.eos_id())
        )
        for batch in slice_batches(batches, "text", TEXT_SLICE_BYTES // 2):
            ids = encode_texts(batch["text"], segmenter, chunk_table, bos, eos)
            encoded = pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(unpack_ids(ids)[1]),
                    "ids": ids,
                }
            )
            for part in slice_batches([encoded], "ids"):
                yield (
                    part.append_column(
                        "decoded", _decode(part["ids"], segmenter.processor)
                    )
                    if with_decoded
                    else part
                )

    schema = "doc_id long, n_tokens long, ids binary"
    return texts.mapInArrow(
        encode, f"{schema}, decoded string" if with_decoded else schema
    )


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's packed `ids`, returning `doc_id` and `text`. Null or empty ids yield an empty string."""
    model = encoded.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model.value)
        for batch in slice_batches(batches, "ids"):
            yield pa.record_batch(
                [batch["doc_id"], _decode(batch["ids"], processor)], ["doc_id", "text"]
            )

    return encoded.select(col("doc_id").cast("long"), "ids").mapInArrow(
        decode, "doc_id long, text string"
    )


def _decode(
    packed: pa.Array, processor: sentencepiece.SentencePieceProcessor
) -> pa.Array:
    ids, offsets = unpack_ids(packed)
    return pa.array(
        [processor.decode(ids[start:end].tolist()) for start, end in pairwise(offsets)],
        pa.string(),
    )
