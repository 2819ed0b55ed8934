import hashlib
import heapq
import itertools
import zlib
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from millwright.llm.byte_pairs import ByteLevelSegmenter, encode_byte_pairs
from millwright.llm.huffman import CanonicalCode, code_lengths
from millwright.llm.queries import (
    BYTE_PAIR_VOCABULARY,
    PIECE_MODEL,
    read_table,
    sentence_piece_digests,
    token_file_index,
    tokenizer_file,
)
from millwright.llm.sentence_pieces import decode_pieces, encode_pieces
from millwright.llm.token_files import read_token_files, write_token_files
from tests.comparing import as_tuples, assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

SPACINGS = [
    "".join(parts)
    for parts in itertools.product(
        [" ", "\n", "a", "é", "×", ".", "▁", "\u00a0"], repeat=4
    )
]
ROWS = [
    *enumerate(
        [*EDGE_CASE_TEXTS, *SPACINGS, generate_text(1, 50), generate_text(2, 60_000)]
    ),
    (None, "no id"),
    (4, "one"),
    (4, "other"),
]


def pack_token_ids(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def pieces():
    return sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(PIECE_MODEL))


@pytest.mark.parametrize("table_chunks", [0, 40, 100_000])
def test_encode_pieces_matches_sentencepiece_for_any_lookup_table_size(
    spark, pieces, table_chunks
):
    encoded_df = encode_pieces(
        documents(spark, ROWS), tokenizer_file(PIECE_MODEL), True, table_chunks
    )
    expected = [
        (doc_id, pieces.encode(text or "", add_bos=True, add_eos=True))
        for doc_id, text in ROWS
    ]
    assert_same_rows(
        encoded_df,
        [
            (doc_id, len(ids), pack_token_ids(ids), pieces.decode(ids))
            for doc_id, ids in expected
        ],
    )


def test_decode_pieces_handles_unicode_null_and_empty_input(spark, pieces):
    rows = [(1, pack_token_ids(pieces.encode("Grüße 🙂"))), (2, None), (None, b"")]
    decoded_df = decode_pieces(
        spark.createDataFrame(rows, "doc_id long, ids binary"),
        tokenizer_file(PIECE_MODEL),
    )
    assert_same_rows(decoded_df, [(1, "Grüße 🙂"), (2, ""), (None, "")])


def test_piece_digests_match_sentencepiece_on_sample_corpus(spark, small_fleet, pieces):
    expected = []
    for doc_id, text in as_tuples(
        read_table(spark, small_fleet, "documents").select("doc_id", "text")
    ):
        ids = pieces.encode(text, add_bos=True, add_eos=True)
        digests = [
            hashlib.sha256(data).hexdigest()
            for data in (pack_token_ids(ids), pieces.decode(ids).encode())
        ]
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(sentence_piece_digests(spark, small_fleet), expected)


@pytest.mark.parametrize("vocabulary", [BYTE_PAIR_VOCABULARY, "word_bpe_49k.json"])
def test_encode_byte_pairs_matches_reference_tokenizer(spark, vocabulary):
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_file(vocabulary))
    expected_ids = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for _, text in ROWS
    ]
    encoded_df = encode_byte_pairs(
        documents(spark, ROWS), tokenizer_file(vocabulary), end_id=2, table_chunks=500
    )
    assert_same_rows(
        encoded_df,
        [
            (doc_id, pack_token_ids([*ids, 2]))
            for (doc_id, _), ids in zip(ROWS, expected_ids)
        ],
    )


def test_single_words_skip_pre_tokenization_and_match_reference_tokenizer():
    tokenizer_json = Path(tokenizer_file(BYTE_PAIR_VOCABULARY)).read_text(
        encoding="utf-8"
    )
    tokenizer = tokenizers.Tokenizer.from_str(tokenizer_json)
    segmenter = ByteLevelSegmenter(tokenizer_json)
    chunks = [
        template.format(chr(code_point))
        for code_point in range(0x500)
        for template in ("{}", " the{}s", "{0}{0}t")
    ]
    assert segmenter.segment(chunks) == [
        tokenizer.encode(chunk, add_special_tokens=False).ids for chunk in chunks
    ]
    segmenter._tokenizer = Mock(wraps=tokenizer)
    segmenter.segment([" Grüße", "слово", " it's"])
    segmenter._tokenizer.encode.assert_called_once_with(
        " it's", add_special_tokens=False
    )


def test_added_token_is_matched_inside_word():
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_file(BYTE_PAIR_VOCABULARY))
    tokenizer.add_tokens(["llwri"])
    assert ByteLevelSegmenter(tokenizer.to_str()).segment([" millwright"]) == [
        tokenizer.encode(" millwright").ids
    ]


def test_sample_corpus_token_files_are_ordered_and_compressed(
    spark, small_fleet, tmp_path
):
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_file(BYTE_PAIR_VOCABULARY))
    token_offset = 0
    expected = []
    for doc_id, text in sorted(
        as_tuples(read_table(spark, small_fleet, "documents").select("doc_id", "text"))
    ):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        expected.append(
            (doc_id, token_offset, len(ids), zlib.crc32(pack_token_ids(ids)))
        )
        token_offset += len(ids)
    assert_same_rows(token_file_index(spark, small_fleet, str(tmp_path)), expected)
    stored_df = spark.read.parquet(f"{tmp_path}/documents")
    assert 8 * stored_df.selectExpr("sum(length(bits))").first()[0] < 10 * token_offset


def test_token_files_round_trip_edge_case_rows(spark, tmp_path):
    long_sequence = pack_token_ids(np.arange(70_000) % 1000)
    rows = [
        (None, pack_token_ids([7])),
        (1, None),
        (2, b""),
        (3, long_sequence),
        (5, pack_token_ids([9, 9])),
        (5, pack_token_ids([9, 9])),
    ]
    write_token_files(
        documents(spark, rows[::-1], "doc_id long, ids binary"),
        str(tmp_path),
        max_bits=10,
        block_ids=7,
    )
    expected = [
        (None, 0, 1, rows[0][1]),
        (1, 1, 0, b""),
        (2, 1, 0, b""),
        (3, 1, 70_000, long_sequence),
    ]
    expected += [(5, 70_001, 2, rows[4][1]), (5, 70_003, 2, rows[4][1])]
    assert_same_rows(read_token_files(spark, str(tmp_path)), expected)


def test_handles_empty_input(spark, tmp_path):
    empty_df = documents(spark, [])
    assert encode_pieces(empty_df, tokenizer_file(PIECE_MODEL)).count() == 0
    write_token_files(
        encode_byte_pairs(empty_df, tokenizer_file(BYTE_PAIR_VOCABULARY), 2),
        str(tmp_path),
    )
    assert read_token_files(spark, str(tmp_path)).count() == 0


@given(st.lists(st.integers(1, 1000), min_size=2, max_size=6), st.integers(3, 4))
@settings(deadline=None, max_examples=40)
def test_length_limited_code_is_optimal(counts, max_bits):
    feasible = [
        lengths
        for lengths in itertools.product(range(1, max_bits + 1), repeat=len(counts))
        if sum(0.5**length for length in lengths) <= 1
    ]
    lengths = code_lengths(np.array(counts), max_bits)
    assert tuple(lengths) in feasible
    assert np.dot(lengths, counts) == np.min(np.dot(feasible, counts))


def test_large_length_limit_matches_unconstrained_huffman_cost():
    counts = np.random.default_rng(0).integers(0, 500, 3000)
    heap, cost = sorted(counts[counts > 0]), 0
    while len(heap) > 1:
        cost += (merged := heapq.heappop(heap) + heapq.heappop(heap))
        heapq.heappush(heap, merged)
    assert np.dot(code_lengths(counts, 24), counts) == cost
    with pytest.raises(ValueError):
        code_lengths(counts, 8)


def test_block_decodes_independently_from_checkpoint():
    code = CanonicalCode(code_lengths(2 ** np.arange(40), 24), block_ids=16)
    ids = np.random.default_rng(0).integers(0, 40, 100)
    data, offsets, checkpoints = code.encode(ids, np.array([0, 100]))
    assert (
        code.decode(data, offsets, checkpoints[3:4], np.array([16])).tolist()
        == ids[48:64].tolist()
    )
