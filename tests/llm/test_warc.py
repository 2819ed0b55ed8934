import gzip
import hashlib
import random
import re
from itertools import accumulate

import pytest

from millwright.llm.warc import (
    CorruptArchiveError,
    payload_index,
    read_warc,
    write_warc,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

PAGES_SCHEMA = "page_id long, url string, html string"


def record(block: bytes, kind: str = "resource") -> bytes:
    return (
        f"WARC/1.0\r\nWARC-Type: {kind}\r\ncontent-length:{len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def sequential_offsets(archive: bytes):
    offset = 0
    while offset < len(archive):
        yield offset
        header = archive[offset : archive.index(b"\r\n\r\n", offset) + 4]
        assert header.startswith(b"WARC/1.1\r\n")
        offset += len(header) + int(re.search(rb"Content-Length: (\d+)", header)[1]) + 4


@pytest.fixture(scope="module")
def small_splits(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2500")
    session.conf.set("spark.sql.files.maxPartitionNum", "12")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def test_round_trip_with_warc_records_embedded_in_payloads(small_splits, tmp_path):
    # Synthetic payloads that mimic WARC records. In the first, the chain of fake records leads into the next real one.
    warc_like_payloads = [(record(b"x" * 300) * 30)[:-4].decode(), "WARC/1."]
    warc_like_payloads += ["WARC/1.1\r\nContent-Length: 999999\r\n\r\nWARC/1.\nWARC/1."]
    texts = [
        *warc_like_payloads,
        *EDGE_CASE_TEXTS,
        generate_text(1, 4000),
        *[generate_text(seed, 30) for seed in range(20)],
    ]
    rows = [
        (page_id, f"http://example.org/{page_id}/WARC/1.1", text)
        for page_id, text in enumerate(texts)
    ]
    write_warc(
        documents(
            small_splits, [*rows, (None, None, "a"), (99, "a\r\nb", "b")], PAGES_SCHEMA
        ),
        f"{tmp_path}/out",
    )
    records = (
        read_warc(small_splits, f"{tmp_path}/out")
        .select("page_id", "url", "payload", "offset")
        .collect()
    )
    expected = [(page_id, url, (text or "").encode()) for page_id, url, text in rows]
    assert_same_rows(
        [row[:3] for row in records],
        [*expected, (None, None, b"a"), (99, "a%0D%0Ab", b"b")],
    )
    offsets = [
        offset
        for path in tmp_path.glob("out/part-*")
        for offset in sequential_offsets(path.read_bytes())
    ]
    assert sorted(row.offset for row in records) == sorted(offsets)


def test_revisit_records_refer_to_smallest_page_id(spark, tmp_path):
    large_html, small_html = "é" * 50, "s" * 99
    rows = [
        (5, "u", large_html),
        (2, "u", large_html),
        (2, "u", large_html),
        (None, "u", large_html),
        (3, "u", small_html),
        (4, "u", small_html),
    ]
    write_warc(documents(spark, rows, PAGES_SCHEMA), f"{tmp_path}/out")
    large_metadata, small_metadata = (
        (len(text.encode()), hashlib.sha256(text.encode()).hexdigest())
        for text in (large_html, small_html)
    )
    expected = [(page_id, *large_metadata, "revisit", 2) for page_id in (5, None)] + [
        (2, *large_metadata, "response", None)
    ] * 2
    expected += [(page_id, *small_metadata, "response", None) for page_id in (3, 4)]
    assert_same_rows(payload_index(read_warc(spark, f"{tmp_path}/out")), expected)
    assert (
        sum(
            path.read_bytes().count(large_html.encode())
            for path in tmp_path.glob("out/part-*")
        )
        == 2
    )


def test_corrupt_archive_raises_unless_stop_at_damage_is_set(spark, tmp_path):
    # Simulated corruption: a truncated record, and a file that does not start with a record.
    binary_payload = bytes(range(256)) + b"\nWARC/1.\xff"
    (tmp_path / "cut.warc").write_bytes(
        record(binary_payload) + record(b"lost" * 20)[:-30] + record(b"unreached")
    )
    (tmp_path / "other.warc").write_bytes(b"junk" + record(b"unreached"))
    with pytest.raises(CorruptArchiveError, match="cut.warc"):
        read_warc(spark, str(tmp_path))
    assert_same_rows(
        read_warc(spark, str(tmp_path), stop_at_damage=True).select("payload"),
        [(binary_payload,)],
    )


def test_gzipped_and_uncompressed_archives_return_same_records(small_splits, tmp_path):
    # Synthetic payloads; the second one mimics WARC records.
    payloads = [b"first", record(b"inner") * 3, generate_text(1, 3000).encode(), b""]
    records = list(map(record, payloads))
    files = {
        "plain.warc": b"".join(records),
        "whole.warc.gz": gzip.compress(b"".join(records)),
        "by_record.warc.gz": b"".join(map(gzip.compress, records)),
    }
    for name, content in {**files, "empty.warc.gz": gzip.compress(b"")}.items():
        (tmp_path / name).write_bytes(content)
    expected_records = list(zip(accumulate(map(len, records), initial=0), payloads))
    result_df = read_warc(small_splits, str(tmp_path)).selectExpr(
        "substring_index(file, '/', -1)", "offset", "payload"
    )
    assert_same_rows(
        result_df, [(name, *row) for name in files for row in expected_records]
    )


def test_magic_bytes_line_endings_and_headers_in_payloads_do_not_split_records(
    small_splits, tmp_path
):
    # Synthetic payloads built from fragments that a reader could mistake for record boundaries.
    fragments = [
        b"WARC/1.",
        b"\r\n",
        b"\n",
        b"\r",
        b"\xff",
        b"Content-Length: 4",
        record(b""),
        record(b"x")[:-4],
    ]
    rng = random.Random(0)
    payloads = [
        b"".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(400)
    ]
    records = list(map(record, payloads))
    (tmp_path / "mixed.warc").write_bytes(b"".join(records))
    result_df = read_warc(small_splits, str(tmp_path)).select("offset", "payload")
    assert_same_rows(
        result_df, list(zip(accumulate(map(len, records), initial=0), payloads))
    )


def test_handles_empty_input(spark, tmp_path):
    write_warc(documents(spark, [], PAGES_SCHEMA), f"{tmp_path}/out")
    assert payload_index(read_warc(spark, f"{tmp_path}/out")).count() == 0
