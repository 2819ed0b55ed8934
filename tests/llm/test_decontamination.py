import pytest
import regex

from millwright.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    find_contaminating_items,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
)

ITEMS_SCHEMA = "item_id long, text string"


def shingles(text):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


@pytest.mark.parametrize(
    "session, broadcast_bytes", [("spark", 10**6), ("spark_at_scale", 0)]
)
def test_matches_brute_force_containment(request, session, broadcast_bytes):
    spark = request.getfixturevalue(session)
    passages = [
        generate_text(1000 + size, size) for size in (5, 9, 14, 29, 54, 200, 900)
    ]
    items = list(enumerate([*passages, None, "", "one"]))
    leaked_texts = [
        replace_random_words(text, n_edits, n_edits)
        for text in passages
        for n_edits in (0, 1, 3)
    ]
    leaked_texts += [text.partition(" ")[2] for text in passages]
    texts = [
        f"{generate_text(n, n)}\n{text.replace(' ', ', ')} {generate_text(1, n)}"
        for text in leaked_texts
        for n in (0, 300)
    ]
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *texts,
                f"{generate_text(5, 50_000)} {passages[0]} {passages[2].title()}",
            ]
        )
    )
    shingled_items = [(item_id, shingles(text)) for item_id, text in items]
    expected = [
        (doc_id, item_id, len(doc_shingles & item_shingles) / len(item_shingles))
        for doc_id, doc_shingles in ((doc_id, shingles(text)) for doc_id, text in rows)
        for item_id, item_shingles in shingled_items
        if item_shingles
        and 5 * len(doc_shingles & item_shingles) >= 4 * len(item_shingles)
    ]
    assert 0.8 in [containment for *_, containment in expected]
    result = find_contaminating_items(
        documents(spark, rows),
        documents(spark, items, ITEMS_SCHEMA),
        broadcast_bytes=broadcast_bytes,
    )
    assert_same_rows(result.drop("doc"), expected)


def test_report_handles_ties_and_duplicate_or_null_ids(spark):
    item = generate_text(1, 20)
    items = documents(spark, [(8, item), (8, item), (5, item)], ITEMS_SCHEMA)
    docs = documents(
        spark, [(1, item), (1, item), (1, "clean"), (None, item), (None, None)]
    )
    contaminated = (True, 2, 5, 1.0)
    clean = (False, 0, None, 0.0)
    expected = [
        (1, *contaminated),
        (1, *contaminated),
        (1, *clean),
        (None, *contaminated),
        (None, *clean),
    ]
    assert_same_rows(contamination_report(docs, items), expected)


def test_empty_benchmark_drops_no_documents(spark):
    docs = documents(spark, enumerate(EDGE_CASE_TEXTS))
    assert_same_rows(drop_contaminated(docs, documents(spark, [], ITEMS_SCHEMA)), docs)


def test_reports_document_containing_entire_benchmark(spark):
    items = [generate_text(seed, 20) for seed in range(5000)]
    docs = documents(spark, [(1, "\n".join(items)), (2, generate_text(5000, 200))])
    report = contamination_report(
        docs, documents(spark, enumerate(items), ITEMS_SCHEMA)
    )
    assert_same_rows(report, [(1, True, 5000, 0, 1.0), (2, False, 0, None, 0.0)])
