import re
from collections import Counter

import numpy as np
import pytest

from millwright.llm.quality import (
    QualityRules,
    drop_low_quality,
    jensen_shannon_distance,
    build_language_profiles,
    quality_report,
)
from millwright.llm.queries import quality_verdicts, read_table
from tests.comparing import as_tuples, assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"


def expected_base_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    counts = (
        len(words),
        len("".join(words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return (
        *counts,
        n_repeated_words,
        len(words) < 10 or 100 * n_repeated_words > 20 * len(words),
    )


def test_base_metrics_match_reference_implementation(spark):
    numbered_words = [f"w{i}" for i in range(40)]
    at_limit, over_limit = (
        " ".join(["a b c d e", *numbered_words[skip:], "a b c d e"]) for skip in (0, 1)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        at_limit,
        over_limit,
        "x x x x x",
        "x x x x x x",
        "a#\n \n \na#\na#\r\n<&>",
        generate_text(1, 60_000),
    ]
    rows = [
        *enumerate(texts),
        (None, " ".join(numbered_words[:9])),
        *[(1, " ".join(numbered_words[:10]))] * 2,
    ]
    report_df = quality_report(
        documents(spark, [(*row, None) for row in rows], DOCUMENTS_SCHEMA)
    )
    assert_same_rows(
        report_df.select(report_df.columns[:7]),
        [(doc_id, *expected_base_metrics(text or "")) for doc_id, text in rows],
    )


def test_drops_divergent_texts_and_keeps_unknown_languages(spark):
    # Synthetic low-quality texts: all caps, symbol-heavy, numbers only, and no common words.
    text = generate_text(0, 400)
    low_quality_texts = [
        text.upper(),
        text.replace(" ", "### "),
        " ".join(map(str, range(400))),
        re.sub(r"\b(?=\w)", "z", text),
    ]
    valid_rows = [
        (seed, generate_text(seed, 12 + 20 * seed), "xx") for seed in range(40)
    ]
    valid_rows += [
        (50, text, None),
        (51, " ".join(f"漢字{chr(0x4E00 + i)}" for i in range(60)), "rare"),
    ]
    docs_df = documents(
        spark,
        valid_rows
        + [(60, text, lang) for text in low_quality_texts for lang in ("xx", None)],
        DOCUMENTS_SCHEMA,
    )
    filtered_df = drop_low_quality(docs_df, trusted=docs_df.where("doc_id < 50"))
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(filtered_df.select("doc_id", "text", "lang"), valid_rows)


def test_language_column_is_optional(spark):
    # The last document is synthetic all-caps text.
    valid_rows = [(seed, generate_text(seed, 200)) for seed in range(30)]
    filtered_df = drop_low_quality(
        documents(spark, [*valid_rows, (30, generate_text(30, 200).upper())])
    )
    assert_same_rows(filtered_df.select("doc_id", "text"), valid_rows)


def test_raises_when_max_languages_is_exceeded(spark):
    docs_df = documents(
        spark,
        [(seed, generate_text(seed, 1200), f"x{seed}") for seed in range(3)],
        DOCUMENTS_SCHEMA,
    )
    assert len(build_language_profiles(docs_df, QualityRules(max_languages=3))) == 3
    with pytest.raises(ValueError, match="max_languages"):
        quality_report(docs_df, QualityRules(max_languages=2))


def test_verdicts_agree_with_held_out_labels(spark, medium_fleet):
    labelled_df = quality_verdicts(spark, medium_fleet).join(
        read_table(spark, medium_fleet, "labels"), "doc_id"
    )
    keep_rates_df = (
        labelled_df.where("NOT base_failed")
        .selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
    )
    keep_rates = dict(as_tuples(keep_rates_df))
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.15


def test_jensen_shannon_distance_bounds():
    distances = jensen_shannon_distance(
        np.array([[2, 2, 0], [0, 0, 5], [1, 0, 0]]), np.array([7, 7, 0])
    )
    assert distances == pytest.approx([0, 1, 0.5579], abs=1e-4)
