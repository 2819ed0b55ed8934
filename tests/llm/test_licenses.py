import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millwright.llm.licenses import CONFIDENCE, Rule, read_rules, scan_licenses
from tests.comparing import as_tuples, assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

RULES = read_rules()
NOTICES = {
    "Released under the MIT License.": "mit",
    "Ein Haus mit Garten, mit Lizenz zum Grillen": "",
    "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc-4.0",
    "the GNU General Public License, version 3.": "gpl,gpl-3.0",
    "GNU Lesser General Public License v2.1": "gpl,lgpl-2.1",
    "SPDX-License-Identifier: GPL-2.0-or-later": "gpl-2.0-or-later",
    "Licensed under the Apache License, Version 2.0. ALL\nRIGHTS_RESERVED": "apache-2.0,reserved",
    "It is not licensed under the MIT license but under the BSD 3-Clause License": "bsd-3-clause",
    "https://creativecommons.org/licenses/by-sa/2.5/": "cc-by-sa-2.5",
    "© 2020 Tous droits réservés": "copyright,reserved",
    "occ by, cc bye, general public licenses, all rights reservedé": "",
}


def brute_force(doc_id, text):
    """Compute the expected scan result by applying every rule and comparing all detections pairwise."""
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    padded_text = " ".join(["", *words, ""])
    detections = []
    for rank, rule in enumerate(RULES):
        for match in re.finditer(f" ({rule.pattern})(?= )", padded_text):
            start = padded_text.count(" ", 0, match.start())
            detections.append(
                (
                    set(range(start, start + match[0].count(" "))),
                    list(CONFIDENCE).index(rule.kind),
                    rank,
                )
            )
    selected_rules = [
        RULES[rank]
        for span, priority, rank in detections
        if RULES[rank].label
        and not any(
            (
                span & other_span
                if other_priority > priority
                else other_priority == priority
                and (span < other_span or span == other_span and other_rank < rank)
            )
            for other_span, other_priority, other_rank in detections
        )
    ]
    base_matches = [
        (min(span), RULES[rank].label)
        for span, priority, rank in detections
        if priority == 0
    ]
    starts = [start for start, _ in base_matches]
    base_labels = {label for _, label in base_matches}
    label_strings = [
        ",".join(sorted(labels))
        for labels in (
            base_labels,
            base_labels | {rule.label for rule in selected_rules},
        )
    ]
    score = max((CONFIDENCE[rule.kind] for rule in selected_rules), default=0.0)
    return (
        doc_id,
        len(words),
        len(base_matches),
        min(starts, default=None),
        max(starts, default=None),
        *label_strings,
        score,
    )


def test_labels_known_notices(spark):
    result = scan_licenses(documents(spark, enumerate(NOTICES)))
    assert dict(as_tuples(result.select("doc_id", "labels"))) == dict(
        enumerate(NOTICES.values())
    )


def test_matches_brute_force_scan(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *NOTICES,
        " ".join(NOTICES),
        f"{generate_text(1, 30_000)} {'cc by sa ' * 300}cc cc by by",
    ]
    rows = [*enumerate(texts), (None, "cc by"), (0, "CC-BY"), (0, "CC-BY")]
    assert_same_rows(
        scan_licenses(documents(spark, rows)).drop("detections"),
        [brute_force(*row) for row in rows],
    )


def test_resolves_overlaps_by_priority_then_containment_then_rule_order(spark):
    rules = [
        Rule("inner", "name", "b", "b c"),
        Rule("outer", "name", "b", "a b c"),
        Rule("twin", "name", "b", "a b c"),
        Rule("neighbour", "name", "c", "c d"),
        Rule("strong", "tag", "x", "x a"),
    ]
    rows = (
        scan_licenses(documents(spark, [(1, "a b c d"), (2, "x a b c d")]), rules)
        .orderBy("doc_id")
        .collect()
    )
    spans = [
        [
            (detection.label, detection.start, detection.end)
            for detection in row.detections
        ]
        for row in rows
    ]
    assert spans == [
        [("outer", 0, 2), ("neighbour", 2, 3)],
        [("strong", 0, 1), ("neighbour", 3, 4)],
    ]


def test_handles_empty_input_and_plan_has_no_shuffle_or_python_udf(spark, capsys):
    result = scan_licenses(documents(spark, []))
    assert result.count() == 0
    result.explain()
    assert not re.search("Exchange|EvalPython|MapIn", capsys.readouterr().out)


@pytest.mark.parametrize("kind", CONFIDENCE)
@given(data=st.data())
@settings(deadline=None, max_examples=25)
def test_every_match_contains_rule_keyword(kind, data):
    rule = data.draw(st.sampled_from([rule for rule in RULES if rule.kind == kind]))
    assert rule.keyword in data.draw(st.from_regex(rule.pattern, fullmatch=True)).split(
        " "
    )
