import itertools
import random
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millwright.llm.induced_sorting import compute_permuted_lcp, build_suffix_array
from millwright.llm.passages import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
)


def brute_force(rows, width):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[start : start + width]
        for text in texts
        for start in range(len(text) - width + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removed_mask = np.zeros(len(text), bool)
        for start in range(len(text) - width + 1):
            if window_counts[text[start : start + width]] > 1:
                removed_mask[start : start + width] = True
        boundaries = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        yield doc_id, len(text), tuple(zip(boundaries[::2], boundaries[1::2])), bytes(
            itertools.compress(text, ~removed_mask)
        )


@pytest.mark.parametrize(
    "session, width, anchor_pieces", [("spark", 200, 2048), ("spark_at_scale", 40, 3)]
)
def test_remove_repeated_passages_matches_brute_force(
    request, session, width, anchor_pieces
):
    rng = random.Random(0)
    passage = generate_text(0, 70)
    long_text = generate_text(1, 25_000)
    boundary_text = "".join(rng.choices("abcdefgh", k=2 * width))
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        replace_random_words(long_text[:9000], 1, 25),
        "la " * 900,
        "z" * width,
        "y" * (width + 1),
    ]
    texts += [
        f"{generate_text(seed, 40)} {passage[rng.randrange(9) :]} {generate_text(-seed, 9)}"
        for seed in range(2, 40)
    ]
    texts += [
        f"<{boundary_text[:width]}>{boundary_text[width:-1]}<",
        f"[{boundary_text[:width]}]{boundary_text[width:-1]}[",
        boundary_text[:30],
        boundary_text[30:],
    ]
    rows = [
        *enumerate(texts),
        (None, generate_text(50, 90)),
        (None, generate_text(50, 60)),
        (7, generate_text(51, 90)),
        (7, generate_text(51, 90)),
    ]
    actual = remove_repeated_passages(
        documents(request.getfixturevalue(session), rows), width, anchor_pieces
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in actual
    ]
    assert Counter(actual) == Counter(brute_force(rows, width))


def test_handles_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0


@given(st.lists(st.integers(1, 3), max_size=60), st.integers(1, 6))
@settings(deadline=None, max_examples=300)
def test_suffix_array_and_lcp_match_naive_sort(symbols, repeats):
    text = [*symbols * repeats, 0]
    suffix_array = build_suffix_array(np.array(text, np.int16))
    assert suffix_array.tolist() == sorted(range(len(text)), key=lambda pos: text[pos:])
    predecessors, plcp = compute_permuted_lcp(np.array(text, np.int16), suffix_array)
    for prev_pos, pos in itertools.pairwise(suffix_array):
        assert (predecessors[pos], plcp[pos]) == (
            prev_pos,
            len(commonprefix([text[prev_pos:], text[pos:]])),
        )
