import itertools
import random

import pytest

from millwright.llm.lines import dedupe_lines, drop_repeated_lines
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


def within_one_edit(left: str, right: str) -> bool:
    prefix_len = next(
        (
            i
            for i, (left_char, right_char) in enumerate(zip(left, right))
            if left_char != right_char
        ),
        min(len(left), len(right)),
    )
    return any(
        left[prefix_len + left_skip :] == right[prefix_len + right_skip :]
        for left_skip, right_skip in ((1, 1), (1, 0), (0, 1))
    )


def brute_force(rows, min_chars):
    seen_lines = []
    for doc_id, text in rows:
        lines = [] if text is None else text.split("\n")
        unique_lines = []
        for line in lines:
            is_duplicate = any(
                line == seen_line
                or min(len(line), len(seen_line)) >= min_chars
                and within_one_edit(line, seen_line)
                for seen_line in seen_lines
            )
            unique_lines += [] if is_duplicate else [line]
            seen_lines += [line] if line.encode().strip() else []
        yield doc_id, text and "\n".join(unique_lines), len(lines), len(lines) - len(
            unique_lines
        )


def add_typo(line: str, rng: random.Random) -> str:
    pos = rng.randrange(len(line) + 1)
    return line[:pos] + rng.choice(["", "x", "🙂"]) + line[pos + rng.randrange(2) :]


@pytest.mark.parametrize("session, min_chars", [("spark", 20), ("spark_at_scale", 1)])
def test_dedupe_lines_matches_brute_force(request, session, min_chars):
    rng = random.Random(0)
    base_lines = [
        generate_text(length, 40)[:length]
        for length in (2, 7, 8, 9, 19, 20, 21, 23, 24, 25, 64, 200)
    ]
    lines = [add_typo(line, rng) for line in base_lines for _ in range(20)]
    lines += [
        *base_lines,
        *["".join(letters) for letters in itertools.product("ab", repeat=4)],
        "a" * 31,
        "a" * 32,
    ]
    rng.shuffle(lines)
    long_text = generate_text(1, 20_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *["\n".join(lines[i::30]) for i in range(30)],
        long_text,
        long_text[:-9] + "!" + long_text[-9:],
    ]
    rows = list(enumerate(texts))
    result_df = dedupe_lines(
        documents(request.getfixturevalue(session), rows[::-1]), min_chars
    )
    assert_same_rows(result_df, brute_force(rows, min_chars))


def test_handles_null_and_duplicate_ids_and_drops_emptied_documents(spark):
    rows = [
        (None, "shared\nmine"),
        *[(1, "shared\n\nshared")] * 2,
        (2, "shared\n "),
        (3, ""),
        (4, None),
    ]
    docs_df = documents(spark, rows)
    deduped_df = drop_repeated_lines(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        [(None, "mine"), *[(1, "shared\n")] * 2, (3, ""), (4, None)],
    )


def test_detects_single_edit_in_million_character_lines(spark):
    line = generate_text(2, 1000) * 170
    middle = len(line) // 2
    one_edit = [f"!{line}", line[:middle] + line[middle + 1 :], f"{line[:-1]}!"]
    two_edits = f"{line[:middle]}??{line[middle:]}"
    result_df = dedupe_lines(documents(spark, enumerate([line, *one_edit, two_edits])))
    assert_same_rows(
        result_df.select("doc_id", "n_removed"), enumerate([0, 1, 1, 1, 0])
    )
