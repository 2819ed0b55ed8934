"""Document quality filters based on length, repetition and divergence from the corpus's language profiles."""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    lit,
    map_from_entries,
    row_number,
    struct,
)

from millwright.llm.arrays import (
    TokenizedTexts,
    lengths_to_offsets,
    slice_batches,
    split_words,
    to_bytes,
)
from millwright.llm.columns import coalesce_to_empty
from millwright.llm.workspace import workspace

REPEAT_WINDOW = 5
SUMMED_BYTES = 12 << 20
CHAR_CLASSES = (
    "space",
    "symbol",
    "stop",
    "lower",
    "upper",
    "caseless",
    "digit",
    "punctuation",
    "other",
)
CLASS_OF_CHARACTERS = {" \t\n\v\f\r": "space", "#*$%&|<>": "symbol", ".,;:": "stop"}
# Keyed by Unicode general category, falling back to the category's first letter.
CLASS_OF_CATEGORY = {
    "Ll": "lower",
    "Lu": "upper",
    "L": "caseless",
    "M": "caseless",
    "N": "digit",
    "P": "punctuation",
}
EDGE_PUNCTUATION = ".,;:!?\"'()"
PER_MILLE = pa.array(map(str, range(1001)))
METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "kept boolean, class_distance double, word_distance double"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base rules, the two Jensen-Shannon distances and the language profiles.

    Sampling noise alone makes the k-bin histogram of an n-word text diverge from its source distribution by
    about (k - 1) / (8 n ln 2). That value times `noise_allowance` is added to each squared distance
    threshold. The word distance check is skipped for texts with fewer than `min_compared_words` words.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_class_distance: float = 0.16
    max_word_distance: float = 0.4
    noise_allowance: float = 1.5
    min_compared_words: int = 50
    common_words: int = 32
    min_profile_words: int = 1000
    max_languages: int = 500


def quality_report(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    trusted: DataFrame | None = None,
) -> DataFrame:
    """Compute quality metrics over the full text of each document.

    Reads `doc_id`, `text` and `lang`, and returns `doc_id` and the `METRICS_SCHEMA` columns for each row.

    Words are split on ASCII whitespace. A document fails the base rules if it has too few words or too many
    in repeated n-grams. Otherwise it is kept if its character class and common word distances to the nearest
    language profile are both within their thresholds, so an incorrect language tag is not penalised. Profiles
    are built from all `trusted` documents (`docs` by default) that pass the base rules.

    Null text has no words and fails. Rows with a null or missing `lang` are evaluated as usual; rows tagged
    with a language that has too little text for a profile are only checked against the base rules. Each row
    is evaluated separately regardless of its id, and empty input gives empty output. Word frequency ties are
    broken lexicographically. Other columns are ignored.
    """
    return docs.select(
        "doc_id", _quality_verdict(docs, rules, trusted).alias("verdict")
    ).select("doc_id", "verdict.*")


def drop_low_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    trusted: DataFrame | None = None,
) -> DataFrame:
    """Return the documents that `quality_report` flags as kept, preserving all columns."""
    return docs.where(_quality_verdict(docs, rules, trusted)["kept"])


def build_language_profiles(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> list[dict]:
    """Build a word and character class frequency profile for each language.

    Each profile has `lang`, `n_words`, `words` (counts of the most common words) and `classes` (per-mille
    character class frequencies). Class frequencies are medians across documents, so they are robust to outliers.

    Documents are not sampled, and only the profiles are collected to the driver. Raises `ValueError` if there
    are more than `max_languages` profiles, since a language without one would bypass the distance checks.
    """
    texts = docs.select(
        coalesce_to_empty("text").alias("text"),
        coalesce(_language_column(docs), lit("")).alias("lang"),
    )
    counts = texts.mapInArrow(
        partial(_count_profile_features, rules),
        "lang string, kind string, item string, uses long",
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("uses"), "item"))

    def build_map_by_lang(
        df: DataFrame, key_col: str, value_col: str, output_col: str
    ) -> DataFrame:
        return df.groupBy("lang").agg(
            map_from_entries(collect_list(struct(key_col, value_col))).alias(output_col)
        )

    with workspace(docs.sparkSession) as ws:
        counts = ws.stage(
            counts.groupBy("lang", "kind", "item").agg(F.sum("uses").alias("uses"))
        )
        word_counts = counts.where("kind = 'word'")
        class_histograms = counts.where("kind != 'word'")
        common_words = word_counts.withColumn("rank", rank).where(
            col("rank") <= rules.common_words
        )
        medians = class_histograms.groupBy("lang", "kind").agg(
            expr("percentile(int(item), 0.5, uses) AS share")
        )
        totals = word_counts.groupBy("lang").agg(F.sum("uses").alias("n_words"))
        profiles = totals.where(col("n_words") >= rules.min_profile_words)
        profiles = profiles.join(
            build_map_by_lang(common_words, "item", "uses", "words"), "lang"
        )
        profiles = profiles.join(
            build_map_by_lang(medians, "kind", "share", "classes"), "lang"
        )
        rows = profiles.orderBy(desc("n_words"), "lang").take(rules.max_languages + 1)
    if len(rows) > rules.max_languages:
        raise ValueError(
            f"more than {rules.max_languages} languages need a profile; raise max_languages"
        )
    return [row.asDict() for row in rows]


def jensen_shannon_distance(counts: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Return the Jensen-Shannon distance, from 0 to 1, between each row of `counts` and the `expected` counts."""
    p = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    q = expected / expected.sum()

    def entropy(probs: np.ndarray) -> np.ndarray:
        return -np.sum(probs * np.log2(np.where(probs > 0, probs, 1)), axis=-1)

    return np.sqrt(np.clip(entropy((p + q) / 2) - (entropy(p) + entropy(q)) / 2, 0, 1))


def _quality_verdict(
    docs: DataFrame, rules: QualityRules, trusted: DataFrame | None
) -> Column:
    profiles = build_language_profiles(docs if trusted is None else trusted, rules)

    @arrow_udf(METRICS_SCHEMA)
    def evaluate_quality(
        inputs: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        class_table = _build_char_class_table()
        for columns in inputs:
            chunks = slice_batches(
                [pa.record_batch(list(columns), ["text", "lang"])], "text"
            )
            yield pa.concat_batches(
                [
                    _evaluate_batch(chunk, class_table, profiles, rules)
                    for chunk in chunks
                ]
            ).to_struct_array()

    return evaluate_quality(coalesce_to_empty("text"), _language_column(docs))


def _language_column(docs: DataFrame) -> Column:
    return (col("lang") if "lang" in map(str.lower, docs.columns) else lit(None)).cast(
        "string"
    )


def _evaluate_batch(
    batch: pa.RecordBatch,
    class_table: np.ndarray,
    profiles: list[dict],
    rules: QualityRules,
) -> pa.RecordBatch:
    words = split_words(batch["text"])
    class_counts = _count_char_classes(batch["text"], class_table)
    n_repeat_words = _count_repeated_words(words)
    base_failed = _fails_base_rules(words.counts, n_repeat_words, rules)
    distance_ratio, distances = _nearest_profile(words, class_counts, profiles, rules)
    checked_langs = pa.array(
        [profile["lang"] for profile in profiles] + [None] * bool(profiles), pa.string()
    )
    needs_distance_check = np.asarray(pc.is_in(batch["lang"], checked_langs))
    null_mask = np.isinf(distance_ratio) | (words.counts == 0)
    return pa.record_batch(
        {
            "n_words": words.counts,
            "word_chars": class_counts.sum(axis=1)
            - class_counts[:, CHAR_CLASSES.index("space")],
            "n_symbols": class_counts[:, CHAR_CLASSES.index("symbol")],
            "n_dup_lines": pa.array(
                map(
                    _count_duplicate_lines, batch["text"].cast(pa.binary()).to_pylist()
                ),
                pa.int64(),
            ),
            "n_repeat_words": n_repeat_words,
            "base_failed": base_failed,
            "kept": ~base_failed & ((distance_ratio <= 1) | ~needs_distance_check),
            "class_distance": pa.array(distances[0], mask=null_mask),
            "word_distance": pa.array(distances[1], mask=null_mask),
        }
    )


def _nearest_profile(
    words: TokenizedTexts,
    class_counts: np.ndarray,
    profiles: list[dict],
    rules: QualityRules,
) -> tuple[np.ndarray, np.ndarray]:
    """Score each text against its nearest language profile.

    Returns the larger of the two distance-to-threshold ratios, and the (character class, word) distances.
    """
    common_words = pa.array(
        sorted({word for profile in profiles for word in profile["words"]}), pa.string()
    )
    bins = (
        pc.index_in(_normalise_vocabulary(words.vocabulary), common_words)
        .fill_null(len(common_words))
        .to_numpy()
    )
    word_counts = _histograms(
        words.owners, bins[words.codes], len(class_counts), len(common_words) + 1
    )

    def compute_distance_and_ratio(
        counts: np.ndarray, expected: list[int], threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        noise = (len(expected) - 1) / (8 * np.log(2) * np.maximum(words.counts, 1))
        distance = jensen_shannon_distance(counts, np.array(expected))
        return distance, distance / np.sqrt(
            threshold**2 + rules.noise_allowance * noise
        )

    best_ratio = np.full(len(class_counts), np.inf)
    best_distances = np.zeros((2, len(class_counts)))
    for profile in profiles:
        profile_words, expected = zip(*sorted(profile["words"].items()))
        observed = word_counts[
            :, pc.index_in(pa.array(profile_words), common_words).to_numpy()
        ]
        observed, expected = np.c_[observed, words.counts - observed.sum(axis=1)], [
            *expected,
            profile["n_words"] - sum(expected),
        ]
        word_distance, word_ratio = compute_distance_and_ratio(
            observed, expected, rules.max_word_distance
        )
        expected = [profile["classes"].get(name, 0) for name in CHAR_CLASSES]
        class_distance, class_ratio = compute_distance_and_ratio(
            class_counts, expected, rules.max_class_distance
        )
        ratio = np.maximum(
            class_ratio, word_ratio * (words.counts >= rules.min_compared_words)
        )
        best_distances = np.where(
            ratio < best_ratio, [class_distance, word_distance], best_distances
        )
        best_ratio = np.minimum(ratio, best_ratio)
    return best_ratio, best_distances


def _count_profile_features(
    rules: QualityRules, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield word counts and document counts per character class frequency, pre-aggregated by batch and language."""
    class_table = _build_char_class_table()
    for batch in slice_batches(batches, "text", SUMMED_BYTES):
        partial_counts = [
            counts
            for chunk in slice_batches([batch], "text")
            for counts in _count_slice(chunk, class_table, rules)
        ]
        grouped = pa.Table.from_batches(partial_counts).group_by(
            ["lang", "kind", "item"], use_threads=False
        )
        yield from grouped.aggregate([("uses", "sum")]).rename_columns(
            {"uses_sum": "uses"}
        ).to_batches()


def _count_slice(
    batch: pa.RecordBatch, class_table: np.ndarray, rules: QualityRules
) -> Iterator[pa.RecordBatch]:
    words = split_words(batch["text"])
    class_counts = _count_char_classes(batch["text"], class_table)
    base_passed = ~_fails_base_rules(words.counts, _count_repeated_words(words), rules)
    languages = batch["lang"].dictionary_encode()
    normalised_vocab = _normalise_vocabulary(words.vocabulary)
    for index, lang in enumerate(languages.dictionary):
        row_mask = base_passed & (languages.indices.to_numpy() == index)
        class_freqs = (
            1000
            * class_counts[row_mask]
            // class_counts[row_mask].sum(axis=1, keepdims=True)
        )
        class_histograms = [
            (name, PER_MILLE, np.bincount(freqs))
            for name, freqs in zip(CHAR_CLASSES, class_freqs.T)
        ]
        for kind, items, counts in [
            (
                "word",
                normalised_vocab,
                np.bincount(words.codes[row_mask[words.owners]]),
            ),
            *class_histograms,
        ]:
            nonzero = np.flatnonzero(counts)
            columns = [
                pa.repeat(lang, len(nonzero)),
                pa.repeat(kind, len(nonzero)),
                items.take(nonzero),
                counts[nonzero],
            ]
            yield pa.record_batch(columns, ["lang", "kind", "item", "uses"])


def _fails_base_rules(
    n_words: np.ndarray, n_repeat_words: np.ndarray, rules: QualityRules
) -> np.ndarray:
    return (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram occurring more than once in that text."""
    hashes, lengths = words.windows(REPEAT_WINDOW)
    starts = np.flatnonzero(lengths == REPEAT_WINDOW)
    # Pack the row index into the high bits so identical n-grams from the same text sort next to each other.
    shift = np.uint64(len(words.counts).bit_length())
    keys = (
        words.owners[starts].astype(np.uint64) << (np.uint64(64) - shift)
        | hashes[starts] >> shift
    )
    starts = starts[np.argsort(keys)]
    match_indices = np.flatnonzero(
        (hashes[starts[1:]] == hashes[starts[:-1]])
        & (np.diff(words.owners[starts]) == 0)
    )
    is_repeat_start = np.zeros(len(hashes) + REPEAT_WINDOW - 1, bool)
    is_repeat_start[
        starts[np.r_[match_indices, match_indices + 1]] + REPEAT_WINDOW - 1
    ] = True
    prefix_sums = lengths_to_offsets(is_repeat_start)
    return np.bincount(
        words.owners[prefix_sums[REPEAT_WINDOW:] > prefix_sums[:-REPEAT_WINDOW]],
        minlength=len(words.counts),
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _normalise_vocabulary(vocabulary: pa.Array) -> pa.Array:
    return pc.utf8_trim(pc.utf8_lower(vocabulary), EDGE_PUNCTUATION)


def _count_char_classes(texts: pa.Array, class_table: np.ndarray) -> np.ndarray:
    code_points = np.frombuffer(
        to_bytes(texts)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    row_indices = np.repeat(np.arange(len(texts)), pc.utf8_length(texts).to_numpy())
    return _histograms(
        row_indices,
        class_table.take(code_points, mode="clip"),
        len(texts),
        len(CHAR_CLASSES),
    )


def _histograms(
    row_indices: np.ndarray, bins: np.ndarray, n_rows: int, n_bins: int
) -> np.ndarray:
    return np.bincount(row_indices * n_bins + bins, minlength=n_rows * n_bins).reshape(
        n_rows, n_bins
    )


def _build_char_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class for the Basic Multilingual Plane.

    Lookups clip higher code points to the last entry, whose class is "other".
    """
    categories = [
        unicodedata.category(chr(code_point)) for code_point in range(1 << 16)
    ]
    class_by_category = {
        category: CLASS_OF_CATEGORY.get(category)
        or CLASS_OF_CATEGORY.get(category[0], "other")
        for category in set(categories)
    }
    table = np.array(
        [CHAR_CLASSES.index(class_by_category[category]) for category in categories],
        np.uint8,
    )
    for characters, class_name in CLASS_OF_CHARACTERS.items():
        table[list(map(ord, characters))] = CHAR_CLASSES.index(class_name)
    return table
