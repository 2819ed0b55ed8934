"""Licence detection with ordered signature rules, using only built-in expressions and no shuffle.

Text is normalised to lowercase words separated by single spaces, so "Version 2.0" becomes "version 2 0".
A rule's regex only runs on texts that contain its keyword. When detections overlap, the higher priority
wins. At equal priority, a detection that contains the other wins; for identical spans, the earlier rule wins.
"""

import csv
from collections.abc import Sequence
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    array_remove,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    greatest,
    least,
    lit,
    regexp_like,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from millwright.llm.columns import ascii_lower, constant, coalesce_to_empty

# Confidence for each kind of evidence, in ascending priority. A denial only suppresses other detections.
CONFIDENCE = {
    "base": 0.4,
    "mention": 0.5,
    "name": 0.7,
    "version": 0.9,
    "wording": 0.95,
    "tag": 1.0,
    "denial": 0.0,
}
RULE_TYPE = "struct<label:string, priority:int, confidence:double, keyword:string, pattern:string, rank:int>"
BASE_PRIORITY = list(CONFIDENCE).index("base")


class Rule(NamedTuple):
    """A licence detection rule. `pattern` matches whole words, and every match must contain `keyword` as a word."""

    label: str | None
    kind: str
    keyword: str
    pattern: str


def read_rules(
    path: Path = Path(__file__).with_name("license_rules.csv"),
) -> list[Rule]:
    """Read rules from a CSV file in order. A row with versions expands to one rule per version, substituted for `@`."""
    with path.open(encoding="utf-8", newline="") as csv_file:
        return [
            Rule(
                row["label"].replace("@", version) or None,
                row["kind"],
                row["keyword"].replace("@", version.partition(".")[0]),
                row["pattern"].replace(
                    "@", version.replace(".0", "( 0)?").replace(".", " ")
                ),
            )
            for row in csv.DictReader(csv_file, delimiter=";")
            for version in row["versions"].split() or [""]
        ]


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Return each row's `doc_id`, `n_words`, base rule statistics, `labels`, `score` and unsuppressed `detections`.

    Words are split on ASCII punctuation, control characters and spaces, and indexed from 0. Base statistics
    cover every base rule match, including suppressed ones: `n_base`, the first and last start positions
    (`first_word`, `last_word`), and `base_labels`. `labels` adds the labels of the unsuppressed detections, and
    `score` is the highest confidence among those detections. Labels are sorted and comma-separated.

    A null or empty text has no words, no labels and a score of 0. Texts are never truncated. The output has
    exactly one row per input row, regardless of id. Other columns are ignored.
    """
    rules = read_rules() if rules is None else rules
    df = docs.select("doc_id", _tokenize(coalesce_to_empty("text")).alias("words"))
    keywords = constant(sorted({rule.keyword for rule in rules}), "array<string>")
    df = df.withColumn("keywords", array_intersect("words", keywords))
    padded_text = concat(lit(" "), array_join("words", " "), lit(" "))
    df = df.withColumn("spaced", when(size("keywords") > 0, padded_text))
    df = df.withColumn(
        "found", sort_array(flatten(transform(_match_rules(rules), _find_detections)))
    )
    max_span = array_max(transform("found", lambda one: one["end"] - one["start"] + 1))
    df = df.withColumn("reach", max_span * size(array_distinct("found.rank")))
    df = df.withColumns(
        {
            "base": F.filter("found", lambda one: one["priority"] == BASE_PRIORITY),
            "kept": F.filter("found", _survives_overlap_resolution),
        }
    )
    return df.select(
        "doc_id",
        size("words").cast("long").alias("n_words"),
        size("base").cast("long").alias("n_base"),
        array_min("base.start").cast("long").alias("first_word"),
        array_max("base.start").cast("long").alias("last_word"),
        _format_labels(col("base.label")).alias("base_labels"),
        _format_labels(concat("base.label", "kept.label")).alias("labels"),
        coalesce(array_max("kept.confidence"), lit(0.0)).alias("score"),
        transform("kept", lambda one: one.dropFields("priority", "rank")).alias(
            "detections"
        ),
    )


def _tokenize(text: Column) -> Column:
    cleaned_text = regexp_replace(
        text, r"[\x00-\x1F\x21-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]", " "
    )
    return array_remove(split(ascii_lower(cleaned_text), " "), "")


def _match_rules(rules: Sequence[Rule]) -> Column:
    """Return the rules that pass the keyword prefilter and match the normalised text in column `spaced`."""
    rule_records = [
        {
            "label": rule.label,
            "priority": list(CONFIDENCE).index(rule.kind),
            "confidence": CONFIDENCE[rule.kind],
            "keyword": rule.keyword,
            "pattern": f" ({rule.pattern})(?= )",
            "rank": rank,
        }
        for rank, rule in enumerate(rules)
    ]
    candidate_rules = when(
        size("keywords") > 0, constant(rule_records, f"array<{RULE_TYPE}>")
    ).otherwise(array())
    return F.filter(
        candidate_rules,
        lambda rule: array_contains("keywords", rule["keyword"])
        & regexp_like("spaced", rule["pattern"]),
    )


def _find_detections(rule: Column) -> Column:
    """Find the start and end word positions of each match, using markers that cannot occur in a word."""
    marked_words = split(regexp_replace("spaced", rule["pattern"], lit(" <$1>")), " ")

    def find_marker(marker: str) -> Column:
        return array_compact(
            transform(
                marked_words, lambda word, index: when(word.contains(marker), index - 1)
            )
        )

    fields = [
        rule[name].alias(name) for name in ("label", "confidence", "priority", "rank")
    ]
    return zip_with(
        find_marker("<"),
        find_marker(">"),
        lambda start, end: struct(start.alias("start"), end.alias("end"), *fields),
    )


def _survives_overlap_resolution(one: Column, index: Column) -> Column:
    """Check that a detection has a label and is not suppressed by an overlapping detection.

    Only detections within `reach` array positions can overlap it, because each rule starts at most one match per word.
    """
    detections = col("found")
    search_radius = col("reach")

    def is_suppressed_by(other_index: Column) -> Column:
        other = detections[other_index]
        overlaps = (other["start"] <= one["end"]) & (other["end"] >= one["start"])
        contains = (other["start"] <= one["start"]) & (other["end"] >= one["end"])
        wins_tie = (
            (other["start"] < one["start"])
            | (other["end"] > one["end"])
            | (other["rank"] < one["rank"])
        )
        priority_diff = other["priority"] - one["priority"]
        return (overlaps & (priority_diff > 0)) | (
            contains & wins_tie & (priority_diff == 0)
        )

    window = sequence(
        greatest(index - search_radius, lit(0)),
        least(index + search_radius, size(detections) - 1),
    )
    return one["label"].isNotNull() & ~exists(window, is_suppressed_by)


def _format_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")
