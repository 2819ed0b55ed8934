"""Test the parsers on hand-picked values and against plain Python. All malformed input is synthetic."""

import csv
import math
import re
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode, lit

from millwright.functions import csv_text
from millwright.functions.parsing import (
    parse_count,
    parse_date,
    parse_iso_time,
    parse_number,
    parse_time,
)

few_large_examples = settings(
    max_examples=4, deadline=None, database=None, derandomize=True
)


def run_parser(spark, parser, texts) -> dict:
    df = spark.range(1).select(explode(lit(list(texts))).alias("text"))
    return dict(df.select("text", parser(col("text"))).collect())


def text_list_strategy(alphabet: str):
    return st.lists(
        st.text(alphabet, max_size=7), min_size=60, max_size=60, unique=True
    )


def test_parse_number(spark):
    valid = {"71.5": 71.5, " 7. ": 7.0, "+.5": 0.5, "-9.1E+1": -91.0, "007": 7.0}
    invalid = [
        "",
        " ",
        "ERR",
        "NaN",
        "Infinity",
        "1e999",
        "71,5",
        "1d",
        "0x1p3",
        "\t7",
        "7\n",
        "٧١",
        ".",
        "1e",
        None,
    ]
    assert run_parser(spark, parse_number, [*valid, *invalid]) == valid | dict.fromkeys(
        invalid
    )


def test_parse_count(spark):
    valid = {
        "412": 412,
        "412.0": 412,
        "12.7": 12,
        "-12.7": -12,
        " +8. ": 8,
        "9223372036854775807": 2**63 - 1,
    }
    invalid = ["", ".5", "1e3", "9223372036854775808", "1 2", None]
    assert run_parser(spark, parse_count, [*valid, *invalid]) == valid | dict.fromkeys(
        invalid
    )


def test_default_time_formats_parse_to_same_timestamp(spark):
    texts = [
        "2024-03-04 10:30:00",
        "04/03/2024 10:30",
        " 03-04-2024 10:30:00 ",
        "2024-03-04T10:30:00",
    ]
    assert run_parser(spark, parse_time, texts) == dict.fromkeys(
        texts, datetime(2024, 3, 4, 10, 30)
    )


def test_invalid_and_partial_timestamps_parse_to_null(spark):
    texts = [
        "2023-02-29 10:00:00",
        "2024-03-01 24:00:00",
        "2024-03-01 10:00:60",
        "13-01-2024 10:00:00",
        "2024",
    ]
    texts += [
        "2024-03-01",
        "2024-3-1 10:00:00",
        "2024-03-01 10:00:00Z",
        "2024-03-01 10:00:00.5",
        "now",
        "",
    ]
    assert run_parser(spark, parse_time, texts) == dict.fromkeys(texts)


def test_dates_accept_optional_valid_time_component(spark):
    texts = ["2024-02-29", "2024-02-29T23:59:59", "2024-02-29 25:00:00"]
    expected_times = [datetime(2024, 2, 29), datetime(2024, 2, 29, 23, 59, 59), None]
    assert run_parser(spark, parse_iso_time, texts) == dict(zip(texts, expected_times))
    assert run_parser(spark, parse_date, texts) == dict(
        zip(texts, [date(2024, 2, 29), date(2024, 2, 29), None])
    )


def test_parse_time_accepts_custom_formats(spark):
    parsed = run_parser(
        spark,
        lambda text: parse_time(text, ["dd.MM.yyyy HH:mm"]),
        ["04.03.2024 10:30", "04x03x2024 10:30"],
    )
    assert list(parsed.values()) == [datetime(2024, 3, 4, 10, 30), None]


@pytest.mark.parametrize("formats", [["dd/MM/yyyy", "MM/dd/yyyy"], ["dd MMM yy"]])
def test_parse_time_rejects_ambiguous_and_unsupported_formats(spark, formats):
    with pytest.raises(ValueError):
        parse_time(col("text"), formats)


@few_large_examples
@given(texts=text_list_strategy("0159.eE+- d"))
def test_parse_number_matches_python(spark, texts):
    def parse_with_python(text):
        well_formed = re.fullmatch(r" *[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)? *", text)
        return float(text) if well_formed and math.isfinite(float(text)) else None

    assert run_parser(spark, parse_number, texts) == {
        text: parse_with_python(text) for text in texts
    }


@few_large_examples
@given(texts=text_list_strategy('a,"\\ '))
def test_csv_fields_matches_python_for_accepted_lines(spark, texts):
    for line, fields in run_parser(spark, csv_text.fields, texts).items():
        assert (
            fields is None
            and '"' in line
            or fields == (next(csv.reader([line], strict=True)) or [""])
        )


def test_csv_fields_rejects_malformed_quoting(spark):
    valid = {
        'a,"b,""c""",': ["a", 'b,"c"', ""],
        '"\\",""': ["\\", ""],
        '"' + 'x""' * 50_000 + '"': ['x"' * 50_000],
    }
    invalid = ['a"b', '"a"b', '"open', ' "a"']
    assert run_parser(
        spark, csv_text.fields, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)
