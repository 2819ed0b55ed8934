"""Strict parsers for raw string columns.

Each ignores surrounding spaces, requires a full match and returns null for invalid input, even in
ANSI mode. A plain cast is too lenient: it accepts `1d` and `0x1p3` as numbers and `2024` as a
timestamp.
"""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    nanvl,
    regexp_extract,
    substring,
    trim,
    when,
)

# Timestamp formats used by the plants. No string matches more than one.
TIME_FORMATS = {
    "iso_space": "yyyy-MM-dd HH:mm:ss",
    "day_first": "dd/MM/yyyy HH:mm",
    "month_first": "MM-dd-yyyy HH:mm:ss",
    "iso_t": "yyyy-MM-dd'T'HH:mm:ss",
}
ISO_DATE = "yyyy-MM-dd"
ISO_TIMES = (TIME_FORMATS["iso_space"], TIME_FORMATS["iso_t"])

_TIME_FIELD = re.compile("(yyyy|MM|dd|HH|mm|ss)")


def empty_to_null(text: Column) -> Column:
    return when(text != "", text)


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number with an optional sign and exponent."""
    value = when(text.rlike(r"^ *+[-+.0-9eE]++ *+\z"), text).try_cast("double")
    # 0 * infinity is NaN, so infinities become null. Unlike a conditional, this parses the text only once.
    return nanvl(value + 0 * value, lit(None))


def parse_count(text: Column) -> Column:
    """Parse a 64-bit integer, truncating any fractional part."""
    return regexp_extract(text, r"^ *+([-+]?[0-9]++)(?:\.[0-9]*+)? *+\z", 1).try_cast(
        "bigint"
    )


def parse_time(
    text: Column, formats: Iterable[str] = tuple(TIME_FORMATS.values())
) -> Column:
    """Parse a valid timestamp in one of `formats`, which may contain yyyy, MM, dd, HH, mm, ss and separators.

    Fields are rearranged into ISO order and cast, which is twice as fast as pattern-based parsing.
    Ambiguous formats, such as dd/MM/yyyy together with MM/dd/yyyy, raise ValueError because their
    order would silently determine the parsed date.
    """
    formats = list(formats)
    if len({_format_to_regex(time_format) for time_format in formats}) < len(formats):
        raise ValueError(
            f"some text would match more than one of these formats: {formats}"
        )
    text = trim(text)
    candidates = [
        when(matches_time_format(text, time_format), _reorder_to_iso(text, time_format))
        for time_format in formats
    ]
    return coalesce(*candidates).try_cast("timestamp")


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO date or timestamp, defaulting to midnight if the time is omitted."""
    return parse_time(text, (ISO_DATE, *ISO_TIMES))


def parse_date(text: Column) -> Column:
    """Parse an ISO date, discarding any time component."""
    return parse_iso_time(text).cast("date")


def matches_time_format(text: Column, time_format: str) -> Column:
    """Check whether `text` exactly matches the digit and separator layout of `time_format`."""
    return text.rlike(_format_to_regex(time_format))


def _split_format(time_format: str) -> list[str]:
    """Split a format string into alternating separator and field tokens."""
    if re.search("[A-Za-z]", re.sub(f"'[^']*'|{_TIME_FIELD.pattern}", "", time_format)):
        raise ValueError(
            f"only yyyy, MM, dd, HH, mm and ss are supported, not {time_format!r}"
        )
    return _TIME_FIELD.split(time_format.replace("'", ""))


def _format_to_regex(time_format: str) -> str:
    digit_patterns = {2: "[0-9][0-9]", 4: "(?!0000)[0-9]{4}"}
    patterns = [
        digit_patterns[len(token)] if _TIME_FIELD.match(token) else re.escape(token)
        for token in _split_format(time_format)
    ]
    return rf"^{''.join(patterns)}\z"


def _reorder_to_iso(text: Column, time_format: str) -> Column:
    if time_format == ISO_DATE or time_format in ISO_TIMES:
        return text
    layout = "".join(_split_format(time_format))

    def render_token(token: str) -> Column:
        if not _TIME_FIELD.match(token):
            return lit(token)
        return (
            substring(text, layout.index(token) + 1, len(token))
            if token in layout
            else lit("00")
        )

    return concat(
        *[
            render_token(token)
            for token in _split_format(TIME_FORMATS["iso_space"])
            if token
        ]
    )
