"""Column expressions for parsing CSV text stored in a column.

Spark's CSV reader repairs malformed quoting and does not report source line numbers. Landing files
need strict parsing, so that a malformed line is rejected in full and traced to its line number.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    length,
    lit,
    lower,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# A field is either fully quoted, with embedded quotes doubled, or contains no quotes. Possessive
# quantifiers keep matching linear in time and avoid stack overflows on long lines.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def lines(text: Column) -> Column:
    """Split file contents on LF or CRLF, stripping the byte order mark and keeping empty lines."""
    content = when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(
        text
    )
    # Splitting on a single literal character is several times faster than splitting on a regex.
    return split(replace(content, lit("\r\n"), lit("\n")), "\n")


def parse_header(line: Column) -> Column:
    """Parse a header line into lowercase column names, trimming surrounding spaces and quotes."""
    return transform(split(lower(line), ","), lambda name: btrim(name, lit(' "')))


def fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed."""
    raw_fields = regexp_extract_all(concat(lit(","), line), lit(f",({_FIELD_PATTERN})"))
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"),
        transform(raw_fields, _unquote),
    )


def has_unclosed_quote(line: Column) -> Column:
    """Check whether a line ends inside a quoted field. Only a quote at the start of a field opens one."""
    open_field_pattern = r'"[^"]*+(?:""[^"]*+)*+'
    return line.contains('"') & line.rlike(
        rf'^(?:(?:{open_field_pattern}"|(?!"))[^,]*+,)*+{open_field_pattern}\z'
    )


def _unquote(field: Column) -> Column:
    content = substr(field, lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(content, lit('""'), lit('"'))).otherwise(
        field
    )
