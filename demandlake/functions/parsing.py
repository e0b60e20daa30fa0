"""Permissive parsers for report text. Malformed values become null instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    inline_outer,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    struct,
    substring,
    trim,
    try_to_date,
    when,
    year,
)

ISO_DATE = "yyyy-MM-dd"

# Spark's casts alone are too permissive: they accept 'NaN' and '12d' as numbers, '2025' as a date.
_NUMBER_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
_DATE_PATTERN = r"\A *+(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} *+\z"

# Matches a comma followed by either a complete quoted field or everything up to the next comma.
_CSV_FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*+)'


def evaluate_once(**columns: Column) -> Column:
    """Wrap columns in a generator so that each is evaluated only once per row.

    During predicate pushdown, Catalyst inlines a plain projection into every downstream filter,
    which repeats expensive parsing. A single-row generator acts as an optimization barrier.
    """
    fields = [column.alias(name) for name, column in columns.items()]
    return inline_outer(array(struct(*fields)))


def parse_number(text: Column) -> Column:
    """Parse a finite ASCII decimal, or return null. Allows a sign, exponent and space padding."""
    value = text.try_cast("double")
    return when(text.rlike(_NUMBER_PATTERN) & (F.abs(value) < float("inf")), value)


def parse_date(text: Column, date_format: str = ISO_DATE) -> Column:
    """Parse a date using a Spark date pattern, or return null if invalid. Allows space padding."""
    if date_format == ISO_DATE:
        return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))
    date = try_to_date(trim(text), date_format)
    return when(year(date).between(1, 9999), date)


def split_lines(text: Column) -> Column:
    """Split text on LF, CRLF or CR line endings. Twice as fast as a regex split."""
    for line_ending in ("\r\n", "\r"):
        text = replace(text, lit(line_ending), lit("\n"))
    return split(text, "\n")


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, keeping quotes. Unlike ``from_csv``, allows any field count."""
    quoted_fields = regexp_extract_all(
        concat(lit(","), line), lit(_CSV_FIELD_PATTERN), 1
    )
    return when(line.contains('"'), quoted_fields).otherwise(split(line, ","))


def unquote_field(field: Column) -> Column:
    """Unquote a CSV field without trimming whitespace. Empty fields become null."""
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when((field == "") | (field == '""'), None)
        .when(is_quoted, unquoted)
        .otherwise(field)
    )
