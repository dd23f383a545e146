"""Parse CSV content in a string column into its header, records and fields.

`from_csv` requires one schema for all rows, but each delivered file has its own header.
Records are therefore split into arrays, and columns are selected by their index in that header.

Lines end in LF or CRLF. Lines that are empty or contain only spaces are skipped.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    ltrim,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

# Matches an optional BOM and blank lines, then the header (group 1) and its line terminator.
_HEADER_PATTERN = r"(?s)\A\x{FEFF}?+(?: *+\r?\n)*+(?: *+\z)?+(.*?)(?:\r?\n|\z)"
_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD_AND_COMMA_PATTERN = rf"({_QUOTED_FIELD_PATTERN}|[^,]*+),"


def csv_header(text: Column) -> Column:
    """Return the column names from a file's header line."""
    return csv_fields(regexp_extract(text, _HEADER_PATTERN, 1))


def csv_records(text: Column) -> Column:
    """Return the non-blank lines after a file's header."""
    body = regexp_replace(text, _HEADER_PATTERN, "")
    lines = split(replace(body, lit("\r\n"), lit("\n")), "\n")
    return F.filter(lines, lambda line: ltrim(line) != "")


def csv_fields(line: Column) -> Column:
    """Split a line into fields and unquote them."""
    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(_FIELD_AND_COMMA_PATTERN), 1
    )
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def ends_inside_quotes(line: Column) -> Column:
    """Return whether a record's first line ends in an unterminated quoted field.

    Only a quote at the start of a field opens a quoted value.
    """
    leading_fields_pattern = rf'(?:(?:{_QUOTED_FIELD_PATTERN}|(?!"))[^,]*+,)*+'
    return line.contains('"') & line.rlike(
        rf'\A{leading_fields_pattern}"[^"]*+(?:""[^"]*+)*+\z'
    )


def _unquote(field: Column) -> Column:
    """Strip enclosing quotes and unescape doubled quotes if the field starts with a quote."""
    unquoted = replace(regexp_replace(field, r'\A"|"\z', ""), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)
