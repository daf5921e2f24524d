"""Column expressions for parsing CSV files whose headers differ from file to file.

Spark's CSV source applies one header to all files in a scan, so it cannot read such a folder.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    when,
)

from marketloom.functions.numbers import finite_or_null

# Possessive quantifiers keep matching linear and avoid stack overflows on long records.
_RECORD = r'(?:[^"\r\n]+|"[^"]*"|"|\r(?!\n|\z))++'
_CELL_AND_COMMA = r'("(?:[^"]+|"")*+"|[^,]*),'
_BYTE_ORDER_MARK = "\ufeff"

# yyyy-MM-dd, yyyy/MM/dd or MM/dd/yyyy, followed by the end of the string or a time separator.
_DATE = r"\A(?:(?!0000)\d{4}([-/])\d\d\1\d\d|\d\d/\d\d/(?!0000)\d{4})(?:\z|[T ])"
_NUMBER = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_LOCAL_TIME = r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d(?::\d\d(?:\.\d++)?)?"
_ZONE = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def split_records(text: Column) -> Column:
    """Split RFC 4180 text into non-empty records, preserving line breaks inside quotes."""
    without_bom = when(
        text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))
    ).otherwise(text)
    return regexp_extract_all(without_bom, lit(_RECORD), 0)


def split_cells(record: Column) -> Column:
    """Split a record into cells without removing their quotes."""
    quoted_cells = regexp_extract_all(concat(record, lit(",")), lit(_CELL_AND_COMMA), 1)
    return when(record.contains('"'), quoted_cells).otherwise(split(record, ","))


def cell_text(cell: Column) -> Column:
    """Return the unquoted, unescaped cell value, or null if it is empty."""
    unquoted = substr(cell, lit(2), length(cell) - 2)
    return (
        when(cell.isin("", '""'), None)
        .when(cell.startswith('"'), replace(unquoted, lit('""'), lit('"')))
        .otherwise(cell)
    )


def parse_date(text: Column) -> Column:
    """Parse a date, or return null if invalid. Any trailing time or UTC offset is ignored."""

    def to_iso(year_pos: int, month_pos: int, day_pos: int) -> Column:
        return concat_ws(
            "-",
            text.substr(year_pos, 4),
            text.substr(month_pos, 2),
            text.substr(day_pos, 2),
        )

    is_month_first = text.substr(3, 1) == "/"
    iso_date = when(is_month_first, to_iso(7, 1, 4)).otherwise(to_iso(1, 6, 9))
    return when(text.rlike(_DATE), iso_date.try_cast("date"))


def parse_number(text: Column) -> Column:
    """Parse a finite number in decimal or scientific notation, or return null if invalid."""
    return when(text.rlike(_NUMBER), finite_or_null(text.try_cast("double")))


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO timestamp, or return null if invalid. The time zone defaults to UTC."""
    with_zone = when(text.rlike(_LOCAL_TIME + r"\z"), concat(text, lit("Z"))).when(
        text.rlike(_LOCAL_TIME + _ZONE + r"\z"), text
    )
    with_seconds = regexp_replace(with_zone, r"\A(.{16})(?!:)", "$1:00")
    return with_seconds.try_cast("timestamp")
