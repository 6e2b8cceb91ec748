"""Column expressions for CSV parsing: tracking quote state and splitting records into cells.

A quote only starts quoting at the beginning of a cell. Text after the closing quote belongs to the same cell.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    concat,
    instr,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

_QUOTED = '[^"]*+(?:""[^"]*+)*+'
_ENDS_IN_QUOTES = rf'^(?:(?:"{_QUOTED}"|(?!"))[^,]*+,)*+"{_QUOTED}\z'
_CELL = rf',((?:"{_QUOTED}"?)?+[^,\r\n]*+)'
_OUTER_QUOTES = f'(?s)^"({_QUOTED})"?(.*)'


def split_lines(text: Column) -> Column:
    """Split text into lines on bare carriage returns. The text must contain exactly one line feed, at its end."""
    has_bare_cr = instr(text, "\r").between(1, length(text) - 2)
    return when(has_bare_cr, split(text, r"(?<=\r)(?!\n)")).otherwise(array(text))


def is_blank(line: Column) -> Column:
    return line.isin("\n", "\r\n", "\r")


def ends_in_quotes(line: Column, begins_in_quotes: bool) -> Column:
    """Check whether the line ends inside a quoted cell."""
    normalized_line = concat(lit('"'), line) if begins_in_quotes else line
    return when(line.contains('"'), normalized_line.rlike(_ENDS_IN_QUOTES)).otherwise(
        begins_in_quotes
    )


def split_cells(record: Column) -> Column:
    """Split a record into any number of cells. Spark's CSV parser needs the count up front and does not report it."""

    def unquote(cell: Column) -> Column:
        inner = replace(regexp_extract(cell, _OUTER_QUOTES, 1), lit('""'), lit('"'))
        return when(
            cell.startswith('"'), concat(inner, regexp_extract(cell, _OUTER_QUOTES, 2))
        ).otherwise(cell)

    parsed_cells = transform(
        regexp_extract_all(concat(lit(","), record), lit(_CELL), 1), unquote
    )
    return when(record.contains('"'), parsed_cells).otherwise(
        split(btrim(record, lit("\r\n")), ",")
    )
