"""Split one CSV line into its fields with JVM-side string functions.

Commas outside double quotes separate fields; enclosing quotes are removed and a
doubled quote inside a quoted field becomes one; every field is trimmed of white
space (a final carriage return included). A line of only white space has no fields.

The split is one linear regex pass: each match is a comma followed by one field, the
line being prefixed with a comma so that no match is empty. Fields are cleaned with
plain string functions, so that reports which need a few fields clean only those.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Java's \s: space, tab, line feed, vertical tab, form feed, return.
SPACE_CHARS = " \t\n\x0b\x0c\r"
# A comma, then a quoted field (white space around it allowed) ending at the next
# comma or the line's end, or else everything up to the next comma. Possessive groups keep
# the match from using the stack, so a field may be of any length.
FIELD = r'\G,(\s*"(?:[^"]++|"")*+"\s*(?=,|$)|[^,]*)'
BLANK_LINE = r"^\s*$"


def trim_space(col: Column) -> Column:
    """Trim all white space (tabs and carriage returns too), unlike plain ``F.trim``."""
    return F.trim(col, F.lit(SPACE_CHARS))


def unquote(col: Column) -> Column:
    """Remove enclosing double quotes and undo doubled quotes inside them."""
    quoted = col.startswith('"') & col.endswith('"') & (F.length(col) >= 2)
    inner = F.replace(F.substring(col, F.lit(2), F.length(col) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(col)


def clean_field(raw: Column) -> Column:
    return trim_space(unquote(trim_space(raw)))


def is_blank(line: Column) -> Column:
    return line.isNull() | (trim_space(line) == "")


def raw_fields(line: Column) -> Column:
    """``array<string>`` of the line's fields as written (quotes and spaces kept)."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD), 1)


def csv_fields(line: Column) -> Column:
    """``array<string>`` of the line's fields, trimmed and unquoted."""
    return F.when(is_blank(line), F.array().cast("array<string>")) \
        .otherwise(F.transform(raw_fields(line), clean_field))
