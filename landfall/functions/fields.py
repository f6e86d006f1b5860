"""JVM-side expressions that turn one delimited text line into typed values.

All of these are built from Spark's own functions so they stay inside
whole-stage code generation; no Python runs per row.

Record rules:

* one trailing carriage return is dropped from each line;
* fields are split on the delimiter outside double quotes; inside quotes a
  doubled quote ``""`` stands for one quote;
* an unquoted empty field is NULL, a quoted empty field (``""``) is empty text;
* values are never trimmed.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall import tables as tb

QUOTE = '"'
#: Stands for a delimiter while a line is split: a character that text hardly ever holds.
_MARK = "\x1f"


def drop_trailing_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def quote_count(line: Column) -> Column:
    """Number of double-quote characters in the line."""
    return F.length(line) - F.length(F.replace(line, F.lit(QUOTE), F.lit("")))


def _split_patterns(delimiter: str) -> tuple[str, str]:
    d = re.escape(delimiter) if delimiter != "\t" else "\\t"
    plain = d
    # A delimiter is outside quotes when an even number of quotes follows it.
    quoted = d + '(?=(?:[^"]*+"[^"]*+")*+[^"]*+\\z)'
    return plain, quoted


def split_fields(line: Column, delimiter: str) -> Column:
    """Array of raw field tokens: split on the delimiter outside quotes.

    Lines without any quote take the cheap plain split. In others the delimiters
    outside quotes, which are those in every other part between quotes, are replaced by
    a mark first: that takes time in proportion to the line, however long. Only a line
    that holds the mark itself needs a search from each delimiter to the line's end.
    Meaningful only when the line holds an even number of quotes.
    """
    plain, quoted = _split_patterns(delimiter)
    parts = F.transform(F.split(line, QUOTE, -1), lambda part, i: F.when(
        i % 2 == 0, F.replace(part, F.lit(delimiter), F.lit(_MARK))).otherwise(part))
    return (F.when(F.instr(line, QUOTE) == 0, F.split(line, plain, -1))
            .when(F.instr(line, _MARK) == 0, F.split(F.array_join(parts, QUOTE), _MARK, -1))
            .otherwise(F.split(line, quoted, -1)))


def field_count(line: Column, delimiter: str) -> Column:
    """Number of fields, or NULL when the line has an odd number of quotes."""
    return F.when(quote_count(line) % 2 == 0, F.size(split_fields(line, delimiter)))


def unquote(token: Column) -> Column:
    """Value of one raw field token.

    An empty token is NULL.  Otherwise each quoted span loses its enclosing
    quotes and ``""`` inside it becomes ``"``; text without quotes is unchanged.
    """
    inner = token.substr(F.lit(2), F.length(token) - 2)
    one_span = token.startswith(QUOTE) & token.endswith(QUOTE) & (F.length(token) > 1) & (
        F.instr(F.replace(inner, F.lit('""'), F.lit("")), QUOTE) == 0)
    stripped = F.when(one_span, inner).otherwise(F.regexp_replace(token, '"((?:[^"]++|"")*+)"', "$1"))
    return F.when(token != "", F.replace(stripped, F.lit('""'), F.lit(QUOTE)))


def unquote_all(tokens: Column) -> Column:
    """``unquote`` applied to every token of an array, as one expression."""
    return F.transform(tokens, unquote)


# ---------------------------------------------------------------------------
# Strict typed parsing.  Each parser returns the typed value, or NULL when the
# text is NULL or not a valid value of the type.  A non-NULL text that parses
# to NULL is an invalid value.

# \z is the very end: $ would also match before a final line break.
_INT_RE = r"^[+-]?[0-9]+\z"
_DEC_RE = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\z"
_DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TS_ISO_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_TS_MDY_RE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2}):([0-9]{2})\z"

TRUE_WORDS = ["true", "t", "yes", "y", "1"]
FALSE_WORDS = ["false", "f", "no", "n", "0"]


def parse_int(text: Column, type_name: str = "int") -> Column:
    """Optional sign and digits; out-of-range values are invalid."""
    return F.when(text.rlike(_INT_RE), text.try_cast(type_name))


def parse_decimal(text: Column, precision: int = 8, scale: int = 2) -> Column:
    """Plain decimal notation, rounded half up to ``scale`` places."""
    return F.when(text.rlike(_DEC_RE), text.try_cast(f"decimal({precision},{scale})"))


def parse_boolean(text: Column) -> Column:
    """true/t/yes/y/1 or false/f/no/n/0 in any case."""
    low = F.lower(text)
    return F.when(low.isin(TRUE_WORDS), F.lit(True)).when(low.isin(FALSE_WORDS), F.lit(False))


def parse_date(text: Column) -> Column:
    """``yyyy-MM-dd`` naming a real calendar day."""
    return F.when(text.rlike(_DATE_RE), text.try_cast("date"))


def parse_timestamp(text: Column, time_format: str = "iso") -> Column:
    """A zone-free timestamp.

    ``iso`` is exactly ``yyyy-MM-dd HH:mm:ss``; ``mdy`` is month/day/year
    hour:minute:second on a 24-hour clock with one or two digits for month,
    day and hour.  Values are never shifted by the session time zone.
    """
    if time_format == "iso":
        return F.when(text.rlike(_TS_ISO_RE), text.try_cast("timestamp_ntz"))
    if time_format == "mdy":
        iso = F.regexp_replace(text, _TS_MDY_RE, "$3-$1-$2 $4:$5:$6")
        return F.when(text.rlike(_TS_MDY_RE), iso.try_cast("timestamp_ntz"))
    raise ValueError(f"unknown time format {time_format!r}")


def parse_value(text: Column, column: tb.ColumnSpec, time_format: str = "iso") -> Column:
    """Typed value of a column from its text (NULL if NULL or invalid)."""
    kind = column.kind
    if kind == tb.INT:
        return parse_int(text, "int")
    if kind == tb.SMALLINT:
        return parse_int(text, "smallint")
    if kind == tb.BIGINT:
        return parse_int(text, "bigint")
    if kind == tb.DECIMAL:
        return parse_decimal(text)
    if kind == tb.BOOLEAN:
        return parse_boolean(text)
    if kind == tb.DATE:
        return parse_date(text)
    if kind == tb.TIMESTAMP:
        return parse_timestamp(text, time_format)
    if kind in (tb.CHAR, tb.VARCHAR):
        return text
    raise ValueError(f"unknown column kind {kind!r}")


def stored_value(value: Column, column: tb.ColumnSpec) -> Column:
    """The value as stored: ``char(n)`` text is right-padded with spaces."""
    if column.kind == tb.CHAR:
        return F.when(F.char_length(value) < column.width, F.rpad(value, column.width, " ")).otherwise(value)
    return value
