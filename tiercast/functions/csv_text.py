"""Column expressions for splitting CSV lines into fields and parsing their values.

Spark's CSV reader binds columns by position, supports only one null marker and silently repairs malformed quotes.
Files from many sources need columns matched by name per file and every parse error reported, so lines are read as
text and split with these built-in expressions instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    length,
    lit,
    ltrim,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# Missing-value markers written by spreadsheets and DataFrame libraries.
NA_VALUES = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Possessive quantifiers never backtrack, so matching is linear in the line length and cannot overflow the stack.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+'
_NUMBER_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
_PLAIN_DECIMAL_PATTERN = r"[-.0-9]{1,40}+"
_INTEGER_PATTERN = r"\A *+[+-]?+[0-9]++ *+\z"
_BOOLEAN_PATTERN = r"(?i)\A(?:true|false)\z"


def is_blank(line: Column) -> Column:
    return ltrim(line) == ""


def has_malformed_quote(line: Column) -> Column:
    """Return whether any quoted field is not closed immediately before a comma or the end of the line."""
    return line.contains('"') & ~line.rlike(
        rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"
    )


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields. A field with a malformed quote extends to the next comma."""
    fields = regexp_extract_all(
        concat(line, lit(",")), lit(rf"\G({_FIELD_PATTERN}|[^,]*+),"), 1
    )
    return when(line.contains('"'), transform(fields, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(field: Column) -> Column:
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unescaped).otherwise(field)


def is_missing(text: Column) -> Column:
    return text.isNull() | text.isin(*NA_VALUES)


def to_number(text: Column) -> Column:
    """Parse decimal or scientific notation as a double. Return null if the value is invalid or not finite."""
    number = when(text.rlike(_NUMBER_PATTERN), text.cast("double"))
    return when(F.abs(number) < float("inf"), text.cast("double"))


def to_numbers(texts: Column) -> Column:
    """Apply ``to_number`` to each array element.

    Most arrays contain only plain decimals, so a fast path checks the whole array with a single regex match.
    """
    all_plain_decimals = array_join(texts, ",").rlike(
        rf"\A{_PLAIN_DECIMAL_PATTERN}(?:,{_PLAIN_DECIMAL_PATTERN})*+\z"
    )
    return when(all_plain_decimals, texts.try_cast("array<double>")).otherwise(
        transform(texts, to_number)
    )


def to_whole_number(text: Column) -> Column:
    """Parse an integer with no decimal point or exponent as a bigint. Return null if invalid."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def to_truth_value(text: Column) -> Column:
    """Parse ``true`` or ``false`` as a boolean, ignoring ASCII case. Return null for anything else."""
    return when(text.rlike(_BOOLEAN_PATTERN), text.cast("boolean"))


def to_text(text: Column) -> Column:
    return when(~is_missing(text), text)


# The parser for each supported CSV column type, ordered from the narrowest type to the widest.
PARSERS_BY_TYPE = {
    "bigint": to_whole_number,
    "double": to_number,
    "boolean": to_truth_value,
    "string": to_text,
}
