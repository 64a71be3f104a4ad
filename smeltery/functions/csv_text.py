"""Column expressions for strict CSV parsing.

Spark's CSV reader repairs stray quotes and accepts slightly malformed timestamps, so it cannot report why
a line is invalid. These expressions accept only fields with no quotes, or fully quoted fields with inner
quotes doubled. The patterns never backtrack, so their cost is linear in the length of the line.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_and,
    coalesce,
    concat,
    format_string,
    left,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)
from pyspark.sql.types import DataType, TimestampNTZType

_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
_FIELD = rf'(?:{_QUOTED_FIELD}|[^",]*+)'
_LENIENT_FIELD = rf'(?:{_QUOTED_FIELD}|(?!")[^,]*+)'
_SIMPLE_FIELD = r'(?:"[^",]*+"|[^",]*+)'
_TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
_INTEGER_PATTERN = r"\A-?[0-9]++\z"
_NUMBER_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"

NUMERIC_TYPES = ("int", "bigint", "double")

# Bit flag for each inferable type, ordered narrowest first.
_TYPE_BITS = {"int": 1, "bigint": 2, "double": 4, "timestamp": 8}


def split_fields(line: Column, stray_quotes: bool = False) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed.

    With ``stray_quotes``, quotes are treated as literal characters in fields that don't start with one.
    """
    field_pattern = _LENIENT_FIELD if stray_quotes else _FIELD
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({field_pattern}),"), 1
    )
    return (
        when(~line.contains('"'), split(line, ",", -1))
        .when(
            _all_fields_match(line, _SIMPLE_FIELD),
            split(replace(line, lit('"')), ",", -1),
        )
        .when(
            _all_fields_match(line, field_pattern), transform(quoted_fields, _unquote)
        )
    )


def split_records(text: Column, num_fields: Column) -> Column:
    """Split a file's text into well-formed records of ``num_fields`` fields, falling back to single lines."""
    field_pattern = rf'(?:{_QUOTED_FIELD}|[^",\n]*+)'
    pattern = format_string(
        rf"({field_pattern}(?:,{field_pattern}){{%d}}\r?+|[^\n]*+)(?:\n|\z)",
        num_fields - 1,
    )
    return regexp_extract_all(text, pattern, 1)


def _all_fields_match(line: Column, field: str) -> Column:
    return line.rlike(rf"\A{field}(?:,{field})*+\z")


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def has_odd_quotes(line: Column) -> Column:
    """Check for an odd number of quotes, which may mean the line opens or closes a multiline field."""
    return (octet_length(line) - octet_length(replace(line, lit('"')))) % 2 == 1


def strip_carriage_return(line: Column) -> Column:
    """Remove the trailing carriage return left by a CRLF line ending, if any."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def empty_as_null(text: Column) -> Column:
    """Convert empty strings to null."""
    return when(text != "", text)


def parse_strict_timestamp(text: Column, fractions: bool = False) -> Column:
    """Parse text in the exact format ``yyyy-MM-dd HH:mm:ss`` as ``timestamp_ntz``, or return null if invalid.

    With ``fractions``, up to six fractional-second digits are allowed.
    """
    pattern = _TIMESTAMP_PATTERN + (r"(?:\.[0-9]{1,6})?\z" if fractions else r"\z")
    return when(text.rlike(pattern), text.try_cast("timestamp_ntz"))


def parse_as_type(text: Column, data_type: DataType, fractions: bool = False) -> Column:
    """Parse text as ``data_type``, returning null on failure."""
    return (
        parse_strict_timestamp(text, fractions)
        if data_type == TimestampNTZType()
        else text.try_cast(data_type)
    )


def compatible_type_mask(text: Column) -> Column:
    """Return a bitmask of the types the text can be parsed as. Intersect masks across rows with ``bit_and``."""
    is_integer = text.rlike(_INTEGER_PATTERN)
    return (
        when(
            is_integer & text.try_cast("int").isNotNull(),
            _type_mask("int", "bigint", "double"),
        )
        .when(
            is_integer & text.try_cast("bigint").isNotNull(),
            _type_mask("bigint", "double"),
        )
        .when(text.rlike(_NUMBER_PATTERN), _type_mask("double"))
        .when(parse_strict_timestamp(text).isNotNull(), _type_mask("timestamp"))
        .when(text.isNotNull(), _type_mask())
    )


def _type_mask(*type_names: str) -> int:
    return sum(_TYPE_BITS[name] for name in type_names)


def narrowest_type(type_mask: Column) -> Column:
    """Return the narrowest type name in a ``compatible_type_mask`` bitmask, defaulting to ``string``."""
    candidates = [
        when(type_mask.bitwiseAND(bit) != 0, name) for name, bit in _TYPE_BITS.items()
    ]
    return coalesce(*candidates, lit("string"))


def lossless_type(text: Column) -> Column:
    """Aggregate strings to the name of the narrowest type that fits them all without losing leading zeros."""
    is_zero_padded = text.rlike(r"\A-?0[0-9]++(?:\.|\z)")
    return narrowest_type(
        bit_and(
            when(is_zero_padded, _type_mask()).otherwise(compatible_type_mask(text))
        )
    )


def type_from_name(name: str) -> DataType:
    """Convert an inferred type name to a Spark ``DataType``."""
    return TimestampNTZType() if name == "timestamp" else DataType.fromDDL(name)


def has_leading_zero(text: Column) -> Column:
    """Check whether casting the text to a number would drop a leading zero."""
    return text.rlike(r"\A0[0-9]")
