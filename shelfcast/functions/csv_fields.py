"""Strict CSV parsing.

`from_csv` and plain casts accept stray quotes, padded numbers and partial dates. Malformed
deliveries should be returned to the sender, so these expressions return null for such values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that represent a missing value in delivered files.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "null", "NULL")

# Possessive quantifiers let fields of any length match without backtracking.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
_VALID_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_NUMBER_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"
_INTEGER_PATTERN = r"\A-?[0-9]++(?:\.0++)?\z"


def strip_carriage_return(line: Column) -> Column:
    """Remove the single trailing carriage return left by a CRLF line ending."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def strip_byte_order_mark(line: Column) -> Column:
    """Remove a leading byte-order mark (BOM)."""
    return F.regexp_replace(line, r"\A\x{FEFF}", "")


def split_fields(line: Column) -> Column:
    """Split a line into an array of unquoted fields, or return null if its quoting is malformed.

    A field must either contain no double quotes, or be fully quoted with inner quotes doubled.
    """
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_VALID_LINE_PATTERN), F.transform(raw_fields, _unquote)
    )


def null_if_missing(field: Column) -> Column:
    """Replace any value in `NULL_TOKENS` with null."""
    return F.when(~field.isin(*NULL_TOKENS), field)


def parse_field(field: Column, data_type: str) -> Column:
    """Parse a field as a string, date, double, int or bigint, returning null if it is invalid."""
    if data_type == "string":
        return field
    if data_type == "date":
        return F.when(field.rlike(_DATE_PATTERN), field.try_cast("date"))
    if data_type == "double":
        number = field.try_cast("double")
        return F.when(
            field.rlike(_NUMBER_PATTERN) & (F.abs(number) < float("inf")), number
        )
    if data_type in ("int", "bigint"):
        integer_part = F.substring_index(field, ".", 1)
        return F.when(field.rlike(_INTEGER_PATTERN), integer_part.try_cast(data_type))
    raise ValueError(f"CSV fields can't be read as {data_type}")


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)
