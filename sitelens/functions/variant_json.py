"""JSON body helpers over Spark's VARIANT type.

A body is parsed once with ``try_parse_json``; malformed text becomes SQL
null, while a JSON ``null`` literal stays a (variant) null, so "not JSON" and
"JSON null" remain distinguishable. Type tests read the variant's own type
rather than guessing from text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"
# Text that reads as a plain decimal number.
DECIMAL_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$"

# JSON readers change how numbers are written, so numbers pass them as strings that start with this character.
MARK = "\ue000"
# What precedes a number (punctuation, literals and whole strings), then the number.
_NUMBER = r'\G((?:[^"\-0-9]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+\-]*+)'


def mark_numbers(body: Column | str) -> Column:
    """JSON text with its numbers as marked strings. Text that holds the mark already stays as it is."""
    body = F.col(body) if isinstance(body, str) else body
    return F.when(F.contains(body, F.lit(MARK)), body).otherwise(
        F.regexp_replace(body, F.lit(_NUMBER), F.lit(f'$1"{MARK}$2"')))


def unmark_numbers(value: Column) -> Column:
    """A value read from marked text, with its numbers exactly as they were written."""
    nested = F.regexp_replace(value, F.lit(f'"{MARK}([^"]*+)"'), F.lit("$1"))
    return F.regexp_replace(nested, F.lit(f"^{MARK}(?=[-0-9])"), F.lit(""))


def parse(body: Column | str) -> Column:
    body = F.col(body) if isinstance(body, str) else body
    return F.try_parse_json(body)


def vtype(v: Column) -> Column:
    """The variant's type name, e.g. ``OBJECT<...>``, ``ARRAY<...>``, ``STRING``."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return vtype(v).startswith("OBJECT")


def is_array(v: Column) -> Column:
    return vtype(v).startswith("ARRAY")


def is_number(v: Column) -> Column:
    return vtype(v).rlike(_NUMBER_TYPES)


def is_json_null(v: Column) -> Column:
    return F.is_variant_null(v)


def get(v: Column, path: str) -> Column:
    """The variant at ``path`` (null when absent)."""
    return F.try_variant_get(v, path, "variant")


def text(v: Column, path: str = "$") -> Column:
    """The value at ``path`` as text: strings unquoted, numbers and booleans as
    text, nested values as JSON; JSON null and absent give null."""
    return F.try_variant_get(v, path, "string")


def reads_as_decimal(v: Column, path: str) -> Column:
    """True for a number at ``path``, however it is written, and for text that is a plain decimal number."""
    return is_number(get(v, path)) | text(v, path).rlike(DECIMAL_TEXT)


def elements(v: Column) -> Column:
    """The variant as ``array<variant>`` when it is an array, else null."""
    return F.when(is_array(v), F.try_variant_get(v, "$", "array<variant>"))


def object_keys(v: Column) -> Column:
    """Sorted distinct keys of a variant object, else null."""
    return F.when(is_object(v), F.array_sort(F.array_distinct(F.json_object_keys(F.to_json(v)))))
