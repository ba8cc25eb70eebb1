"""JSON access and exact-decimal validation as column expressions.

Payloads are parsed once into a VARIANT. Variant paths are case-sensitive, which
matters because a binance diff carries both ``U`` and ``u`` (and ``E`` and ``e``).
Numbers are validated as text before any cast: a cast to decimal(18,8) would round
``0.000000004`` to zero and so silently turn an update into a delete.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from depthbook.schemas import DEC

#: A plain decimal number exactly representable as decimal(18,8): at most ten
#: integer digits (ignoring leading zeros) and eight fraction digits (ignoring
#: trailing zeros). No exponent, no spaces.
DECIMAL_18_8_TEXT = r"^[+-]?0*[0-9]{1,10}(\.[0-9]{0,8}0*)?\z"
#: An integer written as text, as okx writes its millisecond times.
INTEGER_TEXT = r"^[+-]?[0-9]{1,18}\z"


def parse_json(payload: Column) -> Column:
    """Payload text to VARIANT; null for invalid JSON or a null payload."""
    return F.try_parse_json(payload)


def looks_like_object(payload: Column) -> Column:
    """True when the text starts with '{' after optional whitespace."""
    return F.regexp_like(payload, F.lit(r"^\s*\{"))


def at(v: Column, path: str) -> Column:
    """Sub-value at a JSON path as VARIANT, null when the path is absent."""
    return F.try_variant_get(v, path, "variant")


def has_key(v: Column, path: str) -> Column:
    """True when the path exists, even if it holds JSON null."""
    return at(v, path).isNotNull()


def json_type(v: Column) -> Column:
    """Type name of a VARIANT value (OBJECT<...>, ARRAY<...>, STRING, BIGINT, ...)."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    """True for a JSON object. Only an object casts to a struct; its type text would take a walk through all its levels."""
    return F.try_variant_get(v, "$", "struct<>").isNotNull()


def is_string(v: Column) -> Column:
    return F.coalesce(json_type(v) == F.lit("STRING"), F.lit(False))


def as_string(v: Column) -> Column:
    """VARIANT string as text; null unless the value is a JSON string."""
    return F.when(is_string(v), F.try_variant_get(v, "$", "string"))


def integer_value(v: Column) -> Column:
    """A JSON integer, or a string holding an integer, as a long; else null."""
    t = json_type(v)
    text = F.try_variant_get(v, "$", "string")
    return (
        F.when(t == F.lit("BIGINT"), F.try_variant_get(v, "$", "bigint"))
        .when((t == F.lit("STRING")) & F.regexp_like(text, F.lit(INTEGER_TEXT)), text.try_cast("bigint"))
    )


def is_integer(v: Column) -> Column:
    return integer_value(v).isNotNull()







# -- levels as text --------------------------------------------------------------------
# Validating on string arrays keeps the per-level work to native casts and one regex
# per side instead of several VARIANT lookups per element.

#: JSON types of a side whose every element is a string (or that is empty).
_TEXT_SIDE_TYPES = ("ARRAY<ARRAY<STRING>>", "ARRAY<VOID>")


def side_text(container: Column, path: str) -> Column:
    """A side's levels as array<array<string>>; null when absent or not a list of lists."""
    return F.try_variant_get(container, path, "array<array<string>>")


def side_is_text(side: Column, exact_two: Column) -> Column:
    """True when each level's price and quantity are JSON strings (not numbers).

    For sides whose levels hold only strings this is one type check; levels with
    extra non-string elements (allowed unless ``exact_two``) fall back to checking the
    first two elements of each level.
    """
    fast = F.coalesce(json_type(side).isin(*_TEXT_SIDE_TYPES), F.lit(False))
    slow = F.forall(
        F.try_variant_get(side, "$", "array<array<variant>>"), lambda lv: is_string(F.get(lv, 0)) & is_string(F.get(lv, 1))
    )
    return fast | (~exact_two & F.coalesce(slow, F.lit(False)))


def text_shape_ok(levels: Column, exact_two: Column) -> Column:
    """Every level has two elements, or more unless ``exact_two``."""
    return F.forall(levels, lambda lv: (F.size(lv) == 2) | (~exact_two & (F.size(lv) > 2)))


def text_numbers_ok(levels: Column) -> Column:
    """Prices and quantities are plain decimals that fit decimal(18,8) exactly.

    The first two elements of every level are each matched on their own (a null element
    fails the check). One regex over the joined list would recurse once per token in the
    JVM's regex engine and can exhaust the stack on a 400-level snapshot.
    """
    number = F.lit(DECIMAL_18_8_TEXT)
    return F.coalesce(F.forall(levels, lambda lv: F.regexp_like(F.get(lv, 0), number) & F.regexp_like(F.get(lv, 1), number)), F.lit(False))


def typed_text_levels(levels: Column) -> Column:
    """(price, qty) structs from the first two strings of every level, order kept."""
    return F.transform(
        levels,
        lambda lv: F.struct(F.get(lv, 0).try_cast(DEC).alias("price"), F.get(lv, 1).try_cast(DEC).alias("qty")),
    )
