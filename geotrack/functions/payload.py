"""Strict reading of message payloads.

A payload is JSON only when the whole text is one JSON value with at most
white space around it: trailing text, cut-off text, single quotes, NaN,
empty text, numbers beyond double range and unpaired surrogate escapes
are rejected. Repeated object
keys keep the last value (session setting ``spark.sql.variant.allowDuplicateKeys``).

Location objects decode strictly into 14 typed fields: numbers accept
integer or decimal literals, integer fields accept only integer literals
within signed 64 bits, strings and numbers never stand in for each other,
explicit null equals absent for optional fields, unknown keys are ignored.
Everything is built from Spark's VARIANT functions and runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Location fields: (JSON key, column name, kind, required). Kinds: 'number'
# (double), 'integer' (64-bit), 'string'.
LOCATION_FIELDS = [
    ("lat", "lat", "number", True),
    ("lon", "lon", "number", True),
    ("tst", "tst", "integer", True),
    ("acc", "acc", "number", False),
    ("alt", "alt", "number", False),
    ("vel", "vel", "number", False),
    ("cog", "cog", "number", False),
    ("batt", "batt", "number", False),
    ("bs", "bs", "integer", False),
    ("t", "trigger", "string", False),
    ("tid", "tid", "string", False),
    ("conn", "conn", "string", False),
    ("vac", "vac", "number", False),
    ("p", "pressure", "number", False),
]
_SPARK_TYPE = {"number": "double", "integer": "bigint", "string": "string"}

# Type tag of location objects.
LOCATION_TAG = "location"

# A JSON number token; JSON strings are matched first so digits inside them
# are skipped (group 1 is empty for strings). Escapes are removed beforehand, so
# strings need no repeated group, which would overflow the stack on long ones.
_TOKEN_RE = r'"[^"]*+"|(-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)'
# Cheap pre-test: only texts with a 3-digit exponent or 309 digits can overflow.
_MAYBE_HUGE_RE = r"[eE]\+?0*[1-9][0-9]{2}|[0-9]{309}"


def _overflows(text: Column) -> Column:
    """True when a JSON number in the text lies beyond double range."""
    tokens = F.regexp_extract_all(F.regexp_replace(text, r"(?s)\\.", ""), F.lit(_TOKEN_RE), F.lit(1))
    huge = F.exists(tokens, lambda t: F.coalesce(
        F.abs(t.try_cast("double")) == F.lit(float("inf")), F.lit(False)))
    return F.when(text.rlike(_MAYBE_HUGE_RE), huge).otherwise(F.lit(False))


# Escape tokens in JSON text, read left to right: a surrogate pair as one
# token, any other \\uXXXX, or a backslash with the next character.
_ESCAPE_RE = r"\\u[dD][89abAB][0-9a-fA-F]{2}\\u[dD][c-fC-F][0-9a-fA-F]{2}|\\u[0-9a-fA-F]{4}|\\."
_LONE_SURROGATE_RE = r"^\\u[dD][89a-fA-F][0-9a-fA-F]{2}$"


def _lone_surrogate(text: Column) -> Column:
    """True when a string escape names half of a UTF-16 surrogate pair alone."""
    tokens = F.regexp_extract_all(text, F.lit(_ESCAPE_RE), F.lit(0))
    lone = F.exists(tokens, lambda t: t.rlike(_LONE_SURROGATE_RE))
    return F.when(text.contains("\\u"), lone).otherwise(F.lit(False))


def parse_items(text: Column) -> Column:
    """The text parsed as the first item of a JSON array: ``[`` text, its hash ``]``.

    The text is exactly one JSON value (white space around allowed) when
    this parses to two items of which the second is the hash, and the first is
    the value; so one parse both checks the whole text and yields the value.
    The hash shows that the parser, which stops at the end of the array, has
    read the whole text.
    """
    arr = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))
    return F.try_variant_get(arr, "$", "array<variant>")


def is_json_items(items: Column, text: Column) -> Column:
    """Validity of ``text`` given ``parse_items(text)``: one value, no number
    beyond double range, no unpaired surrogate escape."""
    whole = (F.size(items) == 2) & (F.try_variant_get(F.get(items, 1), "$", "bigint") == F.xxhash64(text))
    return F.coalesce(whole, F.lit(False)) & ~_overflows(text) & ~_lone_surrogate(text)


def parse(text: Column) -> Column:
    """VARIANT of a payload text; null when it is not JSON."""
    items = parse_items(text)
    return F.when(is_json_items(items, text), F.get(items, 0))


def field(v: Column, key: str) -> Column:
    return F.try_variant_get(v, f"$.{key}", "variant")


def type_tag(v: Column) -> Column:
    """The '_type' value when ``v`` is an object whose '_type' is a string."""
    sub = field(v, "_type")
    return F.when(F.schema_of_variant(sub) == "STRING", F.try_variant_get(v, "$._type", "string"))


def _field_check(v: Column, key: str, kind: str, required: bool) -> tuple[Column, Column]:
    sub = field(v, key)
    schema = F.schema_of_variant(sub)
    absent = sub.isNull() | (schema == "VOID")
    if kind == "number":
        typed = schema.isin("BIGINT", "DOUBLE", "FLOAT") | schema.startswith("DECIMAL")
    elif kind == "integer":
        typed = schema == "BIGINT"
    else:
        typed = schema == "STRING"
    ok = typed if required else (absent | typed)
    value = F.when(typed, F.try_variant_get(v, f"$.{key}", _SPARK_TYPE[kind]))
    return F.coalesce(ok, F.lit(False)), value


def decode_location(v: Column) -> tuple[Column, list[Column]]:
    """(accepted, typed field columns) for a parsed location object."""
    oks = []
    cols = []
    for key, name, kind, required in LOCATION_FIELDS:
        ok, value = _field_check(v, key, kind, required)
        oks.append(ok)
        cols.append(value.alias(name))
    accepted = oks[0]
    for ok in oks[1:]:
        accepted = accepted & ok
    return accepted, cols


def decode_values(v: Column) -> list[Column]:
    """The typed field columns alone (use after ``decode_location`` accepted)."""
    return [F.try_variant_get(v, f"$.{key}", _SPARK_TYPE[kind]).alias(name)
            for key, name, kind, _ in LOCATION_FIELDS]
