"""Typed access to fields of JSON text, evaluated JVM-side.

JSON text is parsed once into a ``VARIANT`` column with ``try_parse_json``; the
helpers below look at one field of it and tell its JSON kind, its truthiness
and its value as a number, following the rules the jobs apply to provider
bodies and quote messages.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text holding a decimal number: optional sign, digits with optional fraction
# (or a bare fraction), optional exponent; white space around it is allowed.
NUMERIC_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"

# The kind of a JSON value by the first letters of its schema; all others are numbers.
KINDS = {"OBJ": "object", "ARR": "array", "STR": "string", "BOO": "boolean", "VOI": "null"}


def parse(text: Column) -> Column:
    """JSON text to VARIANT; NULL when the text is not exactly one JSON value.

    ``try_parse_json`` stops after the first value and ignores what follows it. Inside an array and
    inside an object the text can't end early in both, and a second value would be a second element.
    Without a closing bracket in the text the array can't end early, and one parse is enough.
    """
    inside = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    single = F.try_variant_get(inside, "$[1]", "variant").isNull()
    field_too = F.when(text.contains("]"), F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
                       ).otherwise(F.lit(True))
    return F.when(single & field_too, F.try_variant_get(inside, "$[0]", "variant"))


def field(doc: Column, name: str) -> Column:
    """The field ``name`` of a JSON object as VARIANT; SQL NULL when absent."""
    return F.try_variant_get(doc, f"$.{name}", "variant")


def kind(value: Column) -> Column:
    """JSON kind of a VARIANT value: object, array, string, number, boolean, null.

    SQL NULL (an absent field) gives NULL.
    """
    # Looked up in one step, as each further use of the schema would work it out again.
    kinds = F.create_map(*[F.lit(x) for pair in KINDS.items() for x in pair])
    found = F.element_at(kinds, F.substring(F.schema_of_variant(value), 1, 3))
    return F.when(value.isNotNull(), F.coalesce(found, F.lit("number")))


def is_object(doc: Column) -> Column:
    """True when the parsed document is a JSON object (false for NULL)."""
    return F.coalesce(kind(doc) == "object", F.lit(False))


def as_text(value: Column) -> Column:
    return F.try_variant_get(value, "$", "string")


def number(value: Column) -> Column:
    """A JSON number, or text holding a decimal number, as a finite double; else NULL."""
    k = kind(value)
    raw = (
        F.when(k == "number", F.try_variant_get(value, "$", "double"))
        .when((k == "string") & as_text(value).rlike(NUMERIC_TEXT),
              F.trim(as_text(value)).try_cast("double"))
    )
    return F.when(~F.isnan(raw) & (F.abs(raw) != F.lit(float("inf"))), raw)


def truthy(value: Column) -> Column:
    """Present and not null, false, a zero number or empty text.

    Arrays and objects are truthy. An absent field is not.
    """
    k = kind(value)
    return F.coalesce(
        F.when(k.isNull() | (k == "null"), F.lit(False))
        .when(k == "boolean", F.try_variant_get(value, "$", "boolean"))
        .when(k == "number", F.try_variant_get(value, "$", "double") != 0)
        .when(k == "string", F.length(as_text(value)) > 0)
        .otherwise(F.lit(True)),
        F.lit(False),
    )


def json_text(value: Column) -> Column:
    """Text as given for a JSON string, JSON text for any other kind."""
    return F.when(kind(value) == "string", as_text(value)).otherwise(F.to_json(value))
