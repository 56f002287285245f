"""SQL expressions over semi-structured values held as ``variant``.

Scraped records keep every field as a variant so that a JSON string, a JSON
list and a JSON null stay distinguishable. A variant JSON null is a present,
non-NULL value (``is_variant_null`` detects it); an absent key is SQL NULL.

Every function takes SQL expression text and returns SQL expression text;
wrap the result with :func:`filmfold.functions.sql.col` to get a Column.
"""

from __future__ import annotations

from filmfold.functions.sql import raw

_NULL_OR_JSON_NULL = "({v} IS NULL OR is_variant_null({v}))"


def bind(value: str, body: str, var: str = "v__") -> str:
    """``body`` evaluated with ``var`` bound to ``value``, computed once.

    The value is wrapped in a one-element array and passed to ``transform``,
    so ``body`` sees a lambda variable. When the optimizer inlines an
    expensive input (a JSON parse) into a pushed-down filter, it then copies
    one evaluation instead of one per reference inside ``body``.
    """
    return f"transform(array({value}), {var} -> {body})[0]"


def value_kind(v: str) -> str:
    """Kind of a JSON value: string, list, number, boolean, object or null.

    SQL NULL (an absent key) gives NULL.
    """
    s = f"schema_of_variant({v})"
    return (f"CASE WHEN {v} IS NULL THEN CAST(NULL AS STRING) "
            f"WHEN is_variant_null({v}) THEN 'null' "
            f"WHEN {s} = 'STRING' THEN 'string' "
            f"WHEN startswith({s}, 'ARRAY') THEN 'list' "
            f"WHEN {s} = 'BOOLEAN' THEN 'boolean' "
            f"WHEN startswith({s}, 'OBJECT') THEN 'object' "
            f"ELSE 'number' END")


def is_present_value(v: str) -> str:
    """True when the key is present with a value other than JSON null."""
    return f"({v} IS NOT NULL AND NOT is_variant_null({v}))"


def string_value(v: str) -> str:
    """The text of a JSON string value; NULL for any other kind."""
    return f"CASE WHEN {v} IS NOT NULL AND schema_of_variant({v}) = 'STRING' THEN CAST({v} AS STRING) END"


def json_text(v: str) -> str:
    """A value rendered as text: strings unquoted, other kinds as JSON."""
    return (f"CASE WHEN {_NULL_OR_JSON_NULL.format(v=v)} THEN CAST(NULL AS STRING) "
            f"WHEN schema_of_variant({v}) = 'STRING' THEN CAST({v} AS STRING) "
            f"ELSE to_json({v}) END")


def comparable_json(v: str) -> str:
    """JSON text that is the same for equal values, however their numbers were written.

    Object keys are in order. Numbers beyond 23 digits, and very large or
    small ones within lists and objects, compare as they are rendered.
    """
    # Quoted text is matched first, and so kept as it is.
    whole = raw(r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|(-?[0-9]+)[.]0(?![0-9E])')
    return (f"CASE WHEN {value_kind(v)} = 'number' THEN coalesce(CAST(try_cast({v} AS DECIMAL(38, 15)) AS STRING), to_json({v})) "
            f"ELSE regexp_replace(to_json({v}), {whole}, '$1$2') END")


def list_value(v: str) -> str:
    """A JSON value as a list of strings.

    A list keeps its order, any other non-null value becomes a one-element
    list of its text, and an absent key or JSON null gives NULL.
    """
    return (f"CASE WHEN {_NULL_OR_JSON_NULL.format(v=v)} THEN CAST(NULL AS ARRAY<STRING>) "
            f"ELSE coalesce(try_cast({v} AS ARRAY<STRING>), array(CAST({v} AS STRING))) END")


def flattened_text(v: str, sep: str = " ") -> str:
    """Free text of a value: a string as is, a list joined by ``sep``.

    Numbers, booleans, objects, JSON null and absent keys give NULL, since
    none of them is text to parse.
    """
    return (f"CASE WHEN {_NULL_OR_JSON_NULL.format(v=v)} THEN CAST(NULL AS STRING) "
            f"WHEN schema_of_variant({v}) = 'STRING' THEN CAST({v} AS STRING) "
            f"ELSE array_join(try_cast({v} AS ARRAY<STRING>), '{sep}') END")
