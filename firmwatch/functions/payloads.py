"""Strict parsing of JSON payloads.

By itself, ``from_json`` ignores trailing content after the first value and can return partial results for malformed
JSON. To detect this, the payload is wrapped in an array and followed by a sentinel containing the payload's hash. The
sentinel parses as the second of two elements only if the payload is exactly one well-formed value. Payloads that
match the schema are parsed once; only those with a parse error are parsed again, to distinguish malformed JSON from
a type mismatch.
"""

from collections.abc import Iterable

from firmwatch.functions.sql import sql_literal

_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'error')"

# A schema that matches any object and makes the parser skip all of its content.
_PLACEHOLDER_SCHEMA = "_ STRING"
_SENTINEL_FIELD = "_seal STRING"


def build_string_schema(paths: Iterable[str]) -> str:
    """Build a nested DDL schema with a STRING field at each dotted path."""
    subpaths_by_field: dict[str, list[str]] = {}
    for path in paths:
        name, _, subpath = path.partition(".")
        subpaths_by_field.setdefault(name, []).extend([subpath] if subpath else [])
    field_ddls = (
        (
            f"{name} STRUCT<{build_string_schema(subpaths)}>"
            if subpaths
            else f"{name} STRING"
        )
        for name, subpaths in subpaths_by_field.items()
    )
    return ", ".join(field_ddls) or _PLACEHOLDER_SCHEMA


def is_json_object(text: str) -> str:
    """Check whether ``text`` is exactly one well-formed JSON object. Never evaluates to null."""
    return f"({_parse_with_envelope(text, _PLACEHOLDER_SCHEMA, path='', on_error='NULL')} IS NOT NULL)"


def parse_object(text: str, schema: str) -> str:
    """Parse ``text`` into a struct with ``schema``, or null if it is not exactly one well-formed JSON object.

    A field with a type mismatch becomes null without affecting the other fields.
    """
    lenient_expr = f"from_json({text}, {sql_literal(f'{schema}, {_SENTINEL_FIELD}')})"
    return _parse_with_envelope(
        text,
        schema,
        path="",
        on_error=f"if({is_json_object(text)}, {lenient_expr}, NULL)",
    )


def parse_items(text: str, item_schema: str = _PLACEHOLDER_SCHEMA) -> str:
    """Parse a JSON object's ``items`` array into structs, or null if the JSON is malformed or has no such array.

    A non-object element keeps its position, with all of its fields null.
    """
    elements_expr = f"from_json({text}, 'items ARRAY<STRING>').items"
    lenient_expr = f"transform({elements_expr}, element -> from_json(element, {sql_literal(item_schema)}))"
    schema = f"items ARRAY<STRUCT<{item_schema}>>"
    return _parse_with_envelope(
        text,
        schema,
        path=".items",
        on_error=f"if({is_json_object(text)}, {lenient_expr}, NULL)",
    )


def _parse_with_envelope(text: str, schema: str, path: str, on_error: str) -> str:
    checksum = f"string(xxhash64({text}))"
    envelope = (
        f"""concat('{{"content":[', {text}, ',{{"_seal":', {checksum}, '}}]}}')"""
    )
    envelope_schema = sql_literal(
        f"content ARRAY<STRUCT<{schema}, {_SENTINEL_FIELD}>>, error STRING"
    )
    return f"""transform(
        array(from_json({envelope}, {envelope_schema}, {_JSON_OPTIONS})),
        envelope -> CASE
            WHEN envelope.error IS NOT NULL THEN {on_error}
            WHEN size(envelope.content) = 2 AND get(envelope.content, 1)._seal = {checksum}
                THEN get(envelope.content, 0){path}
        END
    )[0]"""
