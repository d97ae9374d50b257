"""SQL expression builders for parsing JSON and extracting fields from the parsed values."""

from __future__ import annotations

from collections.abc import Mapping

# Spark types for reading a field. TEXT is null for both a missing field and a JSON null;
# JSON is null only for a missing field.
TEXT = "string"
JSON = "variant"

# Options that make `from_json` enforce RFC 8259 and report corrupt records.
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', "
    "'columnNameOfCorruptRecord', 'rejected')"
)

# The limits of Spark's JSON parser. A parsed value can be several times as large as its text.
MAX_DEPTH = 1000
MAX_NUMBER_LENGTH = 1000
MAX_KEY_LENGTH = 50_000
MAX_STRING_LENGTH = 20_000_000
MAX_VARIANT_BYTES = 128 << 20

_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_DEPTH_UPDATE_EXPR = "struct(depth AS depth, greatest(depth, at.deepest) AS deepest)"


def evaluate_once(expression: str) -> str:
    """Build a select expression that evaluates ``expression`` exactly once per row.

    During predicate pushdown, Catalyst inlines a projected expression into each filter, which
    would parse a document several times. It never inlines the output of a generator.
    """
    return f"explode(array({expression}))"


def bind_value(name: str, value: str, expression: str) -> str:
    """Bind ``name`` to ``value`` within ``expression``, evaluating ``value`` only once."""
    return f"transform(array({value}), {name} -> {expression})[0]"


def parse_json(text: str) -> str:
    """Parse ``text`` as a VARIANT; null unless the entire text is a single valid JSON value."""
    document = (
        f"IF({_has_valid_checksum('framed', text)}, variant_get(framed, '$[0]'), NULL)"
    )
    return bind_value("framed", _parse_with_checksum(text), document)


def is_valid_json(text: str) -> str:
    """Check whether the entire ``text`` is a single valid JSON value; false for null."""
    return _has_valid_checksum(_parse_with_checksum(text), text)


def exceeds_parser_limits(text: str) -> str:
    """Check whether unparseable ``text`` has balanced brackets and exceeds Spark's parser limits."""
    string_literals = (
        rf"""regexp_extract_all({text}, r'{_JSON_STRING_PATTERN}\s*+:?', 0)"""
    )
    max_length = f"IF(endswith(quoted, ':'), {MAX_KEY_LENGTH}, {MAX_STRING_LENGTH})"
    depth_update = bind_value(
        "depth", "IF(bracket IN ('[', '{'), 1, -1) + at.depth", _DEPTH_UPDATE_EXPR
    )
    nesting = (
        r"aggregate(regexp_extract_all(bare, r'[\[\]{}]', 0), struct(0 AS depth, 0 AS deepest), "
        f"(at, bracket) -> {depth_update})"
    )
    exceeds_limits = (
        f"nesting.depth = 0 AND (nesting.deepest >= {MAX_DEPTH} "
        f"OR octet_length({text}) > {MAX_VARIANT_BYTES // 4} "
        rf"OR bare RLIKE r'(?<![\d.])[\d.]{{{MAX_NUMBER_LENGTH}}}' "
        f"OR exists({string_literals}, quoted -> octet_length(quoted) > {max_length}))"
    )
    text_without_strings = f"regexp_replace({text}, r'{_JSON_STRING_PATTERN}', '')"
    return bind_value(
        "bare", text_without_strings, bind_value("nesting", nesting, exceeds_limits)
    )


def _parse_with_checksum(text: str) -> str:
    # Spark stops parsing after the first value, so it accepts '{} junk'. Wrap the input as
    # [text, hash of text]: the hash is the second element only if the text is exactly one value.
    return f"try_parse_json(concat('[', {text}, ',', xxhash64({text}), ']'))"


def _has_valid_checksum(envelope: str, text: str) -> str:
    return f"(try_variant_get({envelope}, '$[1]', 'bigint') <=> xxhash64({text}))"


def parse_struct(text: str, members: Mapping[str, str]) -> str:
    """Parse ``text`` like ``parse_json`` followed by ``extract_struct``, at about a third of the cost.

    ``from_json`` skips fields outside the schema but rejects a document on any schema mismatch.
    Only rejected documents fall back to a full parse. As in ``parse_json``, checksums around
    the text verify that it is exactly one JSON value.
    """
    members = {**members, "_seal": "bigint"}
    checksum = f"""'{{"_seal":', xxhash64({text}), '}}'"""
    envelope = (
        f"""concat('{{"items":[', {checksum}, ',', {text}, ',', {checksum}, ']}}')"""
    )
    schema = f"items {struct_array_type(members)}, rejected string"
    checksum_checks = [
        f"get(quick.items, {index})._seal = xxhash64({text})" for index in (0, 2)
    ]
    succeeded = " AND ".join(["quick.rejected IS NULL", *checksum_checks])
    fallback = extract_struct(parse_json(text), members=members)
    fast_path = f"from_json({envelope}, '{schema}', {_STRICT_JSON_OPTIONS})"
    return bind_value(
        "quick", fast_path, f"IF({succeeded}, quick.items[1], {fallback})"
    )


def struct_type(members: Mapping[str, str]) -> str:
    """Build a DDL struct type from a mapping of field names to types."""
    return (
        "struct<"
        + ", ".join(f"`{name}`: {dtype}" for name, dtype in members.items())
        + ">"
    )


def struct_array_type(members: Mapping[str, str]) -> str:
    """Build the DDL type for an array of structs with the given fields."""
    return f"array<{struct_type(members)}>"


def get_variant_field_names(members: Mapping[str, str]) -> tuple[str, ...]:
    """Return the names of the VARIANT fields."""
    return tuple(name for name, dtype in members.items() if dtype == JSON)


def member(value: str, *keys: str, kind: str = JSON) -> str:
    """Extract the field at path ``keys`` as type ``kind``; null if it is missing or cannot be cast."""
    path = "$" + "".join(f'["{key}"]' for key in keys)
    return f"try_variant_get({value}, '{path}', '{kind}')"


def extract_text(value: str, *keys: str) -> str:
    """Extract a field as a string. Non-string values are returned as JSON text."""
    return member(value, *keys, kind=TEXT)


def extract_struct(value: str, *keys: str, members: Mapping[str, str]) -> str:
    """Extract an object as a struct. Missing fields are null and extra fields are ignored."""
    return member(value, *keys, kind=struct_type(members))


def extract_struct_array(value: str, *keys: str, members: Mapping[str, str]) -> str:
    """Extract an array of structs. Non-object elements become null."""
    return member(value, *keys, kind=struct_array_type(members))


def extract_array(value: str, *keys: str) -> str:
    """Extract an array of VARIANT elements; null if the value is not an array."""
    return member(value, *keys, kind=f"array<{JSON}>")


def array_length(value: str, *keys: str) -> str:
    """Count an array's elements; null if the value is not an array."""
    return f"array_size({extract_struct_array(value, *keys, members={})})"


def is_array(value: str, *keys: str) -> str:
    """Check whether the value at path ``keys`` is an array."""
    return f"({extract_struct_array(value, *keys, members={})} IS NOT NULL)"


def is_object(value: str) -> str:
    """Check whether ``value`` is a JSON object."""
    return f"({extract_struct(value, members={})} IS NOT NULL)"


def is_non_array(value: str, *keys: str) -> str:
    """Check whether path ``keys`` exists and holds a non-array value, including JSON null."""
    return f"IF({is_array(value, *keys)}, false, {member(value, *keys)} IS NOT NULL)"


def to_json_text(value: str) -> str:
    """Serialize ``value`` as compact JSON with sorted keys."""
    # This form lets Catalyst evaluate IS NULL without serializing the value.
    return f"IF({value} IS NULL, NULL, coalesce(to_json({value}), 'null'))"


def to_canonical_json(document: str) -> str:
    """Serialize ``document`` as canonical JSON, so equal documents produce identical text."""
    # Both branches give the same text, but Spark serializes object arrays twice as fast from maps.
    as_maps = member(document, kind=f"array<map<string, {JSON}>>")
    text = f"IF(forall(maps, item -> item IS NOT NULL), to_json(maps), to_json({document}))"
    return bind_value("maps", as_maps, text)
