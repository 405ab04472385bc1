"""Typed accessors for JSON stored in VARIANT columns. A type mismatch returns null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    concat_ws,
    exists,
    length,
    lit,
    raise_error,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    sequence,
    struct,
    substring_index,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

# Spark decodes variant strings with the JVM's default charset; this probe checks that it is UTF-8.
_CHARSET_PROBE = "é"

# Size limits at which Spark's parser may reject valid JSON.
_MAX_DEPTH = 999
_MAX_DIGITS = 1_000
_MAX_KEY_LENGTH = 50_000
_MAX_TEXT_LENGTH = 16_000_000
# The RFC 8259 grammar, for text in which every string literal has been replaced with "".
_STRING = r'''"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'''
_SPACE = r"[ \t\n\r]*+"
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_SCALAR = f'{_SPACE}(?:""|{_NUMBER}|true|false|null){_SPACE}'
_MEMBER = f'{_SPACE}""{_SPACE}:{_SCALAR}'
_FLAT_ARRAY = rf"\[(?:{_SCALAR}(?:,{_SCALAR})*+|{_SPACE})]"
_FLAT_OBJECT = rf"\{{(?:{_MEMBER}(?:,{_MEMBER})*+|{_SPACE})}}"
_FLAT_CONTAINER = f"{_FLAT_ARRAY}|{_FLAT_OBJECT}"


def parse_json_strict(text: Column, source: Column | None = None) -> Column:
    """Parse exactly one JSON value with no duplicate keys into a variant; otherwise return null.

    ``try_parse_json`` ignores trailing content, so the text is wrapped in an array with its own
    hash as a sentinel. The sentinel is the second element only if the text is one complete value.

    Valid JSON is never treated as invalid. If it exceeds Spark's parser limits, such as a thousand
    digits in a number or a thousand nesting levels, the job fails with an error naming ``source``.
    """
    sentinel = xxhash64(text)
    suffix = lit(f',"{_CHARSET_PROBE}"]')
    wrapped = try_parse_json(concat(lit("["), text, lit(","), sentinel, suffix))
    has_sentinel = try_variant_get(wrapped, "$[1]", "bigint") == sentinel
    is_utf8 = try_variant_get(wrapped, "$[2]", "string") == _CHARSET_PROBE
    charset_error = raise_error(
        "JSON text would be garbled: run Java with -Dfile.encoding=UTF-8"
    )
    message = concat_ws(
        " in ", lit("valid JSON is beyond the parser's limits"), lit(source)
    )
    parsed = when(is_utf8, get_element(wrapped, 0)).otherwise(charset_error)
    return when(has_sentinel, parsed).when(
        _is_valid_but_too_large(text), raise_error(message)
    )


def get_field(value: Column, key: str) -> Column:
    """Return the object field with this exact key, which may contain spaces, dots or slashes."""
    quote = "'" if '"' in key else '"'
    return try_variant_get(value, f"$[{quote}{key}{quote}]", "variant")


def get_element(value: Column, index: int) -> Column:
    """Return the array element at a zero-based index."""
    return try_variant_get(value, f"$[{index}]", "variant")


def as_array(value: Column) -> Column:
    """Cast a JSON array to an array of variants."""
    return value.try_cast("array<variant>")


def as_map(value: Column) -> Column:
    """Cast a JSON object to a map from key to variant."""
    return value.try_cast("map<string,variant>")


def ensure_array(value: Column) -> Column:
    """Return an array of variants, wrapping a non-array value in a single-element array."""
    return coalesce(as_array(value), array(value))


def as_string(value: Column) -> Column:
    """Decode a JSON string. A plain cast would also stringify numbers and arrays."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def json_type(value: Column) -> Column:
    """Return 'string', 'number', 'boolean', 'array', 'object' or 'null'; null if missing."""
    type_name = substring_index(schema_of_variant(value), "<", 1)
    return (
        when(type_name == "STRING", "string")
        .when(type_name == "ARRAY", "array")
        .when(type_name == "OBJECT", "object")
        .when(type_name == "BOOLEAN", "boolean")
        .when(type_name == "VOID", "null")
        .when(type_name.isNotNull(), "number")
    )


def to_json_object(*columns: Column | str) -> Column:
    """Serialize the columns as a JSON object, omitting null fields."""
    return to_json(struct(*columns), {"ignoreNullFields": "true"})


def _is_valid_but_too_large(text: Column) -> Column:
    """Detect valid JSON beyond the parser limits by repeatedly collapsing innermost containers."""

    def make_state(remaining: Column, depth: Column) -> Column:
        return struct(remaining.alias("rest"), depth.alias("depth"))

    def collapse_innermost(state: Column, _: Column) -> Column:
        remaining = state["rest"]
        next_state = make_state(
            regexp_replace(remaining, _FLAT_CONTAINER, " null "), state["depth"] + 1
        )
        is_scalar = remaining.rlike(rf"\A{_SCALAR}\z")
        return when(is_scalar, state).when(remaining.rlike(_FLAT_CONTAINER), next_state)

    masked_text = regexp_replace(text, _STRING, '""')
    strings = regexp_extract_all(text, lit(_STRING), 0)
    is_too_long = (
        (length(text) > _MAX_TEXT_LENGTH)
        | masked_text.rlike(f"[-+.eE0-9]{{{_MAX_DIGITS}}}")
        | exists(strings, lambda string: length(string) > _MAX_KEY_LENGTH)
    )
    passes = sequence(lit(0), regexp_count(masked_text, lit(r"[\[{]")))
    depth = aggregate(passes, make_state(masked_text, lit(0)), collapse_innermost)[
        "depth"
    ]
    return depth > when(is_too_long, -1).otherwise(_MAX_DEPTH)
