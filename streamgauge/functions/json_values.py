"""Schemaless JSON access, built on `from_json` so that it runs entirely in the JVM.

With a string schema, `from_json` keeps values of every type, but it has three limitations: it
ignores content after the first document, it doesn't distinguish "2" from 2, and it reformats
numbers by round-tripping them through a double. Preprocessing works around all three: the input is
wrapped in an envelope that is only valid around exactly one document, every JSON string is prefixed
with a space as a marker, and every number is quoted without that marker.

In this module, an *object* therefore maps encoded names to encoded *values*. Neither should be
persisted: extract a value with `get_field`, then call `kind`, `text` or a typed conversion on it.
If an object has duplicate keys, only one of their values is used.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_except,
    btrim,
    coalesce,
    col,
    concat,
    element_at,
    flatten,
    forall,
    from_json,
    isnotnull,
    lit,
    map_entries,
    map_from_arrays,
    map_keys,
    octet_length,
    regexp_count,
    regexp_replace,
    replace,
    sequence,
    size,
    struct,
    substr,
    to_json,
    transform,
    transform_keys,
    transform_values,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from streamgauge.functions import conversions

_STRING_MARKER = " "
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}

# Captures the text up to the next number outside a string, then the number if it is a JSON value.
_NEXT_NUMBER = (
    rf'\G((?:[^"\d-]+|"(?:[^"\\]+|\\.)*+")*+)({conversions.JSON_NUMBER})(?=\s*[,\]}}])'
)
_QUOTED_NUMBER = r'(?<=[:,\[])"(-?\d[\d.eE+-]*)"'

# Maps patterns for encoded strings, short integers and decimals (without quotes) to placeholders.
_CANONICAL_REPLACEMENTS = {
    rf'{_STRING_MARKER}(?:[^"\\]+|\\.)++': f"{_STRING_MARKER}x",
    r"-?\d{1,18}": "0",
    r"-?\d+\.\d+": "0.5",
}


def parse_object(document: Column | str, names: Iterable[str] | None = None) -> Column:
    """Parse exactly one JSON object, returning null for any other input.

    Passing `names` lets the parser skip other fields, but the result's fields can't be enumerated.
    """
    return _parse(document, _object_type(names), lambda content: content)


def parse_objects(document: Column | str, names: Iterable[str] | None = None) -> Column:
    """Parse exactly one JSON array containing only objects, returning null for any other input."""
    return _parse(
        document,
        ArrayType(_object_type(names)),
        lambda content: when(forall(content, isnotnull), content),
    )


def parse_elements(document: Column) -> Column:
    """Parse exactly one JSON array into its values, returning null for any other input."""
    return _parse(document, ArrayType(StringType()), lambda content: content)


def get_field(parsed: Column | str, name: Column | str) -> Column:
    """Look up a field by exact name, returning null if it is missing or JSON null."""
    parsed = col(parsed) if isinstance(parsed, str) else parsed
    return parsed[
        field_key(name) if isinstance(name, str) else concat(lit(_STRING_MARKER), name)
    ]


def field_names(parsed: Column | str, without: Iterable[str] = ()) -> Column:
    """Return the object's distinct field names, excluding those in `without`."""
    excluded = lit([field_key(name) for name in without]).cast("array<string>")
    return transform(array_except(map_keys(parsed), excluded), key_name)


def unique_fields(parsed: Column) -> Column:
    """Deduplicate the object's keys so that it can be exploded into keys and values."""
    keys = map_keys(parsed)
    distinct_keys = array_distinct(keys)
    deduped = map_from_arrays(
        distinct_keys, transform(distinct_keys, lambda key: parsed[key])
    )
    return when(size(distinct_keys) == size(keys), parsed).otherwise(deduped)


def field_key(name: str) -> str:
    """Encode a field name as its key in a parsed object."""
    return _STRING_MARKER + name


def key_name(key: Column | str) -> Column:
    """Decode a key of an exploded object to its field name."""
    return _strip_marker(key)


def flatten_fields(parsed: Column) -> Column:
    """Flatten the object's top-level and nested fields, at any depth, to an array of (key, value).

    Arrays aren't traversed. Each key is one string, cheap to group by; decode it with `key_path`.
    """

    def append_nested_fields(entries: Column) -> Column:
        objects = F.filter(entries, lambda entry: is_object(entry["value"]))
        return concat(entries, flatten(transform(objects, _nested_fields)))

    return _evaluate_once(map_entries(unique_fields(parsed)), append_nested_fields)


def key_path(key: Column) -> Column:
    """Decode a key from `flatten_fields` to an array of field names, outermost first."""
    return when(key.startswith(_STRING_MARKER), array(key_name(key))).otherwise(
        from_json(key, "array<string>")
    )


def nested(value: Column, names: Iterable[str] | None = None) -> Column:
    """Parse the value as a nested object, returning null for any other JSON type."""
    return from_json(when(is_object(value), value), _object_type(names))


def elements(value: Column) -> Column:
    """Return the elements of an array value, or null for any other JSON type."""
    return from_json(when(value.startswith("["), value), "array<string>")


def object_to_map(value: Column, convert_value: Callable[[Column], Column]) -> Column:
    """Convert an object to a map of field names to converted values. Other types return null."""
    by_name = transform_keys(
        _evaluate_once(nested(value), unique_fields), lambda key, _: key_name(key)
    )
    return transform_values(by_name, lambda _, field_value: convert_value(field_value))


def is_object(value: Column) -> Column:
    """Check whether the value is a JSON object, as opposed to a string that looks like one."""
    return value.startswith("{")


def is_string(value: Column) -> Column:
    """Check whether the value is a JSON string."""
    return value.startswith(_STRING_MARKER)


def is_filled(value: Column) -> Column:
    """Check whether the value is neither null nor an empty string."""
    return coalesce(value != _STRING_MARKER, lit(False))


def kind(value: Column) -> Column:
    """Return the JSON type: 'string', 'object', 'array', 'boolean' or 'number'; null for null."""
    return (
        when(is_string(value), "string")
        .when(is_object(value), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(value.isNotNull(), "number")
    )


def canonical_value(value: Column) -> Column:
    """Return a low-cardinality placeholder with the same fields, JSON types and numeric types."""
    normalized = value
    for pattern, placeholder in _CANONICAL_REPLACEMENTS.items():
        normalized = regexp_replace(normalized, f':"{pattern}"', f':"{placeholder}"')
    return (
        when(is_string(value) & is_filled(value), f"{_STRING_MARKER}x")
        .when(bare_bigint(value).isNotNull(), "0")
        .when(_is_number(value), "0.5")
        .when(is_object(value), normalized)
        .when(value.startswith("["), "[]")
        .otherwise(value)
    )


def bare_bigint(value: Column) -> Column:
    """Parse an unquoted integer that fits in 64 bits, returning null otherwise."""
    return when(_is_number(value) & ~value.contains("."), value.try_cast("bigint"))


def bare_double(value: Column) -> Column:
    """Parse an unquoted number within the range of a double, returning null otherwise."""
    number = value.try_cast("double")
    # The range check costs a second cast, and only exponents or hundreds of digits can overflow.
    cannot_overflow = (
        (octet_length(value) < 300) & ~value.contains("e") & ~value.contains("E")
    )
    finite_number = when(cannot_overflow, number).otherwise(
        conversions.finite_or_null(number)
    )
    return when(_is_number(value), finite_number)


def text(value: Column) -> Column:
    """Return a string's content, or compact JSON for other types, preserving number formatting."""
    # In compact JSON, only an opening or escaped quote can be followed by a space. Add an extra
    # space after escaped quotes first, then remove one space after every quote.
    unquoted = regexp_replace(value, _QUOTED_NUMBER, "$1")
    decoded = _replace_literal(
        _replace_literal(unquoted, '\\"', f'\\"{_STRING_MARKER}'),
        f'"{_STRING_MARKER}',
        '"',
    )
    return when(is_string(value), _strip_marker(value)).otherwise(decoded)


def to_json_text(value: Column) -> Column:
    """Serialize the value as JSON."""
    quoted = btrim(to_json(array(_strip_marker(value))), lit("[]"))
    return when(is_string(value), quoted).otherwise(text(value))


def convert(value: Column, type_name: str) -> Column:
    """Convert the value to timestamp, bigint, double, boolean, array or string; null on mismatch.

    Numbers may be quoted. Array elements are returned as strings, and any value converts to string.
    """
    if type_name == "string":
        return text(value)
    if type_name == "array":
        return transform(elements(value), text)
    if type_name == "boolean":
        return when(value.isin("true", "false"), value == "true")
    if type_name == "timestamp":
        return conversions.parse_iso_timestamp(value, _STRING_MARKER)
    parse_quoted, parse_unquoted = {
        "bigint": (conversions.bigint, bare_bigint),
        "double": (conversions.double, bare_double),
    }[type_name]
    return when(is_string(value), parse_quoted(value, _STRING_MARKER)).otherwise(
        parse_unquoted(value)
    )


def get_typed_field(
    parsed: Column | str, name: str, type_name: str = "string"
) -> Column:
    """Look up a field by exact name and convert it to `type_name`."""
    return convert(get_field(parsed, name), type_name)


def _nested_fields(outer: Column) -> Column:
    """Return all fields nested under one top-level entry, keyed by their JSON-encoded paths."""

    def make_node(parent_path: Column, entry: Column) -> Column:
        path = array_append(parent_path, key_name(entry["key"]))
        return struct(path.alias("path"), entry["value"].alias("value"))

    def get_children(parent: Column) -> Column:
        entries = map_entries(_evaluate_once(nested(parent["value"]), unique_fields))
        return transform(entries, lambda entry: make_node(parent["path"], entry))

    def expand_level(nodes: Column, depth: Column) -> Column:
        parents = F.filter(
            nodes, lambda n: (size(n["path"]) == depth) & is_object(n["value"])
        )
        has_nodes_at_depth = size(element_at(nodes, -1)["path"]) == depth
        expanded = concat(nodes, flatten(transform(parents, get_children)))
        return when(has_nodes_at_depth, expanded).otherwise(nodes)

    # The number of opening braces is an upper bound on the nesting depth.
    depths = sequence(lit(1), regexp_count(outer["value"], lit("[{]")))
    root = array(make_node(array(), outer))
    initial_nodes = root.cast("array<struct<path: array<string>, value: string>>")
    descendants = F.filter(
        aggregate(depths, initial_nodes, expand_level), lambda _, i: i > 0
    )
    return transform(
        descendants,
        lambda n: struct(to_json(n["path"]).alias("key"), n["value"].alias("value")),
    )


def _is_number(value: Column) -> Column:
    """Check for a leading minus sign or digit. The rest was validated during parsing."""
    return value.between("-", ":")


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once however often `func` references it."""
    return transform(array(value), func)[0]


def _strip_marker(encoded: Column | str) -> Column:
    return substr(encoded, lit(len(_STRING_MARKER) + 1))


def _replace_literal(text: Column | str, old: str, new: str) -> Column:
    return replace(text, lit(old), lit(new))


def _object_type(names: Iterable[str] | None) -> DataType:
    if names is None:
        return MapType(StringType(), StringType())
    return StructType([StructField(field_key(name), StringType()) for name in names])


def _parse(
    document: Column | str, schema: DataType, validate: Callable[[Column], Column]
) -> Column:
    # Insert a space after every quote. It is the string marker after an opening quote, harmless
    # whitespace after a closing quote, and is removed again after an escaped quote.
    marked = _replace_literal(
        _replace_literal(document, '"', f'"{_STRING_MARKER}'),
        f'\\"{_STRING_MARKER}',
        '\\"',
    )
    wrapped = concat(lit('{"content":['), marked, lit(',null],"closed":true}'))
    quoted = regexp_replace(wrapped, _NEXT_NUMBER, '$1"$2"')
    envelope_schema = (
        StructType()
        .add("content", ArrayType(schema))
        .add("closed", BooleanType())
        .add("broken", StringType())
    )

    def unwrap(envelope: Column) -> Column:
        is_valid = (
            envelope["broken"].isNull()
            & envelope["closed"]
            & (size(envelope["content"]) == 2)
        )
        return when(is_valid, validate(envelope["content"][0]))

    return _evaluate_once(
        from_json(quoted, envelope_schema, _STRICT_JSON_OPTIONS), unwrap
    )
