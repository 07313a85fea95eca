"""Tests that schemaless JSON access matches Python's JSON parser."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, size

from streamgauge.functions import json_values
from streamgauge.operators.json_lines import (
    explode_nested_fields,
    explode_fields,
    parse_object_lines,
)
from tests.support import plain
from tests.support.awkward import (
    MIXED_TYPE_VALUES,
    INVALID_TIMESTAMP_STRINGS,
    MALFORMED_JSON,
    TEXTS,
    TIMESTAMP_STRINGS,
)
from tests.support.compare import assert_same_rows, collect_sorted_tuples
from tests.support.rows import frame, make_trip_line

JSON_TYPE_NAMES = {
    str: "string",
    dict: "object",
    list: "array",
    bool: "boolean",
    type(None): None,
}

tricky_text = st.text(alphabet=' "\\/{}[],:.a1\n\té🐢', max_size=5)
any_json_value = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats(-1e9, 1e9) | tricky_text,
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(tricky_text, inner, max_size=3),
    max_leaves=6,
)
json_object_lists = st.lists(
    st.dictionaries(tricky_text, any_json_value, max_size=3), min_size=10
)


def make_lines_df(spark, bodies):
    return frame(
        spark,
        "trip_lines",
        [make_trip_line(*indexed_body) for indexed_body in enumerate(bodies)],
    )


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(objects=json_object_lists)
def test_round_trip_preserves_values_and_json_types(spark, objects):
    value = col("value")
    fields_df = explode_fields(
        parse_object_lines(make_lines_df(spark, objects)), "line_id"
    )
    rebuilt = [{} for _ in objects]
    serialized_df = fields_df.select(
        "line_id", "name", json_values.kind(value), json_values.to_json_text(value)
    )
    for line_id, name, json_type, text in serialized_df.collect():
        rebuilt[line_id][name] = json.loads(text or "null")
        assert json_type == JSON_TYPE_NAMES.get(type(objects[line_id][name]), "number")
    assert rebuilt == objects


def test_accepts_only_lines_with_exactly_one_json_object(spark):
    # The malformed lines are synthetic; the last two try to close the wrapper the parser adds.
    bodies = [
        "{}",
        ' {"a": 1}\r',
        *MALFORMED_JSON,
        '{},null],"closed":true}',
        "{},null",
    ]
    assert collect_sorted_tuples(
        parse_object_lines(make_lines_df(spark, bodies)).select("line_id")
    ) == [(0,), (1,)]


def test_parse_objects_accepts_only_arrays_of_objects(spark):
    lines_df = make_lines_df(spark, ["[]", '[{}, {"a": [1]}]', "{}", *MALFORMED_JSON])
    parsed_df = lines_df.withColumn(
        "objects", json_values.parse_objects("body")
    ).dropna()
    assert collect_sorted_tuples(parsed_df.select("line_id", size("objects"))) == [
        (0, 0),
        (1, 2),
    ]


def test_type_conversions_match_reference_implementation(spark):
    boundary_values = [2**63 - 1, -(2**63), 10**400, "-0", 1741082400.5, -2e7, 0.0005]
    values = [
        *MIXED_TYPE_VALUES,
        *TEXTS,
        *TIMESTAMP_STRINGS,
        *INVALID_TIMESTAMP_STRINGS,
        *boundary_values,
    ]
    converters = (plain.bigint, plain.double, plain.timestamp, plain.text)
    converted_df = parse_object_lines(
        make_lines_df(spark, [{"v": value} for value in values])
    ).select(
        "line_id",
        *(
            json_values.get_typed_field("record", "v", type_name).alias(type_name)
            for type_name in ("bigint", "double", "timestamp", "string")
        ),
    )
    expected = [
        (line_id, *(convert(value) for convert in converters))
        for line_id, value in enumerate(values)
    ]
    assert_same_rows(converted_df, expected)


def test_integer_in_scientific_notation_converts_to_double_but_not_bigint(spark):
    parsed_df = parse_object_lines(make_lines_df(spark, ['{"v": 9e18}']))
    type_names = ("bigint", "double", "string")
    as_bigint, as_double, text = parsed_df.select(
        *(
            json_values.get_typed_field("record", "v", type_name)
            for type_name in type_names
        )
    ).first()
    assert (as_bigint, as_double, json.loads(text)) == (None, 9e18, 9e18)


def test_value_that_overflows_double_keeps_number_type(spark):
    value = json_values.get_field("record", "v")
    parsed_df = parse_object_lines(make_lines_df(spark, ['{"v": -1e999}']))
    json_type, as_double, text = parsed_df.select(
        json_values.kind(value),
        json_values.convert(value, "double"),
        json_values.to_json_text(value),
    ).first()
    assert (json_type, as_double, json.loads(text)) == ("number", None, float("-inf"))


def test_number_read_as_string_preserves_original_formatting(spark):
    literals = [
        "1.10",
        "12345678901234567890.5",
        "1e400",
        "-0",
        "2E+3",
        '[1.50,"2.50",{"3":-4e0}]',
    ]
    parsed_df = parse_object_lines(
        make_lines_df(spark, [f'{{"7 \\" 8,": 9, "v": {text} }}' for text in literals])
    )
    strings_df = parsed_df.select("line_id", json_values.get_typed_field("record", "v"))
    assert collect_sorted_tuples(strings_df) == list(enumerate(literals))


def test_rejects_malformed_numbers_and_numeric_keys(spark):
    bodies = [
        "{1: 2}",
        *(f'{{"a": {text}}}' for text in ("1.", "-", "1e", "1 2", "+1", "1.2.3")),
    ]
    assert parse_object_lines(make_lines_df(spark, bodies)).isEmpty()


def test_parses_long_string_with_many_escapes(spark):
    body = {"note": '"1,\\' * 100_000, "v": 2.5}
    parsed_df = parse_object_lines(make_lines_df(spark, [body]))
    assert parsed_df.select(
        *(json_values.get_typed_field("record", name) for name in body)
    ).first() == (
        body["note"],
        "2.5",
    )


def test_duplicate_keys_produce_one_field(spark):
    fields_df = explode_fields(
        parse_object_lines(make_lines_df(spark, ['{"a": 1, "a": 2, "A": 3}']))
    )
    assert collect_sorted_tuples(fields_df.select("name")) == [("A",), ("a",)]


def test_explode_nested_fields_recurses_into_objects_but_not_arrays_or_strings(spark):
    body = {
        "a": {"b": {"c": {"d": None}}, "e": "{}"},
        "a.b": 1,
        "list": [{"hidden": 1}],
    }
    fields_df = explode_nested_fields(parse_object_lines(make_lines_df(spark, [body])))
    paths = [
        path for (path,) in fields_df.select(json_values.key_path(col("key"))).collect()
    ]
    assert sorted(map("/".join, paths)) == [
        "a",
        "a.b",
        "a/b",
        "a/b/c",
        "a/b/c/d",
        "a/e",
        "list",
    ]
