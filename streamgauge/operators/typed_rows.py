"""Convert parsed JSON lines to the typed columns of a tracked schema."""

import json
from collections import defaultdict
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    col,
    concat,
    concat_ws,
    expr,
    flatten,
    from_json,
    lit,
    map_keys,
    struct,
    transform,
    when,
    zip_with,
)

from streamgauge.functions import json_values
from streamgauge.operators.tracked_schema import (
    RESCUED,
    RESCUED_TYPE,
    Path,
    TrackedSchema,
)

# Schemas with up to this many fields use one expression per field, which benefits from codegen.
# Wider schemas would be slow to plan that way, so they use higher-order functions instead.
MAX_UNROLLED_FIELDS = 64


class _FieldGroup(NamedTuple):
    """Fields of the same depth and type, held in two temporary array columns (raw and typed)."""

    depth: int
    type: str

    @property
    def sent(self) -> str:
        return f"_sent_{self.type}_{self.depth}"

    @property
    def typed(self) -> str:
        return f"_typed_{self.type}_{self.depth}"

    def convert(self, value: Column) -> Column:
        if self.type == "struct":
            return json_values.nested(value)
        return json_values.convert(value, self.type)


_ROOT_GROUP = _FieldGroup(0, "struct")


class RowConverter:
    """Converts the `record` column of parsed lines to typed columns, one field group at a time."""

    def __init__(self, schema: TrackedSchema):
        self.schema = schema
        self._members: dict[_FieldGroup, list[Path]] = defaultdict(
            list, {_ROOT_GROUP: [()]}
        )
        for field in schema.fields:
            self._members[_FieldGroup(len(field.path), field.type)].append(field.path)
        self._positions = {
            path: position
            for paths in self._members.values()
            for position, path in enumerate(paths)
        }
        self._field_groups = sorted(self._members.keys() - {_ROOT_GROUP})
        self._is_unrolled = len(schema.fields) <= MAX_UNROLLED_FIELDS

    def prepared(self, df: DataFrame) -> DataFrame:
        """Add the temporary columns that `columns` and `unknown_fields` depend on."""
        df = df.withColumn(_ROOT_GROUP.typed, array("record"))
        for group in self._field_groups:
            df = df.withColumn(group.sent, self._sent_values(group))
            df = df.withColumn(group.typed, self._typed_values(group))
        return df

    def columns(self) -> list[Column]:
        """Return the output columns, with the rescued data column last."""
        non_string_groups = [
            group for group in self._field_groups if group.type != "string"
        ]
        empty_array = array().cast(RESCUED_TYPE)
        mismatches = concat(empty_array, *map(self._misfits, non_string_groups))
        rescued = transform(
            F.filter(mismatches, lambda entry: entry["value"].isNotNull()),
            lambda entry: _path_value_struct(
                entry["path"], json_values.to_json_text(entry["value"])
            ),
        )
        if self._is_unrolled:
            has_mismatch = reduce(
                or_, map(self._has_misfit, non_string_groups), lit(False)
            )
            rescued = when(has_mismatch, rescued).otherwise(empty_array)
        return [*self._columns_below(()), rescued.alias(RESCUED)]

    def unknown_fields(self) -> Column:
        """Return the dotted paths of all fields, at any depth, that aren't in the schema."""
        struct_groups = (group for group in self._members if group.type == "struct")
        return flatten(array_compact(concat(*map(self._unknown_inside, struct_groups))))

    def _sent_values(self, group: _FieldGroup) -> Column:
        parents = col(_FieldGroup(group.depth - 1, "struct").typed)
        field_refs = [
            {
                "parent": self._positions[path[:-1]],
                "key": json_values.field_key(path[-1]),
            }
            for path in self._members[group]
        ]
        if self._is_unrolled:
            return array(*(parents[ref["parent"]][ref["key"]] for ref in field_refs))
        return transform(
            _array_literal(field_refs, "struct<parent: int, key: string>"),
            lambda ref: parents[ref["parent"]][ref["key"]],
        )

    def _typed_values(self, group: _FieldGroup) -> Column:
        if not self._is_unrolled:
            return transform(group.sent, group.convert)
        raw_values = col(group.sent)
        return array(
            *(group.convert(raw_values[i]) for i in range(len(self._members[group])))
        )

    def _has_misfit(self, group: _FieldGroup) -> Column:
        positions = range(len(self._members[group]))
        checks = (
            f"isnotnull({group.sent}[{i}]) and isnull({group.typed}[{i}])"
            for i in positions
        )
        return expr(" or ".join(checks))

    def _misfits(self, group: _FieldGroup) -> Column:
        paths = _array_literal(
            [".".join(path) for path in self._members[group]], "string"
        )

        def rescue_if_cast_failed(value: Column, position: Column) -> Column:
            cast_failed = value.isNotNull() & col(group.typed)[position].isNull()
            return when(cast_failed, _path_value_struct(paths[position], value))

        return transform(group.sent, rescue_if_cast_failed)

    def _unknown_inside(self, group: _FieldGroup) -> Column:
        struct_specs = [
            {
                "path": path,
                "keys": [
                    json_values.field_key(field.path[-1])
                    for field in self.schema.below(path)
                ],
            }
            for path in self._members[group]
        ]

        def find_unknown_paths(parsed: Column, spec: Column) -> Column:
            return transform(
                array_except(map_keys(parsed), spec["keys"]),
                lambda key: concat_ws(".", spec["path"], json_values.key_name(key)),
            )

        specs = _array_literal(
            struct_specs, "struct<path: array<string>, keys: array<string>>"
        )
        return zip_with(group.typed, specs, find_unknown_paths)

    def _columns_below(self, parent: Path) -> list[Column]:
        columns = []
        for field in self.schema.stored_below(parent):
            group = _FieldGroup(len(field.path), field.type)
            value = col(group.typed)[self._positions[field.path]]
            if field.type == "struct":
                value = when(
                    value.isNotNull(), struct(*self._columns_below(field.path))
                )
            columns.append(value.alias(field.column))
        return columns


def _path_value_struct(path: Column, value: Column) -> Column:
    return struct(path.alias("path"), value.alias("value"))


def _array_literal(elements: list, element_type: str) -> Column:
    """Build an array literal that is sent to the JVM as one JSON string, regardless of length."""
    return from_json(lit(json.dumps(elements)), f"array<{element_type}>")
