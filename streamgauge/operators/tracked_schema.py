"""A versioned schema inferred from JSON lines, with additive-only schema evolution."""

import json
from collections import defaultdict
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_join,
    col,
    desc,
    from_json,
    lit,
    size,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from streamgauge.functions.conventions import exact_column, unique_column_name
from streamgauge.operators.json_profile import common_type, infer_path_types
from streamgauge.storage.history import VersionHistory

# The rescued data column: (path, JSON text) pairs for values that don't match the schema.
RESCUED = "_rescued"
RESCUED_TYPE = ArrayType(StructType().add("path", "string").add("value", "string"))

# The schema is held in memory and would grow without bound if a producer used ids as field names.
MAX_FIELDS = 50_000

Path = tuple[str, ...]

_LEAF_TYPES = {
    "string": StringType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "timestamp": TimestampType(),
    "array": ArrayType(StringType()),
}


class TooManyFieldsError(ValueError):
    """Raised when the schema would exceed `MAX_FIELDS`. None of the input lines are loaded."""


@dataclass(frozen=True)
class TrackedField:
    """A JSON field's path, type and column name, which matches the field name where possible."""

    path: Path
    type: str
    column: str


@dataclass(frozen=True)
class TrackedSchema:
    """Fields in discovery order. A field's type and column name never change."""

    fields: tuple[TrackedField, ...] = ()

    @classmethod
    def load(
        cls, history: VersionHistory, version: int | None = None
    ) -> "TrackedSchema":
        """Load a stored version (the latest by default), or an empty schema if there is none."""
        version = version or history.latest_version()
        items = history.read(version) if version else []
        fields = (
            TrackedField(tuple(item["path"]), item["type"], item["column"])
            for item in items
        )
        return cls(tuple(fields))

    def save(self, history: VersionHistory) -> None:
        """Store this schema as the next version."""
        history.publish(
            history.latest_version() + 1, [vars(field) for field in self.fields]
        )

    @property
    def types(self) -> dict[Path, str]:
        """Mapping of field path to type, as accepted by `with_fields`."""
        return {field.path: field.type for field in self.fields}

    def widened(
        self, lines: DataFrame, hints: Mapping[str, str], reserved: Collection[str] = ()
    ) -> "TrackedSchema":
        """Return this schema extended with new fields, inferred in one full pass over `lines`.

        `hints` overrides types by dotted path, for fields where inference would be wrong.
        """
        known_paths = from_json(
            lit(json.dumps(list(self.types))), "array<array<string>>"
        )
        is_hinted = array_join("path", ".").isin(*hints)
        new_fields = (
            infer_path_types(lines)
            .filter(~array_contains(known_paths, col("path")))
            .orderBy(size("path"), ~is_hinted, desc("lines_present"), "path")
            .select("path", common_type(col("types")))
            .take(MAX_FIELDS + 1)
        )
        if len(self.fields) + len(new_fields) > MAX_FIELDS:
            raise TooManyFieldsError(
                f"more than {MAX_FIELDS} fields, such as {new_fields[-1].path}"
            )
        types = {
            tuple(path): hints.get(".".join(path), inferred)
            for path, inferred in new_fields
        }
        return self.with_fields(types, reserved)

    def with_fields(
        self, types: Mapping[Path, str], reserved: Collection[str] = ()
    ) -> "TrackedSchema":
        """Return this schema extended with the given fields, avoiding `reserved` column names.

        Parents must precede their children in `types`.
        """
        by_path = {field.path: field for field in self.fields}
        used_names = defaultdict(
            set, {(): {name.lower() for name in (RESCUED, *reserved)}}
        )
        for field in self.fields:
            used_names[field.path[:-1]].add(field.column.lower())
        for path, type_name in types.items():
            # Spark can write an ORC column with a backtick in its name, but can't read it back.
            parent = path[:-1]
            column = path[-1].replace("`", "_")
            has_valid_parent = not parent or (
                parent in by_path and by_path[parent].type == "struct"
            )
            if path not in by_path and has_valid_parent:
                if not column or column.lower() in used_names[parent]:
                    column = unique_column_name(column, used_names[parent])
                used_names[parent].add(column.lower())
                by_path[path] = TrackedField(path, type_name, column)
        return TrackedSchema(tuple(by_path.values()))

    def below(self, parent: Path) -> list[TrackedField]:
        """Return the direct child fields of `parent`. The empty path is the root object."""
        return self._children.get(parent, [])

    def stored_below(self, parent: Path) -> list[TrackedField]:
        """Return the child fields of `parent`, except empty structs, which Parquet can't store."""
        return [
            field
            for field in self.below(parent)
            if field.type != "struct" or self.stored_below(field.path)
        ]

    def struct(self, leading_fields: StructType) -> StructType:
        """Build the table schema: leading fields, tracked fields, then the rescued data column."""
        rescued = StructField(RESCUED, RESCUED_TYPE)
        return StructType([*leading_fields, *self._struct_below(()), rescued])

    def stored_value(self, dotted_path: str, type_name: str) -> Column:
        """Return the table column for a field, or a typed null if it isn't in the schema."""
        by_path = {field.path: field for field in self.fields}
        path = tuple(dotted_path.split("."))
        if path not in by_path:
            return lit(None).cast(type_name)
        value = exact_column(by_path[path[:1]].column)
        for depth in range(2, len(path) + 1):
            value = value[by_path[path[:depth]].column]
        return value

    @cached_property
    def _children(self) -> dict[Path, list[TrackedField]]:
        children = defaultdict(list)
        for field in self.fields:
            children[field.path[:-1]].append(field)
        return children

    def _struct_below(self, parent: Path) -> StructType:
        struct = StructType()
        for field in self.stored_below(parent):
            is_leaf = field.type != "struct"
            data_type = (
                _LEAF_TYPES[field.type] if is_leaf else self._struct_below(field.path)
            )
            struct.add(field.column, data_type)
        return struct
