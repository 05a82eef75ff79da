"""Schema evolution for lake tables whose source tables change over time.

Existing files are never rewritten. Each table records a merged schema; when reading with it,
Parquet fills missing columns with nulls and widens narrower numeric types.
"""

from __future__ import annotations

from pyspark.sql.types import StructField, StructType

from forecourt.functions.days import DAY_COLUMNS
from forecourt.sources.files import Location
from forecourt.sources.tables import INTEGER, SchemaMismatchError, can_widen_to


def recorded_schema(root: Location) -> StructType | None:
    """Return the latest merged schema of the table at ``root``, or None if none is recorded."""
    latest = max(
        (root / "_schemas").children(), key=lambda file: int(file.name), default=None
    )
    return latest and StructType.fromJson(latest.read_json())


def evolve_schema(root: Location, declared: StructType, incoming: StructType) -> None:
    """Record a schema compatible with both the existing files and the ``incoming`` schema.

    Raises :class:`SchemaMismatchError`, and records nothing, if a type change could lose data.
    A table with no files starts from its ``declared`` columns.
    """
    existing = recorded = recorded_schema(root)
    if existing is None and next(root.children(), None):
        existing = root.spark.read.option("mergeSchema", True).parquet(root.path).schema
    elif existing is None:
        incoming_fields = {field.name.lower(): field for field in incoming}
        existing = StructType(
            [incoming_fields.get(field.name, field) for field in declared]
        )
    merged = merge_schemas(existing, incoming)
    if merged != recorded:
        schema_folder = root / "_schemas"
        (schema_folder / str(len(list(schema_folder.children())))).write_json(
            merged.jsonValue()
        )


def merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    """Merge schemas case-insensitively: existing columns, then new ones, then the load day."""
    types = {
        old.name.lower(): old.dataType
        for old in existing
        if old.name not in DAY_COLUMNS
    }
    for name, dtype in ((new.name.lower(), new.dataType) for new in incoming):
        if name in DAY_COLUMNS:
            raise SchemaMismatchError(
                f"the column {name} would be taken for the load day"
            )
        if not can_widen_to(types.get(name, dtype), dtype):
            before = types[name].simpleString()
            after = dtype.simpleString()
            raise SchemaMismatchError(
                f"{name} cannot change from {before} to {after} without loss"
            )
        types[name] = dtype
    types |= dict.fromkeys(DAY_COLUMNS, INTEGER)
    return StructType([StructField(name, dtype) for name, dtype in types.items()])
