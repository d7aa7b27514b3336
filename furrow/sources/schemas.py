"""Declared schemas of the farm tables and the source-name mapping.

The operational database uses a few names that differ from ours. They are mapped once, at the
scan, so that no report ever sees the source spelling:

- table ``events`` is ``farm_events`` (so it never shadows unrelated ``events`` tables), and its
  ``block_id`` is ``partition_id``, because it points at ``company_map.id``, not at a block;
- table ``blocks`` is ``farm_blocks``;
- ``company_map.partion_name`` is ``partition_name``;
- ``event_lines.total_yeild`` is ``total_yield``.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

SCHEMAS: dict[str, T.StructType] = {
    "event_lines": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("event_id", T.LongType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("action_type", T.StringType()),
        T.StructField("total_yield", MONEY),
        T.StructField("is_active", T.IntegerType()),
        T.StructField("recorded_at", T.TimestampNTZType()),
        T.StructField("notes", T.StringType()),
    ]),
    "farm_events": T.StructType([
        T.StructField("event_id", T.LongType()),
        T.StructField("partition_id", T.LongType()),
        T.StructField("crop_id", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]),
    "company_map": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("block_id", T.LongType()),
        T.StructField("partition_name", T.StringType()),
        T.StructField("area", MONEY),
    ]),
    "farm_blocks": T.StructType([
        T.StructField("block_id", T.LongType()),
        T.StructField("block_name", T.StringType()),
    ]),
    "crops": T.StructType([
        T.StructField("crop_id", T.LongType()),
        T.StructField("crop", T.StringType()),
        T.StructField("color_code", T.StringType()),
        T.StructField("is_active", T.IntegerType()),
    ]),
    "crops_yield_project": T.StructType([
        T.StructField("project_id", T.LongType()),
        T.StructField("crop_id", T.LongType()),
        T.StructField("season_year", T.IntegerType()),
        T.StructField("projected_yield", MONEY),
        T.StructField("created_at", T.TimestampNTZType()),
    ]),
    "land_prep_batches": T.StructType([
        T.StructField("batch_id", T.LongType()),
        T.StructField("event_id", T.LongType()),
        T.StructField("ready_for_planting", T.IntegerType()),
        T.StructField("prepared_on", T.DateType()),
    ]),
    "land_surveys": T.StructType([
        T.StructField("survey_id", T.LongType()),
        T.StructField("event_id", T.LongType()),
        T.StructField("surveyed_on", T.DateType()),
        T.StructField("weed_cover", T.DoubleType()),
        T.StructField("soil_moisture", T.DoubleType()),
        T.StructField("ground", T.StringType()),
    ]),
}

# The tables every farm has. Land surveys are read only by the jobs that use them.
TABLE_NAMES: tuple[str, ...] = tuple(name for name in SCHEMAS if name != "land_surveys")

# Source spelling of each table, where it differs from ours.
SOURCE_TABLE_NAMES = {"farm_events": "events", "farm_blocks": "blocks"}

# Source spelling of columns, per table: ours -> theirs.
SOURCE_COLUMN_NAMES = {
    "farm_events": {"partition_id": "block_id"},
    "company_map": {"partition_name": "partion_name"},
    "event_lines": {"total_yield": "total_yeild"},
}

# Column holding each table's id, used to split large JDBC reads into parallel ranges.
ID_COLUMNS = {
    "event_lines": "line_id",
    "farm_events": "event_id",
    "company_map": "id",
    "farm_blocks": "block_id",
    "crops": "crop_id",
    "crops_yield_project": "project_id",
    "land_prep_batches": "batch_id",
    "land_surveys": "survey_id",
}


def _kind(data_type: T.DataType) -> str:
    if isinstance(data_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return "integral"
    if isinstance(data_type, (T.DecimalType, T.FloatType, T.DoubleType)):
        return "numeric"
    if isinstance(data_type, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return "temporal"
    if isinstance(data_type, (T.StringType, T.VarcharType, T.CharType)):
        return "text"
    if isinstance(data_type, T.NullType):
        return "null"
    return data_type.simpleString()


# Source kinds each declared kind may be cast from without changing meaning.
_COMPATIBLE = {
    "integral": {"integral", "null"},
    "numeric": {"integral", "numeric", "null"},
    "temporal": {"temporal", "null"},
    "text": {"text", "null"},
}


def check_compatible(table: str, source_schema: T.StructType) -> None:
    """Raise ``ValueError`` when a table lacks a declared column or holds an incompatible type."""
    declared = SCHEMAS[table]
    present = {f.name: f.dataType for f in source_schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in present:
            problems.append(f"missing column {field.name}")
            continue
        want = _kind(field.dataType)
        got = _kind(present[field.name])
        if got not in _COMPATIBLE[want]:
            problems.append(f"{field.name} is {present[field.name].simpleString()}, expected {field.dataType.simpleString()}")
    if problems:
        raise ValueError(f"table {table} does not match its declared schema: " + "; ".join(problems))
