"""Typed scans of the farm tables from Parquet extracts or a JDBC database.

Every report starts here: each table is read once, its source names are mapped to ours
(see ``furrow.sources.schemas``), it is checked against the declared schema and cast to the
declared types. No row is dropped, repaired or de-duplicated at the scan; text stays as stored.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.sources.schemas import (
    ID_COLUMNS,
    SCHEMAS,
    SOURCE_COLUMN_NAMES,
    SOURCE_TABLE_NAMES,
    TABLE_NAMES,
    check_compatible,
)


@dataclass(frozen=True)
class ParquetSource:
    """A folder of Parquet extracts, one ``<table>.parquet`` file or folder per table."""

    path: str
    suffix: str = ".parquet"

    def location(self, name: str) -> str:
        return f"{self.path.rstrip('/')}/{name}{self.suffix}"


@dataclass(frozen=True)
class JdbcSource:
    """A relational database reached over JDBC.

    ``url`` and ``properties`` (user, password, driver, ...) come from the caller; nothing is
    built in. Tables listed in ``partitioned`` are read in ``num_partitions`` parallel ranges of
    their id column; ``table_names`` overrides the source table name per table.
    """

    url: str
    properties: dict = field(default_factory=dict)
    num_partitions: int = 8
    partitioned: tuple[str, ...] = ("event_lines", "farm_events", "land_prep_batches", "company_map")
    table_names: dict = field(default_factory=dict)

    def source_name(self, table: str) -> str:
        return self.table_names.get(table, SOURCE_TABLE_NAMES.get(table, table))


@dataclass(frozen=True)
class FarmTables:
    """The seven farm tables, typed and under our names, and the land surveys where a job needs them."""

    event_lines: DataFrame
    farm_events: DataFrame
    company_map: DataFrame
    farm_blocks: DataFrame
    crops: DataFrame
    crops_yield_project: DataFrame
    land_prep_batches: DataFrame
    land_surveys: DataFrame | None = None

    def items(self):
        return [(name, getattr(self, name)) for name in TABLE_NAMES]

    def replace(self, **tables: DataFrame) -> "FarmTables":
        return replace(self, **tables)


def conform(df: DataFrame, table: str) -> DataFrame:
    """Map source column names to ours, check the schema and cast to the declared types."""
    for ours, theirs in SOURCE_COLUMN_NAMES.get(table, {}).items():
        if ours not in df.columns and theirs in df.columns:
            df = df.withColumnRenamed(theirs, ours)
    check_compatible(table, df.schema)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[table].fields])


def _read_parquet(spark: SparkSession, source: ParquetSource, table: str) -> DataFrame:
    names = [table] + ([SOURCE_TABLE_NAMES[table]] if table in SOURCE_TABLE_NAMES else [])
    last_error = None
    for name in names:
        try:
            df = spark.read.parquet(source.location(name))
        except AnalysisException as error:
            last_error = error
            continue
        try:
            return conform(df, table)
        except ValueError as error:
            last_error = error
    raise ValueError(f"no usable extract for table {table} under {source.path}: {last_error}")


def _jdbc_reader(spark: SparkSession, source: JdbcSource):
    reader = spark.read.format("jdbc").option("url", source.url)
    for key, value in source.properties.items():
        reader = reader.option(key, value)
    return reader


def _read_jdbc(spark: SparkSession, source: JdbcSource, table: str) -> DataFrame:
    name = source.source_name(table)
    reader = _jdbc_reader(spark, source)
    id_column = ID_COLUMNS[table]
    if table in source.partitioned and source.num_partitions > 1:
        # The id range is one small row computed by the database; the read is then split into
        # parallel ranges of the id so that no single task pulls a large table.
        bounds = (
            _jdbc_reader(spark, source)
            .option("query", f"SELECT MIN({id_column}) AS lo, MAX({id_column}) AS hi FROM {name}")
            .load()
            .first()
        )
        if bounds is not None and bounds["lo"] is not None:
            reader = (
                reader.option("partitionColumn", id_column)
                .option("lowerBound", str(bounds["lo"]))
                .option("upperBound", str(bounds["hi"]))
                .option("numPartitions", str(source.num_partitions))
            )
    return conform(reader.option("dbtable", name).load(), table)


def scan_table(spark: SparkSession, source, table: str) -> DataFrame:
    """Read one farm table from ``source`` (a ``ParquetSource``, ``JdbcSource`` or folder path)."""
    if isinstance(source, str):
        source = ParquetSource(source)
    if isinstance(source, ParquetSource):
        return _read_parquet(spark, source, table)
    if isinstance(source, JdbcSource):
        return _read_jdbc(spark, source, table)
    raise TypeError(f"unsupported source {source!r}")


def scan_tables(spark: SparkSession, source, surveys: bool = False) -> FarmTables:
    """Read all seven farm tables from ``source``, typed and renamed; with ``surveys``, the land surveys too."""
    if isinstance(source, FarmTables):
        return source
    names = [*TABLE_NAMES, "land_surveys"] if surveys else TABLE_NAMES
    return FarmTables(**{name: scan_table(spark, source, name) for name in names})


def scan_query(spark: SparkSession, source, statement: str) -> DataFrame:
    """Have the source evaluate ``statement`` and return its rows with named columns.

    A JDBC source runs the statement in the database (``query`` option); for Parquet extracts
    the typed tables are registered as temporary views under our names and Spark runs it.
    """
    if isinstance(source, str):
        source = ParquetSource(source)
    if isinstance(source, JdbcSource):
        return _jdbc_reader(spark, source).option("query", statement).load()
    tables = scan_tables(spark, source)
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement)
