"""Readers for the input tables shared by all jobs."""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, lit, unhex, when
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    StringType,
    StructField,
    StructType,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.streaming import DataStreamReader

from shelfpulse.functions.object_ids import is_object_id
from shelfpulse.sources.documents import (
    decode_documents,
    infer_schema,
    normalize_object_ids,
    read_documents,
    read_lines,
)
from shelfpulse.sources.folders import Location
from shelfpulse.sources.schemas import ID_COLUMNS, LOOKUP_TABLES, SCHEMAS
from shelfpulse.sources.workspace import empty_dataframe

CATALOG_PREFIX = "catalog:"

# A marker file with this name flags a log directory as already deduplicated. The flag is propagated
# under the same key in the ``event_id`` column metadata, so jobs can skip the deduplication shuffle.
DEDUPLICATED_MARKER = "_ONE_ROW_PER_EVENT"

_ID_NAME_SCHEMA = "_id string, name string"
_ID_TYPES = {
    data_type.simpleString(): data_type
    for scalar_type in (StringType(), BinaryType())
    for data_type in (scalar_type, ArrayType(scalar_type))
}


class Tables:
    """A reader for the tables under ``data_dir``.

    ``data_dir`` is a directory holding each table as ``NAME.parquet`` or as an Extended JSON export
    ``NAME.json``, either of which may be a file or a directory. Alternatively, use
    ``catalog:DATABASE`` for Spark catalog tables, or just ``catalog:`` for the session's temporary
    views, which lets jobs read from a connector or any other DataFrame.

    IDs may be hex strings or 12-byte binary values, including inside arrays. Binary IDs of any other
    length and unparseable export dates are read as null, or fail the job if ``strict`` is set.
    ``lookups`` may be split into ``topics``, ``tags``, ``organizations`` and ``collections`` tables.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, *, strict: bool = False
    ) -> None:
        self.spark = spark
        self.strict = strict
        self.data_dir = str(data_dir).rstrip("/")

    def __contains__(self, name: str) -> bool:
        return self._find(name) is not None or self._is_split(name)

    def locate(self, name: str) -> tuple[str, str]:
        """Return a table's format (``parquet``, ``json`` or ``catalog``) and its path or name."""
        source = self._find(name)
        if source is None:
            raise FileNotFoundError(f"there is no table {name} in {self.data_dir}")
        return source

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """Read a table with its declared schema, or with the subset given by ``schema``.

        Fields outside the schema are dropped, and fields missing from the source are null.
        """
        schema = schema or SCHEMAS[name]
        source_format, location = (
            ("split", "") if self._is_split(name) else self.locate(name)
        )
        if source_format == "json":
            return read_documents(self.spark, location, schema, strict=self.strict)
        if source_format != "parquet":
            return self.read_whole(name).to(StructType.fromDDL(schema))
        df = read_parquet_with_schema(
            self.spark, self.spark.read, location, schema, strict=self.strict
        )
        if (
            name == "page_views"
            and Location(self.spark, f"{location}/{DEDUPLICATED_MARKER}").exists()
        ):
            return df.withMetadata("event_id", {DEDUPLICATED_MARKER: True})
        return df

    def read_whole(self, name: str) -> DataFrame:
        """Read all stored columns of a table, normalizing IDs to their declared types."""
        if self._is_split(name):
            return self.lookups(*LOOKUP_TABLES.values())
        if name in LOOKUP_TABLES and name not in self:
            return self.lookups(LOOKUP_TABLES[name]).drop("kind")
        source_format, location = self.locate(name)
        schema = StructType.fromDDL(
            _ID_NAME_SCHEMA if name in LOOKUP_TABLES else SCHEMAS[name]
        )
        if source_format == "json":
            lines_df = read_lines(self.spark, location)
            inferred_schema = infer_schema(lines_df, schema.names)
            fields = schema.fields + [
                f for f in inferred_schema if f.name not in schema.names
            ]
            return decode_documents(lines_df, StructType(fields), strict=self.strict)
        df = (
            self.spark.table(location)
            if source_format == "catalog"
            else self.spark.read.parquet(location)
        )
        return _normalize_id_columns(df, schema, self.strict)

    def lookups(self, *kinds: str) -> DataFrame:
        """Return the lookup rows of the given kinds: topic, tag, organization or collection."""
        if not self._is_split("lookups"):
            return self.read_whole("lookups").where(col("kind").isin(*kinds))
        lookup_dfs = [
            self.read_whole(name).withColumn("kind", lit(kind))
            for name, kind in LOOKUP_TABLES.items()
            if kind in kinds and name in self
        ]
        empty_df = empty_dataframe(self.spark, SCHEMAS["lookups"])
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
            lookup_dfs,
            empty_df,
        )

    def _is_split(self, name: str) -> bool:
        return (
            name == "lookups"
            and not self._find(name)
            and any(map(self._find, LOOKUP_TABLES))
        )

    def _find(self, name: str) -> tuple[str, str] | None:
        if self.data_dir.startswith(CATALOG_PREFIX):
            table_name = f"{self.data_dir.removeprefix(CATALOG_PREFIX)}.{name}".lstrip(
                "."
            )
            return (
                ("catalog", table_name)
                if self.spark.catalog.tableExists(table_name)
                else None
            )
        for source_format in ("parquet", "json"):
            path = f"{self.data_dir}/{name}.{source_format}"
            if Location(self.spark, path).exists():
                return source_format, path
        return None


def read_parquet_with_schema(
    spark: SparkSession,
    reader: DataFrameReader | DataStreamReader,
    path: str,
    schema: str,
    *,
    strict: bool = False,
) -> DataFrame:
    """Read Parquet with a declared schema, detecting the stored ID types from the first file."""
    declared_schema = StructType.fromDDL(schema)
    id_types = (
        {}
        if set(declared_schema.names).isdisjoint(ID_COLUMNS)
        else _read_id_types(Location(spark, path))
    )
    fields = [
        StructField(f.name, id_types.get(f.name, f.dataType)) for f in declared_schema
    ]
    df = reader.schema(StructType(fields)).parquet(path)
    return (
        df
        if fields == declared_schema.fields
        else _normalize_id_columns(df, declared_schema, strict)
    )


def _read_id_types(location: Location) -> dict[str, DataType]:
    """Read the ID column types from one Parquet footer, which is faster than running a Spark job."""
    if not (file := location.first_file()):
        return {}
    footer_size = int.from_bytes(file.read_end(8)[:4], "little")
    arrow_schema = pq.read_schema(pa.BufferReader(file.read_end(footer_size + 8)))
    type_names = {
        f.name: from_arrow_type(f.type).simpleString()
        for f in arrow_schema
        if f.name in ID_COLUMNS
    }
    return {
        name: _ID_TYPES[type_name]
        for name, type_name in type_names.items()
        if type_name in _ID_TYPES
    }


def _normalize_id_columns(
    df: DataFrame, declared_schema: StructType, strict: bool
) -> DataFrame:
    for name in set(ID_COLUMNS).intersection(declared_schema.names, df.columns):
        if declared_schema[name].dataType != BinaryType():
            df = normalize_object_ids(df, name, strict=strict)
        elif df.schema[name].dataType == StringType():
            df = df.withColumn(name, when(is_object_id(name), unhex(name)))
    return df
