"""Resolution of topic, tag and organization ids to names."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    lit,
    map_contains_key,
    posexplode,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from shelfpulse.functions.columns import ColumnOrName, literal_map, verbatim
from shelfpulse.functions.routes import fill_null_text
from shelfpulse.operators.joins import join_dimension
from shelfpulse.sources.documents import normalize_object_ids
from shelfpulse.sources.tables import Tables

# Spark map lookups are linear scans, so a join is faster above this many names.
MAX_INLINE_NAMES = 2_000


@dataclass(frozen=True)
class LookupKind:
    """A kind of lookup row, with fallback labels for unknown ids and empty arrays."""

    kind: str
    unknown: str
    when_empty: str | None = None

    def unknown_label(self, unknown_id: ColumnOrName) -> Column:
        return concat(lit(f"{self.unknown} ("), fill_null_text(unknown_id), lit(")"))


# These labels are user-facing and appear in the reports.
TOPIC = LookupKind("topic", "Unknown Topic", when_empty="No Topic")
TAG = LookupKind("tag", "Unknown Tag")
ORGANIZATION = LookupKind("organization", "Unknown Organization")

# The catalogue's array columns, which are also the filter parameters of the browse page.
FACETS = {"topics": TOPIC, "tags": TAG}


def build_name_lookup(tables: Tables) -> DataFrame:
    """Return the ``kind``, ``id`` and ``name`` of every topic, tag and organization."""
    lookups = tables.lookups(TOPIC.kind, TAG.kind, ORGANIZATION.kind)
    return lookups.select("kind", col("_id").alias("id"), "name")


class NameResolver:
    """Resolves ids against a lookup table of ``kind``, unique ``id`` and ``name``.

    A table of at most ``max_inline`` rows is inlined in the query plan to avoid a shuffle.
    A larger one is joined. Either way, a known id without a name resolves to null.
    """

    def __init__(self, names: DataFrame, max_inline: int = MAX_INLINE_NAMES) -> None:
        self._names = normalize_object_ids(names, "id").dropna(subset=["id"])
        first_rows = self._names.select("kind", "id", "name").take(max_inline + 1)
        self._inline = first_rows if len(first_rows) <= max_inline else None

    def resolve_facets(self, df: DataFrame) -> DataFrame:
        """Resolve the ``topics`` and ``tags`` columns, if present."""
        for column, lookup_kind in FACETS.items():
            if column in df.columns:
                df = self.resolve_list(df, column, lookup_kind)
        return df

    def resolve_one(
        self, df: DataFrame, column: str, lookup_kind: LookupKind
    ) -> DataFrame:
        """Replace the ids in a scalar column with names, preserving nulls."""
        normalized = normalize_object_ids(df, column)
        with_names = self._with_name(normalized, column, lookup_kind)
        resolved = with_names.withColumn(
            column, when(col(column).isNotNull(), col("_name"))
        )
        return resolved.select(*map(verbatim, df.columns))

    def resolve_list(
        self, df: DataFrame, column: str, lookup_kind: LookupKind
    ) -> DataFrame:
        """Replace the ids in an array column with names, preserving order, duplicates and nulls."""
        df = normalize_object_ids(df, column)
        if self._inline is None:
            source_df = self._join_lists(df, column, lookup_kind)
            names = col("_names")
        else:
            source_df = df
            names = transform(column, lambda id_: self._look_up(id_, lookup_kind))
        placeholder = [lit(lookup_kind.when_empty)] if lookup_kind.when_empty else []
        names = when(size(column) == 0, array(*placeholder)).otherwise(names)
        resolved = source_df.withColumn(column, names)
        return resolved if source_df is df else resolved.drop("_list", "_names")

    def _look_up(self, id_: Column, lookup_kind: LookupKind) -> Column:
        entries = {
            key: name for kind, key, name in self._inline if kind == lookup_kind.kind
        }
        name_map = literal_map(entries)
        return when(map_contains_key(name_map, id_), name_map[id_]).otherwise(
            lookup_kind.unknown_label(id_)
        )

    def _with_name(
        self, df: DataFrame, column: str, lookup_kind: LookupKind
    ) -> DataFrame:
        """Add ``_name`` for a scalar id column."""
        if self._inline is not None:
            return df.withColumn("_name", self._look_up(col(column), lookup_kind))
        lookup_df = self._names.filter(col("kind") == lookup_kind.kind).select(
            col("id").alias(column), struct("name").alias("_known")
        )
        name = when(col("_known").isNotNull(), col("_known.name")).otherwise(
            lookup_kind.unknown_label(column)
        )
        return join_dimension(df, lookup_df, column, "left").withColumn("_name", name)

    def _join_lists(
        self, df: DataFrame, column: str, lookup_kind: LookupKind
    ) -> DataFrame:
        """Add ``_names`` by resolving each distinct array once and joining back to the wide rows."""
        keyed = df.withColumn("_list", sha2(to_json(column), 256))
        ids = keyed.select("_list", column).distinct()
        ids = ids.select("_list", posexplode(column).alias("place", "id"))
        ordered_names = sort_array(collect_list(struct("place", "_name")))["_name"]
        with_names = self._with_name(ids, "id", lookup_kind)
        name_arrays = with_names.groupBy("_list").agg(ordered_names.alias("_names"))
        return join_dimension(keyed, name_arrays, "_list", "left")
