"""Read document database exports: line-delimited Extended JSON and tables with binary IDs."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    explode,
    json_object_keys,
    lit,
    map_entries,
    map_keys,
    schema_of_variant,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from shelfpulse.functions.columns import evaluate_once, deduplicate_column_names
from shelfpulse.functions.extended_json import KEY, decode_field, json_type, as_map
from shelfpulse.functions.json_text import deduplicate_json_keys
from shelfpulse.functions.object_ids import to_hex

# Number of nesting levels expanded in each pass over an export.
LEVELS_PER_PASS = 4

# Maps a field's observed JSON types to a Spark type. Other combinations fall back to string.
_SCALARS = (
    ({"integer", "int", "long"}, LongType()),
    ({"integer", "int", "long", "number"}, DoubleType()),
    ({"boolean"}, BooleanType()),
    ({"date"}, TimestampType()),
)


def parse_objects(df: DataFrame, text: str, into: str = "document") -> DataFrame:
    """Parse column ``text`` into a variant column; null unless it is one complete JSON object.

    If an object has duplicate keys, the last value is kept.
    """
    # Spark ignores anything after a complete JSON value. Wrap the text in an array and append a
    # hash sentinel that the input cannot predict, so that trailing characters are rejected.
    sentinel = xxhash64(text)

    def parse(json: Column) -> Column:
        return try_parse_json(
            concat(lit("["), json, lit(","), sentinel.cast("string"), lit("]"))
        )

    deduped = when(
        json_object_keys(text).isNotNull(), parse(deduplicate_json_keys(text))
    )
    is_complete = try_variant_get(into, "$[1]", "bigint") == sentinel
    is_object = col(text).rlike(r"\A\s*\{")
    document = when(is_complete & is_object, try_variant_get(into, "$[0]", "variant"))
    parsed = df.withColumn(into, evaluate_once(coalesce(parse(col(text)), deduped)))
    return parsed.withColumn(into, evaluate_once(document))


def infer_schema(
    lines: DataFrame, reserved: Sequence[str] = (), text: str = "line"
) -> StructType:
    """Infer a schema that covers all documents. Fields with conflicting types become strings.

    If keys differ only in case, later ones get a numeric suffix. ``reserved`` keys take precedence.
    """
    values = parse_objects(lines.select(text), text, "value").filter(
        col("value").isNotNull()
    )
    values = values.select(array().cast("array<string>").alias("path"), "value")
    values = values.withColumn("type", lit("object"))
    while True:
        for _ in range(LEVELS_PER_PASS):
            values = _explode_values(values)
        # One row per field and type, so the collected result is bounded by the schema size.
        fields = (
            values.select("path", "type", col("value").isNotNull()).distinct().collect()
        )
        if not any(is_unexpanded for *_, is_unexpanded in fields):
            break
    types_by_path = defaultdict(set)
    keys_by_path = defaultdict(set)
    for path, value_type, _ in fields:
        types_by_path[tuple(path)].add(value_type)
        keys_by_path[tuple(path[:-1])].update(path[-1:])

    def build_struct(path: tuple, priority_keys: Sequence[str] = ()) -> StructType:
        keys = sorted(
            keys_by_path[path].union(priority_keys),
            key=lambda key: (key not in priority_keys, key.swapcase()),
        )
        return StructType(
            [
                StructField(name, resolve_type((*path, key)), metadata={KEY: key})
                for name, key in sorted(zip(deduplicate_column_names(keys, []), keys))
            ]
        )

    def resolve_type(path: tuple) -> DataType:
        observed_types = types_by_path[path] - {"null"} or {"string"}
        if observed_types == {"object"} and keys_by_path[path]:
            return build_struct(path)
        if observed_types == {"array"}:
            return ArrayType(resolve_type((*path, None)))
        return next(
            (dtype for json_types, dtype in _SCALARS if observed_types <= json_types),
            StringType(),
        )

    return build_struct((), reserved)


def decode_documents(
    lines: DataFrame,
    schema: StructType | str | None = None,
    text: str = "line",
    *,
    strict: bool = False,
) -> DataFrame:
    """Decode each line that contains a valid document into a typed row.

    Fields not in ``schema`` are dropped. If no schema is given, it is inferred in an initial pass.
    Invalid dates become null, or fail the job if ``strict`` is set.
    """
    if schema is None:
        schema = infer_schema(lines, text=text)
    elif isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    document = col("document")
    return (
        parse_objects(lines.select(text), text)
        .filter(document.isNotNull())
        .select(*(decode_field(document, field, strict) for field in schema))
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or a directory of text files into a single ``line`` column."""
    return spark.read.text(path).toDF("line")


def read_documents(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Read an export using an explicit or inferred schema."""
    return decode_documents(read_lines(spark, path), schema, strict=strict)


def normalize_object_ids(
    df: DataFrame, *columns: str, strict: bool = False
) -> DataFrame:
    """Convert binary IDs and arrays of binary IDs to hex. String columns are left unchanged."""
    hex_columns = {}
    for name in columns:
        match df.schema[name].dataType:
            case BinaryType():
                hex_columns[name] = to_hex(name, strict=strict)
            case ArrayType(elementType=BinaryType()):
                hex_columns[name] = transform(
                    name, lambda raw_id: to_hex(raw_id, strict=strict)
                )
    return df.withColumns(hex_columns) if hex_columns else df


def _explode_values(values: DataFrame) -> DataFrame:
    """Add a row per member or element of ``value``. Null path segments denote array elements."""
    elements = transform(
        col("value").try_cast("array<variant>"),
        lambda element: struct(
            lit(None).cast("string").alias("key"), element.alias("value")
        ),
    )
    children = coalesce(map_entries(as_map(col("value"))), elements, array())
    value = col("part.value")
    is_child = col("part").isNotNull()
    wrapper_key = array_join(map_keys(as_map(value)), ",")
    value_type = (
        when(~is_child, col("type"))
        .when(schema_of_variant(value) == "BIGINT", "integer")
        .when(wrapper_key.isin("$numberDouble", "$numberDecimal"), "number")
        .otherwise(json_type(value))
    )
    path = when(is_child, array_append("path", col("part.key"))).otherwise(col("path"))
    unexpanded_value = when(col("type").isin("object", "array"), value)
    return (
        values.withColumn("part", explode(array_prepend(children, lit(None))))
        .withColumn("type", evaluate_once(value_type))
        .select(path.alias("path"), unexpanded_value.alias("value"), "type")
    )
