"""Decode typed values from Extended JSON stored in ``VARIANT`` columns.

Extended JSON wraps types that JSON lacks, as in ``{"$oid": "..."}``. Every decoder returns null
for a missing or mismatched value, so one malformed field never causes a document to be dropped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    concat,
    is_variant_null,
    length,
    lit,
    lower,
    map_keys,
    regexp_extract,
    regexp_replace,
    schema_of_variant,
    split,
    struct,
    substr,
    substring_index,
    timestamp_millis,
    to_json,
    transform,
    unhex,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

from shelfpulse.functions.columns import literal_map, raise_if_unparsed
from shelfpulse.functions.dates import parse_iso_date, iso_instant, utc_day
from shelfpulse.functions.object_ids import is_object_id

# Wrappers that field profiling reports as distinct types, mapped to their type names.
WRAPPER_TYPES = {
    "$oid": "objectId",
    "$date": "date",
    "$numberLong": "long",
    "$numberInt": "int",
}
# Maps Spark variant types to JSON types.
_JSON_TYPES = {
    "OBJECT": "object",
    "ARRAY": "array",
    "STRING": "string",
    "BIGINT": "number",
    "DECIMAL": "number",
    "DOUBLE": "number",
    "BOOLEAN": "boolean",
    "VOID": "null",
}

_ISO_TIMESTAMP = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d(?::\d\d(?:\.\d+)?)?(?:Z|[+-]\d\d(?::?\d\d)?)\z"
)
# Minimum and maximum epoch milliseconds for the years 1 to 9999.
_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)

# (pattern, replacement) pairs that strip string-valued wrappers from Spark's JSON output.
_UNWRAP_REPLACEMENTS = (
    (
        r'\{"\$number(?:Long|Int|Double|Decimal)":"(-?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?)"\}',
        "$1",
    ),
    (r'\{"\$(?:oid|date|number(?:Long|Int|Double|Decimal))":("[^"\\]*")\}', "$1"),
)

# Metadata entry storing the original JSON key of a field renamed to avoid a name collision.
KEY = "key"


def extract_field(value: Column, *path: str) -> Column:
    """Extract the variant at the given key path. Keys may contain any characters."""
    for key in path:
        value = value.try_cast(StructType([StructField(key, VariantType())]))[key]
    return value


def as_map(value: Column) -> Column:
    """Cast a JSON object to a map of variants; return null for any other value."""
    return value.try_cast("map<string,variant>")


def as_text(value: Column) -> Column:
    """Decode a JSON string."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_object_id(value: Column) -> Column:
    """Decode a plain string or ``$oid`` wrapper as a lowercase id."""
    return lower(as_text(coalesce(extract_field(value, "$oid"), value)))


def as_integer(value: Column) -> Column:
    """Decode a plain JSON integer or a ``$numberLong`` or ``$numberInt`` wrapper."""
    plain = when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))
    wrapped = coalesce(
        extract_field(value, "$numberLong"), extract_field(value, "$numberInt")
    )
    return coalesce(_parse_long(wrapped), plain)


def as_number(value: Column) -> Column:
    """Decode any JSON number, plain or wrapped, as a double."""
    plain = when(json_type(value) == "number", value.try_cast("double"))
    wrapped = coalesce(
        extract_field(value, "$numberDouble"), extract_field(value, "$numberDecimal")
    )
    return coalesce(plain, wrapped.try_cast("double"), as_integer(value).cast("double"))


def as_instant(value: Column) -> Column:
    """Decode a ``$date`` containing an ISO-8601 timestamp or ``$numberLong`` epoch milliseconds."""
    text = extract_field(value, "$date").try_cast("string")
    with_seconds = regexp_replace(text, r"(T\d\d:\d\d)(?=[Z+-])", "$1:00")
    millis = _parse_long(extract_field(value, "$date", "$numberLong"))
    iso_timestamp = when(text.rlike(_ISO_TIMESTAMP), with_seconds.try_cast("timestamp"))
    return coalesce(_from_millis(millis), iso_timestamp)


def as_timestamp(value: Column) -> Column:
    """Decode an ISO-8601 string or any ``$date``, including one with plain epoch milliseconds."""
    millis = as_integer(extract_field(value, "$date"))
    text = as_text(coalesce(extract_field(value, "$date"), value))
    # Wrap the string in an array so it is extracted once rather than once per pattern.
    iso_timestamp = transform(array(text), iso_instant)[0]
    return coalesce(as_instant(value), _from_millis(millis), iso_timestamp)


def as_plain_text(value: Column) -> Column:
    """Convert a value to a string without wrappers: an unquoted scalar, or else plain JSON."""
    text = to_json(value)
    for pattern, replacement in _UNWRAP_REPLACEMENTS:
        text = regexp_replace(text, pattern, replacement)

    def format_date(part: Column, index: Column) -> Column:
        millis = substring_index(part, "}", 1)
        date_json = to_json(
            array(_from_millis(millis.try_cast("bigint"))), {"timeZone": "UTC"}
        )
        suffix = substr(part, length(millis) + 2)
        return when(index == 0, part).otherwise(
            concat(btrim(date_json, lit("[]")), suffix)
        )

    text = array_join(
        transform(split(text, r'\{"\$date":(?=-?\d+\})'), format_date), ""
    )
    return coalesce(
        as_text(value),
        lower(as_text(extract_field(value, "$oid"))),
        when(~is_variant_null(value), regexp_replace(text, r'\A"(.*)"\z', "$1")),
    )


def json_type(value: Column) -> Column:
    """Return a value's type name: one of the six JSON types or one of ``WRAPPER_TYPES``."""
    keys = array_join(map_keys(as_map(value)), ",")
    spark_type = regexp_extract(schema_of_variant(value), r"\A[A-Z]+", 0)
    return coalesce(
        literal_map(WRAPPER_TYPES)[keys], literal_map(_JSON_TYPES)[spark_type]
    )


def decode_field(document: Column, field: StructField, strict: bool = False) -> Column:
    """Decode one field of an object and alias it to the field's name."""
    value = extract_field(document, field.metadata.get(KEY, field.name))
    return decode(value, field.dataType, strict).alias(field.name)


def decode(value: Column, data_type: DataType, strict: bool = False) -> Column:
    """Decode a value as the given Spark type, removing wrappers recursively.

    If ``strict``, a timestamp that is present but cannot be parsed fails the job.
    """
    match data_type:
        case StructType(fields=fields):
            columns = [decode_field(value, field, strict) for field in fields]
            return when(as_map(value).isNotNull(), struct(*columns))
        case ArrayType(elementType=element_type):
            elements = value.try_cast("array<variant>")
            return transform(
                elements, lambda element: decode(element, element_type, strict)
            )
        case StringType():
            return as_plain_text(value)
        case BinaryType():
            object_id = as_object_id(value)
            return when(is_object_id(object_id), unhex(object_id))
        case IntegralType():
            return as_integer(value).try_cast(data_type)
        case DoubleType():
            return as_number(value)
        case BooleanType():
            return when(
                schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean")
            )
        case TimestampType():
            parsed = as_timestamp(value)
            return (
                raise_if_unparsed(parsed, value.try_cast("string"), "not a date")
                if strict
                else parsed
            )
        case DateType():
            return coalesce(
                parse_iso_date(as_text(value)), utc_day(as_timestamp(value))
            )
    raise TypeError(f"Extended JSON cannot be read as {data_type.simpleString()}")


def _from_millis(millis: Column) -> Column:
    return when(millis.between(*_MILLIS_RANGE), timestamp_millis(millis))


def _parse_long(value: Column) -> Column:
    text = value.try_cast("string")
    return when(text.rlike(r"\A-?\d+\z"), text.try_cast("bigint"))
