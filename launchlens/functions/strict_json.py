"""Parse JSON against a declared schema without type coercion.

Spark's JSON reader coerces numbers to strings and ignores text after the closing brace, so a product id
could silently lose its leading zeros. Reading each field as a VARIANT first preserves its JSON type.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, MapType, StructType

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def parse_line(line: Column | str, schema: StructType) -> Column:
    """Parse the line as the first element of a JSON array, followed by a sentinel holding the line's hash.

    The sentinel is the second element only if the line is exactly one JSON value; see ``validated_object``.
    """
    fields = ", ".join(f"`{name}`: variant" for name in schema.names)
    wrapped = F.concat(
        F.lit('{"entries": ['),
        line,
        F.lit(', {"_hash": '),
        F.hash(line).cast("string"),
        F.lit("}]}"),
    )
    return F.from_json(
        wrapped,
        f"entries array<struct<{fields}, _hash: variant>>, damage string",
        _STRICT_JSON_OPTIONS,
    )


def validated_object(parsed: Column, line: Column | str) -> Column:
    """Return the VARIANT fields from ``parse_line``, or null if the line is not exactly one valid JSON object."""
    record, sentinel = (F.get(parsed["entries"], index) for index in (0, 1))
    return F.when(
        parsed["damage"].isNull() & (sentinel["_hash"].try_cast("int") == F.hash(line)),
        record,
    )


def typed(value: Column, data_type: DataType) -> Column:
    """Recursively cast a VARIANT to the declared type. Missing values and JSON type mismatches become null."""
    if isinstance(data_type, StructType):
        fields = [
            typed(
                F.try_variant_get(value, f"$.{field.name}", "variant"), field.dataType
            ).alias(field.name)
            for field in data_type
        ]
        return F.when(value.try_cast(StructType()).isNotNull(), F.struct(*fields))
    if isinstance(data_type, ArrayType):
        return F.transform(
            value.try_cast("array<variant>"),
            lambda element: typed(element, data_type.elementType),
        )
    if isinstance(data_type, MapType):
        # Maps hold free-form attributes, so preserve their nested values as JSON strings.
        return value.try_cast(data_type)
    json_type = F.schema_of_variant(value)
    if isinstance(data_type, DoubleType):
        type_matches = F.substring_index(json_type, "(", 1).isin(
            "DOUBLE", "BIGINT", "DECIMAL"
        )
    else:
        type_matches = json_type == data_type.simpleString().upper()
    return F.when(type_matches, value.try_cast(data_type))


def typed_fields(record: Column, schema: StructType) -> list[Column]:
    """Cast a ``validated_object`` record to the schema's columns. Names must match exactly; unknown fields are ignored."""
    return [
        typed(record[field.name], field.dataType).alias(field.name) for field in schema
    ]
