"""Validate DataFrames against declared schemas and cast them to match, including nested fields."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    forall,
    lit,
    struct,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

_INTEGERS = [ByteType(), ShortType(), IntegerType(), LongType()]


class SchemaError(ValueError):
    """Raised when a declared column is missing or has an incompatible type."""


def _quoted_column(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")


def _is_safe_upcast(actual: DataType, expected: DataType) -> bool:
    """Return whether ``expected`` can represent every value of ``actual``."""
    if isinstance(actual, ArrayType) and isinstance(expected, ArrayType):
        return _is_safe_upcast(actual.elementType, expected.elementType)
    if isinstance(actual, DecimalType) and isinstance(expected, DecimalType):
        integer_digits_fit = (
            actual.precision - actual.scale <= expected.precision - expected.scale
        )
        return integer_digits_fit and actual.scale <= expected.scale
    if actual in _INTEGERS and expected in _INTEGERS:
        return _INTEGERS.index(actual) <= _INTEGERS.index(expected)
    return (actual, expected) == (
        FloatType(),
        DoubleType(),
    ) or actual.simpleString() == expected.simpleString()


def _find_schema_mismatches(
    actual: DataType, expected: DataType, path: str, check_types: bool
) -> list[str]:
    if isinstance(actual, StructType) and isinstance(expected, StructType):
        actual_types = {field.name.lower(): field.dataType for field in actual}
        mismatches = []
        for field in expected:
            field_path = f"{path}.{field.name}" if path else field.name
            if field.name.lower() in actual_types:
                mismatches += _find_schema_mismatches(
                    actual_types[field.name.lower()],
                    field.dataType,
                    field_path,
                    check_types,
                )
            else:
                mismatches.append(f"column {field_path} is missing")
        return mismatches
    if isinstance(actual, ArrayType) and isinstance(expected, ArrayType):
        return _find_schema_mismatches(
            actual.elementType, expected.elementType, f"{path}[]", check_types
        )
    nesting_differs = any(
        isinstance(data_type, (ArrayType, StructType))
        for data_type in (actual, expected)
    )
    if nesting_differs or (check_types and not _is_safe_upcast(actual, expected)):
        return [
            f"column {path} is {actual.simpleString()}, not {expected.simpleString()}"
        ]
    return []


def _validate_schema(
    df: DataFrame, schema: StructType, table_name: str, check_types: bool
) -> None:
    if mismatches := _find_schema_mismatches(df.schema, schema, "", check_types):
        raise SchemaError(
            f"{table_name} does not match its declared schema: {'; '.join(mismatches)}"
        )


def _field_types(schema: StructType) -> dict[str, DataType]:
    return {field.name.lower(): field.dataType for field in schema}


def _cast_by_name(value: Column, actual: DataType, expected: DataType) -> Column:
    """Cast a column, resolving nested fields by name because Spark casts structs by position."""
    if actual.simpleString() == expected.simpleString():
        return value
    if isinstance(expected, ArrayType):
        return transform(
            value,
            lambda element: _cast_by_name(
                element, actual.elementType, expected.elementType
            ),
        )
    if isinstance(expected, StructType):
        actual_types = _field_types(actual)
        fields = (
            _cast_by_name(
                value[f.name], actual_types[f.name.lower()], f.dataType
            ).alias(f.name)
            for f in expected
        )
        return when(value.isNotNull(), struct(*fields))
    return value.cast(expected)


def conform(
    df: DataFrame, schema: StructType, table_name: str = "the table"
) -> DataFrame:
    """Select the columns of ``schema`` in order and cast them to its types. Extra columns are dropped."""
    if df.schema.simpleString() == schema.simpleString():
        return df
    _validate_schema(df, schema, table_name, check_types=False)
    actual_types = _field_types(df.schema)
    return df.select(
        *(
            _cast_by_name(
                _quoted_column(f.name), actual_types[f.name.lower()], f.dataType
            ).alias(f.name)
            for f in schema
        )
    )


def require_schema(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Like ``conform``, but fail fast on potentially lossy casts. Column names are case-insensitive."""
    _validate_schema(df, schema, table_name, check_types=True)
    return conform(df, schema, table_name)


def _is_lossless_cast(value: Column, actual: DataType, expected: DataType) -> Column:
    if _is_safe_upcast(actual, expected):
        return lit(True)
    if isinstance(expected, ArrayType):
        is_lossless = forall(
            value,
            lambda element: _is_lossless_cast(
                element, actual.elementType, expected.elementType
            ),
        )
    elif isinstance(expected, StructType):
        actual_types = _field_types(actual)
        checks = (
            _is_lossless_cast(value[f.name], actual_types[f.name.lower()], f.dataType)
            for f in expected
        )
        is_lossless = reduce(lambda left, right: left & right, checks)
    elif isinstance(actual, StringType):
        is_lossless = value.try_cast(expected).isNotNull()
        if isinstance(expected, DecimalType):
            max_scale_type = DecimalType(38, 38 - expected.precision + expected.scale)
            is_lossless &= (
                value.try_cast(expected)
                .cast(max_scale_type)
                .eqNullSafe(value.try_cast(max_scale_type))
            )
    else:
        is_lossless = value.try_cast(expected).try_cast(actual).eqNullSafe(value)
    return value.isNull() | is_lossless


def lossy_cast_columns(df: DataFrame, schema: StructType) -> Column:
    """List, per row, the columns whose values would overflow, be truncated or become null if cast to ``schema``."""
    _validate_schema(df, schema, "the table", check_types=False)
    actual_types = _field_types(df.schema)
    lossy_names = (
        when(
            ~_is_lossless_cast(
                _quoted_column(f.name), actual_types[f.name.lower()], f.dataType
            ),
            f.name,
        )
        for f in schema
    )
    return array_compact(array(*lossy_names)).alias("misfits")


def _replace_decimal_types(data_type: DataType, target: DataType) -> DataType:
    if isinstance(data_type, DecimalType):
        return target
    if isinstance(data_type, ArrayType):
        return ArrayType(
            _replace_decimal_types(data_type.elementType, target),
            data_type.containsNull,
        )
    if isinstance(data_type, MapType):
        key_type = _replace_decimal_types(data_type.keyType, target)
        value_type = _replace_decimal_types(data_type.valueType, target)
        return MapType(key_type, value_type, data_type.valueContainsNull)
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(
                    f.name,
                    _replace_decimal_types(f.dataType, target),
                    f.nullable,
                    f.metadata,
                )
                for f in data_type
            ]
        )
    return data_type


def convert_decimals(df: DataFrame, to: DataType = DoubleType()) -> DataFrame:
    """Cast all decimals to the type ``to``, including those nested in arrays, maps and structs."""
    target_schema = _replace_decimal_types(df.schema, to)
    return df.select(
        *(
            _quoted_column(field.name).cast(field.dataType).alias(field.name)
            for field in target_schema
        )
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty and can prune from unions and joins."""
    return (
        spark.range(1)
        .select(*(lit(None).cast(f.dataType).alias(f.name) for f in schema))
        .limit(0)
    )
