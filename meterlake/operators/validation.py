"""Schema validation for arbitrary tables. Checks are column expressions, so no shuffle is required.

A value has at most one violation:

- ``missing``: a required value is null or its column is absent.
- ``bad_type``: it cannot be converted losslessly to the declared type. Strings must match the strict ingest formats.
- ``too_long``: it has more code points than its ``varchar(n)`` or ``char(n)`` allows, trailing spaces included.

Values are never trimmed, truncated or defaulted. Rounding only occurs when parsing strings as floating-point numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    CharType,
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    MapType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

from meterlake.functions.fields import (
    INTEGER_PATTERN,
    NUMBER_PATTERN,
    TIME_PATTERN,
    parse_timestamp,
)
from meterlake.functions.times import format_timestamp_micros
from meterlake.operators.projection import ValidationResult

MISSING = "missing"
BAD_TYPE = "bad_type"
TOO_LONG = "too_long"
DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

_BOUNDED_STRING_TYPES = (VarcharType, CharType)
_NESTED_TYPES = (StructType, ArrayType, MapType)

type Step = Callable[[Column], Column]


class _Violation(NamedTuple):
    column: str
    reason: str
    holds: Step


class _ConversionRule(NamedTuple):
    """The conversion for a valid value, and the violations to check on it and its nested fields."""

    convert: Step
    faults: Sequence[_Violation] = ()


def _to_storage_type(declared: DataType) -> DataType:
    """Strip length and nullability constraints from a declared type, since casts cannot express them."""
    match declared:
        case StructType():
            return StructType(
                [
                    StructField(field.name, _to_storage_type(field.dataType))
                    for field in declared
                ]
            )
        case ArrayType():
            return ArrayType(_to_storage_type(declared.elementType))
        case MapType():
            return MapType(
                _to_storage_type(declared.keyType), _to_storage_type(declared.valueType)
            )
    return StringType() if isinstance(declared, _BOUNDED_STRING_TYPES) else declared


def _cast_to_string(value: Column, found: DataType) -> Column:
    if isinstance(found, TimestampType):
        return F.when(value.isNotNull(), format_timestamp_micros(value))
    return (
        F.try_validate_utf8(value.cast("string"))
        if isinstance(found, BinaryType)
        else value.cast("string")
    )


def _cast_from_string(text: Column, target_type: DataType) -> Column:
    value = text.try_cast(target_type)
    match target_type:
        case IntegralType():
            return F.when(text.rlike(INTEGER_PATTERN), value)
        case DecimalType():
            return F.when(
                text.rlike(
                    rf"^[+-]?[0-9]+(?:\.(?=[0-9])[0-9]{{0,{target_type.scale}}}0*)?\z"
                ),
                value,
            )
        case FractionalType():
            return F.when(
                text.rlike(NUMBER_PATTERN) & (F.abs(value) < float("inf")), value
            )
        case BooleanType():
            return F.when(text.rlike(r"^(?i:true|false)\z"), value)
        case DateType():
            return F.when(text.rlike(DATE_PATTERN), value)
        case TimestampType():
            return parse_timestamp(text)
        case TimestampNTZType():
            return F.when(text.rlike(TIME_PATTERN), value)
    return value


def _try_convert(value: Column, found: DataType, target_type: DataType) -> Column:
    """Convert a scalar to ``target_type``, returning null if that type cannot represent it."""
    if found == target_type:
        return value
    if isinstance(found, _NESTED_TYPES) or isinstance(target_type, _NESTED_TYPES):
        return F.lit(None).cast(target_type)
    if isinstance(found, NumericType) and isinstance(target_type, NumericType):
        return F.when(
            value.try_cast(target_type).try_cast(found) == value,
            value.try_cast(target_type),
        )
    return _cast_from_string(_cast_to_string(value, found), target_type)


def _build_scalar_rule(
    path: str, found: DataType, declared: DataType
) -> _ConversionRule:
    def convert(value: Column) -> Column:
        return _try_convert(value, found, _to_storage_type(declared))

    violations = []
    if found != _to_storage_type(declared):
        violations.append(
            _Violation(
                path,
                BAD_TYPE,
                lambda value: value.isNotNull() & convert(value).isNull(),
            )
        )
    if isinstance(declared, _BOUNDED_STRING_TYPES):
        violations.append(
            _Violation(
                path, TOO_LONG, lambda value: F.length(convert(value)) > declared.length
            )
        )
    return _ConversionRule(convert, violations)


def _build_field_rules(
    prefix: str, found: StructType, declared: StructType
) -> list[tuple[str | None, _ConversionRule]]:
    """Return the source name and rule for each declared field. As in Spark, name matching is case-insensitive."""
    fields_by_name = {field.name.lower(): field for field in found} | {
        field.name: field for field in found
    }
    source_fields = [
        fields_by_name.get(field.name) or fields_by_name.get(field.name.lower())
        for field in declared
    ]
    return [
        (
            source and source.name,
            _build_rule(
                prefix + field.name, source.dataType if source else NullType(), field
            ),
        )
        for source, field in zip(source_fields, declared)
    ]


def _build_struct_rule(
    path: str, found: StructType, declared: StructType
) -> _ConversionRule:
    field_rules = _build_field_rules(f"{path}.", found, declared)

    def get_field(value: Column, source: str | None) -> Column:
        return F.lit(None) if source is None else value.getField(source)

    def convert(value: Column) -> Column:
        fields = (
            rule.convert(get_field(value, source)).alias(name)
            for name, (source, rule) in zip(declared.names, field_rules)
        )
        return F.when(value.isNotNull(), F.struct(*fields))

    def bind_to_field(source: str | None, violation: _Violation) -> _Violation:
        return violation._replace(
            holds=lambda value: value.isNotNull()
            & violation.holds(get_field(value, source))
        )

    return _ConversionRule(
        convert,
        [
            bind_to_field(source, violation)
            for source, rule in field_rules
            for violation in rule.faults
        ],
    )


def _any_element_violation(get_elements: Step, violation: _Violation) -> _Violation:
    return violation._replace(
        holds=lambda value: F.exists(
            get_elements(value), lambda element: violation.holds(element)
        )
    )


def _build_array_rule(
    path: str, found: ArrayType, declared: ArrayType
) -> _ConversionRule:
    element_rule = _build_rule(
        f"{path}[]",
        found.elementType,
        StructField("", declared.elementType, declared.containsNull),
    )
    violations = [
        _any_element_violation(lambda value: value, violation)
        for violation in element_rule.faults
    ]
    return _ConversionRule(
        lambda value: F.transform(value, element_rule.convert), violations
    )


def _build_map_rule(path: str, found: MapType, declared: MapType) -> _ConversionRule:
    key_rule = _build_rule(
        f"{path}.key", found.keyType, StructField("", declared.keyType)
    )
    value_rule = _build_rule(
        f"{path}.value",
        found.valueType,
        StructField("", declared.valueType, declared.valueContainsNull),
    )

    def convert_keys(value: Column) -> Column:
        return F.array_compact(F.transform(F.map_keys(value), key_rule.convert))

    key_collision = _Violation(
        path,
        BAD_TYPE,
        lambda value: F.size(F.array_distinct(convert_keys(value)))
        < F.size(convert_keys(value)),
    )
    violations = [
        *(_any_element_violation(F.map_keys, v) for v in key_rule.faults),
        *(_any_element_violation(F.map_values, v) for v in value_rule.faults),
    ]
    return _ConversionRule(
        lambda value: F.map_from_arrays(
            convert_keys(value), F.transform(F.map_values(value), value_rule.convert)
        ),
        [key_collision, *violations],
    )


def _build_rule(path: str, found: DataType, field: StructField) -> _ConversionRule:
    builders = {
        StructType: _build_struct_rule,
        ArrayType: _build_array_rule,
        MapType: _build_map_rule,
    }
    builder = (
        builders.get(type(found), _build_scalar_rule)
        if type(found) is type(field.dataType)
        else _build_scalar_rule
    )
    rule = builder(path, found, field.dataType)
    return (
        rule
        if field.nullable
        else rule._replace(faults=[_Violation(path, MISSING, F.isnull), *rule.faults])
    )


def _conform_to_field(value: Column, field: StructField) -> Column:
    # The zero is never reached; it makes a required column non-nullable, so that Parquet declares it required.
    storage_type = _to_storage_type(field.dataType)
    can_cast_zero = isinstance(
        storage_type, (NumericType, StringType, BooleanType, TimestampType)
    )
    return (
        F.coalesce(value, F.lit(0).cast(storage_type))
        if can_cast_zero and not field.nullable
        else value
    ).alias(field.name)


def enforce_schema(df: DataFrame, schema: StructType) -> ValidationResult:
    """Validate ``df`` against ``schema``. Every row is either accepted or rejected, never both.

    Accepted rows have the schema's columns, order and types. Rejected rows keep their original columns
    unchanged and gain ``faults``, which lists each failing ``column`` and its ``reason`` in schema order.
    Nested fields are identified by paths such as ``site.phones[]`` or ``tariffs.value``.
    """
    column_rules = [
        (
            F.lit(None) if source is None else F.col(f"`{source.replace('`', '``')}`"),
            rule,
        )
        for source, rule in _build_field_rules("", df.schema, schema)
    ]
    checks = [
        (violation, violation.holds(value))
        for value, rule in column_rules
        for violation in rule.faults
    ]
    is_invalid = reduce(
        or_, (predicate for _, predicate in checks), F.lit(False)
    ).eqNullSafe(True)
    violation_structs = (
        F.when(predicate, F.struct(F.lit(violation.column), F.lit(violation.reason)))
        for violation, predicate in checks
    )
    violations = F.array_compact(F.array(*violation_structs)).cast(
        "array<struct<column: string, reason: string>>"
    )
    converted_cols = (
        _conform_to_field(rule.convert(value), field)
        for (value, rule), field in zip(column_rules, schema)
    )
    return ValidationResult(
        df.filter(~is_invalid).select(*converted_cols),
        df.filter(is_invalid).withColumn("faults", violations),
    )


def format_violations(violations: Column) -> Column:
    """Format a rejected row's ``faults`` column as comma-separated ``column:reason`` pairs."""
    return F.array_join(
        F.transform(
            violations,
            lambda violation: F.concat_ws(
                ":", violation["column"], violation["reason"]
            ),
        ),
        ",",
    )
