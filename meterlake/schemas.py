"""Schemas for readings, meters and messages, and column naming profiles for external systems."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VarcharType,
)

# The 28 columns that describe a meter, in meter file order.
METER_COLUMNS = (
    "meter_id",
    "meter_name",
    "sensor_type",
    "unit",
    "record_number",
    "record_name",
    "dwelling_type",
    "construction_year",
    "renovation_year",
    "country",
    "postal_code",
    "floor_surface",
    "household_size",
    "heating_on",
    "cooking_on",
    "hot_water_on",
    "energy_performance",
    "energy_rating",
    "category",
    "energy_efficiency",
    "auxiliary_heating_on",
    "installations",
    "street_address",
    "email",
    "business_name",
    "full_name",
    "multiplier",
    "reading_type",
)
METER_ATTRIBUTES = METER_COLUMNS[1:]

# Attributes that are non-nullable in a wide table.
REQUIRED_ATTRIBUTES = (
    "meter_name",
    "sensor_type",
    "unit",
    "record_number",
    "record_name",
    "email",
    "business_name",
    "full_name",
    "multiplier",
    "reading_type",
)

# Attributes expected to contain integers.
INTEGER_ATTRIBUTES = (
    "postal_code",
    "floor_surface",
    "household_size",
    "energy_performance",
    "energy_rating",
    "multiplier",
)

# Values of the sensor_type column.
ELECTRICITY = "electricity"
NATURAL_GAS = "natural gas"
DRINKING_WATER = "drinking water"
HEAT = "heat"

READING_KEY = ("meter_id", "datetime")
NARROW_COLUMNS = ("datetime", "consumption", "meter_id")
WIDE_COLUMNS = NARROW_COLUMNS + METER_ATTRIBUTES

NARROW_SCHEMA = StructType(
    [
        StructField("datetime", TimestampType(), False),
        StructField("consumption", DoubleType(), False),
        StructField("meter_id", StringType(), False),
    ]
)
WIDE_SCHEMA = StructType(
    NARROW_SCHEMA.fields
    + [
        StructField(name, StringType(), name not in REQUIRED_ATTRIBUTES)
        for name in METER_ATTRIBUTES
    ]
)
TYPED_WIDE_SCHEMA = StructType(
    NARROW_SCHEMA.fields
    + [
        StructField(
            name, IntegerType() if name in INTEGER_ATTRIBUTES else StringType(), False
        )
        for name in METER_ATTRIBUTES
    ]
)
# Wide table schema for relational databases: all columns are NOT NULL and strings are length-limited VARCHARs.
RELATIONAL_SCHEMA = StructType(
    [
        StructField(
            field.name,
            VarcharType(45) if field.dataType == StringType() else field.dataType,
            False,
        )
        for field in TYPED_WIDE_SCHEMA
    ]
)
REGISTER_SCHEMA = StructType(
    [StructField("line_no", LongType(), False)]
    + [StructField(name, StringType()) for name in METER_COLUMNS]
)
ENVELOPE_SCHEMA = StructType(
    [
        StructField("message_id", LongType()),
        StructField("publish_time", TimestampType()),
    ]
)
MESSAGE_SCHEMA = StructType(
    ENVELOPE_SCHEMA.fields + [StructField("payload", StringType())]
)

# Consumers of the wide table use different column naming conventions: camelCase for "batch", PascalCase for
# "loader" and "stream". These overrides cover the names that case conversion alone does not produce.
NAMING_PROFILES = {
    "native": {},
    "batch": {"meter_id": "meterID"},
    "loader": {},
    "stream": {"sensor_type": "Type"},
}


def get_profile_column_name(column: str, profile: str) -> str:
    """Return the name of ``column`` under one of the :data:`NAMING_PROFILES`."""
    if profile not in NAMING_PROFILES:
        raise ValueError(
            f"unknown naming profile {profile!r}; choose from {sorted(NAMING_PROFILES)}"
        )
    if profile == "native":
        return column
    pascal_case = "".join(word.capitalize() for word in column.split("_"))
    default_name = column[0] + pascal_case[1:] if profile == "batch" else pascal_case
    return NAMING_PROFILES[profile].get(column, default_name)


def apply_naming_profile(schema: StructType, profile: str) -> StructType:
    """Return ``schema`` with its wide table columns renamed for ``profile``. Other columns keep their names."""
    name_map = {name: get_profile_column_name(name, profile) for name in WIDE_COLUMNS}
    return StructType(
        [
            StructField(name_map.get(f.name, f.name), f.dataType, f.nullable)
            for f in schema
        ]
    )


def header_name(column: str) -> str:
    """Return the name of ``column`` in the header of a meter file or dataset file."""
    return get_profile_column_name(column, "stream")


def with_text_columns(schema: StructType, *names: str) -> StructType:
    """Return a copy of ``schema`` with the given string columns appended."""
    return StructType(
        schema.fields + [StructField(name, StringType()) for name in names]
    )
