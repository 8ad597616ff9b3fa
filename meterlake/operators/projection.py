"""Projection helpers for evaluating columns once, conforming to a schema and applying naming profiles."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from meterlake.schemas import (
    NAMING_PROFILES,
    WIDE_SCHEMA,
    get_profile_column_name,
    apply_naming_profile,
)


class ValidationResult(NamedTuple):
    """An input split into accepted and rejected rows. Rejected rows include a ``reason``."""

    accepted: DataFrame
    rejected: DataFrame


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns while blocking predicate pushdown for filters on them.

    Spark pushes a filter below a projection by inlining the expressions it references, which would parse every
    line several times. A generator that yields one row per input row acts as a pushdown barrier.
    """
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
        ),
    )


def _conform_field_sql(field: StructField) -> str:
    sql_type = field.dataType.simpleString()
    cast_expr = f"cast(`{field.name}` AS {sql_type})"
    if field.nullable:
        return cast_expr
    # The literal is never reached; it makes the column non-nullable, so Parquet declares it required.
    return f"coalesce({cast_expr}, raise_error('the required column {field.name} holds a null'), cast(0 AS {sql_type}))"


def conform_to_schema(
    df: DataFrame, schema: StructType, profile: str = "native"
) -> DataFrame:
    """Select and cast the columns of ``schema`` in order, naming them according to ``profile``.

    A null in a required column fails the job, so use this for rows the job has parsed itself.
    Use ``validation.enforce_schema`` to validate input of unknown quality.
    """
    return df.selectExpr(
        *(
            f"{_conform_field_sql(field)} AS `{get_profile_column_name(field.name, profile)}`"
            for field in schema
        )
    )


def project_wide(
    df: DataFrame, profile: str = "native", enforce_required: bool = True
) -> DataFrame:
    """The 30 columns of a wide table, under the names of one naming profile."""
    return conform_to_schema(
        df, WIDE_SCHEMA if enforce_required else WIDE_SCHEMA.toNullable(), profile
    )


def with_profile_names(df: DataFrame, profile: str) -> DataFrame:
    """Rename wide-table columns according to ``profile``. Other columns keep their names."""
    return (
        df
        if profile == "native"
        else df.toDF(*apply_naming_profile(df.schema, profile).names)
    )


def with_native_names(df: DataFrame) -> DataFrame:
    """A table that was written under any naming profile, with the names that the library works with."""
    profile_to_native = {
        get_profile_column_name(name, profile): name
        for profile in NAMING_PROFILES
        for name in WIDE_SCHEMA.names
    }
    native_names = [profile_to_native.get(name, name) for name in df.columns]
    return df if native_names == df.columns else df.toDF(*native_names)


def get_stored_column_names(df: DataFrame) -> dict[str, str]:
    """What a table of any naming profile calls each of its columns, by the name that the library works with."""
    return dict(zip(with_native_names(df).columns, df.columns))
