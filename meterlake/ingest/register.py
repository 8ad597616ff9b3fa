"""Parsing, validation and merging of the meter file and the meter register.

Both may contain duplicate meter IDs. A meter's *entry* is its first row. Only entries are joined to readings,
so duplicate IDs cannot cause join fan-out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.fields import (
    all_matching_labels,
    empty_if_null,
    first_matching_label,
    int_or_default,
    null_if_empty,
    parse_integer,
    split_all,
    split_fields,
)
from meterlake.operators.keyed import first_per_key
from meterlake.operators.projection import ValidationResult
from meterlake.operators.skew import join_dimension
from meterlake.schemas import (
    INTEGER_ATTRIBUTES,
    METER_ATTRIBUTES,
    METER_COLUMNS,
    REQUIRED_ATTRIBUTES,
    header_name,
)

SEPARATOR = ";"
HEADER_NAMES = tuple(header_name(name) for name in METER_COLUMNS)


def _first_field(line: Column) -> Column:
    return F.substring_index(line, SEPARATOR, 1)


def is_header(line: Column) -> Column:
    """Check whether a meter file line is a header, including a repeated one."""
    return _first_field(line) == HEADER_NAMES[0]


def _is_meter_record(line: Column) -> Column:
    return (F.size(split_fields(line, SEPARATOR)) == len(METER_COLUMNS)) & ~is_header(
        line
    )


def get_register_entries(meters: DataFrame, *columns: str) -> DataFrame:
    """Return the first register row per meter, with ``meter_id`` and the given columns (all attributes by default)."""
    selected_columns = list(columns or METER_ATTRIBUTES)
    projected_df = meters.filter(F.col("meter_id").isNotNull()).select(
        *dict.fromkeys(["meter_id", "line_no", *selected_columns])
    )
    return first_per_key(projected_df, ["meter_id"], ["line_no"]).select(
        "meter_id", *selected_columns
    )


def parse_meter_file(lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Parse meter file lines into one entry per meter, with the 28 raw string fields and any ``extra_columns``.

    Lines with the wrong field count are skipped.
    """
    line = F.col("line")
    valid_df = lines.filter(_is_meter_record(line)).select(
        "line_no", "line", *extra_columns
    )
    deduped_df = first_per_key(
        valid_df.withColumn("meter_id", _first_field(line)), ["meter_id"], ["line_no"]
    )
    field_columns = [
        F.col("fields")[index].alias(name) for index, name in enumerate(METER_COLUMNS)
    ]
    return deduped_df.withColumn("fields", split_all(line, SEPARATOR)).select(
        *field_columns, *extra_columns
    )


def fill_required_attributes(entries: DataFrame) -> DataFrame:
    """Replace nulls with empty strings in the attributes required by wide tables."""
    return entries.withColumns(
        {name: empty_if_null(F.col(name)) for name in REQUIRED_ATTRIBUTES}
    )


def normalise_integer_attributes(entries: DataFrame) -> DataFrame:
    """Normalise integer attributes to plain decimal strings, defaulting to ``-1`` for missing or invalid values."""
    return entries.withColumns(
        {
            name: int_or_default(F.col(name)).cast("string")
            for name in INTEGER_ATTRIBUTES
        }
    )


def validate_meter_file(lines: DataFrame) -> DataFrame:
    """Report each line's ingestion status and which integer attributes would fall back to the default."""
    line, fields = F.col("line"), F.col("fields")
    bad_integers = all_matching_labels(
        {
            name: parse_integer(F.get(fields, METER_COLUMNS.index(name))).isNull()
            for name in INTEGER_ATTRIBUTES
        }
    )
    parsed_df = lines.withColumn("fields", split_fields(line, SEPARATOR)).select(
        "line_no",
        F.size(fields).alias("field_count"),
        is_header(line).alias("is_header"),
        F.when(_is_meter_record(line), _first_field(line)).alias("meter_id"),
        F.when(_is_meter_record(line), bad_integers).alias("bad_integers"),
    )
    first_line_df = parsed_df.groupBy("meter_id").agg(
        F.min("line_no").alias("entry_line")
    )
    status = first_matching_label(
        {
            "header": F.col("is_header"),
            "field_count": F.col("field_count") != len(METER_COLUMNS),
            "repeated_id": F.col("line_no") > F.col("entry_line"),
        },
        otherwise="entry",
    )
    return join_dimension(parsed_df, first_line_df, ["meter_id"], "left").select(
        "line_no", "field_count", status.alias("status"), "meter_id", "bad_integers"
    )


def normalise_meter_file(lines: DataFrame, separator: str) -> ValidationResult:
    """Convert the lines of a meter export to the ingestion format without changing any field values.

    The first line is the header. If it consists of the 28 known names, fields are mapped by name to the standard
    order; otherwise they are mapped by position. Trailing empty fields are included in the field count here.
    """
    header_df = lines.select("line_no", "line").orderBy("line_no").limit(1)
    header_row = header_df.first()
    source_names = header_row["line"].split(separator) if header_row else []
    match_by_name = sorted(source_names) == sorted(HEADER_NAMES)
    field_indices = (
        [source_names.index(name) for name in HEADER_NAMES]
        if match_by_name
        else range(len(HEADER_NAMES))
    )

    line, fields = F.col("line"), F.col("pieces")
    reason = first_matching_label(
        {
            "header": F.get(fields, field_indices[0]) == HEADER_NAMES[0],
            "field_count": F.size(fields) != len(METER_COLUMNS),
            "semicolon_in_value": line.contains(SEPARATOR)
            & F.lit(separator != SEPARATOR),
        }
    )
    data_lines = lines.join(
        F.broadcast(header_df.select("line_no")), "line_no", "left_anti"
    )
    validated_df = data_lines.withColumn(
        "pieces", split_all(line, separator)
    ).withColumn("reason", reason)
    normalised_line = F.concat_ws(
        SEPARATOR, *(fields[index] for index in field_indices)
    )
    return ValidationResult(
        validated_df.filter(F.col("reason").isNull()).select(
            "line_no", normalised_line.alias("line")
        ),
        validated_df.filter(F.col("reason").isNotNull()).select(
            "line_no", "line", "reason"
        ),
    )


def merge_register(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Upsert incoming entries into the register, returning one row per meter with ``action`` and ``changed_fields``.

    Empty strings are treated as null. Meters missing from ``incoming_df`` keep their values and are marked ``retired``.
    Both inputs need a ``line_no``; the incoming value takes precedence, and retired meters keep their existing one.
    """

    def pack_attributes(entries: DataFrame, struct_name: str) -> DataFrame:
        attributes = F.struct(
            *(null_if_empty(F.col(name)).alias(name) for name in METER_ATTRIBUTES)
        )
        return entries.filter(F.col("meter_id") != "").select(
            "meter_id",
            attributes.alias(struct_name),
            F.col("line_no").alias(f"{struct_name}_line_no"),
        )

    before, after = F.col("before"), F.col("after")
    action = first_matching_label(
        {
            "inserted": before.isNull(),
            "retired": after.isNull(),
            "updated": before != after,
        },
        otherwise="unchanged",
    )
    changed_fields = all_matching_labels(
        {name: ~before[name].eqNullSafe(after[name]) for name in METER_ATTRIBUTES}
    )
    return (
        pack_attributes(existing_df, "before")
        .join(pack_attributes(incoming_df, "after"), "meter_id", "full")
        .withColumns(
            {
                "current": F.coalesce(after, before),
                "changed_fields": F.when(before != after, changed_fields),
            }
        )
        .withColumn("line_no", F.coalesce("after_line_no", "before_line_no"))
        .select(
            "line_no", "meter_id", "current.*", action.alias("action"), "changed_fields"
        )
    )
