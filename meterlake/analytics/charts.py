"""Payloads for the dashboard's charts, built for all meters at once."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StringType,
    TimestampType,
)

from meterlake.functions.times import (
    HOUR,
    date_of,
    epoch_seconds,
    lookback,
    period_start,
    to_local_timestamp_ntz,
)
from meterlake.operators.filters import filter_time_range
from meterlake.operators.ordered import SliceSpec, with_exclusive_running_total
from meterlake.operators.projection import with_native_names

# The header row of a line-chart payload, and the response envelope that wraps a chart table.
SERIES_HEADER = ("Date", "Consumption")
RESPONSE_ENVELOPE = {"status": "OK", "reqId": 0, "version": 0.6}

# Supported chart types for each Spark data type; the first is the default.
CHART_TYPES = {
    StringType: ("string",),
    NumericType: ("number",),
    BooleanType: ("boolean",),
    DateType: ("date",),
    TimestampType: ("datetime", "timeofday"),
}


def chart_series(
    readings: DataFrame, anchor: datetime, days: int = 7, page_size: int = 2000
) -> DataFrame:
    """Return each meter's readings since ``days`` before ``anchor``, as pages of ``[epoch, consumption]`` points.

    Duplicate points are collapsed to one row with a count and expanded only within their page, so group size
    is bounded by the page size.
    """
    recent = filter_time_range(
        with_native_names(readings), start=lookback(anchor, days)
    )
    slice_spec = SliceSpec.measure(
        recent, ["meter_id"], F.unix_micros("datetime"), F.col("consumption")
    )
    points = recent.groupBy("meter_id", "datetime", "consumption").agg(
        F.count("*").alias("copies")
    )
    indexed = with_exclusive_running_total(
        points, slice_spec, ["datetime", "consumption"], F.col("copies"), "start"
    )

    start = F.col("start")
    end = F.col("start") + F.col("copies")
    page = F.col("page")
    epoch = epoch_seconds(F.col("datetime"))
    paged = indexed.withColumn(
        "page",
        F.explode(F.sequence(F.floor(start / page_size) + 1, F.ceil(end / page_size))),
    )
    count_on_page = (
        F.least(end, page * page_size) - F.greatest(start, (page - 1) * page_size)
    ).cast("int")
    point = F.concat(
        F.lit(",["),
        epoch.cast("string"),
        F.lit(","),
        F.col("consumption").cast("string"),
        F.lit("]"),
    )
    json_fragments = F.sort_array(
        F.collect_list(F.struct(start, F.repeat(point, count_on_page).alias("text")))
    )["text"]
    prefix = "[" + json.dumps(SERIES_HEADER, separators=(",", ":"))
    return (
        paged.groupBy("meter_id", "page")
        .agg(
            F.sum(count_on_page).cast("int").alias("point_count"),
            F.min(epoch).alias("first_epoch"),
            F.max(epoch).alias("last_epoch"),
            F.sum(F.col("consumption") * count_on_page).alias("total"),
            F.concat(F.lit(prefix), F.array_join(json_fragments, ""), F.lit("]")).alias(
                "chart_json"
            ),
        )
        .withColumn("page", page.cast("int"))
    )


def chart_downsample(readings: DataFrame, bucket_hours: int = 6) -> DataFrame:
    """Downsample each series to the first, last, minimum and maximum point per bucket (M4), preserving peaks."""
    time = F.col("datetime")
    value = F.col("consumption")
    bucket = period_start(time, bucket_hours * HOUR).alias("bucket_start")
    buckets = (
        with_native_names(readings)
        .groupBy("meter_id", bucket)
        .agg(
            F.min(F.struct(time, value)).alias("first"),
            F.max(F.struct(time, value)).alias("last"),
            F.min(F.struct(value, time)).alias("lowest"),
            F.min(F.struct(-value, time, value)).alias("highest"),
        )
    )
    points = [
        F.struct(f"{name}.datetime", f"{name}.consumption")
        for name in ("first", "last", "lowest", "highest")
    ]
    return buckets.select(
        "meter_id", "bucket_start", F.inline(F.array_distinct(F.array(*points)))
    )


@dataclass(frozen=True, eq=False)
class ChartColumn:
    """A chart table column backed by the DataFrame column ``id``.

    ``label`` defaults to the id and ``type`` to the first match in :data:`CHART_TYPES`. ``cell_label`` (a string)
    and ``cell_options`` (a map or struct) are computed per row.
    """

    id: str
    type: str | None = None
    label: str | None = None
    options: Mapping[str, object] | None = None
    cell_label: Column | None = None
    cell_options: Column | None = None


def chart_literal(value: Column, chart_type: str) -> Column:
    """Format temporal values as ``Date(y, m, d[, H, M, S])`` (zero-based month) or ``[H, M, S]``; leave others as is."""
    if chart_type not in ("date", "datetime", "timeofday"):
        return value
    local_value = value if chart_type == "date" else to_local_timestamp_ntz(value)
    date_parts = [
        F.year(local_value),
        F.month(local_value) - 1,
        F.dayofmonth(local_value),
    ]
    time_parts = (
        []
        if chart_type == "date"
        else [F.hour(local_value), F.minute(local_value), F.second(local_value)]
    )
    if chart_type == "timeofday":
        return F.array(*time_parts)
    date_args = F.concat_ws(
        ", ", *(part.cast("string") for part in date_parts + time_parts)
    )
    return F.when(value.isNotNull(), F.concat(F.lit("Date("), date_args, F.lit(")")))


def _resolve_chart_type(df: DataFrame, column: ChartColumn) -> str:
    data_type = df.schema[column.id].dataType
    allowed_types = next(
        (
            names
            for spark_type, names in CHART_TYPES.items()
            if isinstance(data_type, spark_type)
        ),
        (),
    )
    if not allowed_types:
        raise ValueError(
            f"charts cannot show column {column.id!r} of type {data_type.simpleString()}"
        )
    if column.type not in (None, *allowed_types):
        raise ValueError(
            f"column {column.id!r} can be shown as {' or '.join(allowed_types)}, not as {column.type}"
        )
    return column.type or allowed_types[0]


def _describe_column(column: ChartColumn, chart_type: str) -> dict[str, object]:
    description = {
        "id": column.id,
        "type": chart_type,
        "label": column.label or column.id,
    }
    return description | ({"options": dict(column.options)} if column.options else {})


def _cell_json(column: ChartColumn, chart_type: str) -> Column:
    fields = {
        "v": chart_literal(F.col(column.id), chart_type),
        "f": column.cell_label,
        "p": column.cell_options,
    }
    present_fields = [
        field.alias(key) for key, field in fields.items() if field is not None
    ]
    return F.to_json(F.struct(*present_fields), {"ignoreNullFields": "true"})


def chart_table_json(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[ChartColumn],
    options: Column | None = None,
    wrap: bool = False,
    callback: str | None = None,
) -> DataFrame:
    """Build one typed ``{cols, rows, p}`` JSON ``document`` per group, with its ``row_count``.

    ``options`` is a map or struct over the grouping columns. ``wrap`` puts the table in a response
    envelope, and ``callback`` wraps the result in a JSONP call to that function. Null cell fields are
    omitted, but zero and false are kept. Each group is collected into one document, so pass aggregated data
    such as one row per day; for raw readings use :func:`chart_series`, which paginates them.
    """
    ids = [column.id for column in columns]
    if len(set(ids)) < len(ids):
        raise ValueError(f"repeated chart column ids in {ids}")
    typed_columns = [(column, _resolve_chart_type(df, column)) for column in columns]

    prefix = f'{{"cols":{json.dumps([_describe_column(*pair) for pair in typed_columns])},"rows":['
    suffix = "}"
    if wrap:
        prefix = f'{json.dumps(RESPONSE_ENVELOPE)[:-1]},"table":{prefix}'
        suffix = suffix + "}"
    if callback:
        prefix = f"{callback}({prefix}"
        suffix = suffix + ")"

    row = F.concat(
        F.lit('{"c":['),
        F.concat_ws(",", *(_cell_json(*pair) for pair in typed_columns)),
        F.lit("]}"),
    )
    json_rows = F.sort_array(F.collect_list(F.struct(*order_by, row.alias("_text"))))[
        "_text"
    ]
    grouped = df.groupBy(*group_by).agg(
        F.count("*").alias("row_count"), F.array_join(json_rows, ",").alias("_rows")
    )
    properties = (
        [] if options is None else [F.concat(F.lit(',"p":'), F.to_json(options))]
    )
    document = F.concat_ws(
        "", F.lit(prefix), "_rows", F.lit("]"), *properties, F.lit(suffix)
    )
    return grouped.select(*group_by, "row_count", document.alias("document"))


def daily_chart_tables(readings: DataFrame) -> DataFrame:
    """Build a wrapped chart table per meter with each UTC day's first and last reading time and peak consumption."""
    daily_stats = (
        with_native_names(readings)
        .groupBy("meter_id", date_of(F.col("datetime")).alias("day"))
        .agg(
            F.min("datetime").alias("first"),
            F.max("datetime").alias("last"),
            F.max("consumption").alias("peak"),
        )
    )
    columns = [
        ChartColumn("day"),
        ChartColumn("first", "timeofday"),
        ChartColumn("last"),
        ChartColumn("peak"),
    ]
    options = F.struct(F.col("meter_id").alias("meter"))
    tables = chart_table_json(
        daily_stats, ["meter_id"], ["day"], columns, options, wrap=True
    )
    return tables.select(
        "meter_id", F.col("row_count").cast("int").alias("day_count"), "document"
    )
