"""Reconciliation checks for data loss between the source, the delivered files, the stream and the store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.fields import first_matching_label, matches_glob, split_all
from meterlake.functions.times import DAY, date_of, add_seconds, timestamp_at_hour
from meterlake.ingest.enrich import with_entry
from meterlake.ingest.listings import get_valid_blobs
from meterlake.ingest.messages import get_valid_messages
from meterlake.ingest.readings import validate_reading_lines
from meterlake.operators.file_contents import file_checksums
from meterlake.operators.filters import filter_time_spans, get_time_spans
from meterlake.operators.keyed import last_per_key
from meterlake.operators.skew import join_dimension
from meterlake.schemas import READING_KEY
from meterlake.storage import materialize

OTHER_FOLDER = "(other)"

_LISTING_ORDER = ("page_no", "blob_index")


def ingest_file_audit(lines: DataFrame, entries: DataFrame, pattern: str) -> DataFrame:
    """Count each delivered file's lines by ingestion outcome, and flag whether its path matches ``pattern``."""
    is_valid = F.col("reason").isNull()
    per_meter = (
        validate_reading_lines(lines)
        .select(
            "file_path",
            *(F.when(is_valid, F.col(name)).alias(name) for name in READING_KEY),
        )
        .groupBy("file_path", "meter_id")
        .agg(
            F.count("*").alias("lines"),
            F.min("datetime").alias("first"),
            F.max("datetime").alias("last"),
        )
    )

    def count_lines_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("lines")).otherwise(0))

    is_rejected = F.col("meter_id").isNull()
    return (
        with_entry(per_meter, entries.select("meter_id"))
        .groupBy(
            "file_path", matches_glob(F.col("file_path"), pattern).alias("selected")
        )
        .agg(
            F.sum("lines").alias("line_count"),
            count_lines_if(is_rejected).alias("rejected"),
            count_lines_if(~is_rejected & ~F.col("registered")).alias("unknown_meter"),
            count_lines_if(F.col("registered")).alias("enriched"),
            F.min("first").alias("first_reading"),
            F.max("last").alias("last_reading"),
        )
    )


def reconcile_stream_with_store(messages: DataFrame, readings: DataFrame) -> DataFrame:
    """Count, per streaming meter, the reading keys that match, differ, or exist only in the stream or the store.

    A stored reading counts as missing from the stream only if it lies between the meter's first and last publish time.
    """
    streamed = materialize(get_valid_messages(messages).drop("message_id"))
    active_periods = streamed.groupBy("meter_id").agg(
        F.min("publish_time").alias("first_heard"),
        F.max("publish_time").alias("last_heard"),
        F.collect_set(date_of(F.col("datetime"))).alias("reading_days"),
    )
    # Stored readings are only relevant on days within a meter's publish period or with streamed readings.
    days = F.array_union(
        "reading_days",
        F.sequence(date_of(F.col("first_heard")), date_of(F.col("last_heard"))),
    )
    meter_days = active_periods.select(
        "meter_id", "first_heard", "last_heard", F.explode(days).alias("day")
    )
    day_start = timestamp_at_hour(F.col("day"))
    day_bounds = F.array(day_start, add_seconds(day_start, DAY))
    spans = get_time_spans(meter_days.select(F.explode(day_bounds).alias("datetime")))
    readings_in_spans = filter_time_spans(readings, spans).withColumn(
        "day", date_of(F.col("datetime"))
    )
    stored = join_dimension(readings_in_spans, meter_days, ["meter_id", "day"])

    def tag_source(df: DataFrame, from_stream: bool, expected: Column) -> DataFrame:
        flags = {
            "streamed": F.lit(from_stream),
            "stored": F.lit(not from_stream),
            "expected": expected,
        }
        return df.select(
            *READING_KEY,
            "consumption",
            *(flag.alias(name) for name, flag in flags.items()),
        )

    in_active_period = F.col("datetime").between(
        F.col("first_heard"), F.col("last_heard")
    )
    flag_aggs = [
        F.bool_or(name).alias(name) for name in ("streamed", "stored", "expected")
    ]
    in_both = F.col("streamed") & F.col("stored")
    return (
        tag_source(streamed, True, F.lit(False))
        .union(tag_source(stored, False, in_active_period))
        .groupBy(*READING_KEY, "consumption")
        .agg(*flag_aggs)
        .groupBy(*READING_KEY)
        .agg(*flag_aggs, F.bool_or(in_both).alias("agreed"))
        .groupBy("meter_id")
        .agg(
            F.count_if("agreed").alias("matched"),
            F.count_if(in_both & ~F.col("agreed")).alias("differing"),
            F.count_if(~F.col("stored")).alias("stream_only"),
            F.count_if(~F.col("streamed") & F.col("expected")).alias("store_only"),
        )
    )


def _strip_base_url(url: Column, base_url: str) -> Column:
    return F.when(url.startswith(base_url), F.substr(url, F.lit(len(base_url) + 1)))


def _compare_files_with_listing(
    pages: DataFrame, lines: DataFrame, base_url: str
) -> DataFrame:
    path = F.coalesce(_strip_base_url(F.col("url"), base_url), "url").alias("file_path")
    blobs = get_valid_blobs(pages).select(
        path,
        *_LISTING_ORDER,
        "url",
        F.col("size").alias("listed_size"),
        F.col("md5").alias("listed_md5"),
    )
    delivered = lines.groupBy("file_path").agg(
        F.sum(F.octet_length("line") + 1).alias("delivered_size")
    )
    sizes = materialize(
        last_per_key(blobs, ["file_path"], _LISTING_ORDER).join(
            delivered, "file_path", "full"
        )
    )
    same_size = F.col("listed_size") == F.col("delivered_size")
    checksums = file_checksums(
        join_dimension(
            lines,
            sizes.filter(same_size).select("file_path"),
            ["file_path"],
            "left_semi",
        )
    )
    status = first_matching_label(
        {
            "not_delivered": F.col("delivered_size").isNull(),
            "not_listed": F.col("listed_size").isNull(),
            "size_differs": ~same_size,
            "checksum_differs": F.col("md5") != F.col("listed_md5"),
        },
        otherwise="ok",
    )
    return sizes.join(checksums, "file_path", "left").withColumn("status", status)


def verify_file_transfer(
    pages: DataFrame, lines: DataFrame, base_url: str
) -> DataFrame:
    """Compare delivered files with the source listing. Checksums are computed only for files whose size matches."""
    files = _compare_files_with_listing(pages, lines, base_url)
    return files.select(
        F.col("file_path").alias("path"), "listed_size", "delivered_size", "status"
    )


def files_to_fetch(pages: DataFrame, lines: DataFrame, base_url: str) -> DataFrame:
    """Return the ``url``, ``size`` and ``md5`` of listed files whose delivered copy is missing or differs."""
    outdated = _compare_files_with_listing(pages, lines, base_url).filter(
        ~F.col("status").isin("ok", "not_listed")
    )
    return outdated.select(
        "url", F.col("listed_size").alias("size"), F.col("listed_md5").alias("md5")
    )


def listing_storage_usage(pages: DataFrame, base_url: str) -> DataFrame:
    """Aggregate source file counts and sizes per site folder and resolution, using each URL's last listing entry."""
    blobs = last_per_key(get_valid_blobs(pages).drop("md5"), ["url"], _LISTING_ORDER)
    path_parts = split_all(_strip_base_url(F.col("url"), base_url), "/")

    def get_folder(index: int) -> Column:
        return F.when(
            F.array_size(path_parts) >= 4, F.get(path_parts, index)
        ).otherwise(OTHER_FOLDER)

    return blobs.groupBy(
        get_folder(0).alias("record_folder"), get_folder(2).alias("resolution")
    ).agg(
        F.count("*").alias("file_count"),
        F.sum("size").alias("total_bytes"),
        F.max("size").alias("largest_bytes"),
        F.count_if(F.col("size") == 0).alias("empty_files"),
    )
