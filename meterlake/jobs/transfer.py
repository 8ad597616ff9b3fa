"""Read and write the manifest of files that a transfer service fetches from source storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.fields import needs_quoting, split_all
from meterlake.ingest.listings import validate_blobs
from meterlake.jobs.report import JobReport, write_and_count, write_rejected
from meterlake.session import cached
from meterlake.sinks.text import write_lines
from meterlake.sources.files import read_documents
from meterlake.sources.text import read_lines
from meterlake.storage import require_disjoint_paths

# Header line that identifies the URL list format.
MANIFEST_HEADER = "TsvHttpData-1.0"


def write_manifest(blobs: DataFrame, manifest_dir: str) -> JobReport:
    """Write ``url``, ``size`` and ``md5`` as tab-separated lines. Each output file is a standalone manifest.

    Blobs are quarantined if they already have a rejection ``reason`` or a value that would break the line format.
    """
    format_error = F.when(
        needs_quoting(F.concat("url", "md5"), "\t"), "separator_in_value"
    )
    reason = (
        F.coalesce("reason", format_error)
        if "reason" in blobs.columns
        else format_error
    )
    line = F.concat_ws("\t", "url", F.col("size").cast("string"), "md5")
    with cached(blobs.withColumn("reason", reason)) as validated_df:
        is_valid = F.col("reason").isNull()
        written_count = write_and_count(
            validated_df.filter(is_valid),
            lambda df: write_lines(df, line, manifest_dir, MANIFEST_HEADER),
        )
        return JobReport(
            written_count,
            write_rejected(
                validated_df.filter(~is_valid).drop("size", "md5"), manifest_dir
            ),
        )


def read_manifest(spark: SparkSession, manifest_dir: str) -> DataFrame:
    """Read the ``url``, ``size`` and ``md5`` of each file listed in a manifest."""
    fields = split_all(F.col("line"), "\t")
    entries = read_lines(spark, manifest_dir).filter(F.col("line") != MANIFEST_HEADER)
    return entries.select(
        fields[0].alias("url"),
        fields[1].cast("long").alias("size"),
        fields[2].alias("md5"),
    )


def build_transfer_manifest(
    spark: SparkSession, pages: str, manifest: str
) -> JobReport:
    """Overwrite a manifest with the blobs from a directory of saved listing pages, one XML page per file."""
    require_disjoint_paths(spark, pages, manifest)
    return write_manifest(validate_blobs(read_documents(spark, pages)), manifest)
