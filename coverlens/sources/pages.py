"""Saved result pages as text.

Pages arrive either as rows of the ``snapshots`` table or as HTML files in
storage. Either way the result has one row per readable page with Windows
line ends turned into ``\\n``; nothing else in the text changes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlens.sources.store import exists


def normalized_html(c: str = "html"):
    """The page text with every CR LF pair replaced by LF."""
    return F.regexp_replace(F.col(c), "\r\n", "\n")


def scan_pages(snapshots: DataFrame) -> DataFrame:
    """Readable snapshots as text: ``snapshot_id, run_id, file_path, html_text, n_chars``.

    Unreadable pages (null html) are skipped; an empty file stays as ``''``.
    ``n_chars`` counts Unicode code points.
    """
    return (
        snapshots.where(F.col("html").isNotNull())
        .select("snapshot_id", "run_id", "file_path", normalized_html().alias("html_text"))
        .withColumn("n_chars", F.char_length("html_text").cast("bigint"))
    )


def pages_from_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """HTML files as pages: ``page_id`` (the file path) and ``html``.

    Missing or unreadable files are skipped, and no paths gives no rows.
    Invalid UTF-8 fails the job rather than silently altering text.
    """
    schema = "page_id string, html string"
    existing = [p for p in paths if exists(spark, p)]
    if not existing:
        return spark.createDataFrame([], schema)
    raw = (
        spark.read.format("binaryFile")
        .option("ignoreMissingFiles", "true")
        .option("ignoreCorruptFiles", "true")
        .load(existing)
    )
    return raw.select(
        F.col("path").alias("page_id"),
        F.regexp_replace(F.decode(F.col("content"), "UTF-8"), "\r\n", "\n").alias("html"),
    )
