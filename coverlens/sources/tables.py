"""The project tables, one Parquet dataset each under a common folder.

``crawl_runs``: one row per crawl run (batch size, attempts, day, source tag).
``snapshots``: one row per saved result page, with its whole HTML.
``service_calls``: one row per request attempt to the classifier.
``enriched_ads``: enriched listings exported by older runs.
``catalog_entries``: the target catalog.

Reads are lazy; Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("crawl_runs", "snapshots", "service_calls", "enriched_ads", "catalog_entries")

_ENRICHED_TEXT = (
    "ad_id title url region price raw_item day marka model catalog_number "
    "group0 group1 group2 group3 group4 clear_item extra"
).split()

# Declared schemas: reading with them skips schema inference, and a file
# with extra columns still reads.
SCHEMAS = {
    "crawl_runs": (
        "run_id bigint, search_query string, region_hint string, started_at timestamp, "
        "finished_at timestamp, request_day date, batch_size int, max_attempts int, "
        "pause_ms int, source_tag string"
    ),
    "snapshots": (
        "snapshot_id bigint, run_id bigint, page_no int, file_path string, "
        "fetched_at timestamp, arrived_at timestamp, html string"
    ),
    "service_calls": (
        "call_id bigint, run_id bigint, batch_no int, attempt int, sent_at timestamp, "
        "n_titles int, status int, error string, latency_ms int, body string"
    ),
    "enriched_ads": "run_id bigint, " + ", ".join(f"{c} string" for c in _ENRICHED_TEXT),
    "catalog_entries": ", ".join(
        f"{c} string"
        for c in "title marka model catalog_number group0 group1 group2 group3 group4".split()
    ),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


class Tables:
    """Lazy access to the project tables stored under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def read(self, name: str) -> DataFrame:
        reader = self.spark.read
        if name in SCHEMAS:
            reader = reader.schema(SCHEMAS[name])
        return reader.parquet(table_path(self.folder, name))

    @property
    def crawl_runs(self) -> DataFrame:
        return self.read("crawl_runs")

    @property
    def snapshots(self) -> DataFrame:
        return self.read("snapshots")

    @property
    def service_calls(self) -> DataFrame:
        return self.read("service_calls")

    @property
    def enriched_ads(self) -> DataFrame:
        return self.read("enriched_ads")

    @property
    def catalog_entries(self) -> DataFrame:
        return self.read("catalog_entries")
