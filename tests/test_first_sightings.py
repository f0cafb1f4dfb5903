"""Each ad is announced once, with its earliest sighting, without Python work for every ad."""

from __future__ import annotations

from coverlens.streaming import streams


def page(number: int, hour: int, *ads: tuple[str, str]) -> str:
    # pages made up for the test
    cards = "".join(f'<div data-item-id="{ad}"><h3 data-marker="item-title">{title}</h3></div>' for ad, title in ads)
    return f"select {number}L, 1L, timestamp'2024-01-01 00:00:00', timestamp'2024-01-01 {hour:02}:00:00', '{cards}'"


def test_only_new_ads_are_announced(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    batches = [
        [page(2, 5, ("a", "later"), ("b", "only")), page(3, 4, ("a", "first"), ("a", "second card"))],
        [page(1, 1, ("a", "came late"), ("c", "new"))],
    ]
    for pages in batches:
        rows = spark.sql(" union all ".join(pages)).toDF("snapshot_id", "run_id", "fetched_at", "arrived_at", "html")
        rows.coalesce(1).write.mode("append").parquet(landing)
        stream = streams.file_stream(spark, landing, rows.schema, 10)
        query = streams.stream_first_seen_ads(stream, out, f"{scratch}/checkpoint")
    found = {(r.ad_id, r.snapshot_id, r.title) for r in streams.read_first_seen_ads(spark, out).collect()}
    assert found == {("a", 3, "first"), ("b", 2, "only"), ("c", 1, "new")}
    assert streams.read_first_seen_ads(spark, out).count() == 3
    assert {state["operatorName"] for p in query.recentProgress for state in p["stateOperators"]} == {"stateStoreSave"}
