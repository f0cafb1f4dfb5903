"""Pages are parsed and requests sent a few at a time, however many a batch holds."""

from __future__ import annotations

import pyarrow as pa

from coverlens.operators import extract

# a page made up for the test
PAGE = '<div data-item-id="7"><h3 data-marker="item-title">pump</h3></div>'


def test_a_large_batch_is_parsed_in_small_parts():
    n = 3 * extract.PAGES_AT_ONCE + 1
    html = [None if i % 5 == 0 else PAGE for i in range(n)]
    batch = pa.RecordBatch.from_pydict({"snapshot_id": list(range(n)), "html": html})
    parts = list(extract.parsed_pages(iter([batch, batch.slice(0, 0)]), ["snapshot_id"]))
    assert [p.num_rows for p in parts] == [extract.PAGES_AT_ONCE] * 3 + [1]
    rows = [r for p in parts for r in p.to_pylist()]
    assert [r["snapshot_id"] for r in rows] == list(range(n))
    assert [[c["title"] for c in r["cards"]] for r in rows] == [["pump"] if h else [] for h in html]
