"""Classifier calls, retries and the enrichment statistics, with scripted answers."""

from __future__ import annotations

import http.client
import io
import json
import os
import urllib.error

import pytest
from pyspark.sql import functions as F

from coverlens.operators import attempts, merge
from coverlens.operators.batches import assign_batches
from coverlens.plans import runs

STATS = ("total_sent", "total_success", "total_failed", "rate_limit_hits", "timeout_errors", "other_errors", "retry_count")


def listings(spark, n):
    # made-up listing titles for the test
    rows = [(1, 100 + i // 7, i % 7, f"ad{i}", f"Ad {i}", "", "", "") for i in range(n)]
    return spark.createDataFrame(
        rows, "run_id bigint, snapshot_id bigint, card_pos int, ad_id string, title string, url string, region string, price string"
    )


def crawl_runs(spark, batch_size=200, max_attempts=3):
    return spark.createDataFrame(
        [(1, batch_size, max_attempts, "1c")], "run_id bigint, batch_size int, max_attempts int, source_tag string"
    ).withColumn("request_day", F.to_date(F.lit("2026-09-01")))


def no_wait(seconds):
    return None


def items(n):
    return json.dumps({"processed_data": [{"title": f"Item {i}", "group0": "g"} for i in range(n)]})


class Broken(io.BytesIO):
    """An answer whose body ends early."""

    status = 200

    def read(self, *args):
        raise http.client.IncompleteRead(b"")


def unsent_requests(spark, n_batches):
    return spark.range(n_batches).selectExpr(
        "1L run_id", "int(id) batch_no", "'1c' source", "array(struct('t' title, 'd' day)) data", "1 n_titles", "3 max_attempts"
    )


def test_a_replayed_run_ends_with_its_refused_batch(spark):
    rows = [(1, 0, 200), (1, 1, 401), (1, 2, 200), (2, 5, 200)]
    log = spark.createDataFrame(rows, "run_id bigint, batch_no int, status int")
    assert sorted((r.run_id, r.batch_no) for r in attempts.until_refused(log).collect()) == [(1, 0), (1, 1), (2, 5)]


def test_reasons_of_unanswered_listings(spark):
    runs_df = crawl_runs(spark, batch_size=2, max_attempts=2)
    batched = assign_batches(listings(spark, 12), runs_df)
    # made-up log: an answer one item short that was sent again, a dropped, a refused, an exhausted and a pending batch
    rows = [(0, 0, 200, items(1)), (0, 1, 418, ""), (1, 0, 418, ""), (2, 0, 401, ""), (3, 0, 503, ""), (3, 1, 503, ""), (4, 0, 503, "")]
    log = spark.createDataFrame(
        [(k, 1, b, a, 2, s, None, 1, body) for k, (b, a, s, body) in enumerate(rows)],
        "call_id bigint, run_id bigint, batch_no int, attempt int, n_titles int, status int, error string, latency_ms int, body string",
    ).withColumn("sent_at", F.current_timestamp())
    found = merge.unanswered_listings(batched, log, runs_df).collect()
    reasons = {1: "dropped", 2: "aborted", 3: "exhausted", 4: "pending", 5: "unsent"}
    assert {(r.batch_no, r.slot): r.reason for r in found} == {(0, 1): "short_answer"} | {(b, s): why for b, why in reasons.items() for s in (0, 1)}
