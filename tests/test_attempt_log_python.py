"""Attempt-log jobs against a plain-Python reading of the same log rows."""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq
import pytest

from coverlens.plans import jobs

SCALES = ["sf0.01", "sf0.1", "odd"]


def load(folder, table):
    return pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()


def attempts_of(rows):
    best = {}
    for r in rows:
        key = (r["run_id"], r["batch_no"], r["attempt"])
        if key not in best or r["call_id"] < best[key]["call_id"]:
            best[key] = r
    return best


def parse(body):
    if body is None:
        return False, None
    try:
        return True, json.loads(body)
    except ValueError:
        return False, None


def outcome(r):
    status = r["status"]
    if status is None:
        return "timeout" if r["error"] == "timeout" else "error"
    if status == 200:
        ok, doc = parse(r["body"])
        if ok and isinstance(doc, dict) and ("processed_data" not in doc or isinstance(doc["processed_data"], list)):
            return "ok"
        return "bad_body"
    if status == 401:
        return "auth"
    if status == 429:
        return "rate_limit"
    if status >= 500:
        return "server"
    return "bad_status"


def items(r):
    ok, doc = parse(r["body"])
    if r["status"] == 200 and ok and isinstance(doc, dict) and isinstance(doc.get("processed_data"), list):
        return doc["processed_data"]
    return None


@pytest.mark.parametrize("scale", SCALES)
def test_enrichment_stats(spark, test_data_dir, scale):
    folder = os.path.join(test_data_dir, scale)
    runs = {r["run_id"]: r for r in load(folder, "crawl_runs")}
    want = {}
    for (run, _batch, attempt), r in attempts_of(load(folder, "service_calls")).items():
        m = runs[run]["max_attempts"] if run in runs else None
        o = outcome(r)
        n = r["n_titles"]
        s = want.setdefault(run, dict.fromkeys(("sent", "success", "failed", "rl", "to", "other", "retry"), 0))
        s["sent"] += n
        if o == "ok":
            s["success"] += len(items(r) or [])
        if o in ("rate_limit", "server", "timeout") and m is not None and attempt == m - 1:
            s["failed"] += n
        s["rl"] += o == "rate_limit"
        s["to"] += n if o == "timeout" else 0
        s["other"] += 1 if o == "bad_body" else (n if o in ("auth", "bad_status", "error") else 0)
        s["retry"] += 1 if o in ("rate_limit", "server") else (1 if o == "timeout" and m is not None and attempt < m - 1 else 0)
    got = {r.run_id: r for r in jobs.enrichment_stats(spark, folder).collect()}
    assert set(got) == set(want)
    for run, s in want.items():
        g = got[run]
        assert (g.total_sent, g.total_success, g.total_failed, g.rate_limit_hits, g.timeout_errors, g.other_errors, g.retry_count) == (
            s["sent"], s["success"], s["failed"], s["rl"], s["to"], s["other"], s["retry"])
        assert g.success_rate == (0.0 if s["sent"] == 0 else s["success"] / s["sent"] * 100)


@pytest.mark.parametrize("scale", SCALES)
def test_response_validation(spark, test_data_dir, scale):
    folder = os.path.join(test_data_dir, scale)
    want = {}
    for key, r in attempts_of(load(folder, "service_calls")).items():
        if r["status"] != 200:
            continue
        ok, doc = parse(r["body"])
        if not ok:
            want[key] = ("not_json", None)
        elif not isinstance(doc, dict):
            want[key] = ("not_object", None)
        elif "processed_data" in doc and doc["processed_data"] is None:
            want[key] = ("null_items", None)
        elif "processed_data" in doc and not isinstance(doc["processed_data"], list):
            want[key] = ("not_array", None)
        else:
            k = len(doc.get("processed_data", []))
            if k < r["n_titles"]:
                want[key] = ("short", k)
            elif k > r["n_titles"]:
                want[key] = ("long", k)
    got = {(r.run_id, r.batch_no, r.attempt): (r.problem, r.n_returned) for r in jobs.response_validation(spark, folder).collect()}
    assert got == want


def compact(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


@pytest.mark.parametrize("scale", SCALES)
def test_decode_responses(spark, test_data_dir, scale):
    folder = os.path.join(test_data_dir, scale)
    want = {}
    for (run, batch, attempt), r in attempts_of(load(folder, "service_calls")).items():
        for pos, item in enumerate(items(r) or []):
            fields = {k: compact(v) for k, v in item.items()} if isinstance(item, dict) else None
            want[(run, batch, attempt, pos)] = fields
    got = {(r.run_id, r.batch_no, r.attempt, r.item_pos): r.fields for r in jobs.decode_responses(spark, folder).collect()}
    assert got.keys() == want.keys()
    assert got == want
