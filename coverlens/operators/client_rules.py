"""Recorded requests that break the rules of the service client.

A client stops after a refused key, retries what can be retried, sends nothing again
that is settled, and waits between requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coverlens.operators.attempts import distinct_requests


def client_rule_audit(service_calls: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """One row for each request and rule that it breaks.

    ``after_auth``: sent after the run's key was refused. ``after_settled``: its batch was
    settled. ``over_attempts``: more attempts than the run allows. ``gave_up``: a finished
    run left the batch open after it. ``too_early``: sent before the wait that the
    run's previous request called for.

    Requests meet aggregates of their run and batch. Only waits need a run's requests in
    order: narrow rows, of which a run sends a few a second.
    """
    status, attempt, limit = F.col("status"), F.col("attempt"), F.col("max_attempts")
    timeout = F.coalesce(F.col("error") == "timeout", F.lit(False))
    slow_down, broken = (F.coalesce(c, F.lit(False)) for c in (status == 429, status >= 500))
    refused = F.coalesce(status == 401, F.lit(False))
    retryable = slow_down | broken | timeout
    wait = (
        F.when(slow_down, F.pow(F.lit(2.0), attempt + 1)).when(broken | (timeout & (attempt < limit - 1)), 1.0).otherwise(0.0) * 1000
    )
    runs = crawl_runs.select("run_id", "max_attempts", "pause_ms", F.col("finished_at").isNotNull().alias("finished"))
    sent = distinct_requests(service_calls).join(runs, "run_id", "left").select(
        "call_id",
        "run_id",
        "batch_no",
        "attempt",
        "max_attempts",
        "pause_ms",
        "finished",
        F.struct("sent_at", "call_id").alias("at"),
        refused.alias("refused"),
        retryable.alias("retryable"),
        (F.unix_micros("sent_at") + (F.col("latency_ms") + wait) * 1000).alias("free_at"),
    )
    refusals = sent.where("refused").groupBy("run_id").agg(F.min("at").alias("refused_at"))
    settles = ~F.col("refused") & ~F.col("retryable")
    batches = sent.groupBy("run_id", "batch_no").agg(F.min(F.when(settles, F.col("at"))).alias("settled_at"), F.max("at").alias("last_at"))
    in_order = Window.partitionBy("run_id").orderBy("at")
    pause = F.when(F.lag("batch_no").over(in_order) != F.col("batch_no"), F.col("pause_ms") * 1000).otherwise(0)
    sent = sent.withColumn("earliest", F.lag("free_at").over(in_order) + pause)
    sent = sent.join(batches, ["run_id", "batch_no"]).join(refusals, "run_id", "left")
    open_after = F.col("settled_at").isNull() & (F.col("at") == F.col("last_at")) & F.col("finished")
    rules = {
        "after_auth": F.col("at") > F.col("refused_at"),
        "after_settled": F.col("at") > F.col("settled_at"),
        "over_attempts": attempt >= limit,
        "gave_up": F.col("retryable") & (attempt < limit - 1) & open_after,
        "too_early": F.unix_micros("at.sent_at") < F.col("earliest"),
    }
    broken_rules = F.array_compact(F.array(*[F.when(found, F.lit(rule)) for rule, found in rules.items()]))
    return sent.select("call_id", F.explode(broken_rules).alias("rule"), "run_id", "batch_no", "attempt")
