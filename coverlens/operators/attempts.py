"""The stored attempt log of classifier calls, and everything derived from it.

The log has one row per request attempt. Rows that share
``(run_id, batch_no, attempt)`` are one attempt (a row logged twice, or an
attempt resent under a new ``call_id``); the attempt is represented by its
row with the smallest ``call_id``. Every counter of the enrichment
statistics is a conditional sum over these attempts, so they can be
recomputed at any time without calling the service again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlens.functions.keys import KEY
from coverlens.functions.outcomes import (
    AUTH,
    BAD_BODY,
    BAD_STATUS,
    ERROR,
    OK,
    RATE_LIMIT,
    RETRYABLE,
    SERVER,
    TIMEOUT,
    attempt_outcome,
    is_usable_answer,
    items_length,
    items_value,
    json_type,
    parsed_body,
    processed_items,
)

ATTEMPT_KEY = ("run_id", "batch_no", "attempt")
LOG_COLUMNS = (
    "call_id",
    "run_id",
    "batch_no",
    "attempt",
    "sent_at",
    "n_titles",
    "status",
    "error",
    "latency_ms",
    "body",
)


def distinct_attempts(service_calls: DataFrame, columns=LOG_COLUMNS) -> DataFrame:
    """One row per ``(run_id, batch_no, attempt)``: the row with the smallest call id.

    ``min_by`` combines map-side, so an attempt logged many times costs no
    more than one row per partition in the shuffle.
    """
    rest = [c for c in columns if c not in ATTEMPT_KEY and c in service_calls.columns]
    picked = service_calls.groupBy(*ATTEMPT_KEY).agg(
        F.min_by(F.struct(*rest), F.col("call_id")).alias("_row")
    )
    return picked.select(*ATTEMPT_KEY, *[F.col("_row")[c].alias(c) for c in rest])


def classified(attempts: DataFrame) -> DataFrame:
    """Log rows with ``outcome`` and ``n_returned`` (items of an ok answer)."""
    outcome = attempt_outcome(F.col("status"), F.col("error"), F.col("body"))
    returned = F.when(F.col("outcome") == OK, F.coalesce(items_length(F.col("body")), F.lit(0))).otherwise(F.lit(0))
    return attempts.withColumn("outcome", outcome).withColumn("n_returned", returned.cast("int"))


def classified_attempts(service_calls: DataFrame) -> DataFrame:
    """Distinct attempts with ``outcome`` and ``n_returned``."""
    return classified(distinct_attempts(service_calls))


COUNTERS = ("total_sent", "total_success", "total_failed", "rate_limit_hits", "timeout_errors", "other_errors", "retry_count")


def attempt_counters(attempts: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """What each classified attempt adds to its run's counters.

    ``total_sent`` is its titles; ``total_success`` the items of an ok answer;
    ``rate_limit_hits`` counts 429s; ``timeout_errors`` is the titles of a timeout;
    ``other_errors`` counts bad bodies and adds the titles of 401s, other statuses and
    connection errors; ``retry_count`` counts 429s and 5xx and the timeouts that were not
    a batch's last attempt; ``total_failed`` is the titles of a retryable last attempt.
    """
    a = attempts.join(crawl_runs.select("run_id", "max_attempts"), "run_id", "left")
    n, outcome = F.col("n_titles"), F.col("outcome")
    before_last, is_last = F.col("attempt") < F.col("max_attempts") - 1, F.col("attempt") == F.col("max_attempts") - 1
    values = (
        n,
        F.when(outcome == OK, F.col("n_returned")),
        F.when(outcome.isin(*RETRYABLE) & is_last, n),
        F.when(outcome == RATE_LIMIT, 1),
        F.when(outcome == TIMEOUT, n),
        F.when(outcome == BAD_BODY, 1).when(outcome.isin(AUTH, BAD_STATUS, ERROR), n),
        F.when(outcome.isin(RATE_LIMIT, SERVER) | ((outcome == TIMEOUT) & before_last), 1),
    )
    counters = [F.coalesce(value, F.lit(0)).cast("bigint").alias(name) for name, value in zip(COUNTERS, values)]
    return a.select(*[c for c in (*ATTEMPT_KEY, "call_id") if c in a.columns], *counters)


def summed_counters(counters: DataFrame) -> DataFrame:
    """Each run's counters and ``success_rate``: returned items per title sent, in percent, 0.0 when nothing was sent."""
    stats = counters.groupBy("run_id").agg(*[F.sum(name).alias(name) for name in COUNTERS])
    rate = F.try_divide(F.col("total_success").cast("double"), F.col("total_sent").cast("double")) * F.lit(100.0)
    return stats.withColumn("success_rate", F.coalesce(rate, F.lit(0.0)))


def enrichment_stats(service_calls: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """Per-run service counters (see :func:`attempt_counters`) and success rate; an attempt logged twice counts once."""
    attempts = classified_attempts(service_calls.drop("sent_at", "latency_ms"))
    return summed_counters(attempt_counters(attempts, crawl_runs))


def final_of(last_outcome, last_attempt, max_attempts):
    """Settlement of a batch from its highest attempt."""
    return (
        F.when(last_outcome == OK, F.lit("enriched"))
        .when(last_outcome.isin(BAD_BODY, BAD_STATUS, ERROR), F.lit("dropped"))
        .when(last_outcome == AUTH, F.lit("aborted"))
        .when(last_outcome.isin(*RETRYABLE) & (last_attempt == max_attempts - 1), F.lit("exhausted"))
        .otherwise(F.lit("pending"))
    )


def batch_outcomes(service_calls: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """Settle each logged batch: final outcome, attempts used, items returned.

    ``final`` is ``enriched``, ``dropped``, ``aborted``, ``exhausted`` (the
    last allowed attempt was retryable) or ``pending``; ``n_titles`` and
    ``n_returned`` come from the highest attempt.
    """
    attempts = classified_attempts(service_calls.drop("sent_at", "latency_ms"))
    per_batch = attempts.groupBy("run_id", "batch_no").agg(
        F.count("*").cast("int").alias("attempts"),
        F.max_by(
            F.struct("attempt", "outcome", "n_titles", "n_returned"), F.col("attempt")
        ).alias("_last"),
    )
    runs = crawl_runs.select("run_id", "max_attempts")
    b = per_batch.join(runs, "run_id", "left")
    return b.select(
        "run_id",
        "batch_no",
        "attempts",
        F.col("_last.outcome").alias("last_outcome"),
        final_of(F.col("_last.outcome"), F.col("_last.attempt"), F.col("max_attempts")).alias("final"),
        F.col("_last.n_titles").cast("int").alias("n_titles"),
        F.col("_last.n_returned").cast("int").alias("n_returned"),
    )


def batch_progress(service_calls: DataFrame, limits: DataFrame) -> DataFrame:
    """How far each logged batch is: ``settled``, and its ``last_attempt``. ``limits`` has each run's ``max_attempts``.

    A batch is settled by a 200, by a status other than 401, 429 and 500 or above, by an
    error other than a timeout, or once its last allowed attempt is logged.
    """
    log = distinct_attempts(service_calls, ("call_id", *ATTEMPT_KEY, "status", "error"))
    status = F.col("status")
    settles = (
        (status == 200)
        | (status.isNotNull() & ~status.isin(401, 429) & (status < 500))
        | (status.isNull() & (F.coalesce(F.col("error"), F.lit("")) != "timeout"))
    )
    return log.join(limits, "run_id", "left").groupBy("run_id", "batch_no").agg(
        F.max(settles | (F.col("attempt") == F.col("max_attempts") - 1)).alias("settled"),
        F.max("attempt").alias("last_attempt"),
    )


def until_refused(service_calls: DataFrame) -> DataFrame:
    """The log without batches after the one in which the service refused a run's key.

    Lanes that send side by side may have had later batches answered by then.
    """
    refused = service_calls.where("status = 401").groupBy("run_id").agg(F.min("batch_no").alias("refused_at"))
    kept = service_calls.join(refused, "run_id", "left").where("refused_at is null or batch_no <= refused_at")
    return kept.select(*service_calls.columns)


def service_error_breakdown(service_calls: DataFrame) -> DataFrame:
    """Attempts, titles and batches per run and outcome, with the statuses seen."""
    attempts = classified_attempts(service_calls.drop("sent_at", "latency_ms"))
    return attempts.groupBy("run_id", "outcome").agg(
        F.count("*").alias("attempts"),
        F.sum(F.col("n_titles").cast("bigint")).alias("titles"),
        F.count_distinct("batch_no").alias("batches"),
        F.array_sort(F.collect_set(F.col("status").cast("int"))).alias("statuses"),
    )


def attempt_combinations(service_calls: DataFrame) -> DataFrame:
    """Log rows with the catalog key of each returned item in place of the body.

    ``combinations`` is null where the attempt can't be used as returned.
    """
    keys = F.transform(
        processed_items(F.col("body")), lambda item: F.struct(*[F.coalesce(item[k], F.lit("")).alias(k) for k in KEY])
    )
    usable = is_usable_answer(F.col("status"), F.col("body"))
    return service_calls.select("call_id", *ATTEMPT_KEY, "sent_at", F.when(usable, keys).alias("combinations"))


def answers(service_calls: DataFrame) -> DataFrame:
    """Each batch's answer: its lowest attempt that is usable as returned.

    Usable means status 200 with a JSON object body whose ``processed_data``
    is an array. Columns: ``run_id, batch_no, attempt, call_id, sent_at, body``.
    """
    attempts = distinct_attempts(service_calls, ("call_id", "run_id", "batch_no", "attempt", "sent_at", "status", "body"))
    usable = attempts.where(is_usable_answer(F.col("status"), F.col("body")))
    first = usable.groupBy("run_id", "batch_no").agg(
        F.min_by(F.struct("attempt", "call_id", "sent_at", "body"), F.col("attempt")).alias("_a")
    )
    return first.select("run_id", "batch_no", "_a.attempt", "_a.call_id", "_a.sent_at", "_a.body")


def decode_responses(service_calls: DataFrame) -> DataFrame:
    """One row per returned item of every usable status-200 attempt.

    ``item_pos`` is the item's 0-based index, ``fields`` maps its keys to
    values (strings as they are, JSON null as null, other values as compact
    JSON text); an item that is not an object has null ``fields``. Surplus
    items are kept.
    """
    attempts = distinct_attempts(service_calls, ("call_id", "run_id", "batch_no", "attempt", "status", "body"))
    usable = attempts.where(is_usable_answer(F.col("status"), F.col("body")))
    return usable.select(
        "run_id",
        "batch_no",
        "attempt",
        "call_id",
        F.posexplode(processed_items(F.col("body"))).alias("item_pos", "fields"),
    ).withColumn("item_pos", F.col("item_pos").cast("int"))


def answer_items(service_calls: DataFrame) -> DataFrame:
    """Items of each batch's answer: ``run_id, batch_no, item_pos, fields``."""
    a = answers(service_calls)
    return a.select(
        "run_id",
        "batch_no",
        F.posexplode(processed_items(F.col("body"))).alias("item_pos", "fields"),
    ).withColumn("item_pos", F.col("item_pos").cast("int"))


def response_field_census(service_calls: DataFrame) -> DataFrame:
    """How often each field occurs in returned items, how often it is null,
    and when it was first seen."""
    attempts = distinct_attempts(service_calls, ("call_id", "run_id", "batch_no", "attempt", "sent_at", "status", "body"))
    usable = attempts.where(is_usable_answer(F.col("status"), F.col("body")))
    items = usable.select("sent_at", F.explode(processed_items(F.col("body"))).alias("fields"))
    entries = items.where(F.col("fields").isNotNull()).select(
        "sent_at", F.explode("fields").alias("field", "value")
    )
    return entries.groupBy("field").agg(
        F.count("*").alias("items"),
        F.count_if(F.col("value").isNull()).alias("null_items"),
        F.min("sent_at").alias("first_seen"),
    )


def response_validation(service_calls: DataFrame, keep_body: bool = False) -> DataFrame:
    """Status-200 attempts that cannot be used as returned, with the problem.

    Problems, checked in order: ``not_json``, ``not_object``, ``null_items``,
    ``not_array``, ``short`` (fewer items than titles; an absent
    ``processed_data`` counts as empty) and ``long``. ``n_returned`` is null
    for the first four.
    """
    attempts = distinct_attempts(service_calls, ("call_id", "run_id", "batch_no", "attempt", "n_titles", "status", "body"))
    ok200 = attempts.where(F.col("status") == 200)
    body = F.col("body")
    parsed, items = parsed_body(body), items_value(body)
    n = items_length(body)
    problem = (
        F.when(parsed.isNull(), F.lit("not_json"))
        .when(json_type(parsed) != "OBJECT", F.lit("not_object"))
        .when(json_type(items) == "VOID", F.lit("null_items"))
        .when(items.isNotNull() & n.isNull(), F.lit("not_array"))
        .when(F.coalesce(n, F.lit(0)) < F.col("n_titles"), F.lit("short"))
        .when(F.coalesce(n, F.lit(0)) > F.col("n_titles"), F.lit("long"))
    )
    checked = ok200.withColumn("problem", problem).where(F.col("problem").isNotNull())
    cols = [
        "run_id",
        "batch_no",
        "attempt",
        "call_id",
        "problem",
        F.col("n_titles").cast("int").alias("n_titles"),
        F.when(F.col("problem").isin("short", "long"), F.coalesce(n, F.lit(0)))
        .cast("int")
        .alias("n_returned"),
    ]
    if keep_body:
        cols.append("body")
    return checked.select(*cols)


def distinct_requests(service_calls: DataFrame) -> DataFrame:
    """One row per ``call_id``; a row logged twice is an identical copy."""
    return service_calls.dropDuplicates(["call_id"])


def request_rate_check(service_calls: DataFrame, limit_per_second: int = 5) -> DataFrame:
    """Requests per run and the busiest calendar second against the limit."""
    from coverlens.functions.timeutil import utc_trunc

    req = distinct_requests(service_calls.select("call_id", "run_id", "sent_at"))
    per_second = req.groupBy("run_id", utc_trunc("sent_at", "second").alias("_s")).agg(
        F.count("*").alias("_n")
    )
    busiest = per_second.groupBy("run_id").agg(F.max("_n").alias("max_per_second"))
    per_run = req.groupBy("run_id").agg(
        F.count("*").alias("requests"),
        F.min("sent_at").alias("first_sent"),
        F.max("sent_at").alias("last_sent"),
    )
    return per_run.join(busiest, "run_id").select(
        "run_id",
        "requests",
        "first_sent",
        "last_sent",
        "max_per_second",
        (F.col("max_per_second") > limit_per_second).alias("over_limit"),
    )


def latency_percentiles(service_calls: DataFrame) -> DataFrame:
    """Exact nearest-rank median and 95th percentile, and the maximum latency per run.

    Latencies are counted per distinct value first; the running count over
    those values finds the smallest latency with at least 50 % (95 %) of the
    run's requests at or below it, using integer arithmetic only.
    """
    from pyspark.sql import Window

    req = distinct_requests(service_calls.select("call_id", "run_id", "latency_ms"))
    per_value = req.groupBy("run_id", "latency_ms").agg(F.count("*").alias("_n"))
    w = Window.partitionBy("run_id").orderBy("latency_ms").rowsBetween(Window.unboundedPreceding, 0)
    running = per_value.withColumn("_cum", F.sum("_n").over(w)).withColumn(
        "_total", F.sum("_n").over(Window.partitionBy("run_id"))
    )

    def nearest_rank(pct: int):
        return F.min(F.when(F.col("_cum") * 100 >= F.col("_total") * pct, F.col("latency_ms")))

    return running.groupBy("run_id").agg(
        F.first("_total").alias("requests"),
        nearest_rank(50).cast("int").alias("p50_ms"),
        nearest_rank(95).cast("int").alias("p95_ms"),
        F.max("latency_ms").cast("int").alias("max_ms"),
    )


def rate_limit_by_hour(service_calls: DataFrame) -> DataFrame:
    """Share of requests refused with 429, per UTC hour across runs."""
    from coverlens.functions.timeutil import utc_trunc

    req = distinct_requests(service_calls.select("call_id", "sent_at", "status"))
    per_hour = req.groupBy(utc_trunc("sent_at", "hour").alias("hour")).agg(
        F.count("*").alias("requests"), F.count_if(F.col("status") == 429).alias("rate_limited")
    )
    return per_hour.withColumn("share", F.col("rate_limited") / F.col("requests"))
