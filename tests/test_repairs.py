"""Answers judged by type, markup that leaves out end tags, stable price periods, long chains, an empty catalog."""

from pyspark.sql import functions as F

from coverlens.functions.outcomes import attempt_outcome, items_length, processed_items
from coverlens.operators import attempts, coverage
from coverlens.operators.components import component_roots
from coverlens.operators.html_cards import parse_cards
from coverlens.operators.registry import price_history
from coverlens.sources.tables import SCHEMAS

# response bodies made up for the test, some of them broken on purpose
BODIES = [
    ('{"processed_data": [{"a": "1"}, "{\\"a\\": 1}", null]}', "ok", 3),
    ('{"processed_data": "[1,2]"}', "bad_body", None),
    ('{"processed_data": []} trailing', "bad_body", None),
    ('{"processed_data": null}', "bad_body", None),
    ("{}", "ok", None),
    ("[]", "bad_body", None),
    ("", "bad_body", None),
    (None, "bad_body", None),
]


def test_answers_are_judged_by_type(spark):
    table = spark.createDataFrame([(b,) for b, _, _ in BODIES], "body string")
    outcome = attempt_outcome(F.lit(200), F.lit(None).cast("string"), F.col("body"))
    rows = table.select("body", outcome.alias("o"), items_length(F.col("body")).alias("n")).collect()
    assert [(r.body, r.o, r.n) for r in rows] == BODIES
    items = table.limit(1).select(processed_items(F.col("body"))).first()[0]
    assert items == [{"a": "1"}, None, None]


def test_problems_of_answers(spark):
    calls = spark.createDataFrame([(k, 1, k, 0, 2, 200, b) for k, (b, _, _) in enumerate(BODIES)], "call_id long, run_id long, batch_no int, attempt int, n_titles int, status int, body string")
    found = {r.call_id: r.problem for r in attempts.response_validation(calls).collect()}
    assert found == {0: "long", 1: "not_array", 2: "not_json", 3: "null_items", 4: "short", 5: "not_object", 6: "not_json", 7: "not_json"}


def test_upper_case_cards_and_missing_end_tags():
    (card,) = parse_cards('<DIV DATA-ITEM-ID="7"><table><tr><td data-marker="item-title">A<td>5<tr><td>RB</table></DIV>')
    assert (card.ad_id, card.title, card.reason) == ("7", "A", None)
    (card,) = parse_cards('<div data-item-id="8"><a href="/x" data-marker="item-title">A<a href="/y">B</a></div>')
    assert (card.title, card.url) == ("A", "/x")


def test_price_periods_without_reused_exchanges(spark):
    sighted = spark.range(40_000).selectExpr(
        "cast(id % 3 as string) as ad_id", "timestamp_seconds(id) as fetched_at", "id as snapshot_id", "0 as card_pos", "cast(id div 6 as string) as price"
    )
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        assert price_history(sighted).count() == 3 * 6667
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_long_chains_take_few_rounds(spark, monkeypatch):
    from coverlens.operators import components

    written = []
    monkeypatch.setattr(components, "stored", lambda df, name, write=components.stored: written.append(name) or write(df, name))
    order = [*range(512, 1024), *range(512)]  # the smallest node stands in the middle
    chain = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    roots = component_roots(chain).collect()
    assert {r.root for r in roots} == {0} and len(roots) == 1023
    assert len(written) <= 14


def test_rollup_of_an_empty_catalog_has_a_total(spark):
    empty = [spark.createDataFrame([], SCHEMAS[t]) for t in ("enriched_ads", "catalog_entries")]
    (row,) = coverage.coverage_rollup(*empty).collect()
    assert (row.level, row.total_combinations, row.covered_combinations, row.prefix_listed) == (0, 0, 0, False)
