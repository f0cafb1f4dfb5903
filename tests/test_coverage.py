"""Coverage operators on small tables built by the tests."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from coverlens.operators import coverage

ENRICHED = "group0 string, group1 string, group2 string, marka string, model string, ad_id string, run_id bigint"
CATALOG = "group0 string, group1 string, group2 string, marka string, model string"


def enriched(spark, rows):
    return spark.createDataFrame([(*r, f"ad{i}", 1) for i, r in enumerate(rows)], ENRICHED)


def catalog(spark, rows):
    return spark.createDataFrame(rows, CATALOG)


def report(spark, e, c):
    return tuple(coverage.coverage_report(enriched(spark, e), catalog(spark, c)).first())


def test_gaps_need_all_three_key_parts_and_come_by_frequency(spark):
    listed = [("engine", "pump", "oil pump", "volvo", "L90"), ("cab", "seat", "!", None, None)]
    wanted = [
        ("engine", "pump", "oil pump", "komatsu", "PC200"),  # covered, though by another brand
        ("engine", "pump", "water pump", "volvo", "L90"),
        ("cab", "seat", "belt", "volvo", "L120"),
        ("cab", "seat", "belt", "volvo", "L120"),
        ("cab", "seat", "!", "volvo", "L120"),
    ]
    gaps = coverage.find_missing_coverage(enriched(spark, listed), catalog(spark, wanted)).collect()
    assert [(g.group2, g.marka, g.model, g.reason, g.frequency) for g in gaps] == [
        ("belt", "volvo", "L120", "отсутствует", 2),
        ("water pump", "volvo", "L90", "отсутствует", 1),
    ]
    assert report(spark, listed, wanted) == (4, 2, 2, 50.0)


def test_gaps_of_a_catalog_without_brand_and_model(spark):
    wanted = catalog(spark, [("cab", "seat", "belt", "volvo", "L120")]).drop("marka", "model")
    (gap,) = coverage.find_missing_coverage(enriched(spark, []), wanted).collect()
    assert (gap.group2, gap.marka, gap.model, gap.frequency) == ("belt", "", "", 1)


def test_a_catalog_covers_itself(spark):
    rows = [("engine", "pump", "oil pump", "volvo", "L90"), ("cab", "", "!", None, None), ("cab", "seat", "belt", "", "7")]
    assert coverage.find_missing_coverage(enriched(spark, rows), catalog(spark, rows)).isEmpty()
    assert report(spark, rows, rows) == (3, 3, 0, 100.0)


def test_blank_is_a_value_not_a_wildcard(spark):
    e = [("a", "", "c", None, None)]
    c = [("a", "b", "c", None, None)]
    assert coverage.find_missing_coverage(enriched(spark, e), catalog(spark, c)).count() == 1
    assert report(spark, e, c) == (1, 0, 1, 0.0)


def test_empty_tables(spark):
    assert report(spark, [], []) == (0, 0, 0, 0.0)
    assert coverage.find_missing_coverage(enriched(spark, []), catalog(spark, [])).count() == 0


def test_duplicates_on_both_sides(spark):
    e = [("a", "b", "c", "m", "1")] * 2
    c = [("a", "b", "c", "m", "1")] * 2 + [("x", "y", "z", "m", "1")] * 3
    assert report(spark, e, c) == (2, 1, 1, 50.0)
    (g,) = coverage.find_missing_coverage(enriched(spark, e), catalog(spark, c)).collect()
    assert (g.group0, g.frequency) == ("x", 3)


def test_special_characters_and_long_keys(spark):
    long_key = "к" * 1000
    rows = [("a/b", "c&d", "e+f" + long_key, None, None)]
    assert report(spark, rows, rows) == (1, 1, 0, 100.0)


def test_null_matches_empty(spark):
    assert report(spark, [(None, "b", "c", None, None)], [("", "b", "c", None, None)]) == (1, 1, 0, 100.0)


def test_one_missing_key_with_two_brands_and_null_brands(spark):
    c = [("a", "b", "c", "cat", "1"), ("a", "b", "c", "jcb", "2"), ("a", "b", "c", None, None), ("a", "b", "c", None, None)]
    gaps = coverage.find_missing_coverage(enriched(spark, []), catalog(spark, c)).collect()
    assert [(g.marka, g.model, g.frequency) for g in gaps] == [(None, None, 4), ("cat", "1", 4), ("jcb", "2", 4)]


def test_more_frequent_gap_sorts_first(spark):
    c = [("z", "z", "z", "m", "1")] * 3 + [("a", "a", "a", "m", "1")]
    gaps = coverage.find_missing_coverage(enriched(spark, []), catalog(spark, c)).collect()
    assert [(g.group0, g.frequency) for g in gaps] == [("z", 3), ("a", 1)]


def test_rounding_matches_exact_half_even(spark):
    def pct(covered, total):
        e = [(str(i), "", "", None, None) for i in range(covered)]
        c = [(str(i), "", "", None, None) for i in range(total)]
        return report(spark, e, c)[3]

    assert pct(1, 32) == 3.12
    assert pct(1, 4000) == 0.03


keys = st.tuples(st.sampled_from(["a", "b", "", " a", "A"]), st.sampled_from(["x", "", None]), st.sampled_from(["1", "2"]))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(keys, max_size=8), st.lists(keys, max_size=8), st.integers(1, 5))
def test_laws(spark, listed, wanted, partitions):
    e = enriched(spark, [(*k, "m", "1") for k in listed]).repartition(partitions)
    c = catalog(spark, [(*k, "m", "1") for k in wanted]).repartition(partitions)
    total, covered, missing, _ = coverage.coverage_report(e, c).first()
    assert covered + missing == total
    miss = {tuple(r) for r in coverage.missing_combinations(e, c).collect()}
    cov = {tuple(r) for r in coverage.covered_combinations(e, c).collect()}
    assert not miss & cov and len(miss | cov) == total
    doubled = coverage.coverage_report(e.unionByName(e), c.unionByName(c)).first()
    assert tuple(doubled)[:3] == (total, covered, missing)


def test_clean_catalog_passes_rows_without_problems(spark):
    from coverlens.operators.catalog import catalog_validation, clean_catalog

    cols = "title string, marka string, model string, catalog_number string, group0 string, group1 string, group2 string, group3 string, group4 string"
    rows = [
        ("t", "m", "1", "n", "a", "b", "c", None, None),
        ("t", "m", "1", "n", "a", " b", "c", None, None),
        ("t", "m", "1", "n", "a", "　", "c", None, None),
        ("t", "m", "1", "n", None, "b", "c", None, None),
    ]
    cat = spark.createDataFrame(rows, cols)
    assert [tuple(r) for r in clean_catalog(cat).collect()] == [rows[0]]
    problems = sorted((r.group1, r.problem, r.copies) for r in catalog_validation(cat).collect())
    assert problems == [(" b", "padded_key", 1), ("b", "blank_key", 1), ("　", "blank_key", 1)]
