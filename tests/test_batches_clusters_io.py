"""Batch numbering, clusters, CSV round trip and approximate aggregates
against brute-force versions on tables the tests build."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from coverlens.operators import approx, batches, clusters
from coverlens.plans import jobs
from coverlens.sources.csv_io import read_csv_table, write_csv_table


def test_two_level_numbering_matches_row_number(spark):
    rng = random.Random(7)
    rows = []
    for run in (1, 2, 3):
        for snap in rng.sample(range(1000), 40):
            for pos in range(rng.randint(0, 6)):
                rows.append((run, snap * 10 + run, pos, f"t{snap}-{pos}"))
    df = spark.createDataFrame(rows, "run_id bigint, snapshot_id bigint, card_pos int, title string")
    runs = spark.createDataFrame([(1, 7), (2, 200), (3, 1)], "run_id bigint, batch_size int")
    got = {(r.run_id, r.snapshot_id, r.card_pos): (r.pos, r.batch_no, r.slot) for r in batches.assign_batches(df, runs, bucket_ids=16).collect()}
    sizes = {1: 7, 2: 200, 3: 1}
    want = {}
    for run in (1, 2, 3):
        ordered = sorted((s, c) for r, s, c, _ in rows if r == run)
        for i, (s, c) in enumerate(ordered):
            want[(run, s, c)] = (i, i // sizes[run], i % sizes[run])
    assert got == want


def union_find(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for ad, _, _ in rows:
        parent.setdefault(ad, ad)
    by_value = {}
    for ad, number, item in rows:
        for v in (("n", number), ("i", item)):
            if v[1] is not None:
                by_value.setdefault(v, []).append(ad)
    for ads in by_value.values():
        for other in ads[1:]:
            a, b = find(ads[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for ad in parent:
        comps.setdefault(find(ad), []).append(ad)
    return {ad: (min(members), len(members)) for members in comps.values() for ad in members}


def test_clusters_match_union_find(spark):
    rng = random.Random(3)
    # a long chain, a hub value shared by many ads, isolated ads and null links
    rows = [(f"c{i:03d}", f"n{i}", f"i{i + 1}") for i in range(30)]
    rows += [(f"c{i + 1:03d}", None, f"i{i + 1}") for i in range(30)]
    rows += [(f"h{i:03d}", "HUB", None) for i in range(50)]
    rows += [(f"z{i}", None, None) for i in range(5)]
    rows += [(f"r{rng.randint(0, 40)}", rng.choice([None, f"n{rng.randint(0, 60)}"]), rng.choice([None, f"i{rng.randint(0, 60)}"])) for _ in range(60)]
    rows += rows[:10]
    df = spark.createDataFrame(rows, "ad_id string, catalog_number string, clear_item string")
    got = {r.ad_id: (r.cluster_id, r.size) for r in clusters.product_clusters(df).collect()}
    assert got == union_find(rows)


def test_enriched_export_round_trips_through_csv(spark, test_data_dir, scratch):
    folder = os.path.join(test_data_dir, "odd")
    original = spark.read.parquet(f"{folder}/enriched_ads.parquet")
    back = jobs.export_enriched_csv(spark, folder)

    def blank_to_null(df):
        return df.select([F.when(F.col(c) != "", F.col(c)).alias(c) if t == "string" else F.col(c) for c, t in df.dtypes])

    assert back.dtypes == original.dtypes
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, blank_to_null(original).collect()), key=repr)


def test_csv_keeps_odd_values(spark, scratch):
    # made-up values: quotes, commas, line breaks and look-alike nulls
    rows = [(1, '"q", x', "007"), (2, "a\nb", "NA"), (3, " ", "null")]
    df = spark.createDataFrame(rows, "run_id bigint, a string, b string")
    write_csv_table(df, os.path.join(scratch, "t"))
    back = read_csv_table(spark, os.path.join(scratch, "t"), {"run_id": "bigint"})
    assert sorted(map(tuple, back.collect())) == rows


def test_coverage_estimate_of_more_keys_than_a_sketch_holds(spark):
    def keys(start, stop):
        return spark.range(start, stop).selectExpr("cast(id as string) group0", "'x' group1", "cast(null as string) group2")

    est = approx.approx_coverage_report(keys(600_000, 2_000_000), keys(0, 1_000_000)).first()
    assert abs(est.est_total - 1_000_000) < 20_000 and abs(est.est_covered - 400_000) < 8_000


def test_approximations_within_bounds(spark, test_data_dir):
    folder = os.path.join(test_data_dir, "sf0.01")
    e = spark.read.parquet(f"{folder}/enriched_ads.parquet")
    c = spark.read.parquet(f"{folder}/catalog_entries.parquet")
    exact = jobs.coverage_report(spark, folder).first()
    est = approx.approx_coverage_report(e, c).first()
    assert abs(est.est_total - exact.total_combinations) <= 0.02 * exact.total_combinations
    assert abs(est.est_covered - exact.covered_combinations) <= 0.02 * exact.covered_combinations
    assert abs(est.est_percentage - exact.coverage_percentage) <= 3

    none = approx.approx_coverage_report(e.limit(0), c.limit(0)).first()
    assert tuple(none) == (0.0, 0.0, 0.0)

    ads = approx.approx_distinct_ads_per_combination(e).collect()
    exact_ads = {
        (r.group0, r.group1, r.group2): r.ads for r in jobs.combination_listing_counts(spark, folder).collect()
    }
    listed = {(r.group0, r.group1, r.group2): r.ads for r in jobs.uncataloged_combinations(spark, folder).collect()}
    exact_ads.update(listed)
    for r in ads:
        want = exact_ads[(r.group0, r.group1, r.group2)]
        assert abs(r.est_ads - want) <= 0.05 * want

    from collections import Counter

    counts = Counter(x.clear_item for x in e.select("clear_item").collect() if x.clear_item is not None)
    top = approx.approx_top_titles(e, 20).collect()
    twentieth = sorted(counts.values(), reverse=True)[19]
    for r in top:
        assert abs(r.est_rows - counts[r.clear_item]) <= 0.001 * e.count()
        assert counts[r.clear_item] >= twentieth - 0.002 * e.count()
