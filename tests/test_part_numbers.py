"""Part-number mentions against a brute-force scan of every title and part number."""

from __future__ import annotations

from collections import Counter

from pyspark.sql.types import StringType, StructField, StructType

from coverlens.operators.catalog import MIN_PART_NUMBER, part_number_mentions

ENRICHED = StructType([StructField("ad_id", StringType()), StructField("title", StringType())])
CATALOG = StructType([StructField("catalog_number", StringType())])


def brute_force(listings, numbers, min_length=MIN_PART_NUMBER):
    lines = Counter(n.strip() for n in numbers if n is not None)
    parts = {p: c for p, c in lines.items() if len(p) >= min_length}
    rows = Counter((a, t) for a, t in listings if t is not None)
    return sorted(
        (a, t, p, parts[p], k)
        for (a, t), k in rows.items()
        for p in parts
        if p.lower() in t.lower()
    )


def run(spark, listings, numbers):
    enriched = spark.createDataFrame(listings, ENRICHED)
    catalog = spark.createDataFrame([(n,) for n in numbers], CATALOG)
    got = part_number_mentions(enriched, catalog).collect()
    return sorted(tuple(r) for r in got)


def test_shared_prefix_case_padding_and_repeats(spark):
    # made-up part numbers: many share the prefix "1R-07", as one maker's numbers do
    numbers = [f"1R-07{i:02d}" for i in range(40)] + [
        " 1r-0705 ",
        "1R-07",
        "1R-0",
        "AB12",
        None,
        "",
        "Ölfilter-9",
        "x" * 30,
    ]
    listings = [
        ("1", "Filter 1R-0705 and 1r-0733"),
        ("1", "Filter 1R-0705 and 1r-0733"),
        ("2", "1R-07051R-0705"),
        ("3", "ÖLFILTER-9 set"),
        ("4", "no number here"),
        ("5", None),
        ("6", "1R-07"),
        ("7", "ab12cd"),
        ("8", "x" * 31),
        ("9", "1R-0"),
        ("10", ""),
    ]
    assert run(spark, listings, numbers) == brute_force(listings, numbers)


def test_no_part_numbers_or_no_titles(spark):
    assert run(spark, [("1", "1R-0705")], ["1R-0"]) == []
    assert run(spark, [], ["1R-0705"]) == []
