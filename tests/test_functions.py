"""Scalar expressions against plain Python versions."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from coverlens.functions.text import has_edge_space, normal_text, strip_unicode_space
from coverlens.functions.timeutil import utc_date, utc_trunc


def python_price(text):
    if text is None:
        return None
    compact = text.replace(" ", "").replace(" ", "")
    m = re.fullmatch(r"([0-9]+)₽?", compact)
    if not m or int(m.group(1)) >= 2**63:
        return None
    return int(m.group(1))


PRICES = [
    "48 300₽", "7 100 ₽", "договорная", "1 500 000₽", "₽", "12₽₽", "-5", "1.5", "  ", "", "0",
    "٣٠٠", "99999999999999999999₽", "100 руб", " 100", None, "Цена по запросу", "1 2 3",
]


WS = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0        　"
texts = st.text(alphabet=st.sampled_from(list(WS) + list("aBcЖж密 ​-")), max_size=12)


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(texts, min_size=1, max_size=10))
def test_unicode_white_space_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = df.select(
        "t", strip_unicode_space(F.col("t")).alias("s"), normal_text(F.col("t")).alias("n"), has_edge_space(F.col("t")).alias("e")
    ).collect()
    for r in got:
        assert r.s == r.t.strip()
        assert r.n == " ".join(r.t.split()).lower()
        assert r.e == (r.t != r.t.strip())


def test_utc_calendar_helpers(spark):
    df = spark.createDataFrame([("2026-08-18 23:59:59.999999",), ("2026-08-19 00:00:00",)], "s string").select(
        F.to_timestamp("s").alias("ts")
    )
    rows = df.select(utc_date("ts").cast("string").alias("d"), utc_trunc("ts", "hour").cast("string").alias("h")).collect()
    assert [(r.d, r.h) for r in rows] == [("2026-08-18", "2026-08-18 23:00:00"), ("2026-08-19", "2026-08-19 00:00:00")]
