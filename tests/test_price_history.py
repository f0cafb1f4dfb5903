"""Price periods against a plain-Python walk over each ad's sightings."""

from __future__ import annotations

import datetime as dt
import random

from coverlens.operators.registry import price_history


def brute_force(rows):
    by_ad = {}
    for ad, ts, snap, pos, price in rows:
        by_ad.setdefault(ad, []).append((ts, snap, pos, price))
    out = set()
    for ad, seen in by_ad.items():
        seen.sort(key=lambda r: r[:3])
        periods = []
        for ts, _, _, price in seen:
            if not periods or periods[-1][1] != price:
                periods.append([ts, price, 0])
            periods[-1][2] += 1
        for i, (start, price, n) in enumerate(periods):
            end = periods[i + 1][0] if i + 1 < len(periods) else None
            out.add((ad, start, end, price, n))
    return out


def test_periods_match_brute_force_across_slices(spark):
    rng = random.Random(11)
    base = dt.datetime(2026, 9, 1)
    rows = []
    # a hot ad seen on many pages, some ordinary ads, and '' as a price
    for i in range(400):
        rows.append(("hot", base + dt.timedelta(minutes=rng.randint(0, 600)), i, rng.randint(0, 2), rng.choice(["100", "100", "120", ""])))
    for ad in range(30):
        for i in range(rng.randint(1, 6)):
            rows.append((f"a{ad}", base + dt.timedelta(minutes=rng.randint(0, 3000)), 1000 + ad * 10 + i, 0, rng.choice(["5", "6"])))
    df = spark.createDataFrame(rows, "ad_id string, fetched_at timestamp, snapshot_id bigint, card_pos int, price string")
    for slices in (1, 3, 16, 64):
        got = {tuple(r) for r in price_history(df, slices).collect()}
        assert got == brute_force(rows), slices


def test_one_instant_and_one_hour_hot_ad(spark):
    # every sighting of the hot ad shares one fetch time, as when a whole run is stamped at once
    at = dt.datetime(2026, 9, 1, 12)
    rows = [("hot", at, i, 0, ["7", "7", "8"][i % 3]) for i in range(300)]
    rows += [("hot", at, i, 1, "7") for i in range(0, 300, 50)]
    rows += [("cold", at + dt.timedelta(seconds=i), 5000 + i, 0, "1") for i in range(5)]
    df = spark.createDataFrame(rows, "ad_id string, fetched_at timestamp, snapshot_id bigint, card_pos int, price string")
    for slices in (1, 8, 40):
        got = {tuple(r) for r in price_history(df, slices).collect()}
        assert got == brute_force(rows), slices
