"""Title classifiers trained on the export agree with the service on recorded runs."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

from pyspark.sql import functions as F

from coverlens.functions.keys import KEY
from coverlens.operators import batches, classify, extract, merge
from coverlens.sources.tables import Tables


def held_out(spark, folder):
    t = Tables(spark, folder)
    listings = extract.extract_listings(t.snapshots).cache()
    answered = merge.merge_enrichment(batches.assign_batches(listings, t.crawl_runs), t.service_calls).cache()
    return t, listings, answered


def test_group_and_brand_agreement(spark, test_data_dir):
    t, listings, answered = held_out(spark, os.path.join(test_data_dir, "sf0.01"))
    titles = listings.select("snapshot_id", "card_pos", "title")

    groups = classify.train_group_model(t.enriched_ads).predict(titles)
    assert groups.count() == listings.count()
    assert groups.where(F.col("group0").isNull() | (F.col("confidence") < 0) | (F.col("confidence") > 1)).count() == 0
    rates = classify.agreement(groups, answered.where(F.col("group0").isNotNull()), list(KEY)).first()
    assert rates.group0_agreement >= 0.85
    assert rates.all_equal >= 0.65

    brands = classify.train_brand_model(t.enriched_ads).predict(titles)
    rate = classify.agreement(brands, answered.where(F.col("marka").isNotNull()), ["marka"]).first()
    assert rate.marka_agreement >= 0.90


def test_unseen_titles_take_the_likeliest_label(spark):
    rows = [("red pump", "A"), ("red pump", "A"), ("blue pump", "B"), ("blue hose", "B"), ("blue hose", "C"), ("...", "B")]
    model = classify.train_title_model(spark.createDataFrame(rows, "title string, label string"))
    titles = ["red pump", "Red, hose red", "old blue thing", "nothing known", "", "pump"]
    found = {r.title: r for r in model.label(spark.createDataFrame([(t,) for t in titles], "title string")).collect()}
    assert {t: (found[t].label, found[t].seen) for t in titles} == {
        "red pump": ("A", True),
        "Red, hose red": ("A", False),
        "old blue thing": ("B", False),
        "nothing known": ("B", False),
        "": ("B", False),
        "pump": ("A", False),
    }
    assert found["red pump"].confidence == 1 and found["nothing known"].confidence == 0.5
    assert 0.5 < found["old blue thing"].confidence < 1


def test_scores_of_titles_and_labels_stay_inside_tasks(spark, monkeypatch, capsys):
    monkeypatch.setattr(classify, "TITLES_AT_ONCE", 10)
    monkeypatch.setattr(classify, "LABELS_AT_ONCE", 3)
    monkeypatch.setattr(classify, "TITLES_IN_MATRIX", 2)
    rows = [(f"pump w{i % 7} v{i % 5}", f"L{i % 11:02}") for i in range(150)] + [("pump w1", "L00")] * 3
    titles = [f"w{i % 7} w{i % 4} pump v{i % 3} x{i}" for i in range(40)]
    model = classify.train_title_model(spark.createDataFrame(rows, "title string, label string"))
    found = model.label(spark.createDataFrame([(t,) for t in titles], "title string"))
    capsys.readouterr()
    found.explain()
    assert not re.search(r"hashpartitioning\(title#\d+, label#\d+", capsys.readouterr().out)

    def terms(title):
        words = title.split()
        return words + [f"{a} {b}" for a, b in zip(words, words[1:])]

    held = Counter((term, label) for title, label in rows for term in terms(title))
    sizes, vocabulary = Counter(label for _, label in rows), {term for term, _ in held}
    words = {label: sum(n for (_, other), n in held.items() if other == label) for label in sizes}
    smooth = classify.SMOOTHING

    def score(title, label):
        seen = [(held[term, label] + smooth) / (words[label] + smooth * len(vocabulary)) for term in terms(title) if term in vocabulary]
        return math.log(sizes[label]) + sum(map(math.log, seen))

    result = found.collect()
    assert sorted(r.title for r in result) == sorted(titles)
    for r in result:
        scores = {label: score(r.title, label) for label in sizes}  # all labels hold "pump"
        best = max(scores.values())
        assert abs(scores[r.label] - best) < 1e-9
        assert abs(r.confidence - 1 / sum(math.exp(s - best) for s in scores.values())) < 1e-9
