"""Whitening, spelling variants and the quality classifier against plain versions of themselves."""

import re
import zlib
from collections import Counter

import numpy as np
import pytest

from coverlens.llm import quality_classifier, spelling, whitening
from coverlens.session import stored
from tests.llm.conftest import invented_text

VECTORS = "vec_id long, embedding array<float>, row string, n long"


def vectors_made_up(n):
    rng = np.random.default_rng(5)
    mixed = rng.standard_normal((n, 6)) @ rng.standard_normal((6, 6)) + 3
    return [[float(np.float32(c)) for c in v] for v in mixed]


@pytest.fixture(scope="module")
def vectors(spark):
    good = vectors_made_up(900)
    odd = [None, [], [None] + [1.0] * 5, [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0]]
    rows = [(k, v, "r", 1) for k, v in enumerate([*good, good[0], *odd])] + [(None, good[1], None, None)]
    return spark.createDataFrame(rows, VECTORS).repartition(5), [*good, good[0], good[1]]


def test_whitening_matches_plain_covariance(vectors):
    table, usable = vectors
    x = np.array([[int(np.floor(64 * c)) + 1_000_000 for c in v] for v in usable])
    found = whitening.principal_components(table)
    assert (found.n, found.sums) == (len(x), x.sum(axis=0).tolist())
    centred = x - x.mean(axis=0)
    covariance = centred.T @ centred / len(x)
    assert np.allclose(found.axes @ covariance @ found.axes.T, np.diag(found.variances), atol=1e-6 * found.variances[0])
    assert np.isclose(found.total_variance, np.trace(covariance))
    assert (np.diff(found.variances) <= 0).all()

    rows = whitening.whitened(table, found, 4, ["vec_id"]).collect()
    assert len(rows) == len(x)
    by_id = {r.row.vec_id: r for r in rows}
    for k in (0, 17, 899):
        assert by_id[k].deviation == sum((len(x) * int(a) - int(s)) ** 2 for a, s in zip(x[k], x.sum(axis=0)))
        assert np.allclose(by_id[k].whitened, found.axes[:4] @ centred[k] / np.sqrt(found.variances[:4]))
    assert whitening.identity_error(whitening.whitened(table, found, 6, ["vec_id"])) < 1e-9


def test_large_entries_stay_exact(spark):
    rows = [(k, [v, 1.0 + k], None, None) for k, v in enumerate([1e6, -1e6, 0.0, 2e6, 1e30])]
    found = whitening.principal_components(spark.createDataFrame(rows, VECTORS))
    assert found.n == 5 and found.sums[0] == 64 * 2_000_000 + (1 << 40) + 5 * 1_000_000
    deviations = [r.deviation for r in whitening.whitened(spark.createDataFrame(rows, VECTORS), found, 2, ["vec_id"]).collect()]
    assert deviations == [None] * 5  # too large for 64 bits


def test_equal_vectors_and_empty_tables_have_no_components(spark):
    alike = spark.createDataFrame([(k, [1.0, 2.0], None, None) for k in range(3)], VECTORS)
    assert len(whitening.principal_components(alike).variances) == 0
    assert whitening.principal_components(alike.limit(0)) is None


def plain_words(documents):
    counts = Counter()
    for doc_id, text in documents:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for run in re.findall("[a-zÀ-ÿ]+", lower):
            digest = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            at = digest % len(run)
            counts[run[:at] + run[at + 1 :] if digest % 31 == 0 else run] += 1
    return {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}


def are_near(a, b):
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and a[same + (len(a) == len(b)) :] == b[same + 1 :]


def plain_variants(words):
    near = {w: [v for v in words if are_near(w, v)] for w in words}
    best = {w: min(found, key=lambda v: (-words[v], v)) for w, found in near.items() if found}
    form = {w: v for w, v in best.items() if words[v] >= 10 * words[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}


def test_word_counts(spark, documents):
    rows = [(r.doc_id, r.text) for r in documents.select("doc_id", "text").collect()]
    rows += [(7, "ÀÉîõüÿß×÷ Straßenbahn STRASSENBAHN İstanbulistan"), (8, "ÀÉîõüÿß×÷ Straßenbahn straßenbahnen" * 40)]
    found = spelling.word_counts(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id")
    assert {r.word: r.n for r in found.collect()} == plain_words(rows)


@pytest.mark.parametrize("crowd", [4096, 5])
def test_variants_match_all_pairs(spark, monkeypatch, crowd):
    monkeypatch.setattr(spelling, "CROWD", crowd)
    letters, counts = "abé", {}
    rng = np.random.default_rng(3)
    for k in range(700):
        word = "".join(rng.choice(list(letters), rng.integers(7, 10)))
        counts[word] = int(10 ** rng.integers(0, 5)) * 2
    counts["x" * 3000] = 500
    counts["x" * 2999] = 50
    counts["x" * 1500 + "y" + "x" * 1498] = 5
    words = stored(spark.createDataFrame(list(counts.items()), "word string, n long"), "test_words")
    found = {tuple(r) for r in spelling.variants(words).collect()}
    assert found == plain_variants(counts)
    assert any(root != form for _, form, root, *_ in found if form)


def test_no_words(spark, no_documents):
    counts = stored(spelling.word_counts(no_documents, "doc_id"), "test_words")
    assert spelling.variants(counts).collect() == []


@pytest.fixture(scope="module")
def judged_texts(spark):
    """Good texts, and bad ones with symbols or capitals, made up for the test."""
    rows = []
    for k in range(400):
        text = invented_text(k, 30 + k % 50)
        bad = k % 4 == 0
        rows.append((k, (text.upper() if k % 8 else text.replace(" ", "$$ ")) if bad else text, int(not bad)))
    return spark.createDataFrame(rows, "doc_id long, text string, label int")


def test_classifier_on_held_out_texts(spark, judged_texts, documents):
    from pyspark.sql import functions as F

    fold = F.col("doc_id") % 5
    labels = judged_texts.select("doc_id", "label").unionByName(spark.createDataFrame([(1, None), (99_999, 1)], "doc_id long, label int"))
    scored = quality_classifier.probabilities(judged_texts, labels, fold.isin(1, 2, 3), fold == 4).collect()
    truth = {r.doc_id: r.label for r in judged_texts.collect()}
    assert len(scored) == len(truth)
    right = [(r.score >= 0.5) == truth[r.doc_id] for r in scored if r.doc_id % 5 == 0]
    assert sum(right) >= 0.95 * len(right)
    odd = quality_classifier.probabilities(documents, labels, fold.isin(1, 2, 3), fold == 4).collect()
    assert len(odd) == documents.count() and all(0 <= r.score <= 1 for r in odd)


def test_classifier_without_labels(documents, no_documents, judged_texts):
    from pyspark.sql import functions as F

    none = judged_texts.select("doc_id", "label").limit(0)
    all_of_them = F.lit(True)
    assert {r.score for r in quality_classifier.probabilities(documents, none, all_of_them, ~all_of_them).collect()} == {0.5}
    assert quality_classifier.probabilities(no_documents, none, all_of_them, ~all_of_them).collect() == []
    # without labels for the probabilities, scores are those of the fit
    labels = judged_texts.select("doc_id", "label")
    scores = [r.score for r in quality_classifier.probabilities(judged_texts, labels, all_of_them, ~all_of_them).collect()]
    assert min(scores) < 0.3 < 0.7 < max(scores)


def test_statistics_of_short_texts():
    assert quality_classifier.statistics(b"") == [0.0] * quality_classifier.N_STATISTICS
    for text in (b" ", b"a", b"\n\n", "É".encode()):
        assert len(quality_classifier.statistics(text)) == quality_classifier.N_STATISTICS
