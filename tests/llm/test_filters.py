"""Quality rules, near copies, benchmark passages and URL rules against plain versions of themselves."""

import random
import re
from collections import Counter

from coverlens.llm import decontaminate, near_duplicates, quality, url_rules
from tests.llm.conftest import invented_text

WORD = re.compile("[^\x20\x09-\x0d]+")


def plain_measures(text):
    found = WORD.findall(text or "")
    windows = [tuple(found[i : i + 5]) for i in range(len(found) - 4)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    symbols = sum((text or "").count(c) for c in "#*$%&|<>")
    return len(found), sum(map(len, found)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_quality_measures_and_verdicts(documents, texts):
    rows = quality.judged(documents, ["doc_id", "text"]).collect()
    assert len(rows) == documents.count()
    for r in rows:
        assert tuple(r[m] for m in quality.MEASURES) == plain_measures(r.row.text)
    kept = {r.row.doc_id for r in rows if r.kept}
    assert set(range(30)) <= kept
    assert not kept & {texts.index(t) for t in texts if t is None or len(t) < 20 or "!!" in t or "$$$" in t}


def test_good_documents_keep_their_columns(documents, no_documents):
    assert quality.good_documents(documents).columns == documents.columns
    assert quality.good_documents(no_documents).count() == 0


def test_accuracies_follow_agreement():
    # two rules that agree, and one that votes against them half of the time
    patterns = {(1, 1, 1): 450, (1, 1, -1): 450, (-1, -1, 1): 50, (-1, -1, -1): 50}
    share, (first, second, third) = quality.fit_accuracies(patterns)
    assert 0.85 < share < 0.95 and first > 0.95 and second > 0.95 and third < 0.6
    assert quality.fit_accuracies({}) == (0.5, [])


def shingles(text):
    found = WORD.findall(text or "")
    return {tuple(found[i : i + 5]) for i in range(len(found) - 4)} or ({tuple(found)} if found else set())


def test_links_match_all_pairs(documents):
    rows = near_duplicates.numbered(documents, documents.columns)
    sets = {r.row_no: shingles(r.row.text) for r in rows.collect()}
    links = Counter()
    for a, x in sets.items():
        links[a] += sum(5 * len(x & y) >= 4 * len(x | y) for b, y in sets.items() if a != b and x and y)
    found = {r.row_no: r.n_links for r in near_duplicates.classes(rows).collect()}
    assert found == {a: links[a] for a, x in sets.items() if x}


def test_blocks_of_a_crowded_band_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 4)
    base = invented_text(1, 80).split()
    rows = [(k, " ".join([*base[: k + 20], f"w{k}", *base[k + 21 :]])) for k in range(25)]
    table = near_duplicates.numbered(spark.createDataFrame(rows, "doc_id long, text string"), ["doc_id", "text"])
    found = near_duplicates.classes(table).collect()
    sets = [shingles(t) for _, t in rows]
    assert sorted(r.n_links for r in found) == sorted(sum(5 * len(x & y) >= 4 * len(x | y) for y in sets) - 1 for x in sets)
    assert len({r.least for r in found}) == 1


def test_one_of_each_class_stays(documents, no_documents):
    kept = near_duplicates.one_of_each_class(documents)
    assert kept.columns == documents.columns
    texts = [r.text for r in kept.collect()]
    full = [t for t in texts if t and t.strip()]
    assert len(full) == len(set(full)) == 30 + 2 + 3
    assert near_duplicates.one_of_each_class(no_documents).count() == 0


def test_benchmark_passages_are_found_with_words_replaced(spark, documents, texts):
    passage = texts[7].split()[10:40]
    passage[12] = "other"
    items = [(1, " ".join(passage).upper()), (2, "too short"), (3, None), (4, invented_text(500, 30)), (1, " ".join(passage))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.leaks(documents, benchmark, ["doc_id"]).collect()
    assert [(r.doc_id, r.item_id, r.n_equal, r.n_compared) for r in found] == [(7, 1, 29, 30)]
    clean = decontaminate.clean_documents(documents, benchmark)
    assert clean.columns == documents.columns and clean.count() == documents.count() - 1
    assert decontaminate.clean_documents(documents, benchmark.limit(0)).count() == documents.count()


def test_parts_of_benchmark_passages_are_found(spark):
    item = invented_text(600, 50).split()
    other = invented_text(601, 80).split()
    texts = [
        [*other[:40], *item[10:40], *other[40:]],
        [*other, *item[:20]],
        [*item[35:], *other],
        [*other[:40], *item[20:30], *other[40:]],
    ]
    documents = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = {r.doc_id: r for r in decontaminate.leaks(documents, benchmark, ["doc_id"]).collect()}
    assert set(found) == {0, 1, 2}
    assert all(found[k].n_equal >= n and found[k].n_equal >= 0.8 * found[k].n_compared for k, n in ((0, 30), (1, 20), (2, 15)))


def test_slices_of_the_benchmark_find_the_same(spark, documents, texts, monkeypatch):
    monkeypatch.setattr(decontaminate, "SLICE_BYTES", 8000)
    benchmark = spark.createDataFrame([(k, " ".join(texts[k].split()[5:25])) for k in range(10, 16)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.leaks(documents, benchmark, ["doc_id"]).collect()} == {(k, k) for k in range(10, 16)}


def test_seeds_do_not_carry_the_words_of_their_item(spark):
    benchmark = spark.createDataFrame([(1, list(range(40)))], "item_no long, words array<long>")
    seeds = decontaminate.seed_places(benchmark, decontaminate.shapes([]))
    assert seeds.schema.simpleString() == "struct<seed:bigint,places:array<struct<item_no:bigint,item_at:int>>>"
    assert seeds.count() == 3 * 32


def plain_leaks(document, item):
    """All that a search without hashes finds: for each common window, the best overlap around it."""
    span, stretch = decontaminate.SPAN, decontaminate.STRETCH
    masks = decontaminate.MASKS if len(item) >= span else (range(len(item)),)
    size, found = min(span, len(item)), []
    for d in range(len(document) - size + 1):
        for i in range(len(item) - size + 1):
            if not any(all(document[d + p] == item[i + p] for p in mask) for mask in masks):
                continue
            first = max(0, min(i - stretch // 2, len(item) - stretch))
            at = range(first, min(first + stretch, len(item)))
            equal = [k - first for k in at if 0 <= k + d - i < len(document) and document[k + d - i] == item[k]]
            if len(equal) >= (len(at) if len(at) < span else 0.8 * len(at)):
                found.append((len(equal), len(at)))
                continue
            parts = [(y - x + 1, b - a + 1) for x, a in enumerate(equal) for y, b in enumerate(equal) if y >= x]
            found += [(n, length) for n, length in parts if length >= 13 and n >= 0.8 * length]
    return max(found, default=None)


def test_leaks_match_a_search_without_hashes(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "PIECE", 64)  # so that passages lie across pieces
    rng = random.Random(9)
    items = [invented_text(800 + k, size).replace(".", "").split() for k, size in enumerate((70, 50, 30, 12, 9, 8, 3, 1))]
    documents = []
    for k in range(60):
        text = invented_text(900 + k, rng.randint(1, 150)).replace(".", "").split()
        for item in rng.sample(items, rng.randint(0, 3)):
            start = rng.choice((0, 0, rng.randrange(len(item))))
            quote = [w if rng.random() > rng.choice((0, 0.1, 0.3)) else "other" for w in item[start:]]
            at = rng.randint(0, len(text))
            text[at:at] = quote
        documents.append(text)
    table = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(documents)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, " ".join(i)) for k, i in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.n_equal, r.n_compared) for r in decontaminate.leaks(table, benchmark, ["doc_id"]).collect()}
    wanted = {(d, i): best for d, text in enumerate(documents) for i, item in enumerate(items) if (best := plain_leaks(text, item))}
    assert found == wanted and len({i for _, i in wanted}) == len(items)


def test_a_long_document_full_of_quotes(spark):
    item = invented_text(950, 50)
    text = " ".join(f"{item} {invented_text(1000 + k, 50)}" for k in range(1000))
    documents = spark.createDataFrame([(1, text), (2, "nothing here")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert [tuple(r) for r in decontaminate.leaks(documents, benchmark, ["doc_id"]).collect()][0][:4] == (1, 1, 50, 50)


def test_url_rules(spark):
    # hosts made up for the test; those that sell pills are labelled bad
    urls = [f"http://{'pills' if k % 2 else 'news'}{k % 7}.example.org/en/{k}" for k in range(400)]
    labelled = spark.createDataFrame([(u.replace("pills", "pills."), "pills" in u) for u in urls], "url string, bad boolean")
    asked = ["https://X.Example.NET/en/1?q", "https://example.net/fr/", "http://a.example.com/de/x#y", "nothing", None, "http://pills.9.org/", "http://news.org/", "http://net"]
    pages = spark.createDataFrame(list(enumerate(asked)), "page_id long, url string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judged(pages, labelled).collect()}
    assert found == {
        0: ("x.example.net", "/en/1", "example.net/en/", "allow"),
        1: ("example.net", "/fr/", "net/", "block"),
        2: ("a.example.com", "/de/x", "example.com/de/", "block"),
        3: ("", "", None, "allow"),
        4: ("", "", None, "allow"),
        5: ("pills.9.org", "/", None, "block"),
        6: ("news.org", "/", None, "allow"),
        7: ("net", "", None, "allow"),
    }
    assert url_rules.judged(pages, labelled.limit(0)).count() == len(asked)


def test_labels_belong_to_the_document_in_the_url(spark):
    pages = spark.createDataFrame([(1, "http://a.org/en/2?x=1"), (2, "http://a.org/en/1"), (3, "http://a.org/en/"), (4, None)], "page_id long, url string")
    labels = spark.createDataFrame([(1, 0, 0), (2, 1, 0), (3, 1, 1)], "doc_id long, quality int, toxic int")
    found = url_rules.labelled_urls(pages, labels).collect()
    assert {(r.url, r.bad) for r in found} == {("http://a.org/en/2?x=1", False), ("http://a.org/en/1", True)}
