"""Token files and counts, page texts, conversations, mixing and language-model scores."""

import math
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from coverlens.llm import chat_format, language_model, mixing, simple8b, token_counts, token_files
from coverlens.llm.main_text import main_text, page_texts

WORD_FILE, BYTE_FILE = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("word_bpe_49k.json", "byte_bpe_50k.json"))


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 60_000), st.integers(0, 2**60 - 1)), max_size=700), max_size=5))
def test_packed_integers_come_back(lists):
    values = np.array([v for one in lists for v in one], np.uint64)
    words, n_words, blocks, n_blocks = simple8b.encode(values, np.array([len(one) for one in lists], np.int64))
    assert simple8b.decode(words).tolist() == values.tolist()
    word, block = 0, 0
    for one, w, b in zip(lists, n_words, n_blocks):
        for k, start in enumerate(blocks[block : block + b]):
            assert simple8b.decode(words[word + start : word + w]).tolist() == one[simple8b.BLOCK * k :]
        word, block = word + w, block + b


def test_token_files_hold_the_corpus_in_order(documents, no_documents):
    found = token_files.token_digests(documents, WORD_FILE, 1).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(WORD_FILE)
    ids = {(r.doc_id, np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1], "<u4").tobytes()) for r in documents.collect()}
    assert {(r.doc_id, r.n_tokens, r.ids_crc32) for r in found} == {(d, len(b) // 4, zlib.crc32(b)) for d, b in ids}
    assert [r.start for r in found] == [sum(x.n_tokens for x in found[:k]) for k in range(len(found))]
    assert [r.doc_id or -1 for r in found] == sorted(r.doc_id or -1 for r in found)
    assert token_files.token_digests(no_documents, WORD_FILE, 1).count() == 0



@settings(max_examples=80, deadline=None)
@given(st.lists(st.sampled_from(["a", "bc", "1", ".", " ", "  ", "\n", "\t", "'s", "é", " ", "\x1c", "\x85", "漢", "\U0001f9ff", "<|endoftext|>"]), max_size=200))
def test_spliced_counts_equal_those_of_whole_texts(parts):
    text = "".join(parts)
    assert SMALL_CHUNKS.counts([text, text[:7]]) == [len(TOKENIZER.encode(t, add_special_tokens=False)) for t in (text, text[:7])]


TOKENIZER = Tokenizer.from_file(BYTE_FILE)
SMALL_CHUNKS = token_counts.TokenCounter(BYTE_FILE, chunk=20, overlap=3)


def test_overlaps_widen_over_a_very_long_word():
    text = "some words " * 3000 + "longword" * 9000 + " and more" * 4000
    assert token_counts.TokenCounter(BYTE_FILE).counts([text]) == [len(TOKENIZER.encode(text, add_special_tokens=False))]


def test_token_counts_of_odd_rows(documents, no_documents):
    found = token_counts.token_counts(documents, BYTE_FILE, 512).collect()
    want = [(r.doc_id, len((r.text or "").encode()), len(TOKENIZER.encode(r.text or "", add_special_tokens=False))) for r in documents.collect()]
    assert sorted(map(str, want)) == sorted(str((r.doc_id, r.n_bytes, r.n_tokens)) for r in found)
    assert all(r.over_limit == (r.n_tokens > 512) for r in found)
    assert token_counts.token_counts(no_documents, BYTE_FILE, 512).count() == 0


def test_main_text_leaves_out_the_rest_of_a_page():
    page = """<html><head><title>T</title></head><body><nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies, many of them.</div>
    <div id=page><h1>A &amp; B</h1><p>First  <b>paragraph,<br>long</b> enough.<p>Second one, also long.</div>
    <section class=comments><p>A reader says a lot of things here.</section><footer>&copy; us</footer>"""
    assert main_text(page) == "A & B\n\nFirst paragraph, long enough.\n\nSecond one, also long."
    assert main_text("") == main_text("<body><script>var a</script>") == ""
    assert main_text("a < b") == "a < b"


@pytest.mark.parametrize("start", ["<html><body>", "<html>", ""])
def test_main_text_of_pages_without_a_wrapper(start):
    blocks = ["A title", "The first paragraph is " + "very " * 90 + "long.", "The second one is short.", "So is the third one."]
    menu = "<nav><a href=/>Home</a></nav>"
    assert main_text(start + menu + "".join(f"<p>{b}</p>" for b in blocks)).split("\n\n") == blocks
    sections = [f"Part {k} has {'quite ' * k}a few words." for k in range(8)]
    halves = ("".join(f"<p>{s}</p>" for s in half) for half in (sections[:3], sections[3:]))
    assert main_text(start + menu + "".join(f"<section>{h}</section>" for h in halves)).split("\n\n") == sections
    links = "<div><a href=/a>More</a> <a href=/b>Others</a> <a href=/c>Top</a></div>"
    assert main_text(f"{start}{menu}<article><p>{blocks[1]}</p></article>{links}") == blocks[1]


def test_main_text_keeps_articles_whose_class_mentions_other_parts():
    assert main_text('<body class="right-sidebar"><div><p>The first one.<p>The second one.</div>') == "The first one.\n\nThe second one."
    article = '<article class="post comments-open"><p>The first one.<p>The second one.</article>'
    assert main_text(f'<body class=menu>{article}<div class="wide comments"><p>A reader says more.</div>') == "The first one.\n\nThe second one."


@pytest.mark.parametrize(
    "attribute",
    ["class=post-comments", "class='wide site-header'", 'id="site-footer"', "id=disqus_thread", "class=comment-list", "class=comments-area", "role=navigation"],
)
def test_main_text_leaves_out_parts_named_otherwise(attribute):
    aside = f"<div {attribute}><p>Somebody says a lot of other things here, and then some more.</div>"
    page = f'<div class="content has-sidebar comments-open"><p>The first one.<p>The second one.{aside}</div>{aside}'
    assert main_text(page) == "The first one.\n\nThe second one."


@pytest.mark.parametrize("tags", ["<b>", "<b></i>", "<p><b>", "<div><span>", '<b "', "<b x='", "</b", "<svg><svg></svg>", "<li><b>"])
def test_main_text_of_broken_markup_takes_linear_time(tags):
    def seconds(n):
        start = time.perf_counter()
        assert main_text("<p>Some text.</p>" + tags * n).startswith("Some text.")
        return time.perf_counter() - start

    seconds(2000)
    assert seconds(200_000) < 30 * max(seconds(20_000), 0.02)


def test_page_texts_of_odd_rows(spark):
    rows = [(1, "u", "<p>One<p>Two", "t", 5), (1, "u", "<p>One<p>Two", None, None), (None, None, None, None, None), (2, None, "", "", 0)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string, n_chars int")
    found = page_texts(pages)
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    assert sorted(map(tuple, found.collect()), key=str) == [(1, "u", "One\n\nTwo", 8), (1, "u", "One\n\nTwo", 8), (2, None, "", 0), (None, None, "", 0)]
    assert page_texts(pages.limit(0)).collect() == []


@settings(max_examples=100, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "system", "", "tool"]), st.lists(st.sampled_from([*chat_format.CONTROL, "\\", " ", "\n", "[", "<", "x"])).map("".join))))
def test_conversations_come_back(turns):
    text, spans = chat_format.formatted_turns(turns)
    assert [(role, said) for role, said, _, _ in chat_format.parsed(text)] == turns
    assert [chat_format.unescaped(text[a:b]) for a, b in spans] == [said for role, said in turns if role == "assistant"]


def test_long_conversations_are_written_in_pieces(spark, monkeypatch):
    # turns made up for the test
    rows = [(1, k, "user" if k % 2 == 0 else "assistant", f"turn {k}") for k in range(9)] + [(None, 0, None, None), (2, None, "user", "</s>")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: (r.n_turns, r.loss_chars) for r in chat_format.read_back(chat_format.formatted(table)).collect()}
    assert found == {1: (9, 24), None: (1, 0), 2: (1, 0)}


def test_shares_stop_at_twice_the_size():
    targets = mixing.shared_out(np.array([10.0, 100.0, 100.0, 0.0]), np.array([3.0, 1.0, 2.0, 3.0]), 315.0, 2)
    assert targets.tolist() == pytest.approx([20, 295 / 3, 590 / 3, 0])


def test_budgets_are_met_to_the_word_where_lengths_allow():
    rng = random.Random(3)
    for _ in range(200):
        lengths = rng.sample(range(0, 30), 5)
        counts = [rng.randint(0, 4) for _ in lengths]
        budget = rng.randint(0, sum(n * c for n, c in zip(lengths, counts)))
        taken = mixing.fitted(lengths, counts, budget)
        assert all(0 <= t <= c for t, c in zip(taken, counts))
        assert budget - max(lengths) <= sum(n * t for n, t in zip(lengths, taken)) <= budget


def test_mix_of_odd_rows(documents, no_documents):
    rows = mixing.mixed(documents, ["doc_id", "source"]).collect()
    assert len(rows) == documents.count() and all(r.copies in (0, 1, 2) for r in rows)
    for source in {r.row.source for r in rows}:
        some = [r for r in rows if r.row.source == source]
        assert sum(r["size"] * r.copies for r in some) == pytest.approx(some[0].target, abs=max(r["size"] for r in some))
    assert mixing.mix(documents).columns == documents.columns
    assert sorted(map(str, mixing.mix(documents).collect())) == sorted(map(str, mixing.mix(documents).collect()))
    assert mixing.mix(no_documents).count() == 0


def test_scores_of_odd_rows(documents, no_documents):
    from pyspark.sql import functions as F

    rows = language_model.scores(documents, F.col("doc_id") % 5 == 1).collect()
    assert len(rows) == documents.count()
    assert all(math.isfinite(r.score) and r.score < 0 and r.n_known <= r.n_tokens for r in rows)
    learned = [r for r in rows if not r.held_out]
    assert sum(r.score for r in learned) > sum(r.base_score for r in learned)
    assert sum(r.n_tokens for r in learned) == rows[0].train_tokens
    found = sorted((str(r.doc_id), r.n_tokens, r.n_known, round(r.base_score, 6)) for r in rows)
    assert found == sorted(plain_base_scores(documents.collect()))
    assert language_model.scores(no_documents, F.lit(False)).count() == 0


def plain_base_scores(rows):
    """Id, tokens, known tokens and score by word counts of each text, one text after the other."""
    to_lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    tokens = [(r.doc_id, [*re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").translate(to_lower)), None]) for r in rows]
    counts = Counter(t for doc_id, one in tokens if doc_id is None or doc_id % 5 != 1 for t in one)
    total = counts.total() + 0.5 * (len(counts) + 1)
    for doc_id, one in tokens:
        yield str(doc_id), len(one), sum(t in counts for t in one), round(sum(math.log10((counts[t] + 0.5) / total) for t in one), 6)


def test_chances_of_all_words_add_up_to_one():
    keys = np.arange(5000, dtype=np.int64) * 7
    counts = np.arange(5000, 0, -1)
    mass = np.full(language_model.GROUPS, 0.5)
    np.add.at(mass, keys[language_model.MODELLED :] % language_model.GROUPS, counts[language_model.MODELLED :] + 0.5)
    known = language_model.Vocabulary(keys, np.arange(5000), counts, int(counts.sum()), 5000, mass)
    weights = np.random.default_rng(0).normal(size=(language_model.FEATURES, language_model.WIDTH)).astype(np.float32)
    model = language_model.Softmax(known, weights)
    groups = np.arange(language_model.GROUPS)
    every = np.concatenate([np.arange(5000), language_model.LISTED + groups])  # and one unknown word in each group
    features = np.repeat(np.array([[3], [4], [5]], np.uint64), len(every), axis=1)
    chance = model.log_chances(every, features)
    learnt = [model.chances(prior, rows)[np.arange(len(right)), right] for prior, rows, right in model.levels(every, features, model.priors)]
    assert np.allclose(np.log(learnt).sum(axis=0), chance, atol=1e-3)
    rare = np.arange(language_model.MODELLED, 5000)
    chance[rare] += np.log((counts[rare] + 0.5) / mass[keys[rare] % language_model.GROUPS])
    chance[5000:] += np.log(0.5 / mass)
    assert np.exp(chance).sum() == pytest.approx(1, abs=1e-3)
