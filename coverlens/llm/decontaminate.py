"""Benchmark decontamination by spaced seeds.

A seed is the hash of a few words of a nine-word window; its mask says which
words count. A passage whose words were partly replaced still shares the seeds
whose masks skip the replaced ones. Documents and benchmark items that share a
seed are compared word by word at the offset of the hit, over up to 50 words
around it. They count as a leak when 80 % of those words agree, or of any 13 or more
in a row: part of an item is a leak as well. Items of fewer than nine words must occur
as they are; their seeds are the hashes of all their words.

Documents are read in pieces of ``PIECE`` words. A bit for each two words that follow each
other in the benchmark tells at once that most windows match nothing, and only the others
become rows, each with the words around it. So memory doesn't depend on how long a document is or how often it
quotes an item. The benchmark's seeds are sent to every task, and each item's words once
beside them, in slices of about ``SLICE_BYTES``; a larger benchmark takes further passes
over the documents. The documents are never shuffled for the search.

Words are compared by their hashes, without case and punctuation. Null and empty texts and
items match nothing. Repeated rows and items are all searched; a leak is reported once for
each ``key`` and item. An empty table on either side gives no leaks. Other columns may have
any name.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlens.llm.common import document_text, words
from coverlens.sources.tables import Tables

# Positions in a window whose words are hashed; the others may differ.
MASKS = ((0, 1, 2, 3, 4, 5), (0, 1, 3, 4, 7, 8), (0, 2, 3, 5, 6, 8))
SPAN = 9
STRETCH = 50  # words compared around a hit
LEAST = 13  # words of a part that counts by itself
AGREEING = 0.8
PUNCTUATION = ".,;:!?\"'()[]{}"
PIECE = 1024  # windows of a document at a time
BITS = 1 << 20  # that pairs of words are looked up in first
SLICE_BYTES = 128 << 20  # of the benchmark in each executor at a time
SEED_BYTES, WORD_BYTES = 100, 8  # about what a seed and a word take there


def hashed_words(text: Column) -> Column:
    """The hashes of a text's words, without case and punctuation."""
    return F.transform(words(F.translate(F.lower(text), PUNCTUATION, "")), lambda w: F.xxhash64(w))


def shapes(short_sizes: Sequence[int]) -> list[tuple[Sequence[int], int]]:
    """The hashed positions and length of each kind of window: the masks, and whole items of the short sizes."""
    return [(mask, SPAN) for mask in MASKS] + [(range(size), size) for size in short_sizes]


def windows(first: int, count: Column) -> Column:
    """The places of ``count`` windows, from ``first`` on."""
    places = F.when(count > 0, F.sequence(F.lit(first), F.lit(first - 1) + count))
    return F.coalesce(places, F.array().cast("array<int>"))


def seed(name: str, kind: int, mask: Sequence[int], place: Column) -> Column:
    """The hash of the words of column ``name`` that count in a window."""
    return F.xxhash64(F.lit(kind), *[F.get(F.col(name), place + p) for p in mask])


def pairs(name: str) -> Column:
    """The bit of each two words of column ``name`` that follow each other."""
    return F.transform(name, lambda w, i: F.pmod(F.xxhash64(w, F.get(F.col(name), i + 1)), F.lit(BITS)))


def leaks(documents: DataFrame, benchmark: DataFrame, key: Sequence[str]) -> DataFrame:
    """``key`` columns, ``item_id``, ``n_equal`` of ``n_compared`` words, and ``first_word`` of the passage found."""
    texts = documents.select(F.struct(*key).alias("key"), hashed_words(document_text()).alias("words"))
    items = benchmark.select("item_id", hashed_words(document_text()).alias("words")).where(F.size("words") > 0)
    items = items.withColumn("item_no", F.xxhash64("item_id", "words")).dropDuplicates(["item_no"])
    size = (F.size("words") * (len(MASKS) * SEED_BYTES + WORD_BYTES)).cast("long")
    short = F.array_sort(F.collect_set(F.when(F.size("words") < SPAN, F.size("words"))))
    total, short_sizes = items.agg(F.sum(size), short).first()
    slices = max(1, -(-(total or 0) // SLICE_BYTES))
    kinds = shapes(short_sizes)
    passes = [_leaks_of_slice(texts, items.where(F.pmod("item_no", F.lit(slices)) == k), kinds) for k in range(slices)]
    best = F.max(F.struct("n_equal", "n_compared", "first_word")).alias("best")
    return reduce(DataFrame.unionByName, passes).groupBy("key", "item_id").agg(best).select("key.*", "item_id", "best.*")


def seed_places(items: DataFrame, kinds: Sequence[tuple[Sequence[int], int]]) -> DataFrame:
    """Each ``seed`` of the items with its ``places``: which items, and where in them."""
    n = F.size("words")

    def placed(kind: int, mask: Sequence[int], span: int) -> Column:
        fits = n >= SPAN if kind < len(MASKS) else n == span
        return F.transform(
            windows(0, F.when(fits, n - (span - 1)).otherwise(0)),
            lambda i: F.struct(seed("words", kind, mask, i).alias("seed"), i.alias("at")),
        )

    by_kind = [placed(k, mask, span) for k, (mask, span) in enumerate(kinds)]
    found = items.select("item_no", F.inline(F.concat(*by_kind)))
    return found.groupBy("seed").agg(F.collect_set(F.struct("item_no", F.col("at").alias("item_at"))).alias("places"))


def known_pairs(items: DataFrame) -> Column:
    """An array of 64-bit numbers with a bit set for each pair of words in the items, as one constant."""
    bits = items.select(F.explode(pairs("words")).alias("bit"))
    slots = bits.groupBy(F.shiftright("bit", 6).alias("slot")).agg(F.expr("bit_or(shiftleft(1L, cast(bit % 64 as int)))").alias("bits"))
    found = dict(slots.collect())
    return F.split(F.lit(",".join(str(found.get(slot, 0)) for slot in range(BITS // 64))), ",").cast("array<bigint>")


def hits(texts: DataFrame, known: Column, kinds: Sequence[tuple[Sequence[int], int]]) -> DataFrame:
    """``key``, ``seed``, its place ``doc_at``, and the ``STRETCH`` words on either side, for windows that may be known."""
    n = F.size("words")
    # so many words that don't count go before the text that each window has a whole stretch before it
    padded = texts.select("key", F.concat(F.array_repeat(F.lit(0).cast("long"), STRETCH), "words").alias("padded"), n.alias("n"))
    pieces = F.transform(
        F.when(F.col("n") > 0, F.sequence(F.lit(0), F.col("n") - 1, F.lit(PIECE))),
        lambda at: F.struct(at.alias("start"), F.slice("padded", at + 1, PIECE + 2 * STRETCH).alias("piece")),
    )
    # outer, here and below, since Spark would otherwise compute everything twice to leave out rows without any
    cut = padded.select("key", F.explode_outer(pieces).alias("cut")).select("key", "cut.*")

    is_known = F.transform(pairs("piece"), lambda bit: F.getbit(F.get(known, F.shiftright(bit, 6).cast("int")), (bit % 64).cast("int")) == 1)
    cut = cut.withColumn("is_known", is_known)
    left = F.size("piece") - STRETCH

    def found(kind: int, mask: Sequence[int], span: int) -> Column:
        together = [p for p in mask if p + 1 in mask]
        may_match = windows(STRETCH, F.least(F.lit(PIECE), left - (span - 1)))
        if together:
            may_match = F.filter(may_match, lambda i: reduce(Column.__and__, [F.get("is_known", i + p) for p in together]))
        return F.transform(
            may_match,
            lambda i: F.struct(
                seed("piece", kind, mask, i).alias("seed"),
                (F.col("start") + i - STRETCH).alias("doc_at"),
                F.slice("piece", i - STRETCH + 1, 2 * STRETCH).alias("around"),
            ),
        )

    around = F.concat(*[found(k, mask, span) for k, (mask, span) in enumerate(kinds)])
    return cut.select("key", F.explode_outer(around).alias("hit")).where("hit is not null").select("key", "hit.*")


def _leaks_of_slice(texts: DataFrame, items: DataFrame, kinds: Sequence[tuple[Sequence[int], int]]) -> DataFrame:
    places = seed_places(items, kinds)
    found = hits(texts, known_pairs(items), kinds).join(F.broadcast(places), "seed")
    found = found.select("key", "doc_at", "around", F.explode_outer("places").alias("place")).select("key", "doc_at", "around", "place.*")
    found = found.join(F.broadcast(items.select("item_no", "item_id", F.col("words").alias("item"))), "item_no")
    first = F.greatest(F.lit(0), F.least(F.col("item_at") - STRETCH // 2, F.size("item") - STRETCH))
    found = found.select("key", "item_id", "item", "item_at", "doc_at", "around", first.alias("first"))
    shift = F.col("first") - F.col("item_at")
    places = F.transform(
        F.slice("item", F.col("first") + 1, STRETCH),
        lambda w, j: F.when(w == F.get(F.col("around"), j + shift + STRETCH), j),
    )
    compared = F.least(F.size("item"), F.lit(STRETCH))
    overlap = F.explode_outer(F.transform(F.array(F.array_compact(places)), lambda equal: _overlap(equal, compared)))
    checked = found.select("key", "item_id", (F.col("doc_at") + shift).alias("start"), overlap.alias("overlap"))
    return checked.where("overlap is not null").select(
        "key", "item_id", "overlap.n_equal", "overlap.n_compared", (F.col("start") + F.col("overlap.at")).alias("first_word")
    )


def _overlap(equal: Column, compared: Column) -> Column:
    """What agrees, from the places of equal words among those compared: all, else the longest part; null if too little."""

    def part(n_equal: Column, n_compared: Column, at: Column) -> Column:
        return F.struct(n_equal.alias("n_equal"), n_compared.alias("n_compared"), at.alias("at"))

    def longest_from(first: Column, i: Column) -> Column:
        def up_to(last: Column, more: Column) -> Column:
            length = last - first + 1
            return F.when((length >= LEAST) & (more + 1 >= AGREEING * length), part(more + 1, length, first))

        return F.array_max(F.transform(F.slice(equal, i + 1, STRETCH), up_to))

    needed = F.when(compared < SPAN, compared).otherwise(AGREEING * compared)
    whole = F.when(F.size(equal) >= needed, part(F.size(equal), compared, F.lit(0)))
    return whole.when(F.size(equal) >= AGREEING * LEAST, F.array_max(F.transform(equal, longest_from)))


def clean_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any leak, with their own columns.

    A leak depends on the text alone, so documents are left out by the digest of their text.
    """
    texts = documents.select(F.md5(F.col("text")).alias("leaked_text"), "text")
    leaked = leaks(texts, benchmark, ["leaked_text"]).select("leaked_text").distinct()
    return documents.join(leaked, F.md5(documents["text"]) == leaked["leaked_text"], "left_anti")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with the item."""
    tables = Tables(spark, folder)
    return leaks(tables.read("documents"), tables.read("benchmark"), ["doc_id"])
