"""Spelling variants: rare words one letter away from a common word.

Two words are near if one inserted, deleted or replaced letter makes them equal. A word's
form is the commonest of its near words if that is much commoner than the word itself, and
its root is where the forms lead in the end.

Near words are found in groups with a position index: for each position and letter, the
bits of a whole number say which words of the group have the letter there. Walking along a
word, a few operations on such numbers keep track of all words of the group at once that
agree so far, and of those with one replaced, missing or additional letter. Two near words
share their first or their last half, so each word is put only in groups of words with the
same half, and no group is ever larger than ``CROWD`` words: a larger one is cut into parts,
and each two of these meet in a task of their own.

Words are runs of Latin letters of any length. Null and empty texts have none; repeated rows
count each time. An empty table gives no words. Other columns may have any name.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlens.llm.common import document_text, runs_of_rows
from coverlens.session import ship_package, stored
from coverlens.sources.tables import Tables

SHORTEST, FEWEST = 7, 2  # letters and occurrences of a word
COMMONER = 10  # times as common as the word itself is its form
CROWD = 4096  # words in a group
MISSPELT = 31  # one in so many words loses a letter
HELD = 300_000  # counts that a task holds before it passes them on
RUN = re.compile("[a-zÀ-ÿ]{%d,}" % SHORTEST)


def misspelt_runs(key: str, text: bytes) -> Iterator[str]:
    """Runs of letters of a text in lower case (A to Z only), some of them short of a letter.

    Which run loses which letter depends on the checksum of ``<key>:<run>``. Runs that are
    too short to be words are left out.
    """
    start = zlib.crc32(f"{key}:".encode())
    for run in RUN.findall(text.lower().decode("utf-8", "replace")):
        digest = zlib.crc32(run.encode(), start)
        if digest % MISSPELT:
            yield run
        elif len(run) > SHORTEST:
            at = digest % len(run)
            yield run[:at] + run[at + 1 :]


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()

    def passed_on() -> pa.RecordBatch:
        table = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])
        counts.clear()
        return table

    for batch in batches:
        for key, text in zip(batch.column("key"), batch.column("text")):
            counts.update(misspelt_runs(key.as_py(), text.as_py()))
            if len(counts) >= HELD:
                yield passed_on()
    yield passed_on()


def word_counts(documents: DataFrame, key: str) -> DataFrame:
    """``word`` and its occurrences ``n`` in all texts, for words that are long and common enough."""
    ship_package(documents.sparkSession)
    rows = documents.select(F.coalesce(F.col(key).cast("string"), F.lit("")).alias("key"), document_text().cast("binary").alias("text"))
    counts = rows.mapInArrow(_counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= FEWEST)


def groups(word: Column) -> Column:
    """The groups that a word meets near words in: for each length of the shorter word of a pair, by either half."""
    size = F.char_length(word)

    def group(shorter: Column, side: str) -> Column:
        first = F.floor(shorter / 2).cast("int")
        half = F.substr(word, F.lit(1), first) if side == "<" else F.substr(word, size - (shorter - first) + 1)
        return F.struct(shorter.alias("shorter"), F.lit(side).alias("side"), half.alias("half"))

    return F.filter(F.array(*[group(size - less, side) for less in (0, 1) for side in "<>"]), lambda g: g["shorter"] >= SHORTEST)


def meetings(words: DataFrame) -> DataFrame:
    """Each word once for every task it is needed in: ``indexed`` there, ``asked`` for its near words, or both.

    A crowded group is cut into parts, and the words of each part are asked for in the index of each.
    """
    grouped = words.select("word", "n", F.inline(groups(F.col("word"))))
    group = ["shorter", "side", "half"]
    crowded = grouped.groupBy(*group).count().where(F.col("count") > CROWD)
    crowded = crowded.select(*group, F.ceil(F.col("count") / CROWD).cast("int").alias("parts"))
    placed = grouped.join(crowded, group, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")

    def meeting(index: Column, words: Column, indexed: Column, asked: Column) -> Column:
        name = F.concat_ws(" ", "shorter", "side", index, words, "half")
        return F.struct(name.alias("meeting"), indexed.alias("indexed"), asked.alias("asked"))

    yes, no = F.lit(True), F.lit(False)
    parts = F.sequence(F.lit(0), F.col("parts") - 1)
    as_index = F.transform(parts, lambda k: meeting(own, k, yes, k == own))
    as_words = F.transform(F.filter(parts, lambda k: k != own), lambda k: meeting(k, own, no, yes))
    return placed.select("word", "n", "shorter", "side", F.inline(F.concat(as_index, as_words)))


def near_words(indexed: list[str], asked: Iterable[str], shorter: int, first_half: bool) -> Iterator[tuple[int, int]]:
    """For each word asked for: how many indexed words are near, and the place of the first of them, -1 if none.

    Words have ``shorter`` letters or one more; pairs of two longer ones don't count. With ``first_half``
    only pairs that agree in their first half do, else only the others.
    """
    having: dict[tuple[int, str], int] = {}  # the words with a letter at a position
    sized: dict[int, int] = {}
    for place, word in enumerate(indexed):
        bit = 1 << place
        sized[len(word)] = sized.get(len(word), 0) | bit
        for key in enumerate(word):
            having[key] = having.get(key, 0) | bit
    for word in asked:
        # words that agree so far, or do with one letter replaced, one more, or one less than this word
        equal, replaced, more, less = (1 << len(indexed)) - 1, 0, 0, 0
        alike = 0
        for at, letter in enumerate(word):
            if at == shorter // 2:
                alike = equal
            here = having.get((at, letter), 0)
            replaced = replaced & here | equal & ~here
            more = (more | equal) & having.get((at + 1, letter), 0)
            less = less & having.get((at - 1, letter), 0) | equal
            equal &= here
        size = len(word)
        near = less & sized.get(size - 1, 0)
        if size == shorter:
            near |= replaced & sized.get(size, 0) | (more | equal) & sized.get(size + 1, 0)
        near &= alike if first_half else ~alike
        yield near.bit_count(), (near & -near).bit_length() - 1


def _met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The near words that each word meets in a partition's groups; rows come by group, the commonest words first."""
    for table in runs_of_rows(batches, "meeting"):
        columns = [table.column(name).to_pylist() for name in ("meeting", "word", "n", "indexed", "asked", "shorter", "side")]
        found: list[tuple[str, int, str, int]] = []
        for _, rows in groupby(zip(*columns), key=lambda row: row[0]):
            group = list(rows)
            indexed = [row for row in group if row[3]]
            asked = [row[1] for row in group if row[4]]
            if len(group) == 1 or not indexed or not asked:
                continue
            _, _, _, _, _, shorter, side = group[0]
            for word, (count, first) in zip(asked, near_words([row[1] for row in indexed], asked, shorter, side == "<")):
                if count:
                    found.append((word, count, indexed[first][1], indexed[first][2]))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*found)], names=["word", "near", "best", "best_n"])


def variants(words: DataFrame) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for a table of distinct words and their counts."""
    ship_package(words.sparkSession)
    met = meetings(words).repartition("meeting").sortWithinPartitions("meeting", F.desc("n"), "word")
    met = met.mapInArrow(_met, "word string, near long, best string, best_n long")
    commonest = F.min(F.struct((-F.col("best_n")).alias("rank"), "best")).alias("one")
    near = met.groupBy("word").agg(F.sum("near").alias("n_near"), commonest)
    best_n = -F.col("one.rank")
    is_form = best_n >= COMMONER * F.col("n")
    table = words.join(near, "word", "left").select(
        "word",
        F.when(is_form, F.col("one.best")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, best_n).alias("form_n"),
    )
    table = stored(table, "spelling_forms")
    return with_roots(table).select("word", "form", "root", "n", "n_near", "form_n")


def with_roots(table: DataFrame) -> DataFrame:
    """Adds ``root``. Each form is ten times commoner, so the largest count limits the steps."""
    steps = len(str(table.agg(F.max("form_n")).first()[0] or ""))
    links = table.where("form is not null").select(F.col("word").alias("root"), F.col("form").alias("next"))
    rooted = table.withColumn("root", F.coalesce("form", "word"))
    for _ in range(steps - 1):
        rooted = rooted.join(links, "root", "left").withColumn("root", F.coalesce("next", "root")).drop("next")
    return rooted


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The words of all documents, some of them misspelt on purpose, with their forms and roots."""
    return variants(stored(word_counts(Tables(spark, folder).read("documents"), "doc_id"), "spelling_words"))
