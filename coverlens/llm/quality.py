"""Quality rules as weak supervision.

Each rule looks at one measure of a document and votes that it is good or bad,
or abstains. No labels are needed: expectation-maximisation finds how often each
rule's votes are right from how the rules agree, and turns a document's votes
into the probability that it is good. A single noisy rule therefore can't
remove a document that the reliable ones accept.

The only figures that reach the Spark driver are the counts of vote patterns, at
most 3 to the number of rules.

Null and empty texts have no words and fail the base rule. Repeated rows are
judged alike and all returned. An empty table gives an empty result. Columns of
the input are carried along under ``row``, so none can clash with a measure.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlens.llm.common import WHITE_SPACE, document_text, words
from coverlens.session import stored
from coverlens.sources.tables import Tables

SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WINDOW = 5  # words in a window that may repeat


def _without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def _repeated_words(windows: Column) -> Column:
    """Words inside windows that occur twice or more, from the hashes of all windows in order."""
    repeated = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def starts_of_repeats(pairs: Column) -> Column:
        same = lambda p, i: (p.h == F.get(pairs, i + 1).h) | ((i > 0) & (p.h == F.get(pairs, F.greatest(i - 1, F.lit(0))).h))
        return F.sort_array(F.transform(F.filter(pairs, lambda p, i: F.coalesce(same(p, i), F.lit(False))), lambda p: p.i))

    def covered(starts: Column) -> Column:
        reach = F.transform(starts, lambda s, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - s, F.lit(WINDOW))))
        return F.aggregate(reach, F.lit(0), lambda total, n: total + n)

    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
        _once(_once(repeated, starts_of_repeats), covered)
    )


def _once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed a single time, though ``use`` reads it for each element."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def measured(documents: DataFrame, carry: Sequence[str]) -> DataFrame:
    """``row`` (the ``carry`` columns) and the measures of each whole text."""
    text = document_text()
    parts = documents.select(F.struct(*carry).alias("row"), text.alias("body"), words(text).alias("words"))
    hashes = F.when(
        F.size("words") >= WINDOW,
        F.transform(
            F.sequence(F.lit(0), F.size("words") - WINDOW),
            lambda i: F.xxhash64(*[F.get(F.col("words"), i + k) for k in range(WINDOW)]),
        ),
    ).otherwise(F.array().cast("array<bigint>"))
    lines = F.filter(F.split("body", "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    parts = parts.select("*", hashes.alias("windows"), lines.alias("lines"))
    return parts.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        _without(F.col("body"), WHITE_SPACE).cast("long").alias("word_chars"),
        (F.length("body") - _without(F.col("body"), SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("windows")).cast("long").alias("n_repeat_words"),
        F.size("lines").alias("n_lines"),
        (F.length("body") - _without(F.col("body"), CAPITALS)).alias("n_capitals"),
        (F.length("body") - _without(F.col("body"), "!?")).alias("n_shouts"),
        (F.length("body") - _without(F.col("body"), ".,")).alias("n_stops"),
    )


def _vote(good: Column, bad: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0)


def rules() -> dict[str, Column]:
    """Name and vote of each rule: 1 good, -1 bad, 0 abstains."""
    n, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    marks, never = F.col("n_symbols") + F.col("n_shouts"), F.lit(False)
    return {
        "symbols": _vote(never, F.col("n_symbols") > 0.1 * n),
        "capitals": _vote(never, F.col("n_capitals") > 0.3 * chars),
        "shouting": _vote(never, F.col("n_shouts") > 0.2 * n),
        "repeated_lines": _vote(never, F.col("n_dup_lines") > 0.3 * F.col("n_lines")),
        "repeated_words": _vote(never, F.col("n_repeat_words") > 0.15 * n),
        "plain_words": _vote(marks <= 0.02 * n, marks > 0.3 * n),
        "word_length": _vote(chars.between(3 * n, 9 * n) & (marks <= 0.05 * n), ~chars.between(2 * n, 12 * n)),
        "sentences": _vote(
            F.col("n_stops").between(0.03 * n, 0.5 * n) & (F.col("n_capitals") <= 0.1 * chars) & (F.col("n_symbols") <= 0.05 * n),
            (F.col("n_words") >= 30) & (F.col("n_stops") < 0.01 * n),
        ),
    }


def fit_accuracies(
    patterns: Mapping[tuple[int, ...], int], rounds: int = 100, start: float = 0.8, prior_votes: float = 10.0
) -> tuple[float, list[float]]:
    """The share of good documents and each rule's accuracy, from the counts of vote patterns.

    ``prior_votes`` votes of accuracy ``start`` are added to each rule, so rules that hardly vote stay near it.
    """
    n_rules = len(next(iter(patterns), ()))
    share, accuracy = 0.5, [start] * n_rules
    total = sum(patterns.values())
    for _ in range(rounds if total else 0):
        good = 0.0
        right, votes = [start * prior_votes] * n_rules, [prior_votes] * n_rules
        for pattern, count in patterns.items():
            p = posterior(pattern, share, accuracy)
            good += count * p
            for j, vote in enumerate(pattern):
                if vote:
                    right[j] += count * (p if vote > 0 else 1 - p)
                    votes[j] += count
        share = min(max(good / total, 0.01), 0.99)
        accuracy = [min(max(r / v, 0.05), 0.99) for r, v in zip(right, votes)]
    return share, accuracy


def posterior(pattern: Sequence[int], share: float, accuracy: Sequence[float]) -> float:
    """Probability that a document with these votes is good."""
    odds = math.log(share / (1 - share)) + sum(v * math.log(a / (1 - a)) for v, a in zip(pattern, accuracy))
    return 1 / (1 + math.exp(-odds))


def judged(documents: DataFrame, carry: Sequence[str], least: float = 0.5) -> DataFrame:
    """``row``, the measures, ``base_failed``, ``quality`` (probability of being good) and ``kept``.

    A document is kept when it passes the base rule (10 words or more, at most 20 % of them in repeated
    windows) and its probability is at least ``least``.
    """
    votes = rules()
    table = stored(measured(documents, carry).select("*", F.array(*votes.values()).alias("votes")), "quality")
    counts = {tuple(r.votes): r["count"] for r in table.groupBy("votes").count().collect()}
    share, accuracy = fit_accuracies(counts)
    odds = F.lit(math.log(share / (1 - share)))
    for j, a in enumerate(accuracy):
        odds = odds + F.get("votes", F.lit(j)) * math.log(a / (1 - a))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return table.select(
        "row", *MEASURES, "votes", failed.alias("base_failed"), (1 / (1 + F.exp(-odds))).alias("quality")
    ).withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= least))


def good_documents(documents: DataFrame) -> DataFrame:
    """The documents that are kept, with their own columns."""
    return judged(documents, documents.columns).where("kept").select("row.*")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    documents = Tables(spark, folder).read("documents")
    return judged(documents, ["doc_id"]).select("row.doc_id", *MEASURES, "base_failed", "kept", "quality", "votes")
