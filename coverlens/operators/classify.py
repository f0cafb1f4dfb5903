"""Learning the service's classifications from listing titles.

Models are trained on the enriched export (the service's past answers) and
applied to freshly extracted titles, so listings the service did not answer
can still be placed, and brands can be read without a call. A model is three
tables: a memory of the exact training texts with their most frequent label
(most titles repeat across crawls), how often each label's texts hold each
word and pair of words, and the labels' sizes. A title found in the memory
takes its label with the label's share as confidence. Any other title takes
the label that a multinomial naive Bayes model finds most likely among those
that share a word with it, or the most frequent label if none does.

Training is a count. Prediction compares groups of titles with parts of the
labels, so neither the vocabulary nor the number of labels has to fit into a task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverlens.functions.keys import KEY, null_as_empty
from coverlens.session import ship_package, stored

# separator of the key parts inside one label string
_SEP = "\u0001"
SMOOTHING = 0.1  # times that every word counts as seen with every label
TITLES_AT_ONCE = 50_000  # unseen titles that one task compares with a part of the labels
LABELS_AT_ONCE = 128  # about the size of such a part
TITLES_IN_MATRIX = 256  # titles whose scores for the part are in memory together


def _terms(text: str) -> Column:
    """The lower-cased words of a text and its pairs of neighbouring words."""
    words = F.filter(F.split(F.lower(text), "[^\\p{L}\\p{N}]+"), lambda w: w != "")
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.concat(words, F.array_compact(pairs))


@dataclass
class TitleModel:
    """``memory`` has ``title, label, share``; ``terms`` has ``term, label, gain``; ``labels`` has ``label, rows, absent, label_no``, numbered in order."""

    memory: DataFrame
    terms: DataFrame
    labels: DataFrame

    def label(self, listings: DataFrame) -> DataFrame:
        """``listings`` with ``label``, ``confidence`` and ``seen`` (the title was among the training texts)."""
        titles = listings.select("title").distinct().join(self.memory, "title", "left")
        guessed = self._guess(titles.where(F.col("label").isNull()).select("title"))
        most = F.max(F.struct("rows", "label"))
        usual = self.labels.agg(most["label"].alias("usual"), (F.max("rows") / F.sum("rows")).alias("usual_share"))
        titles = titles.join(guessed, "title", "left").crossJoin(usual).select(  # usual has one row
            "title",
            F.coalesce("label", "guess", "usual").alias("label"),
            F.coalesce("share", "chance", "usual_share", F.lit(0.0)).alias("confidence"),
            F.col("label").isNotNull().alias("seen"),
        )
        return listings.join(titles, "title", "left")

    def _guess(self, titles: DataFrame) -> DataFrame:
        """The likeliest label of each title that shares a word with one.

        Titles times labels are far more than both, so their scores stay inside tasks: each
        compares a group of titles with a part of the labels and passes on its best label
        for each title.
        """
        ship_package(titles.sparkSession)
        words = titles.select("title", F.explode(_terms("title")).alias("term"))
        known = words.join(self.terms.select("term").distinct(), "term", "left_semi")
        known = stored(known.groupBy("title").agg(F.collect_list("term").alias("terms")), "title-words")
        groups = 1 + known.count() // TITLES_AT_ONCE
        parts = 1 + self.labels.count() // LABELS_AT_ONCE
        group = F.pmod(F.hash("title"), F.lit(groups))
        labels = self.labels.withColumns({"prior": F.log("rows"), "part": F.pmod(F.hash("label"), F.lit(parts))})
        needed = known.select(group.alias("group"), F.explode("terms").alias("term")).distinct()
        gains = self.terms.join(needed, "term").join(labels, "label").select("group", "part", "term", "label_no", "gain", "prior", "absent")
        each = known.select(group.alias("group"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), "title", "terms")
        tasks = each.groupBy("group", "part").cogroup(gains.groupBy("group", "part"))
        best = tasks.applyInArrow(best_labels, "title string, label_no bigint, score double, odds double")
        against_best = F.col("odds") * F.exp(F.col("score") - F.max("score").over(Window.partitionBy("title")))
        best = best.withColumn("odds", against_best).groupBy("title")
        best = best.agg(F.max(F.struct("score", "label_no"))["label_no"].alias("label_no"), (1 / F.sum("odds")).alias("chance"))
        return best.join(self.labels, "label_no").select("title", F.col("label").alias("guess"), "chance")


def best_labels(titles: pa.Table, gains: pa.Table) -> pa.Table:
    """For each title its likeliest label among those in ``gains``, and the odds of all of them against it.

    ``titles`` has ``title`` and ``terms``, ``gains`` has ``term, label_no, gain, prior, absent``.
    Titles that share no term with a label are left out; of equally likely labels the last one is taken.
    """
    vocabulary = gains["term"].unique()
    term = pc.index_in(gains["term"], value_set=vocabulary).to_numpy()
    by_term = np.argsort(term, kind="stable")
    starts = np.searchsorted(term[by_term], np.arange(len(vocabulary) + 1))
    label_nos, first, label = np.unique(gains["label_no"].to_numpy(), return_index=True, return_inverse=True)
    prior, absent = (gains[c].to_numpy()[first] for c in ("prior", "absent"))
    label, gain = label[by_term], gains["gain"].to_numpy()[by_term]
    known = pc.list_value_length(titles["terms"]).to_numpy()
    ends = np.cumsum(known)
    terms = pc.fill_null(pc.index_in(pc.list_flatten(titles["terms"]), value_set=vocabulary), -1).to_numpy()

    found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0), np.empty(0))]
    for start in range(0, len(known) if len(label_nos) else 0, TITLES_IN_MATRIX):
        n = known[start : start + TITLES_IN_MATRIX]
        held = terms[ends[start] - known[start] : ends[start + len(n) - 1]]
        row = np.repeat(np.arange(len(n)), n)[held >= 0]
        held = held[held >= 0]
        sizes = starts[held + 1] - starts[held]
        at = np.repeat(starts[held] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        cells = np.repeat(row, sizes) * len(label_nos) + label[at]
        gained = np.bincount(cells, gain[at], len(n) * len(label_nos)).reshape(len(n), -1)
        sharing = np.flatnonzero(gained.any(axis=1))
        gained = gained[sharing]
        score = np.where(gained > 0, prior + n[sharing, None] * absent + gained, -np.inf)
        best = len(label_nos) - 1 - score[:, ::-1].argmax(axis=1)
        top = score.max(axis=1)
        found.append((start + sharing, label_nos[best], top, np.exp(score - top[:, None]).sum(axis=1)))
    rows, label_no, score, odds = (np.concatenate(c) for c in zip(*found, strict=True))
    return pa.table({"title": titles["title"].take(pa.array(rows)), "label_no": label_no, "score": score, "odds": odds})


def train_title_model(rows: DataFrame) -> TitleModel:
    """Learns ``label`` from ``title``; the model's tables are written to the shared working folder."""
    counts = stored(rows.groupBy("title", "label").agg(F.count("*").alias("n")), "title-labels")
    best = counts.groupBy("title").agg(F.max(F.struct("n", "label")).alias("best"), F.sum("n").alias("total"))
    memory = best.select("title", "best.label", (F.col("best.n") / F.col("total")).alias("share"))
    terms = counts.select("label", "n", F.explode(_terms("title")).alias("term")).groupBy("term", "label").agg(F.sum("n").alias("n"))
    terms = stored(terms, "title-terms")
    vocabulary = terms.agg(F.count_distinct("term").alias("vocabulary"))
    sizes = terms.groupBy("label").agg(F.sum("n").alias("words"))
    labels = counts.groupBy("label").agg(F.sum("n").alias("rows")).join(sizes, "label", "left").crossJoin(vocabulary)  # one row
    absent = F.log(SMOOTHING / (F.coalesce("words", F.lit(0)) + SMOOTHING * F.greatest("vocabulary", F.lit(1))))
    labels = labels.select("label", "rows", absent.alias("absent")).orderBy("label")
    return TitleModel(
        stored(memory, "title-memory"),
        terms.select("term", "label", F.log((F.col("n") + SMOOTHING) / SMOOTHING).alias("gain")),
        stored(labels.withColumn("label_no", F.monotonically_increasing_id()), "title-label-sizes"),
    )


def _training_rows(enriched: DataFrame, label: Column) -> DataFrame:
    title = F.coalesce("raw_item", "title")
    return enriched.select(title.alias("title"), label.alias("label")).where(title.isNotNull())


@dataclass
class GroupModel:
    model: TitleModel

    def predict(self, listings: DataFrame) -> DataFrame:
        """Predicted ``group0, group1, group2`` (never null), ``confidence`` and ``seen``."""
        parts = F.split(F.col("label"), _SEP, -1)
        groups = [F.coalesce(F.get(parts, F.lit(i)), F.lit("")).alias(k) for i, k in enumerate(KEY)]
        return self.model.label(listings).select(*listings.columns, *groups, "confidence", "seen")


def train_group_model(enriched: DataFrame) -> GroupModel:
    """Learn the combination key from titles of rows with a non-null group0."""
    key = F.concat_ws(_SEP, *[null_as_empty(k) for k in KEY])
    return GroupModel(train_title_model(_training_rows(enriched.where(F.col("group0").isNotNull()), key)))


@dataclass
class BrandModel:
    model: TitleModel

    def predict(self, listings: DataFrame) -> DataFrame:
        """Predicted ``marka``, ``confidence`` and ``seen``."""
        return self.model.label(listings).select(*listings.columns, F.col("label").alias("marka"), "confidence", "seen")


def train_brand_model(enriched: DataFrame) -> BrandModel:
    """Learn the brand from titles of rows with a non-null marka."""
    return BrandModel(train_title_model(_training_rows(enriched.where(F.col("marka").isNotNull()), F.col("marka"))))


def agreement(predicted: DataFrame, answered: DataFrame, columns: list[str]) -> DataFrame:
    """Share of answered listings where the prediction equals the service's values.

    ``predicted`` and ``answered`` are keyed by ``snapshot_id, card_pos``;
    one share per column plus ``all_equal`` for all of them together. The
    ``held_out`` figures leave out titles that the model was trained on. Null
    reads as ``''`` on both sides.
    """
    p = predicted.select("snapshot_id", "card_pos", "seen", *[F.col(c).alias(f"_p_{c}") for c in columns])
    joined = answered.join(p, ["snapshot_id", "card_pos"])
    eq = {c: null_as_empty(f"_p_{c}") == null_as_empty(c) for c in columns}
    all_eq = F.lit(True)
    for c in columns:
        all_eq = all_eq & eq[c]
    return joined.agg(
        F.count("*").alias("listings"),
        *[F.avg(eq[c].cast("double")).alias(f"{c}_agreement") for c in columns],
        F.avg(all_eq.cast("double")).alias("all_equal"),
        F.count_if(~F.col("seen")).alias("held_out_listings"),
        F.avg(F.when(~F.col("seen"), all_eq.cast("double"))).alias("held_out_all_equal"),
    )
