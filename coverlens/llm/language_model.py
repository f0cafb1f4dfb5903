"""Language-model scores from a hashed maximum-entropy model.

The probability of a word is that of its class times that of the word in its class,
each a softmax over weights of features of the words before it: the last word, the
one before that, and both together. Features are hashed into a table of fixed size.
The commonest words are in classes by frequency, all others in classes by their
ending. The choices in such a class are groups of words, so that every word of the
vocabulary, whatever its size, is predicted from the words before it down to its group;
inside a group word counts decide. All weights start at zero, which is the model of
plain word counts.

Training passes over the training documents once, in rounds. In a round each task
takes gradient steps on its own documents and reports how far it moved the weights;
the moves are averaged by how often each task saw a feature.

Word counts cover all training documents, whatever their number. The commonest words
are looked up in each task, the others by a join.

Null and empty texts are only the end of a text. Documents with a null id are trained
on. Repeated rows count each time. Without training documents, words have equal chances.
Very long texts are learnt and scored whole. An empty table gives no rows, and columns
other than ``doc_id`` and ``text`` are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlens.llm.common import document_text, slices
from coverlens.llm.shingles import hash_spans, mixed, text_bytes, word_spans
from coverlens.session import ship_package, stored
from coverlens.sources.tables import Tables

LISTED = 65_536  # commonest words, looked up in each task
WIDTH = 64  # classes, and words in a class
WORD_CLASSES = 32  # by frequency; the other 32 are by ending
MODELLED = WORD_CLASSES * WIDTH
ENDINGS = WIDTH - WORD_CLASSES
GROUPS = ENDINGS * WIDTH  # of the words that have no choice of their own
FEATURES = 1 << 16
ROUNDS = 2
STEP, BATCH = 0.15, 4096
TASK_TOKENS = 1_000_000  # learnt from by a task at least, so that what it reports stays small beside them
MOST = np.float32(80)  # largest exponent of a choice, which keeps sums finite
FEATURE_MOST = np.float32(26)  # the same for each of its three weights
FEW_RUNS = 16  # so few runs are summed one by one
SLICE_ROWS = 500  # texts held as arrays at a time
END = np.int64(1 << 40)  # stands for the end of a text


class Vocabulary(NamedTuple):
    """The commonest words, by frequency, and what is known of all others together."""

    keys: np.ndarray  # sorted
    ranks: np.ndarray  # of the keys
    counts: np.ndarray  # by rank
    tokens: int
    words: int
    group_mass: np.ndarray  # counts, each plus a half, of all words in each group

    @property
    def total(self) -> float:
        return self.tokens + 0.5 * (self.words + 1)

    @property
    def end(self) -> int:
        """How the end of a text is coded."""
        return int(self.codes(np.array([END]))[0])

    def codes(self, keys: np.ndarray) -> np.ndarray:
        """The rank of each word, or ``LISTED`` plus its group where it isn't listed."""
        if not len(self.keys):
            return LISTED + keys % GROUPS
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], LISTED + keys % GROUPS)


def token_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A key for each word, with A to Z in lower case, then for the end of each text; and how many each text has.

    The remainder of a key by ``ENDINGS`` tells the word's ending, the rest is a hash of the word. The
    remainder by ``GROUPS`` is its group.
    """
    data, offsets = text_bytes(pc.ascii_lower(texts))
    starts, ends, first = word_spans(data, offsets)
    last = data[ends - 1].astype(np.uint64) * np.uint64(256) + data[np.maximum(ends - 2, starts)]
    hashes = hash_spans(data, starts, ends) >> np.uint64(1 + 5)
    keys = (hashes * np.uint64(ENDINGS) + mixed(last, 9) % np.uint64(ENDINGS)).astype(np.int64)
    return np.insert(keys, first[1:], END), np.diff(first) + 1


def _key_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, SLICE_ROWS):
        keys, counts = np.unique(token_keys(batch.column("text"))[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], names=["key", "n"])


def vocabulary(counts: DataFrame) -> Vocabulary:
    """``counts`` has each word's ``key`` and ``n``; at most ``LISTED`` of its rows are collected."""
    top = counts.orderBy(F.desc("n"), "key").limit(LISTED).toPandas()
    tokens, words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    mass = np.full(GROUPS, 0.5)
    for group, n in counts.groupBy(F.pmod("key", F.lit(GROUPS))).agg(F.sum(F.col("n") + 0.5)).collect():
        mass[group] += n
    keys, n = top["key"].to_numpy(np.int64), top["n"].to_numpy(np.int64)
    np.subtract.at(mass, keys[:MODELLED] % GROUPS, n[:MODELLED] + 0.5)
    order = np.argsort(keys)
    return Vocabulary(keys[order], order, n, int(tokens), int(words), mass)


def _coded(batches: Iterator[pa.RecordBatch], known: Vocabulary) -> Iterator[pa.RecordBatch]:
    """Each text as codes, with the keys of its words that aren't listed."""
    for batch in slices(batches, SLICE_ROWS):
        keys, lengths = token_keys(batch.column("text"))
        codes = known.codes(keys)
        rare = codes >= LISTED
        before = np.concatenate([[0], np.cumsum(rare)])
        stops = np.concatenate([[0], np.cumsum(lengths)])
        columns = [batch.column(c) for c in ("row_no", "doc_id", "held_out")]
        columns.append(pa.ListArray.from_arrays(stops.astype(np.int32), pa.array(codes.astype(np.int32))))
        columns.append(pa.ListArray.from_arrays(before[stops].astype(np.int32), pa.array(keys[rare])))
        yield pa.RecordBatch.from_arrays(columns, names=["row_no", "doc_id", "held_out", "codes", "rare"])


class Softmax:
    """The two levels of the model over one table of feature weights."""

    def __init__(self, known: Vocabulary, weights: np.ndarray):
        self.weights, self.end, self.factors = weights, known.end, None
        mass = np.zeros(WIDTH * WIDTH)  # of each choice in each class
        listed = known.counts[:MODELLED] + 0.5
        mass[: len(listed)] = listed
        groups = np.arange(GROUPS)
        # the place of each code: its class times WIDTH, plus its choice there
        of_group = (WORD_CLASSES + groups % ENDINGS) * WIDTH + groups // ENDINGS
        mass[of_group] = known.group_mass
        self.places = np.zeros(LISTED + GROUPS, np.int64)
        self.places[known.ranks] = of_group[known.keys % GROUPS]
        self.places[LISTED:] = of_group
        self.places[:MODELLED] = np.arange(MODELLED)
        self.mass = mass.reshape(WIDTH, WIDTH)
        share = np.maximum(self.mass / self.mass.sum(), 1e-25).astype(np.float32)
        self.shares = share.sum(1), share
        self.priors = tuple(map(np.log, self.shares))

    def features(self, codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Three hashes for each word, of what stands before it in its text."""
        first = np.cumsum(lengths) - lengths
        last = np.roll(codes, 1)
        last[first] = self.end
        skipped = np.roll(last, 1)
        skipped[first] = self.end
        last, skipped = last.astype(np.uint64), skipped.astype(np.uint64)
        return np.stack([mixed(last, 11), mixed(skipped, 12), mixed(last * np.uint64(1 << 20) + skipped, 13)])

    def chances(self, prior: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """The chance of every choice."""
        scores = _taken(self.weights, rows[0])
        scores += prior
        for more in rows[1:]:
            scores += _taken(self.weights, more)
        np.minimum(scores, MOST, out=scores)
        np.exp(scores, out=scores)
        scores /= np.einsum("ij->i", scores)[:, None]
        return scores

    def log_chances(self, codes: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Natural log of the chance of each code's class and choice.

        Multiplies exponentials of the weights, which are worked out once for the whole table.
        """
        if self.factors is None:
            self.factors = np.exp(np.minimum(self.weights, FEATURE_MOST))
        logs = np.zeros(len(codes))
        for share, rows, right in self.levels(codes, features, self.shares):
            odds = _taken(self.factors, rows[0])
            odds *= share
            for more in rows[1:]:
                odds *= _taken(self.factors, more)
            logs += np.log(np.maximum(odds[np.arange(len(right)), right] / np.einsum("ij->i", odds), 1e-30))
        return logs

    def levels(
        self, codes: np.ndarray, features: np.ndarray, known: tuple[np.ndarray, np.ndarray]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For classes, then for the choices in them: what is ``known`` of them, table rows and right choices of each word."""
        classes, choices = np.divmod(self.places[codes], WIDTH)
        yield known[0], (features % np.uint64(FEATURES)).astype(np.int64), classes
        within = mixed(features + classes.astype(np.uint64), 14)
        yield _taken(known[1], classes), (within % np.uint64(FEATURES)).astype(np.int64), choices


def _token_parts(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    lists = batch.column("codes")
    return lists.flatten().to_numpy().astype(np.int64), lists.value_lengths().to_numpy().astype(np.int64)


def _taken(table: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """``table[rows]``, faster for whole rows."""
    return np.take(table, rows, axis=0, mode="clip")


def _sums(table: np.ndarray, rows: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of ``table`` over runs of ``rows``, which begin at ``first``, the longest run first."""
    total = _taken(table, rows[first])
    for k in range(1, sizes[0]):
        longer = int(np.searchsorted(-sizes, -k))
        if longer < FEW_RUNS:
            for run in range(longer):
                total[run] += _taken(table, rows[first[run] + k : first[run] + sizes[run]]).sum(axis=0)
            break
        total[:longer] += _taken(table, rows[first[:longer] + k])
    return total


def _moves(batches: Iterator[pa.RecordBatch], known: Vocabulary, weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Gradient steps over a task's documents: how far each feature's weights moved, and how often it was seen."""
    model = Softmax(known, weights.copy())
    squares, seen = np.full(FEATURES, 1.0, np.float32), np.zeros(FEATURES, np.int64)
    for batch in slices(batches, SLICE_ROWS):
        codes, lengths = _token_parts(batch)
        features = model.features(codes, lengths)
        for at in range(0, len(codes), BATCH):
            some = slice(at, at + BATCH)
            for prior, rows, right in model.levels(codes[some], features[:, some], model.priors):
                wrong = model.chances(prior, rows)
                wrong[np.arange(len(right)), right] -= 1
                flat = rows.ravel()
                order = np.argsort(flat.astype(np.uint16), kind="stable")
                ordered = flat[order]
                first = np.flatnonzero(np.diff(ordered, prepend=-1))
                sizes = np.diff(first, append=len(ordered))
                longest = np.argsort(-sizes, kind="stable")
                first, sizes = first[longest], sizes[longest]
                touched = ordered[first]
                slope = _sums(wrong, order % len(right), first, sizes)
                squares[touched] += np.einsum("ij,ij->i", slope, slope) / WIDTH
                slope *= (-STEP / np.sqrt(squares[touched]))[:, None]
                slope += _taken(model.weights, touched)
                model.weights[touched] = slope
                seen[touched] += sizes
    moved = np.flatnonzero(seen)
    change = (model.weights[moved] - weights[moved]).astype(np.float16)
    for at in range(0, len(moved), 4096):
        part = slice(at, at + 4096)
        values = [row.tobytes() for row in change[part]]
        yield pa.RecordBatch.from_arrays([pa.array(moved[part]), pa.array(seen[moved[part]]), pa.array(values, pa.binary())], names=["feature", "seen", "move"])


def _averaged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The average move of each feature in a partition."""
    total, seen = np.zeros((FEATURES, WIDTH), np.float32), np.zeros(FEATURES)
    for batch in batches:
        features, times = batch.column("feature").to_numpy(), batch.column("seen").to_numpy()
        moves = np.frombuffer(b"".join(batch.column("move").to_pylist()), np.float16).reshape(-1, WIDTH)
        np.add.at(total, features, moves * times[:, None].astype(np.float32))
        np.add.at(seen, features, times)
    some = np.flatnonzero(seen)
    values = [row.tobytes() for row in (total[some] / seen[some, None]).astype(np.float32)]
    yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(values, pa.binary())], names=["feature", "move"])


def trained(coded: DataFrame, known: Vocabulary, rounds: int = ROUNDS) -> np.ndarray:
    """The table of weights after one pass over the documents that aren't held out."""
    weights = np.zeros((FEATURES, WIDTH), np.float32)
    for k in range(rounds):
        part = coded.where(~F.col("held_out") & (F.pmod(F.xxhash64("row_no"), F.lit(rounds)) == k)).select("codes")
        part = part.coalesce(1 + known.tokens // rounds // TASK_TOKENS)
        moves = part.mapInArrow(lambda batches, w=weights: _moves(batches, known, w), "feature long, seen long, move binary")
        moves = moves.repartition("feature").mapInArrow(_averaged, "feature long, move binary").toPandas()
        if len(moves):
            weights[moves["feature"]] += np.frombuffer(b"".join(moves["move"]), np.float32).reshape(-1, WIDTH)
    return weights


def _scored(batches: Iterator[pa.RecordBatch], known: Vocabulary, weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Base and model scores (log10) of each text but for the counts of words that aren't listed."""
    model = Softmax(known, weights)
    counts = np.full(LISTED + GROUPS, np.nan)
    counts[: len(known.counts)] = known.counts
    base = np.nan_to_num(np.log10((counts + 0.5) / known.total))
    inside = np.zeros(LISTED + GROUPS)  # the chance of each listed word in its group
    inside[MODELLED:] = np.nan_to_num(np.log10((counts + 0.5) / model.mass.ravel()[model.places]))[MODELLED:]
    for batch in slices(batches, SLICE_ROWS):
        codes, lengths = _token_parts(batch)
        features, score = model.features(codes, lengths), inside[codes]
        for at in range(0, len(codes), BATCH):
            some = slice(at, at + BATCH)
            score[some] += model.log_chances(codes[some], features[:, some]) / np.log(10)
        first = np.cumsum(lengths) - lengths
        sums = [np.add.reduceat(x, first) for x in (base[codes], score, (codes < LISTED).astype(np.int64))]
        columns = [*(batch.column(c) for c in ("row_no", "doc_id", "held_out")), pa.array(lengths), *map(pa.array, sums)]
        yield pa.RecordBatch.from_arrays(columns, names=["row_no", "doc_id", "held_out", "n_tokens", "base", "model", "listed"])


def scores(documents: DataFrame, held_out: Column) -> DataFrame:
    """``doc_id``, ``held_out``, token counts, ``base_score`` and ``score`` of every whole text.

    The model learns from the documents where ``held_out`` is false.
    """
    ship_package(documents.sparkSession)
    text = document_text().alias("text")
    rows = documents.select(
        F.monotonically_increasing_id().alias("row_no"), F.col("doc_id").cast("long"), F.coalesce(held_out, F.lit(False)).alias("held_out"), text
    )
    counts = rows.where(~F.col("held_out")).select("text").mapInArrow(_key_counts, "key long, n long")
    counts = stored(counts.groupBy("key").agg(F.sum("n").alias("n")), "word_counts")
    known = vocabulary(counts)
    coded = stored(
        rows.mapInArrow(lambda batches: _coded(batches, known), "row_no long, doc_id long, held_out boolean, codes array<int>, rare array<long>"),
        "coded",
    )
    weights = trained(coded, known)
    scored = coded.select("row_no", "doc_id", "held_out", "codes").mapInArrow(
        lambda batches: _scored(batches, known, weights),
        "row_no long, doc_id long, held_out boolean, n_tokens long, base double, model double, listed long",
    )
    masses = F.split(F.lit(" ".join(map(str, known.group_mass.tolist()))), " ").cast("array<double>")
    mass = F.get(masses, F.pmod("key", F.lit(GROUPS)).cast("int"))
    rare = coded.select("row_no", F.explode("rare").alias("key")).join(counts, "key", "left")
    n = F.coalesce("n", F.lit(0)) + 0.5
    rare = rare.groupBy("row_no").agg(
        F.sum(F.log10(n / known.total)).alias("rare_base"), F.sum(F.log10(n / mass)).alias("rare_model"), F.count("n").alias("rare_known")
    )
    none = F.lit(0)
    return scored.join(rare, "row_no", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("listed") + F.coalesce("rare_known", none)).alias("n_known"),
        F.lit(known.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", none)).alias("base_score"),
        (F.col("model") + F.coalesce("rare_model", none)).alias("score"),
    )


def corpus_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents by a model that learns from four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return scores(Tables(spark, folder).read("documents"), held_out)
