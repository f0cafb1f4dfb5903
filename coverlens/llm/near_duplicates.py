"""Similarity join of documents on their word shingles.

Two documents are linked when the Jaccard similarity of their sets of five-word
shingles is at least 0.8. MinHash signatures cut into bands bring similar
documents together: the rows in a band and the number of bands follow from the
recall wanted at the threshold. Documents that share a band are then compared on
their full sets, so every link is exact.

Copies are collapsed before the search. Documents that always meet each other are
compared once, not once a band. A band shared by very many documents is cut into
blocks whose pairs are compared in separate tasks; links are counted there, not
written out as pairs. Each document's links and the smallest document of its
class (all that are linked, also through others) are what is returned.

Texts without words are linked with nothing, also when null. Shorter texts than
five words have one shingle, all their words. Repeated rows are copies of each
other. Ids may be null or repeated: rows are told apart by a number of their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlens.llm.common import runs_of_rows
from coverlens.llm.shingles import mixed, shingle_hashes, word_hashes
from coverlens.operators.components import component_roots
from coverlens.session import ship_package, stored
from coverlens.sources.tables import Tables

SHINGLE = 5
SIMILARITY = 0.8
RECALL = 0.999  # of pairs exactly at the threshold; more alike, more surely found
HASHES = 100  # at most so many in a signature
BLOCK_ROWS, BLOCK_WORDS = 1000, 4_000_000
SLICE_ROWS = 500  # texts hashed at a time


def bands_for(similarity: float, recall: float, hashes: int) -> tuple[int, int]:
    """Number of bands and rows in each: the most selective that reach ``recall`` with at most ``hashes``."""
    for rows in range(hashes, 0, -1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))
        if bands * rows <= hashes:
            return bands, rows
    raise ValueError(f"{hashes} hashes don't reach a recall of {recall}")


def _band_hashes(shingles: np.ndarray, first: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One row of band hashes for each text; every text has a shingle."""
    out = np.zeros((len(first) - 1, bands), np.uint64)
    factors = mixed(np.arange(bands * rows, dtype=np.uint64), 2) | np.uint64(1)
    for k in range(bands * rows):
        least = np.minimum.reduceat(shingles * factors[k], first[:-1])
        out[:, k // rows] = mixed(out[:, k // rows] + least, 3 + k // rows)
    return out


def fingerprints(batches: Iterator[pa.RecordBatch], bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    """``row_no``, digest of the word sequence, number of words and band hashes of each text with words."""
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE_ROWS):
            part = batch.slice(at, SLICE_ROWS)
            hashes, first = word_hashes(part.column("text"))
            full = np.flatnonzero(np.diff(first))
            if not len(full):
                continue
            place = np.arange(len(hashes)) - np.repeat(first[:-1], np.diff(first))
            digests = [np.add.reduceat(mixed(hashes + mixed(place.astype(np.uint64)), k), first[full]) for k in (7, 8)]
            shingles, starts = shingle_hashes(hashes, first, SHINGLE)
            found = _band_hashes(shingles, np.append(starts[full], len(shingles)), bands, rows)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("row_no").take(pa.array(full)),
                    *[pa.array(d.view(np.int64)) for d in digests],
                    pa.array(np.diff(first)[full]),
                    pa.ListArray.from_arrays(np.arange(0, found.size + 1, bands, np.int32), found.view(np.int64).ravel()),
                ],
                names=["row_no", "digest_a", "digest_b", "n_words", "bands"],
            )


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Number of shared elements of each pair of sets."""
    ids, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, ids, times = np.unique(ids, return_inverse=True, return_counts=True)
    shared = times > 1
    number = np.cumsum(shared) - 1
    keep = shared[ids]
    ids, owner = number[ids[keep]], owner[keep]
    order = np.argsort(ids, kind="stable")
    ids, owner = ids[order], owner[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for low in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(ids, [low, low + width])
        there = np.zeros((len(sets), min(width, int(shared.sum()) - low)), np.float32)
        there[owner[a:b], ids[a:b] - low] = 1
        total += there @ there.T
    return total


def _smallest_linked(linked: np.ndarray, names: np.ndarray) -> np.ndarray:
    """For each row, the least name among all rows it is linked with, also through others."""
    while True:
        near = np.minimum(names, np.where(linked, names, np.iinfo(np.int64).max).min(axis=1))
        if (near == names).all():
            return names
        names = near


def compared(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """For each group of documents that met: ``row_no``, documents it is linked with, and the least of these.

    A pair that meets in several bands counts in the first of them only.
    """
    for table in runs_of_rows(batches, "meeting"):
        meeting = table.column("meeting").to_numpy()
        edges = np.flatnonzero(np.diff(meeting, prepend=meeting[0] - 1 if len(meeting) else 0, append=meeting[-1] - 1))
        edges = np.append(edges[edges < len(meeting)], len(meeting))
        found = [_links(table.slice(a, b - a), similarity) for a, b in zip(edges[:-1], edges[1:])]
        found = np.concatenate(found, axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], names=["row_no", "n_links", "least"])


def _links(group: pa.Table, similarity: float) -> np.ndarray:
    rows, copies, side = (group.column(c).to_numpy() for c in ("row_no", "copies", "side"))
    across = group.column("across")[0].as_py()  # only pairs of one block with the other
    shingles, first = shingle_hashes(*word_hashes(group.column("text").combine_chunks()), SHINGLE)
    sets = [np.unique(shingles[a:b]) for a, b in zip(first[:-1], first[1:])]
    sizes = np.array([len(s) for s in sets], np.float32)
    both = _overlaps(sets)
    linked = both * (1 + similarity) >= similarity * (sizes[:, None] + sizes) - 1e-3
    np.fill_diagonal(linked, False)
    if across:
        linked &= side[:, None] != side
    bands = group.column("bands").combine_chunks().values.to_numpy().reshape(len(rows), -1)
    for earlier in bands.T[: group.column("band")[0].as_py()]:
        linked &= earlier[:, None] != earlier
    return np.stack([rows, linked @ copies, _smallest_linked(linked, rows)])


def numbered(documents: DataFrame, carry: Sequence[str]) -> DataFrame:
    """``row_no`` and the ``carry`` columns under ``row``, stored so that numbers stay as they are."""
    return stored(documents.select(F.monotonically_increasing_id().alias("row_no"), F.struct(*carry).alias("row")), "documents")


def classes(rows: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """``row_no``, ``least`` (smallest row number of its class) and ``n_links`` of each row with words."""
    ship_package(rows.sparkSession)
    bands, height = bands_for(similarity, recall, HASHES)
    texts = rows.select("row_no", F.coalesce("row.text", F.lit("")).alias("text"))
    prints = stored(
        texts.mapInArrow(
            lambda batches: fingerprints(batches, bands, height),
            "row_no long, digest_a long, digest_b long, n_words long, bands array<long>",
        ),
        "fingerprints",
    )
    digest = ["digest_a", "digest_b"]
    chosen = F.min(F.struct("row_no", "n_words", "bands")).alias("one")
    distinct = stored(prints.groupBy(*digest).agg(chosen, F.count("*").alias("copies")).select(*digest, "one.*", "copies"), "distinct")

    members = distinct.select("row_no", "n_words", F.posexplode("bands").alias("band", "hash"))
    met = members.groupBy("band", "hash").agg(
        F.count("*").alias("n"), F.sum("n_words").alias("words"), F.sum(F.xxhash64("row_no").cast("decimal(38,0)")).alias("who")
    )
    met = met.where("n > 1").groupBy("n", "words", "who").agg(F.min(F.struct("band", "hash")).alias("first"))
    blocks = F.greatest(F.ceil(F.col("n") / BLOCK_ROWS), F.ceil(F.col("words") / BLOCK_WORDS)).cast("int")
    met = met.select("first.*", blocks.alias("blocks"))
    side = F.pmod(F.xxhash64("row_no"), F.col("blocks")).cast("int")
    dealt = members.join(met, ["band", "hash"]).select("row_no", "band", "hash", side.alias("side"), "blocks")
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    meeting = F.xxhash64("band", "hash", F.least("side", "other"), F.greatest("side", "other"))
    dealt = dealt.select("row_no", "band", "side", (F.col("side") != F.col("other")).alias("across"), meeting.alias("meeting"))
    together = dealt.join(distinct.select("row_no", "bands", "copies"), "row_no").join(texts, "row_no")
    links = stored(
        together.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(
            lambda batches: compared(batches, similarity), "row_no long, n_links long, least long"
        ),
        "links",
    )

    roots = component_roots(links.select("row_no", "least"))
    counted = links.groupBy("row_no").agg(F.sum("n_links").alias("n_links"))
    known = distinct.join(counted, "row_no", "left").join(roots.withColumnRenamed("node", "row_no"), "row_no", "left")
    known = known.select(
        *digest, F.coalesce("root", "row_no").alias("least"), (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    return prints.select("row_no", *digest).join(known, digest).select("row_no", "least", "n_links")


def one_of_each_class(documents: DataFrame) -> DataFrame:
    """The documents without near copies: of each class the first row stays, and every text without words."""
    rows = numbered(documents, documents.columns)
    others = classes(rows).where("row_no <> least").select("row_no")
    return rows.join(others, "row_no", "left_anti").select("row.*")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its class, named by the class's smallest id, and how many documents it is linked with."""
    rows = numbered(Tables(spark, folder).read("documents"), ["doc_id", "text"])
    found = rows.select("row_no", "row.doc_id").join(classes(rows), "row_no", "left")
    found = found.withColumn("least", F.coalesce("least", "row_no"))
    names = found.groupBy("least").agg(F.min("doc_id").alias("class_id"))
    return found.join(names, "least").select("doc_id", "class_id", F.coalesce("n_links", F.lit(0)).alias("n_links"))
