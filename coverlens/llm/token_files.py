"""Token ids of documents in compact binary files.

Documents are dealt by ranges of ``doc_id`` and encoded in ascending order, so the
files in name order hold the whole corpus as one stream of ids. A row of a file is
a document: its ids packed by Simple-8b, the word at which each block of 256 ids
starts, and the ids before it in its file. Only the files' totals are needed to
place a document in the stream.

Null texts are empty and have only the end id. Null doc_ids come first; equal
doc_ids are ordered by their text, so repeated rows stand together.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coverlens.llm import simple8b
from coverlens.llm.common import document_text
from coverlens.llm.shingles import text_bytes
from coverlens.session import ship_package, work_dir
from coverlens.sources.tables import Tables

FILE_SCHEMA = "file int, doc_id long, before long, n_tokens long, words binary, blocks binary"
SLICE_ROWS = 1000  # documents encoded at a time
REMEMBERED = 1_000_000  # pieces whose ids each Python worker keeps
MARK = "\x01"  # stands between pieces that are encoded in one call
TOGETHER = 100  # pieces in such a call

_SPACE = np.isin(np.arange(256), [*b" \t\n\r"])
_WHITE = np.isin(np.arange(256), [*b" \t\n\x0b\x0c\r"])
# the other white space, as the number that its last three bytes form
_WIDE_WHITE = np.array([int.from_bytes(c.encode()) for c in "\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B)))])

_encoders: dict[str, "PieceEncoder"] = {}


class PieceEncoder:
    """A tokenizer that encodes each distinct piece of text once."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        alone = self._ids([" " + MARK])[0]
        self.mark = alone[0] if len(alone) == 1 else None

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encoded(self, texts: list[str]) -> dict[str, bytes]:
        """The ids of each text. Most calls hold many texts, since a call costs more than a word."""
        together, single = [], []
        for t in texts:
            joins = self.mark is not None and t[:1] in (" ", "\n", "\t", "\r") and not t[-1].isspace() and MARK not in t
            (together if joins else single).append(t)
        found = {}
        groups = [together[at : at + TOGETHER] for at in range(0, len(together), TOGETHER)]
        for group, ids in zip(groups, self._ids([f" {MARK}".join(g) + f" {MARK}" for g in groups])):
            ends = np.flatnonzero(ids == self.mark)
            if len(ends) != len(group):  # the tokenizer has another way to the mark's id
                single += group
                continue
            data, begin = ids.tobytes(), 0
            for t, end in zip(group, (4 * ends).tolist()):
                found[t] = data[begin:end]
                begin = end + 4
        found.update(zip(single, (ids.tobytes() for ids in self._ids(single))))
        return found

    def encode(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in order, and how many each has."""
        coded = pieces.dictionary_encode()
        texts = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self.known.get, texts))
        found = self._encoded([t for t, i in zip(texts, ids) if i is None])
        ids = [i if i is not None else found[t] for t, i in zip(texts, ids)]
        if len(self.known) < REMEMBERED:
            self.known.update(found)
        taken = pa.array(ids, pa.large_binary()).take(coded.indices)
        offsets = np.frombuffer(taken.buffers()[1], np.int64)[: len(taken) + 1] // 4
        return np.frombuffer(taken.buffers()[2] or b"", np.uint32, offsets[-1]), np.diff(offsets)


def encoder(path: str) -> PieceEncoder:
    """The encoder for a tokenizer file, kept by this Python worker."""
    if path not in _encoders:
        _encoders[path] = PieceEncoder(path)
    return _encoders[path]


def pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The pieces of all texts in order, and how many each text has; an empty text is one empty piece.

    Texts are cut before white space that follows another character. Tokenizers that split at white
    space first never join text across such a place, so a piece can be encoded by itself.
    """
    data, offsets = text_bytes(texts)
    cut = _SPACE[data]
    cut[1:] &= ~_WHITE[data[:-1]]
    cut[offsets[:-1][offsets[:-1] < len(data)]] = False
    cuts = np.flatnonzero(cut)
    wide = cuts[data[cuts - 1] >= 0x80]  # after a character of two bytes or more
    two = data[wide - 2].astype(np.int64) << 8 | data[wide - 1]
    three = data[np.maximum(wide - 3, 0)].astype(np.int64) << 16 | two
    cut[wide[np.isin(two, _WIDE_WHITE) | np.isin(three, _WIDE_WHITE)]] = False
    cuts = np.flatnonzero(cut)
    starts = np.sort(np.concatenate([offsets[:-1], cuts, offsets[-1:]]), kind="stable")
    found = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(data))
    return found, np.diff(np.searchsorted(cuts, offsets)) + 1


def _encoded(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    file, before = TaskContext.get().partitionId(), 0
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE_ROWS):
            part = batch.slice(at, SLICE_ROWS)
            found, n_pieces = pieces(part.column("text"))
            ids, counts = encoder(tokenizer).encode(found)
            ends = np.cumsum(counts)[np.cumsum(n_pieces) - 1]  # every text has a piece
            ids = np.insert(ids, ends, end_id)
            lengths = np.diff(ends, prepend=0) + 1
            words, n_words, blocks, n_blocks = simple8b.encode(ids, lengths)
            starts = before + np.cumsum(lengths) - lengths
            before += int(lengths.sum())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(part.num_rows, file, np.int32)),
                    part.column("doc_id"),
                    pa.array(starts),
                    pa.array(lengths),
                    _binaries(words.astype("<u8"), n_words),
                    _binaries(blocks.astype("<u4"), n_blocks),
                ],
                names=["file", "doc_id", "before", "n_tokens", "words", "blocks"],
            )


def _binaries(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """One binary value for each run of ``counts`` values."""
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32) * values.itemsize
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())])


def write_tokens(documents: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encodes every whole text, appends ``end_id`` to each, and writes the files to the new folder ``path``."""
    ship_package(documents.sparkSession)
    rows = documents.select(F.col("doc_id").cast("long"), document_text().alias("text"))
    rows = rows.withColumn("tie", F.xxhash64("text"))
    rows = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text")
    rows.mapInArrow(lambda batches: _encoded(batches, tokenizer, end_id), FILE_SCHEMA).write.option("compression", "zstd").parquet(path)


def _decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE_ROWS):
            part = batch.slice(at, SLICE_ROWS)
            words = np.frombuffer(b"".join(part.column("words").to_pylist()), "<u8")
            ids = _binaries(simple8b.decode(words).astype("<u4"), part.column("n_tokens").to_numpy())
            columns = [part.column(c) for c in ("file", "doc_id", "before", "n_tokens")]
            yield pa.RecordBatch.from_arrays([*columns, ids], names=["file", "doc_id", "before", "n_tokens", "ids"])


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, and ``ids`` as 32-bit integers, lowest byte first."""
    ship_package(spark)
    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    totals = files.groupBy("file").agg(F.max(F.col("before") + F.col("n_tokens")).alias("total"))  # a row for each file
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("file", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset"))
    rows = files.mapInArrow(_decoded, "file int, doc_id long, before long, n_tokens long, ids binary")
    # one small row for each file, so that the ids aren't shuffled
    return rows.join(F.broadcast(totals), "file").select("doc_id", (F.col("offset") + F.col("before")).alias("start"), "n_tokens", "ids")


def token_digests(documents: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Place, length and checksum of each document's ids, from files written anew."""
    path = work_dir(documents.sparkSession, "tokens")
    write_tokens(documents, path, tokenizer, end_id)
    return read_tokens(documents.sparkSession, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def encoded_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of all documents' ids under the word tokenizer in the folder ``TOKENIZER_DIR``, ended by id 1."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_digests(Tables(spark, folder).read("documents"), tokenizer, 1)
