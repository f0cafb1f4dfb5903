"""Exact token counts of texts of any length.

A huge document is never encoded in one go. It is cut into chunks that overlap, and
each is encoded by itself, with the offset at which every token ends. A chunk may
start or stop in the middle of a word, so its edges are wrong. But where a token of
both chunks ends between a word and white space, a tokenizer that splits there goes on
alike in both: the counts are spliced at the first such place. If an overlap holds
none (one very long word), it is widened until it does or the text ends.

Null and empty texts have no tokens. Special strings inside a text count as the
tokenizer reads them by default. Repeated rows are counted each, and a table without
rows gives none. Only ``doc_id`` and ``text`` are read, whatever other columns there are.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlens.llm.common import document_text
from coverlens.session import ship_package
from coverlens.sources.tables import Tables

CHUNK, OVERLAP = 16_384, 256  # characters
SLICE_ROWS = 200  # texts encoded at a time

# The last character of a word before white space. \x1c to \x1f are white space to Python but not to tokenizers.
WORD_END = re.compile(r"[\S\x1c-\x1f](?=[^\S\x1c-\x1f])")

_counters: dict[str, "TokenCounter"] = {}


class TokenCounter:
    def __init__(self, path: str, chunk: int = CHUNK, overlap: int = OVERLAP):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        self.tokenizer, self.chunk, self.overlap = Tokenizer.from_file(path), chunk, overlap

    def counts(self, texts: list[str]) -> list[int]:
        """Tokens of each whole text."""
        long = self.chunk + self.overlap
        short = iter(self.tokenizer.encode_batch_fast([t for t in texts if len(t) <= long], add_special_tokens=False))
        return [len(next(short)) if len(t) <= long else self._spliced(t) for t in texts]

    def _ends(self, text: str, start: int, stop: int) -> np.ndarray:
        """Where in the text each token of a chunk ends."""
        offsets = self.tokenizer.encode(text[start:stop], add_special_tokens=False).offsets
        return start + np.array([end for _, end in offsets], np.int64)

    def _spliced(self, text: str) -> int:
        total, start, stop = 0, 0, self.chunk + self.overlap
        since = 0  # tokens up to here are in the total
        ends = self._ends(text, start, stop)
        while stop < len(text):
            following = stop - self.overlap
            next_ends = self._ends(text, following, stop + self.chunk)
            place = _common_end(text, following, stop, ends, next_ends)
            while place is None and stop < len(text):
                stop += stop - following
                ends, next_ends = self._ends(text, start, stop), self._ends(text, following, stop + self.chunk)
                place = _common_end(text, following, stop, ends, next_ends)
            if place is None:
                break
            total += int(((ends > since) & (ends <= place)).sum())
            since, start, stop, ends = place, following, stop + self.chunk, next_ends
        return total + int((ends > since).sum())


def _common_end(text: str, start: int, stop: int, ends: np.ndarray, next_ends: np.ndarray) -> int | None:
    """The first end of a word in an overlap at which a token of both chunks ends."""
    both = set(ends[ends > start].tolist()).intersection(next_ends[next_ends < stop].tolist())
    return next((m.end() for m in WORD_END.finditer(text, start, stop) if m.end() in both), None)


def counter(path: str) -> TokenCounter:
    """The counter for a tokenizer file, kept by this Python worker."""
    if path not in _counters:
        _counters[path] = TokenCounter(path)
    return _counters[path]


def _counted(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE_ROWS):
            part = batch.slice(at, SLICE_ROWS)
            counts = pa.array(counter(tokenizer).counts(part.column("text").to_pylist()), pa.int64())
            columns = [part.column("doc_id"), part.column("n_bytes"), counts]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_bytes", "n_tokens"])


def token_counts(documents: DataFrame, tokenizer: str, limit: int) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` of every whole text."""
    ship_package(documents.sparkSession)
    text = document_text()
    rows = documents.select(F.col("doc_id").cast("long"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    counted = rows.mapInArrow(lambda batches: _counted(batches, tokenizer), "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def corpus_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents under the byte tokenizer in the folder ``TOKENIZER_DIR``, against 512 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts(Tables(spark, folder).read("documents"), tokenizer, 512)
