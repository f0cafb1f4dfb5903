"""Words, smaller batches and streamed groups, shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are the runs of characters other than these: space and \x09 to \x0D.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def document_text(name: str = "text") -> Column:
    """The whole text; a null text reads as an empty one."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def words(text: Column) -> Column:
    """The words of a text in order; none for an empty text."""
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \\t-\\r]+"))


def word_count(text: Column) -> Column:
    """How many words a text has, without building them all."""
    spaced = F.regexp_count(text, F.lit("[^ \\t-\\r]+"))
    return F.coalesce(spaced, F.lit(0)).cast("long")


def slices(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, for steps whose arrays are much larger than the rows."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def runs_of_rows(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables of whole groups from batches sorted by ``key``.

    Rows of a key that ends a batch wait for the next one, so a table holds one
    batch and at most one unfinished group.
    """
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows == 0:
            continue
        values = batch.column(batch.schema.get_field_index(key))
        last, start = values[-1], batch.num_rows - 1
        while start > 0 and values[start - 1] == last:
            start -= 1
        if start == 0 and waiting and waiting[-1].column(batch.schema.get_field_index(key))[-1] == last:
            waiting.append(batch)
            continue
        if start > 0 or waiting:
            yield pa.Table.from_batches([*waiting, batch.slice(0, start)])
        waiting = [batch.slice(start)]
    if waiting:
        yield pa.Table.from_batches(waiting)
