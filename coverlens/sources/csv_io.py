"""Headered CSV folders, written and read back without altering values.

The dialect: UTF-8, a header row, fields quoted when needed with a double
quote doubled inside a field, line breaks allowed inside quoted fields, no
trimming and no type inference. Columns are bound by header name, never by
position, so a reordered file still reads correctly. An empty field and an
empty string both read back as null.

CSV with embedded line breaks cannot be split, so it is an exchange format
here; intermediate tables stay in Parquet.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}


def write_csv_table(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df`` as a headered CSV folder."""
    writer = df.write.mode("overwrite").options(**_DIALECT).option("emptyValue", "")
    writer.csv(path)


def read_csv_table(
    spark: SparkSession, path: str, types: Mapping[str, str] | None = None
) -> DataFrame:
    """Read a headered CSV folder with every column as text.

    ``types`` casts named columns (for example ``{"run_id": "bigint"}``).
    Values such as ``007``, ``NA``, ``null`` and a single space stay as
    written; empty values become null.
    """
    raw = (
        spark.read.options(**_DIALECT)
        .option("multiLine", "true")
        .option("inferSchema", "false")
        .option("mode", "FAILFAST")
        .csv(path)
    )
    types = dict(types or {})
    columns = []
    for name in raw.columns:
        c = F.when(F.col(f"`{name}`") != "", F.col(f"`{name}`"))
        if name in types:
            c = c.cast(types[name])
        columns.append(c.alias(name))
    return raw.select(*columns)
