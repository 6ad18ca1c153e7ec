"""Helpers shared by the corpus operators: whole rows carried beside computed columns, and word splitting."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

ROW = "_row"

# Letters A-Z are lower-cased, digits and bytes of non-ASCII characters stay, everything else parts words.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text: runs of letters, digits and non-ASCII characters, A-Z lower-cased."""
    return text.translate(WORD_BYTES).split() if text else []


def send_few_rows(spark: SparkSession, rows: int = 1000) -> None:
    """Let Python functions get few rows at a time in this session: texts can be long, and a batch is held
    several times over while it is sent."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)


@contextmanager
def few_rows(spark: SparkSession, rows: int = 500) -> Iterator[None]:
    """The same for the jobs that run inside this block only."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, rows)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def packed(df: DataFrame) -> DataFrame:
    """The input rows as one struct column, so computed columns never clash with theirs."""
    return df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias(ROW))


def field(name: str) -> Column:
    """A column of the packed input row."""
    return F.col(f"{ROW}.`{name}`")


def unpacked(df: DataFrame, computed: dict[str, Column]) -> DataFrame:
    """The input rows again, with the computed columns; a computed column replaces one of the same name."""
    names = df.schema[ROW].dataType.names
    new = {c.lower() for c in computed}
    kept = [field(c).alias(c) for c in names if c.lower() not in new]
    return df.select(*kept, *[v.alias(k) for k, v in computed.items()])


def whole_groups(frames: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Regroup the batches of a partition sorted by a number so that no group is cut in two."""
    rest = None
    for frame in frames:
        frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
        if len(frame):
            keys = frame[key].to_numpy()
            cut = int(keys.searchsorted(keys[-1]))
            if cut:
                yield frame.iloc[:cut]
            rest = frame.iloc[cut:]
    if rest is not None and len(rest):
        yield rest
