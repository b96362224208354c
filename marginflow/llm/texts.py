"""Arrow batches of texts in slices of bounded size, and tables kept between steps."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from marginflow.sources.tables import scratch_dir

#: Text bytes that a task works on at once; a longer text makes a slice of its own.
SLICE_BYTES = 2 << 20


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Cut batches into slices of about ``limit`` text bytes; yields each with its texts, null as empty."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths, dtype=np.int64)
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            part = batch.slice(start, stop - start)
            yield part, pc.fill_null(part.column(column), "")
            start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, one after another, and the bounds of each text in them."""
    large = texts.cast(pa.large_binary())
    bounds = np.frombuffer(large.buffers()[1], np.int64)[large.offset:large.offset + len(large) + 1]
    data = np.frombuffer(large.buffers()[2] or b"", np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions starts[i] .. starts[i] + lengths[i] - 1 for every i, in order."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)


def stored(df: DataFrame, purpose: str, large_rows: bool = False) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back: computed once, safe from lost executors.

    Parquet holds at least 100 rows in memory before it looks at their size.  With ``large_rows``, for rows of megabytes
    such as blocks of texts, each row is written and read by itself, however many a task has.
    """
    path = scratch_dir(df.sparkSession, purpose)
    writer = df.write.option("compression", "zstd")
    if large_rows:
        writer = writer.option("parquet.block.row.count.limit", 1)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
