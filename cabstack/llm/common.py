"""Shared helpers: staged tables, bounded text slices and vectorised word hashes."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstack.session import checkpoint_root

#: What separates words: blank, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\x0c\r"

#: Tasks work through an Arrow batch in slices of about this many bytes of text.
SLICE_BYTES = 1_000_000
#: Arrow batches between Spark and Python hold at most this many bytes, however long the texts are.
BATCH_BYTES = 8_000_000

_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"

#: Fixed odd multiplier of the polynomial word hash, and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared checkpoint folder and read it back.

    Later jobs start from the written files, so a lost executor costs at most the tasks
    it was running.
    """
    path = f"{checkpoint_root(df.sparkSession)}/corpus/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_bucket(column: str | Column, n: int) -> Column:
    """CRC-32 of an id's text modulo ``n``: a stable split into folds."""
    return F.pmod(F.crc32(F.col(column).cast("string") if isinstance(column, str) else column), F.lit(n))


def bound_batches(spark: SparkSession) -> None:
    """Lower the session's limit on the bytes of an Arrow batch to ``BATCH_BYTES``; it stays so,
    since plans read the limit when they run."""
    size = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get(_BATCH_LIMIT))
    if not 0 < size <= BATCH_BYTES:
        spark.conf.set(_BATCH_LIMIT, f"{BATCH_BYTES}b")


def map_slices(df: DataFrame, make: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch]],
               schema: str, text: str = "text") -> DataFrame:
    """Run a function over every Arrow batch of ``df``, in slices of bounded text size.

    ``make`` runs once a task and returns the function; it is the place to load models.
    """
    bound_batches(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        handle = make()
        for batch in batches:
            for part in slices(batch, text):
                yield handle(part)
        pa.default_memory_pool().release_unused()  # the process lives on for later tasks
    return df.mapInArrow(run, schema)


def slices(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False),
                     dtype=np.int64)
    lo = 0
    while lo < batch.num_rows:
        before = size[lo - 1] if lo else 0
        hi = max(lo + 1, int(np.searchsorted(size, before + SLICE_BYTES, "right")))
        yield batch.slice(lo, hi - lo)
        lo = hi


def as_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a text column; null reads as empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def separators(letters_only: bool) -> np.ndarray:
    """Which byte values end a word: white space, or everything but letters and digits."""
    table = np.zeros(256, bool)
    if letters_only:
        table[:128] = [not chr(c).isalnum() for c in range(128)]
    else:
        table[[ord(c) for c in BLANKS]] = True
    return table


class Words:
    """All words of many texts in flat arrays: text number, byte span and 64-bit hash.

    Spans count from the start of their text. Hashes are polynomial sums over the bytes,
    taken for all words at once from running sums; A-Z count as a-z.
    """

    def __init__(self, texts: list[bytes], letters_only: bool = False):
        data = np.frombuffer(b" ".join([*texts, b""]).lower(), np.uint8)
        starts = np.zeros(len(texts) + 1, np.int64)
        np.cumsum([len(t) + 1 for t in texts], out=starts[1:])
        inside = np.concatenate([[False], ~separators(letters_only)[data], [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        begin, end = edges[::2], edges[1::2]
        self.n_texts = len(texts)
        self.text = np.searchsorted(starts, begin, "right") - 1
        self.hash = _hashes(data, begin, end)
        self.start, self.end = begin - starts[self.text], end - starts[self.text]

    def pairs(self, gap: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Text numbers and hashes of word pairs ``gap`` words apart."""
        a, b = self.hash[:-gap], self.hash[gap:]
        same = self.text[:-gap] == self.text[gap:]
        return self.text[:-gap][same], mix(a * np.uint64(2 * gap + 1) + (b ^ np.uint64(gap)) * np.uint64(_BASE))[same]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


@lru_cache(maxsize=2)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def _hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray, step: int = 1 << 19) -> np.ndarray:
    out = np.empty(len(begin), np.uint64)
    up = down = np.empty(0, np.uint64)
    lo = 0
    while lo < len(begin):
        hi = max(lo + 1, int(np.searchsorted(end, begin[lo] + step, "right")))
        first, size = begin[lo], int(end[hi - 1] - begin[lo])
        if len(up) <= size:
            up, down = _powers(_BASE, max(step, size) + 1), _powers(_INVERSE, max(step, size) + 1)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum((data[first:first + size].astype(np.uint64) + np.uint64(1)) * up[:size], out=sums[1:])
        a, b = begin[lo:hi] - first, end[lo:hi] - first
        out[lo:hi] = mix((sums[b] - sums[a]) * down[a])
        lo = hi
    return out
