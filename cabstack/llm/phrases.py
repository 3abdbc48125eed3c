"""Mine collocations: words that follow one another far more often than their parts suggest.

Phrases are counted by dynamic itemset counting. The texts lie in a few shards that are scanned
in turn, over and over. Single words are counted from the first scan on. As soon as both parts
of a longer phrase (all but its last word, all but its first) have been met often enough, its
own counting begins with the next scan, and ends when it has seen each shard once. So phrases of
all lengths are counted side by side, and those with a rare part never are.

The running counts are kept in a table of counters of fixed size, indexed by hash. Phrases that
share a counter can only seem more frequent than they are, so none is missed. One more scan
takes the exact counts of those whose counter says that they are frequent.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from cabstack.llm.common import as_bytes, bound_batches, mix, stage

#: Shards of the corpus; a phrase begins with one of them and ends after as many scans.
SHARDS = 4
#: Entries of the table of counters (a power of two).
ENTRIES = 1 << 25
#: Counters travel in blocks of this many.
BLOCK = 1 << 12
#: Scan in which an entry was met often enough, if it never was.
NEVER = 255

#: Characters that end a piece of text; no phrase goes beyond them.
PIECE_ENDS = ".,;:!?\n\x0b\x0c\r"
WORD_ENDS = " \t"


class Pieces:
    """The words of many texts as numbers, A-Z lower-cased, and where phrases may stand."""

    def __init__(self, texts: list[bytes]):
        data = np.frombuffer(b"\n".join([*texts, b""]).lower(), np.uint8)
        ends = np.zeros(256, np.int8)
        ends[[ord(c) for c in PIECE_ENDS]] = 1
        blank = ends.astype(bool)
        blank[[ord(c) for c in WORD_ENDS]] = True
        letter = ~blank[data]
        edges = np.flatnonzero(np.diff(np.concatenate([[False], letter, [False]])))
        begin, size = edges[::2], edges[1::2] - edges[::2]
        piece = np.cumsum(ends[data], dtype=np.int32)[begin]
        #: whether word i + 1 follows word i in the same piece
        self.joined = piece[1:] == piece[:-1]
        offsets = np.concatenate([[0], np.cumsum(size)]).astype(np.int64)
        words = pa.Array.from_buffers(pa.large_string(), len(begin), [None, pa.py_buffer(offsets), pa.py_buffer(data[letter])])
        encoded = words.dictionary_encode()
        self.words, self.code = encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)


def _entries(key: np.ndarray, reached: np.ndarray) -> np.ndarray:
    return (key & np.uint64(len(reached) - 1)).astype(np.int32)


def _due_phrases(texts: list[bytes], lang: str, reached: np.ndarray, scan: int, longest: int):
    """The distinct phrases counted in this scan, as (number of words, entries, counts, function giving their strings).

    In a scan after the last cycle, these are the phrases whose entry was reached, and the number of all words as size 0.
    """
    pieces = Pieces(texts)
    words, code = pieces.words, pieces.code
    if not len(code):
        return
    last_scan = scan >= longest * SHARDS
    seed = np.uint64(pd.util.hash_array(np.array([lang], object))[0])
    word_key = mix(pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False) ^ seed)
    # distinct phrases of the present length: key, strings and the scan in which they were met often enough
    key, when, n = word_key, reached[_entries(word_key, reached)].astype(np.int16), np.bincount(code, minlength=len(words))

    def text(chosen):
        return words.take(pa.array(chosen))

    if last_scan:
        yield 0, None, np.array([len(code)]), lambda: pa.array([""])
    if last_scan or scan < SHARDS:
        due = np.flatnonzero(when < NEVER) if last_scan else np.arange(len(words))
        yield 1, _entries(key, reached)[due], n[due], lambda: words.take(pa.array(due))
    at, phrase = np.arange(len(code)), code  # where phrases begin, and which
    for size in range(2, longest + 1):
        # both parts must be there: the phrase that begins here and the one that begins a word later
        second = np.minimum(np.searchsorted(at, at + 1), len(at) - 1)
        whole = at[second] == at + 1
        whole[whole] = pieces.joined[at[whole] + size - 2]
        start = np.maximum(when[phrase], when[phrase[second]]) + 1
        begun = whole & (start <= min(scan, NEVER))
        if not begun.any():
            return
        head, last, start, at = phrase[begun], code[at[begun] + size - 1], start[begun], at[begun]
        _, first, phrase, n = np.unique(head * len(words) + last, return_index=True, return_inverse=True, return_counts=True)
        head, last, start = head[first], last[first], start[first]

        def text(chosen, shorter=text, head=head, last=last):
            return pc.binary_join_element_wise(shorter(head[chosen]), words.take(pa.array(last[chosen])), pa.scalar(" ", pa.large_string()))

        key = mix(key[head] * np.uint64(0x9E3779B97F4A7C15) + word_key[last])
        own = reached[_entries(key, reached)]
        when = np.maximum(own, start)
        due = np.flatnonzero(own < NEVER if last_scan else scan < start + SHARDS)  # the others have completed their cycle
        yield size, _entries(key, reached)[due], n[due], lambda text=text, due=due: text(due)


def count_phrases(docs: DataFrame, longest: int = 3, least: int = 10, entries: int = ENTRIES) -> DataFrame:
    """``lang``, ``size`` (words), ``phrase`` and ``n`` of all phrases met at least ``least`` times.

    Phrases of up to ``longest`` words lie within one piece of text; overlapping occurrences
    all count. ``entries`` (a power of two) sizes the table of counters; larger corpora gain from a larger
    one. The texts are read once for every scan and so should come from a stored table. Null languages are
    counted as ``und``. A row of size 0 gives each language's number of words.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    shard = F.pmod(F.xxhash64("lang", "text"), F.lit(SHARDS))
    met, reached = np.zeros(entries, np.min_scalar_type(least)), np.full(entries, NEVER, np.uint8)
    scan, end = 0, SHARDS
    while scan < end:
        shared = spark.sparkContext.broadcast(zlib.compress(reached.tobytes(), 1))  # most entries are alike
        for block, counts in _scan(texts.where(shard == scan % SHARDS), shared, scan, longest, least).collect():  # at most the table
            add_counts(met, np.arange(block * BLOCK, min(entries, (block + 1) * BLOCK)), np.frombuffer(zlib.decompress(counts), met.dtype), least)
        shared.unpersist()
        late = (met == least) & (reached == NEVER)
        reached[late] = scan
        if late.any():  # longer phrases may begin, one length after the other
            end = min(longest * SHARDS, scan + longest - 1 + SHARDS)
        scan += 1
    total = _exact_counts(texts, reached, longest).groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"))
    return stage(total.where((F.col("n") >= least) | (F.col("size") == 0)), "phrases")


def add_counts(met: np.ndarray, entry: np.ndarray, n: np.ndarray, least: int) -> None:
    """Add to counters that stop at ``least``; no entry may come twice."""
    met[entry] = np.minimum(met[entry] + n.astype(np.int64), least)


def _by_language(batches):
    for batch in batches:
        langs = batch.column("lang")
        for lang in pc.unique(langs).to_pylist():
            yield lang, as_bytes(batch.filter(pc.equal(langs, lang)).column("text"))


def _scan(texts: DataFrame, shared: Broadcast, scan: int, longest: int, least: int) -> DataFrame:
    """What one scan adds to the counters, as compressed blocks (``block``, ``counts``)."""
    kind = np.min_scalar_type(least)

    def count(batches):
        reached = np.frombuffer(zlib.decompress(shared.value), np.uint8)
        met = np.zeros(len(reached), kind)
        for lang, part in _by_language(batches):
            for _, entry, n, _ in _due_phrases(part, lang, reached, scan, longest):
                one, at = np.unique(entry, return_inverse=True)
                add_counts(met, one, np.bincount(at, n, len(one)), least)
        blocks = np.split(met, range(BLOCK, len(met), BLOCK))
        yield rows({i: b for i, b in enumerate(blocks) if b.any()})
        pa.default_memory_pool().release_unused()

    def add_up(batches):
        total = {}
        for batch in batches:
            for block, counts in zip(batch.column("block").to_pylist(), batch.column("counts").to_pylist()):
                counts = np.frombuffer(zlib.decompress(counts), kind)
                add_counts(total.setdefault(block, np.zeros(len(counts), kind)), np.arange(len(counts)), counts, least)
        yield rows(total)

    def rows(blocks):
        return pa.RecordBatch.from_arrays([pa.array(list(blocks), pa.int32()), pa.array([zlib.compress(b.tobytes(), 1) for b in blocks.values()], pa.binary())],
                                          ["block", "counts"])
    schema = "block int, counts binary"
    return texts.select("lang", "text").mapInArrow(count, schema).repartition("block").mapInArrow(add_up, schema)


def _exact_counts(texts: DataFrame, reached: np.ndarray, longest: int) -> DataFrame:
    """Counts within parts of the texts of all phrases whose entry was reached, and the number of words as size 0."""
    shared = texts.sparkSession.sparkContext.broadcast(zlib.compress(reached.tobytes(), 1))

    def count(batches):
        reached = np.frombuffer(zlib.decompress(shared.value), np.uint8)
        for lang, part in _by_language(batches):
            for size, _, n, text in _due_phrases(part, lang, reached, longest * SHARDS, longest):
                yield rows(lang, size, text(), n)
        pa.default_memory_pool().release_unused()

    def rows(lang, size, phrase, n):
        return pa.RecordBatch.from_arrays([pa.array([lang]).take(pa.array(np.zeros(len(n), np.int64))), pa.array(np.full(len(n), size, np.int32)),
                                           phrase.cast(pa.string()), pa.array(n, pa.int64())], ["lang", "size", "phrase", "n"])
    return texts.select("lang", "text").mapInArrow(count, "lang string, size int, phrase string, n long")


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, top: int = 2000, entries: int = ENTRIES) -> DataFrame:
    """The ``top`` best phrases of 2 to ``longest`` words in every language.

    Returns ``lang``, ``rank``, ``phrase``, ``a`` (occurrences), ``l`` and ``r`` (those of its two parts), ``n`` (words
    of the language) and ``score``: a million times a * a / (l * r), rounded down, for the cut into two
    parts that gives the least; of equal cuts the earliest. A phrase is left out
    if a longer one that holds it occurs at least half as often. Null and empty texts have no phrases;
    repeated rows count as often as they occur.
    """
    counts = count_phrases(docs, longest, least, entries)
    found = counts.where("size > 1")
    word = F.split("phrase", " ")
    cuts = found.select("lang", "size", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"), word.alias("w"))
    part = counts.where("size > 0").select("lang", F.col("phrase").alias("part"), F.col("n"))
    cuts = cuts.select("lang", "size", "phrase", "a", "k", F.array_join(F.slice("w", F.lit(1), F.col("k")), " ").alias("left"),
                       F.array_join(F.slice("w", F.col("k") + 1, F.col("size") - F.col("k")), " ").alias("right"))
    cuts = (cuts.join(part.toDF("lang", "left", "l"), ["lang", "left"]).join(part.toDF("lang", "right", "r"), ["lang", "right"]))
    # at most a million, since no part is rarer than the phrase; decimals of 38 digits keep the products whole
    score = F.expr("CAST(a AS DECIMAL(15, 0)) * CAST(a AS DECIMAL(15, 0)) * 1000000BD DIV (CAST(l AS DECIMAL(18, 0)) * CAST(r AS DECIMAL(18, 0)))")
    scored = (cuts.withColumn("score", score).groupBy("lang", "size", "phrase", "a")
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    inner = (found.where("size > 2").select("lang", "n", "size", word.alias("w"), F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("m"))
             .select("lang", "n", "m", "w", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("m") + 1)).alias("k"))
             .groupBy("lang", F.array_join(F.slice("w", F.col("k"), F.col("m")), " ").alias("phrase")).agg(F.max("n").alias("longer")))
    kept = scored.join(inner, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < 50 * F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(counts.where("size = 0").select("lang", "n"), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The best collocations in every language of the documents."""
    return collocations(spark.read.parquet(f"{root}/documents.parquet"))
