"""Score texts with a byte-level context-tree model and a smoothed word model.

Each byte is coded as eight binary decisions. A decision's probability is estimated
(Krichevsky-Trofimov) in every context from no preceding byte to the last three, and the
tree of contexts is weighted recursively, so that all depths are mixed by how well they
compress the training texts. Contexts are whole bytes. Both models are Spark tables that grow with
the corpus: one row for each sequence of four bytes, and one for each word, that it holds.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstack.llm.common import Words, as_bytes, id_bucket, map_slices, slices, stage

#: The token that ends every text.
END = 0
SMOOTHING = 0.1
#: At most this many of the most frequent words, and of the most frequent cells, travel to every task; all others are joined.
MAX_FREQUENT = 1 << 20
#: The contexts of the byte model are weighted in so many groups, each with all contexts that share their last two bytes.
GROUPS = 256
#: A task that counts cells holds about this many before it passes them on.
HELD_CELLS = 1 << 20


def coded_bytes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cells of many texts (a byte after the three before it, as one number), and where each text's cells begin and end.

    A text is followed by a zero byte, which is coded too, and preceded by three that aren't.
    """
    data = np.frombuffer(b"\0\0\0".join([b"", *(t.lower() for t in texts), b""]), np.uint8).astype(np.uint32)
    size = np.array([len(t) for t in texts], np.int64)
    begin = np.concatenate([[0], np.cumsum(size[:-1] + 3)])
    return data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:], begin, begin + size + 1


def _inside(begin: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in one of the spans, none of which touch."""
    edges = np.zeros(size + 1, np.int8)
    edges[begin] = 1
    edges[end] -= 1
    return np.cumsum(edges[:-1], dtype=np.int8) > 0


def _log_gamma(n: np.ndarray, shift: float) -> np.ndarray:
    """log gamma(n + shift) for whole numbers: summed logs below 4096, Stirling's series above."""
    table = math.lgamma(shift) + np.concatenate([[0.0], np.cumsum(np.log(np.arange(4095) + shift))])
    x = np.maximum(n, 4095) + shift
    return np.where(n < 4096, table[np.minimum(n, 4095).astype(np.int64)], (x - 0.5) * np.log(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x))


def _estimate(n: np.ndarray) -> np.ndarray:
    return _log_gamma(n[..., 0], 0.5) + _log_gamma(n[..., 1], 0.5) - math.log(math.pi) - _log_gamma(n.sum(-1), 1.0)


def _mixed(own: np.ndarray, deeper: np.ndarray) -> np.ndarray:
    return np.logaddexp(own, deeper) - math.log(2)


def _chance(n: np.ndarray) -> np.ndarray:
    return (n[..., 1] + 0.5) / (n.sum(-1) + 1.0)


def _share(log_odds: np.ndarray) -> np.ndarray:
    """Of the shorter context in the mixture."""
    return 1 / (1 + np.exp(-np.clip(log_odds, -700, 700)))


def _summed(at: np.ndarray, n: np.ndarray, size: int) -> np.ndarray:
    return np.stack([np.bincount(at, n[:, bit], size) for bit in (0, 1)], -1)


class _Branches:
    """The binary decisions of some cells, in their contexts of three bytes and of two.

    A decision is numbered 0 to 254 within its byte, by the bits before it."""

    def __init__(self, item: np.ndarray, n: np.ndarray):
        item, level = item.astype(np.int64)[:, None], np.arange(8)
        byte = item & 255
        self.ones = (byte >> (7 - level)) & 1
        deep, self.at_deep = np.unique((item & ~255) | ((1 << level) - 1 + (byte >> (8 - level))), return_inverse=True)
        n = np.repeat(n, 8)
        ones = self.ones.ravel()
        self.deep = _summed(self.at_deep.ravel(), np.stack([n * (1 - ones), n * ones], -1), len(deep))
        middle, self.at_middle = np.unique(deep & 0xFFFFFF, return_inverse=True)
        self.middle = _summed(self.at_middle, self.deep, len(middle))
        self.own, self.below = _estimate(self.middle), np.bincount(self.at_middle, _estimate(self.deep), len(middle))
        self.top = middle & 0xFFFF  # the decision in its context of one byte

    def log_chances(self, fixed: np.ndarray, factor: np.ndarray) -> np.ndarray:
        """log10 probability of every cell. The shorter contexts add ``fixed`` to a decision's chance times ``factor``."""
        share = _share(self.own - self.below)
        p = (share * _chance(self.middle))[self.at_middle] + (1 - share)[self.at_middle] * _chance(self.deep)
        top = self.top[self.at_middle]
        p = (fixed[top] + factor[top] * p)[self.at_deep].reshape(self.ones.shape)
        return np.log10(np.where(self.ones == 1, p, 1 - p)).sum(1)


def context_tree(cells: DataFrame) -> DataFrame:
    """``item``, ``n`` and ``log_p``, the log10 probability of the cell's byte after the three before it, for counted cells (``item``, ``n``).

    Cells with a count of zero get their probability too. Spark tasks weight the tree, each a
    group of contexts; only sums for contexts of one byte come to the driver, at most 65,280 rows."""
    cells = cells.withColumn("part", F.pmod(F.xxhash64(F.shiftright("item", 8).bitwiseAND(0xFFFF)), F.lit(GROUPS)))

    def summary(table):
        found = _Branches(table.column("item").to_numpy(), table.column("n").to_numpy())
        top, at = np.unique(found.top, return_inverse=True)
        n = _summed(at, found.middle, len(top))
        return pa.table({"top": top, "zeros": n[:, 0], "ones": n[:, 1], "below": np.bincount(at, _mixed(found.own, found.below), len(top))})

    sums = (cells.groupBy("part").applyInArrow(summary, "top long, zeros double, ones double, below double")
            .groupBy("top").agg(*(F.sum(c).alias(c) for c in ("zeros", "ones", "below"))).toArrow())
    place, zeros, ones, seen = (sums.column(c).to_numpy() for c in ("top", "zeros", "ones", "below"))
    n, below = np.zeros((256 * 256, 2)), np.zeros(256 * 256)
    n[place], below[place] = np.stack([zeros, ones], -1), seen
    own, root = _estimate(n), n.reshape(256, 256, 2).sum(0)
    share = _share(own - below)
    root_share = np.tile(_share(_estimate(root) - _mixed(own, below).reshape(256, 256).sum(0)), 256)
    fixed = root_share * np.tile(_chance(root), 256) + (1 - root_share) * share * _chance(n)
    shared = cells.sparkSession.sparkContext.broadcast((fixed, (1 - root_share) * (1 - share)))

    def chances(table):
        item, n = table.column("item"), table.column("n")
        return pa.table({"item": item, "n": n, "log_p": _Branches(item.to_numpy(), n.to_numpy()).log_chances(*shared.value)})

    return cells.groupBy("part").applyInArrow(chances, "item long, n long, log_p double")


def corpus_counts(docs: DataFrame) -> DataFrame:
    """``what`` (word or byte), ``item`` and ``n`` over the texts that are ``learnt``, each followed by one end token.

    Cells that only other texts hold are listed with a count of zero."""
    def count(batches):
        held, size = [], 0
        for part in (part for batch in batches for part in slices(batch, "text")):
            texts, learnt = as_bytes(part.column("text")), part.column("learnt").to_numpy(zero_copy_only=False)
            coded, begin, end = coded_bytes(texts)
            for some, times in ((learnt, 1), (~learnt, 0)):
                cell, n = np.unique(coded[_inside(begin[some], end[some], len(coded))], return_counts=True)
                held.append((cell, n * times))
                size += len(cell)
            if size > HELD_CELLS:
                yield rows("byte", *merged(held))
                held, size = [], 0
            if learnt.any():
                word, n = np.unique(Words([t for t, known in zip(texts, learnt) if known]).hash, return_counts=True)
                yield rows("word", np.append(word.view(np.int64), END), np.append(n, learnt.sum()))
        if held:
            yield rows("byte", *merged(held))

    def merged(held):
        item, at = np.unique(np.concatenate([cell for cell, _ in held]), return_inverse=True)
        return item, np.bincount(at, np.concatenate([n for _, n in held]), len(item)).astype(np.int64)

    def rows(what, item, n):
        return pa.RecordBatch.from_arrays([pa.array([what] * len(item), pa.string()), pa.array(item.astype(np.int64)), pa.array(n, pa.int64())],
                                          ["what", "item", "n"])

    return docs.select("text", "learnt").mapInArrow(count, "what string, item long, n long").groupBy("what", "item").agg(F.sum("n").alias("n"))


def _by_frequency(table: DataFrame, value: str) -> tuple[np.ndarray, np.ndarray, DataFrame]:
    """Items and values of the most frequent rows, in the order of items, and a table of the other rows.

    The frequent ones reach the lowest power of the fourth root of 2 that at most ``MAX_FREQUENT`` rows reach."""
    grade = F.when(F.col("n") > 0, F.floor(F.log2("n") * 4)).otherwise(-1)
    least, room = 1 << 62, MAX_FREQUENT
    for row in table.groupBy(grade.alias("grade")).count().orderBy(F.desc("grade")).collect():
        room -= row["count"]
        if room < 0:
            break
        least = row.grade
    often = table.where(grade >= F.lit(least)).select("item", value).toArrow()
    item, values = (often.column(c).to_numpy() for c in ("item", value))
    order = np.argsort(item)
    return item[order], values[order], table.where(grade < F.lit(least)).select("item", value)


def _find(item: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the sorted ``item`` has the ``wanted`` ones, and whether it does."""
    if not len(item):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(item, wanted), len(item) - 1)
    return at, item[at] == wanted


def _lists(text: np.ndarray, item: np.ndarray, n_texts: int) -> pa.ListArray:
    """The items of each text."""
    order = np.argsort(text, kind="stable")
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text[order], np.arange(n_texts + 1)), pa.int32()), pa.array(item[order].astype(np.int64)))


def score_documents(docs: DataFrame, learn: Column) -> DataFrame:
    """Word and byte scores of every document, by models of the documents where ``learn`` holds.

    Returns ``doc_id``, ``learnt`` (whether the row was learnt from), ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` (word model) and ``score`` (byte model), both log10 probabilities. Null
    texts read as empty and consist of the end token alone; nothing to learn from leaves
    uniform models.
    """
    docs = docs.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learnt"))
    counts = stage(corpus_counts(docs), "corpus-counts")
    words = counts.where("what = 'word'")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    floor = SMOOTHING / (total + SMOOTHING * (distinct + 1))
    cells = stage(context_tree(counts.where("what = 'byte'").select("item", "n")), "byte-chances")
    item, n, rare_words = _by_frequency(words, "n")
    cell, log_p, rare_cells = _by_frequency(cells, "log_p")
    shared = docs.sparkSession.sparkContext.broadcast((item, n, cell.astype(np.uint32), log_p))

    def make():
        item, n, cell, log_p = shared.value
        log_n = np.log10((n + SMOOTHING) / SMOOTHING)

        def handle(batch):
            texts = as_bytes(batch.column("text"))
            coded, begin, end = coded_bytes(texts)
            coded = coded[_inside(begin, end, len(coded))]
            owner = np.repeat(np.arange(len(texts)), end - begin)
            different, place = np.unique(coded, return_inverse=True)
            at, known = _find(cell, different)
            score = np.bincount(owner, (np.where(known, log_p[at], 0.0) if len(cell) else np.zeros(len(at)))[place], len(texts))
            other = ~known[place]
            cells = _lists(owner[other], coded[other], len(texts))
            found = Words(texts)
            text = np.concatenate([found.text, np.arange(len(texts))])
            word = np.concatenate([found.hash.view(np.int64), np.full(len(texts), END)])
            at, known = _find(item, word)
            gain = np.bincount(text[known], log_n[at[known]], len(texts)) if len(item) else np.zeros(len(texts))
            return pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("learnt"), pa.array(np.bincount(text, minlength=len(texts))),
                 pa.array(np.bincount(text[known], minlength=len(texts))), pa.array(gain), pa.array(score),
                 _lists(text[~known], word[~known], len(texts)), cells],
                ["doc_id", "learnt", "n_tokens", "known", "gain", "score", "rare_words", "rare_cells"])
        return handle

    first = map_slices(docs, make, f"doc_id {dict(docs.dtypes)['doc_id']}, learnt boolean, n_tokens long, known long, gain double, "
                                   "score double, rare_words array<long>, rare_cells array<long>")
    first = stage(first.withColumn("row", F.monotonically_increasing_id()), "first-scores")
    more = first.select("row", F.explode("rare_words").alias("item")).join(rare_words, "item")
    more = more.groupBy("row").agg(F.count(F.lit(1)).alias("more"), F.sum(F.log10((F.col("n") + SMOOTHING) / SMOOTHING)).alias("more_gain"))
    rest = first.select("row", F.explode("rare_cells").alias("item")).join(rare_cells, "item").groupBy("row").agg(F.sum("log_p").alias("more_score"))
    return first.drop("rare_words", "rare_cells").join(more, "row", "left").join(rest, "row", "left").select(
        "doc_id", "learnt", "n_tokens", (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("n_tokens") * F.lit(math.log10(floor)) + F.col("gain") + F.coalesce("more_gain", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents; a tenth of the ids is held out of the models."""
    scored = score_documents(spark.read.parquet(f"{root}/documents.parquet"), F.coalesce(id_bucket("doc_id", 10) != 0, F.lit(True)))
    return scored.select("doc_id", (~F.col("learnt")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
