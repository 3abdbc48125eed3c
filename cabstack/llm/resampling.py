"""Choose documents that resemble a target text, by importance resampling.

Two generative models over hashed words and word pairs are counted: one from the target
texts, one from the whole corpus. A document's log ratio of the two says how much likelier it is
as target text; adding Gumbel noise and taking the k largest draws k documents without
replacement in proportion to that ratio.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstack.llm.common import Words, as_bytes, map_slices, slices, stage

BUCKET_BITS = 16
SMOOTHING = 1.0


def _ngrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Text number and bucket of every word and word pair."""
    words = Words(texts)
    text, pair = words.pairs()
    return (np.concatenate([words.text, text]),
            (np.concatenate([words.hash, pair]) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64))


def log_ratios(docs: DataFrame, target: str) -> np.ndarray:
    """Per bucket the log of its probability in target texts over that in all texts.

    ``target`` names a boolean column; null counts as false. Without any target text every
    ratio is 1, so that the draw is uniform.
    """
    size = 1 << BUCKET_BITS

    def count(batches):
        total, wanted = np.zeros(size), np.zeros(size)
        for part in (part for batch in batches for part in slices(batch, "text")):
            text, bucket = _ngrams(as_bytes(part.column("text")))
            total += np.bincount(bucket, minlength=size)
            chosen = np.array([bool(x) for x in part.column("wanted").to_pylist()], bool)
            wanted += np.bincount(bucket[chosen[text]], minlength=size)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used]), pa.array(wanted[used])], ["bucket", "n", "m"])

    rows = (docs.select("text", F.col(target).alias("wanted")).mapInArrow(count, "bucket long, n double, m double")
            .groupBy("bucket").agg(F.sum("n").alias("n"), F.sum("m").alias("m")).toPandas())
    raw, wanted = np.zeros(size), np.zeros(size)
    raw[rows.bucket], wanted[rows.bucket] = rows.n, rows.m
    if not wanted.any():
        return np.zeros(size)
    return (np.log((wanted + SMOOTHING) / (wanted.sum() + SMOOTHING * size))
            - np.log((raw + SMOOTHING) / (raw.sum() + SMOOTHING * size)))


def importance(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """``doc_id`` and ``log_weight`` of each document; texts without words weigh 0."""
    shared = docs.sparkSession.sparkContext.broadcast(ratios)

    def make():
        def handle(batch):
            text, bucket = _ngrams(as_bytes(batch.column("text")))
            return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.bincount(text, shared.value[bucket], batch.num_rows))],
                                              ["doc_id", "log_weight"])
        return handle
    return map_slices(docs.select("doc_id", "text"), make, f"doc_id {dict(docs.dtypes)['doc_id']}, log_weight double")


def kth_largest(values: DataFrame, column: str, k: int) -> float:
    """The k-th largest value of a double column, found by counting in ever narrower bins."""
    lo, hi = values.agg(F.min(column), F.max(column)).first()
    if k <= 0 or lo is None:
        return float("inf")
    above = 0  # values beyond hi
    while lo < hi:
        width = (hi - lo) / 1000
        bin_ = F.least(F.lit(999), F.floor((F.col(column) - F.lit(lo)) / F.lit(width)).cast("int"))
        counts = (values.where(F.col(column).between(lo, hi)).groupBy(bin_.alias("bin"))
                  .agg(F.count(F.lit(1)).alias("n"), F.min(column).alias("lo"), F.max(column).alias("hi")).orderBy(F.desc("bin")).collect())
        for row in counts:
            if above + row.n >= k:
                break
            above += row.n
        if (row.lo, row.hi) == (lo, hi):
            break
        lo, hi = row.lo, row.hi
    return lo


def resample(docs: DataFrame, target: str, share: float) -> DataFrame:
    """``doc_id``, ``log_weight``, ``draw`` (weight plus noise) and ``kept`` of every document.

    ``share`` of the rows is kept: those with the largest draws. Noise comes from a hash
    of the id, so reruns agree and repeated rows are drawn together; rows that tie with the last kept
    one stay too.
    """
    weighed = importance(docs, log_ratios(docs, target))
    even = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("resample")), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    drawn = stage(weighed.withColumn("draw", F.col("log_weight") - F.log(-F.log(even))), "draws")
    last = kth_largest(drawn, "draw", round(share * drawn.count()))
    return drawn.withColumn("kept", F.col("draw") >= F.lit(last))


def document_resampling(spark: SparkSession, root: str, max_target: int = 20_000) -> DataFrame:
    """Draw as large a share of all documents as that of good ones among the labelled.

    The target model learns from at most ``max_target`` good documents, chosen by a hash of
    their ids; that bound lets their ids travel to every task, so that no text is shuffled.
    """
    labels = (spark.read.parquet(f"{root}/labels.parquet").where("doc_id is not null and quality is not null")
              .groupBy("doc_id").agg((F.min("quality") == 1).alias("good")))
    share = labels.agg(F.avg(F.col("good").cast("int"))).first()[0]
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    target = labels.where("good").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_target)
    return resample(docs.join(F.broadcast(target), "doc_id", "left"), "good", 0.5 if share is None else share)
