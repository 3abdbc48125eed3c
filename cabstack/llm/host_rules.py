"""Text quality rules judged per document and per host.

Every document is held against simple rules. Failures are counted per host, each host's
failure rate is shrunk towards the corpus by a beta prior fitted to all hosts, and documents
of hosts whose shrunk rate is too high are dropped along with documents that fail by themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstack.llm.common import BLANKS, stage

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
#: Largest share of a text's words that may lie in repeated three-word windows.
MAX_REPEATED = 0.5
#: Largest shares of symbols among the characters of words, and of repeated lines a word.
MAX_SYMBOLS = 0.1
MAX_DUP_LINES = 0.05
#: A host is dropped when its shrunk failure rate is higher.
MAX_HOST_RATE = 0.6


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


def text_measures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and the measures of every text; a null text has none of anything."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    split = docs.select("doc_id", "source", text.alias("text"), _words(text).alias("w"), lines.alias("lines"))
    # start positions of three-word windows, sorted by window, so that repeats are neighbours
    windows = F.when(F.size("w") > 2, F.transform(
        F.sequence(F.lit(1), F.size("w") - 2),
        lambda i: F.struct(F.xxhash64(F.element_at("w", i), F.element_at("w", i + 1), F.element_at("w", i + 2)).alias("h"), i.alias("i"))))
    sorted_ = split.select("doc_id", "source", F.size("w").cast("long").alias("n_words"),
                           F.length(F.translate("text", BLANKS, "")).cast("long").alias("word_chars"),
                           (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
                           (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                           F.sort_array(F.coalesce(windows, F.array().cast("array<struct<h:bigint,i:int>>"))).alias("s"))
    # walk the sorted windows: both members of an equal pair of neighbours are repeated
    neighbours = F.zip_with(F.slice("s", 1, F.greatest(F.size("s") - 1, F.lit(0))), F.slice("s", 2, F.greatest(F.size("s"), F.lit(0))),
                            lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
    starts = F.array_sort(F.array_distinct(F.flatten(F.filter(neighbours, lambda x: x.isNotNull()))))
    found = sorted_.withColumn("at", starts)
    # a window covers three words, less those that the next repeated window covers too
    gaps = F.zip_with(F.slice("at", 1, F.greatest(F.size("at") - 1, F.lit(0))), F.slice("at", 2, F.greatest(F.size("at"), F.lit(0))),
                      lambda a, b: F.least(b - a, F.lit(3)))
    covered = F.when(F.size("at") > 0, F.aggregate(gaps, F.lit(3), lambda total, gap: total + gap)).otherwise(0)
    return found.select("doc_id", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                        covered.cast("long").alias("n_repeat_words"))


def host_rates(judged: DataFrame) -> DataFrame:
    """``source`` with its number of documents, failures and shrunk failure rate ``host_rate``.

    ``judged`` has ``source`` and the boolean ``failed``; rows without a source belong to no
    host. The prior's mean is the failure rate of all documents; its weight follows from how
    much more the hosts' rates scatter than chance alone would make them.
    """
    hosts = stage(judged.where("source is not null").groupBy("source")
                  .agg(F.count(F.lit(1)).alias("n_docs"), F.sum(F.col("failed").cast("long")).alias("n_failed")), "hosts")
    n, k, failed = hosts.agg(F.sum("n_docs"), F.count(F.lit(1)), F.sum("n_failed")).first()
    if not n:
        return hosts.withColumn("host_rate", F.lit(0.0))
    mean = failed / n
    rate = F.col("n_failed") / F.col("n_docs")
    scatter, squares = hosts.agg(F.sum(F.col("n_docs") * F.pow(rate - F.lit(mean), F.lit(2))),
                                 F.sum(F.pow(F.col("n_docs").cast("double"), F.lit(2)))).first()
    chance = mean * (1 - mean)
    # moment estimate of the variance between hosts, then of the prior's number of documents
    between = max(0.0, (scatter - (k - 1) * chance) / max(n - squares / n, 1.0))
    weight = min(1e6, max(1.0, chance / between - 1)) if between else 1e6
    return hosts.withColumn("host_rate", (F.col("n_failed") + F.lit(mean * weight)) / (F.col("n_docs") + F.lit(weight)))


def judge_documents(docs: DataFrame) -> DataFrame:
    """Measures and verdicts of every document.

    ``base_failed``: fewer than 50 words, or over half of them in repeated windows. ``failed``:
    that, or too many symbols or repeated lines. ``kept``: not failed, and the host's shrunk
    rate is acceptable; a document without a source is judged by itself alone. Repeated rows
    are judged and counted each.
    """
    measured = stage(text_measures(docs), "text-measures")
    base = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * int(100 * MAX_REPEATED))
    judged = measured.withColumn("base_failed", base).withColumn(
        "failed", F.col("base_failed") | (F.col("n_symbols") > F.col("word_chars") * MAX_SYMBOLS)
        | (F.col("n_dup_lines") > F.col("n_words") * MAX_DUP_LINES))
    rates = host_rates(judged)
    return (judged.join(rates.select("source", "host_rate"), "source", "left")
            .withColumn("kept", ~F.col("failed") & (F.coalesce("host_rate", F.lit(0.0)) <= MAX_HOST_RATE)))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Rule measures and host-level verdict of every document."""
    judged = judge_documents(spark.read.parquet(f"{root}/documents.parquet"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "source", "host_rate")
