"""Lexical document retrieval with hashed term-count vectors.

A text's terms are its maximal runs of Unicode letters and digits, lower
cased.  Each term falls in one of ``DIM`` buckets: the first 8 hex digits of
the MD5 of its UTF-8 bytes read as an unsigned integer, modulo ``DIM``.  A
vector counts terms per bucket.  This stands in for a semantic embedding
model and is not one: it matches words, not meanings.

Scoring is cosine similarity.  Questions and documents are packed in blocks of
bounded size, and every block of documents meets every block of questions in
one matrix product, of which only each question's ``k`` best documents are
kept.  Pairs sharing no bucket score 0, and equal scores rank by lower id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabstack.session import stored_side

# Number of hash buckets in a term-count vector.
DIM = 1024
# Maximal runs of Unicode letters and digits.
TERM_PATTERN = r"[\p{L}\p{N}]+"
# Texts in a block of vectors, and documents that are scored at once.
BLOCK = 4096
AT_ONCE = 256


def terms(text: str | Column) -> Column:
    c = F.col(text) if isinstance(text, str) else text
    return F.transform(F.regexp_extract_all(c, F.lit(TERM_PATTERN), 0), lambda t: F.lower(t))


def bucket(term: Column, dim: int = DIM) -> Column:
    return F.pmod(F.conv(F.substring(F.md5(term), 1, 8), 16, 10).cast("bigint"), F.lit(dim)).cast("int")


def sparse_vectors(df: DataFrame, id_col: str, text_col: str, dim: int = DIM) -> DataFrame:
    """(id, bucket, n) entries of each text's term-count vector; a term-less
    text has no entries.  Texts are dealt to all tasks before their terms are
    counted, so that no task holds the counts of a whole file."""
    return (df.select(id_col, text_col).repartition(id_col).select(id_col, F.explode(terms(text_col)).alias("_t"))
            .groupBy(id_col, bucket(F.col("_t"), dim).alias("bucket"))
            .agg(F.count(F.lit(1)).cast("double").alias("n")))


def dense_vectors(df: DataFrame, id_col: str, text_col: str, dim: int = DIM) -> DataFrame:
    """(id, embedding array<float> of ``dim`` counts) for every row of ``df``."""
    sp = sparse_vectors(df, id_col, text_col, dim)
    grouped = sp.groupBy(id_col).agg(F.map_from_entries(F.collect_list(F.struct("bucket", "n"))).alias("_m"))
    dense = F.transform(F.sequence(F.lit(0), F.lit(dim - 1)),
                        lambda i: F.coalesce(F.try_element_at(F.col("_m"), i), F.lit(0.0)).cast("float"))
    zero = F.array_repeat(F.lit(0.0).cast("float"), dim)
    return (df.select(id_col).join(grouped, id_col, "left")
            .select(id_col, F.when(F.col("_m").isNull(), zero).otherwise(dense).alias("embedding")))


def sparse_from_dense(store: DataFrame, id_col: str = "doc_id", vec_col: str = "embedding") -> DataFrame:
    return (store.select(id_col, F.posexplode(vec_col).alias("bucket", "n"))
            .where(F.col("n") != 0)
            .select(id_col, F.col("bucket").cast("int"), F.col("n").cast("double")))


def _blocks(vectors: DataFrame, id_col: str, name: str) -> DataFrame:
    """Sparse entries packed in blocks of about ``BLOCK`` ids: the ids in order, and each entry's place among them."""
    vectors = stored_side(vectors.select(F.col(id_col).cast("bigint").alias("id"), "bucket", "n"))
    blocks = max(1, -(-vectors.agg(F.count_distinct("id")).first()[0] // BLOCK))

    def pack(table: pa.Table) -> pa.Table:
        ids, at = np.unique(table.column("id").to_numpy(), return_inverse=True)
        parts = (ids, at.astype(np.int32), table.column("bucket").to_numpy().astype(np.int32), table.column("n").to_numpy())
        return pa.table({f"{name}_{c}": pa.array([x.tobytes()], pa.binary()) for c, x in zip(("ids", "at", "bucket", "n"), parts)})

    packed = vectors.groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks))).applyInArrow(
        pack, ", ".join(f"{name}_{c} binary" for c in ("ids", "at", "bucket", "n")))
    return stored_side(packed)


def _matrix(row: dict, name: str, dim: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, vectors and norms of a block."""
    ids, at, bucket, n = (np.frombuffer(row[f"{name}_{c}"], t) for c, t in (("ids", "i8"), ("at", "i4"), ("bucket", "i4"), ("n", "f8")))
    vectors = np.bincount(at.astype(np.int64) * dim + bucket, n, len(ids) * dim).reshape(-1, dim)
    return ids, vectors, np.sqrt((vectors * vectors).sum(1))


def _best(asked: tuple, docs: tuple, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of the ``k`` best documents of a block for every question of another."""
    (_, wanted, q_norm), (ids, vectors, d_norm) = asked, docs
    score, names = np.full((len(wanted), k), -1.0), np.zeros((len(wanted), k), np.int64)
    for lo in range(0, len(ids), AT_ONCE):
        found = wanted @ vectors[lo:lo + AT_ONCE].T / (q_norm[:, None] * d_norm[lo:lo + AT_ONCE])
        # documents come in the order of their ids, so a later one must score higher
        better = np.flatnonzero((found > score[:, -1:]).any(1))
        both = np.hstack([score[better], found[better]])
        own = np.hstack([names[better], np.broadcast_to(ids[lo:lo + AT_ONCE], (len(better), found.shape[1]))])
        top = np.argsort(-both, axis=1, kind="stable")[:, :k]
        score[better], names[better] = np.take_along_axis(both, top, 1), np.take_along_axis(own, top, 1)
    return score, names


def top_k(questions: DataFrame, docs: DataFrame, k: int = 3, q_id: str = "question_id",
          d_id: str = "doc_id") -> DataFrame:
    """question_id, rank, doc_id, score of each question's k best documents.

    ``questions`` and ``docs`` are sparse (id, bucket, n) entries.  Questions
    or documents without entries (zero vectors) are skipped."""
    dim = DIM

    def compare(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                asked = _matrix(row, "q", dim)
                score, names = _best(asked, _matrix(row, "d", dim), k)
                real = score >= 0  # a block may hold fewer than k documents
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(asked[0], real.sum(1))), pa.array(names[real]), pa.array(score[real])], [q_id, d_id, "score"])

    pairs = _blocks(docs, d_id, "d").crossJoin(_blocks(questions, q_id, "q"))
    found = pairs.mapInArrow(compare, f"`{q_id}` bigint, `{d_id}` bigint, score double")
    w = Window.partitionBy(q_id).orderBy(F.col("score").desc(), F.col(d_id).asc())
    return (found.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select(q_id, F.col("rank").cast("int").alias("rank"), d_id, "score"))


def assemble_prompts(questions: DataFrame, hits: DataFrame, docs: DataFrame, q_id: str = "question_id",
                     d_id: str = "doc_id", sep: str = "\n\n") -> DataFrame:
    """question_id, system_message, context (hit texts in rank order) and the
    prompt: context joined by ``sep``, ``sep``, then the question; the bare
    question when there is no hit.  At most k hits per question are gathered."""
    ctx = (hits.join(docs.select(d_id, "text"), d_id)
           .groupBy(q_id)
           .agg(F.array_sort(F.collect_list(F.struct("rank", "text"))).alias("_c"))
           .select(q_id, F.transform("_c", lambda s: s["text"]).alias("context")))
    out = questions.join(ctx, q_id, "left")
    context = F.coalesce(F.col("context"), F.array().cast("array<string>"))
    prompt = F.when(F.size(context) > 0,
                    F.concat(F.array_join(context, sep), F.lit(sep), F.col("prompt"))).otherwise(F.col("prompt"))
    return out.select(q_id, "system_message", context.alias("context"), prompt.alias("prompt"))
