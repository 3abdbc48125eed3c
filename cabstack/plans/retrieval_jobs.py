"""Release-note retrieval: index the notes, find the best notes per question,
and assemble chat prompts from them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstack.operators import dense_retrieval as D
from cabstack.operators import retrieval as R
from cabstack.operators import sinks as W
from cabstack.session import work_dir
from cabstack.sources.tables import read_table


def kept_notes(spark: SparkSession, root: str) -> DataFrame:
    """Release notes with a body holding more than white space."""
    notes = read_table(spark, root, "release_notes")
    return notes.where(F.col("body").isNotNull() & F.col("body").rlike(r"(?U)\S"))


def build_store(notes: DataFrame) -> DataFrame:
    vec = R.dense_vectors(notes, "doc_id", "body")
    return notes.select("doc_id", F.col("body").alias("text")).join(vec, "doc_id")


def index_release_notes(spark: SparkSession, root: str, store_path: str | None = None,
                        table: str = "release_notes_store") -> DataFrame:
    """Drop the previous store and write doc_id, text and the term-count vector
    of every kept note as the new one; returns the stored table.  The store
    table is dropped and re-created over a new version of the files."""
    store_path = store_path or os.path.join(work_dir(spark, "notes-store"), table)
    return W.replace_table(build_store(kept_notes(spark, root)), table, store_path)


def question_vectors(spark: SparkSession, root: str) -> DataFrame:
    q = read_table(spark, root, "chat_questions")
    return R.sparse_vectors(q, "question_id", "prompt")


def retrieve_release_notes(spark: SparkSession, root: str, k: int = 3, store: DataFrame | None = None) -> DataFrame:
    """Each question's k most similar notes by cosine of term-count vectors."""
    docs = R.sparse_from_dense(store) if store is not None else R.sparse_vectors(kept_notes(spark, root),
                                                                                 "doc_id", "body")
    return R.top_k(question_vectors(spark, root), docs, k)


def build_chat_prompts(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Each question's chat request: system message, retrieved texts, prompt."""
    hits = retrieve_release_notes(spark, root, k)
    notes = kept_notes(spark, root).select("doc_id", F.col("body").alias("text"))
    questions = read_table(spark, root, "chat_questions")
    return R.assemble_prompts(questions, hits, notes)


def note_sections(notes: DataFrame) -> DataFrame:
    """``doc_id``, ``section`` (0-based) and ``text`` of every section: a note's first line and each line
    that begins with # start one; white space around a section is cut off."""
    parts = notes.select("doc_id", F.posexplode(F.split("body", "(?md)(?=^#)")).alias("section", "text"))
    return parts.withColumn("text", F.regexp_replace("text", r"(?U)^\s+|\s+\z", ""))


def retrieve_note_sections(spark: SparkSession, root: str, k: int = 3, embedder: D.Embedder = D.hashed_terms,
                           store_path: str | None = None, table: str = "release_note_sections") -> DataFrame:
    """Each question's ``k`` best sections of the release notes, by the cosine of the caller's vectors.

    The sections are stored with their vectors as ``table``, in place of an earlier store."""
    sections = D.embed(note_sections(read_table(spark, root, "release_notes")), "text", embedder)
    store = W.replace_table(sections, table, store_path or os.path.join(work_dir(spark, "sections-store"), table))
    questions = D.embed(read_table(spark, root, "chat_questions").select("question_id", "prompt"), "prompt", embedder)
    hits = D.nearest(questions, store, k, "question_id", ["doc_id", "section"])
    return hits.join(store.select("doc_id", "section", "text"), ["doc_id", "section"]).select(
        "question_id", "rank", "doc_id", "section", "score", "text")


# --- SQL statements of the same results --------------------------------------

_VECTORS_SQL = r"""
notes AS (SELECT doc_id, body FROM release_notes WHERE body IS NOT NULL AND regexp_matches(body, '\S')),
dt AS (SELECT doc_id, unnest(regexp_extract_all(body, '[\p{L}\p{N}]+')) AS t FROM notes),
db AS (SELECT doc_id, CAST('0x' || substr(md5(lower(t)), 1, 8) AS BIGINT) % 1024 AS b, CAST(count(*) AS DOUBLE) AS n
       FROM dt GROUP BY 1, 2),
qt AS (SELECT question_id, unnest(regexp_extract_all(prompt, '[\p{L}\p{N}]+')) AS t FROM chat_questions),
qb AS (SELECT question_id, CAST('0x' || substr(md5(lower(t)), 1, 8) AS BIGINT) % 1024 AS b,
              CAST(count(*) AS DOUBLE) AS n FROM qt GROUP BY 1, 2),
dn AS (SELECT doc_id, sqrt(sum(n * n)) AS nd FROM db GROUP BY 1),
qn AS (SELECT question_id, sqrt(sum(n * n)) AS nq FROM qb GROUP BY 1),
dots AS (SELECT q.question_id, d.doc_id, sum(q.n * d.n) AS dot FROM qb q JOIN db d ON q.b = d.b GROUP BY 1, 2),
ranked AS (
  SELECT qn.question_id, dn.doc_id, coalesce(dots.dot, 0) / (qn.nq * dn.nd) AS score,
         row_number() OVER (PARTITION BY qn.question_id ORDER BY coalesce(dots.dot, 0) / (qn.nq * dn.nd) DESC,
                                                                   dn.doc_id ASC) AS rank
  FROM qn CROSS JOIN dn LEFT JOIN dots ON dots.question_id = qn.question_id AND dots.doc_id = dn.doc_id),
hits AS (SELECT question_id, CAST(rank AS INTEGER) AS rank, doc_id, score FROM ranked WHERE rank <= 3)
"""

RETRIEVE_RELEASE_NOTES_SQL = "WITH " + _VECTORS_SQL + "SELECT * FROM hits"

BUILD_CHAT_PROMPTS_SQL = "WITH " + _VECTORS_SQL + r""",
ctx AS (SELECT h.question_id, list(n.body ORDER BY h.rank) AS context FROM hits h JOIN notes n USING (doc_id)
        GROUP BY 1)
SELECT q.question_id, q.system_message, coalesce(ctx.context, CAST([] AS VARCHAR[])) AS context,
       CASE WHEN ctx.context IS NULL THEN q.prompt
            ELSE array_to_string(ctx.context, chr(10) || chr(10)) || chr(10) || chr(10) || q.prompt END AS prompt
FROM chat_questions q LEFT JOIN ctx USING (question_id)
"""

INDEX_RELEASE_NOTES_SQL = "WITH " + _VECTORS_SQL + r""",
m AS (SELECT doc_id, map(list(b), list(n)) AS m FROM db GROUP BY doc_id)
SELECT n.doc_id, n.body AS text,
       list_transform(range(1024), lambda i: CAST(coalesce(m.m[i], 0) AS FLOAT)) AS embedding
FROM notes n LEFT JOIN m USING (doc_id)
"""
