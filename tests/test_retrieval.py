"""Retrieval against a plain-Python computation of the same vectors and scores."""

from __future__ import annotations

import hashlib
import math
import os

import numpy as np
import regex

from cabstack.operators import retrieval as R
from cabstack.plans import retrieval_jobs

TERM = regex.compile(r"[\p{L}\p{N}]+")


def vec(text):
    v = np.zeros(R.DIM)
    for t in TERM.findall(text or ""):
        t = t.lower()
        v[int(hashlib.md5(t.encode("utf-8")).hexdigest()[:8], 16) % R.DIM] += 1
    return v


def brute_top_k(notes, questions, k):
    docs = {d: vec(b) for d, b in notes if b is not None and b.strip()}
    docs = {d: v for d, v in docs.items() if v.any()}
    out = []
    for qid, prompt in questions:
        q = vec(prompt)
        if not q.any():
            continue
        scores = sorted(((-(float(q @ v) / (math.sqrt(q @ q) * math.sqrt(v @ v))), d) for d, v in docs.items()))
        for rank, (s, d) in enumerate(scores[:k], 1):
            out.append((qid, rank, d, round(-s, 9)))
    return sorted(out)


def test_store_vectors_match_python(spark, sf001, scratch):
    store = retrieval_jobs.index_release_notes(spark, sf001, os.path.join(scratch, "store"))
    notes = spark.read.parquet(os.path.join(sf001, "release_notes.parquet")).toPandas()
    kept = {int(d): b for d, b in zip(notes.doc_id, notes.body) if b is not None and b.strip()}
    got = {r.doc_id: (r.text, list(r.embedding)) for r in store.collect()}
    assert set(got) == set(kept)
    for d, body in kept.items():
        assert got[d][0] == body
        assert got[d][1] == list(vec(body))


def test_top_k_matches_python(spark, sf001):
    notes = spark.read.parquet(os.path.join(sf001, "release_notes.parquet")).toPandas()
    qs = spark.read.parquet(os.path.join(sf001, "chat_questions.parquet")).toPandas()
    want = brute_top_k(list(zip(notes.doc_id, notes.body)), list(zip(qs.question_id, qs.prompt)), 3)
    got = sorted((r.question_id, r.rank, r.doc_id, round(r.score, 9))
                 for r in retrieval_jobs.retrieve_release_notes(spark, sf001, 3).collect())
    assert got == want


def test_zero_vectors_skipped_and_ties_by_lower_id(spark):
    # made-up documents: 10 and 11 are identical, 12 shares nothing, 13 has no terms
    docs = spark.createDataFrame([(10, "alpha beta"), (11, "alpha beta"), (12, "gamma"), (13, "!!")],
                                 "doc_id bigint, body string")
    qs = spark.createDataFrame([(1, "ALPHA"), (2, "  "), (3, "delta")], "question_id bigint, prompt string")
    hits = R.top_k(R.sparse_vectors(qs, "question_id", "prompt"), R.sparse_vectors(docs, "doc_id", "body"), 2)
    got = sorted((r.question_id, r.rank, r.doc_id, round(r.score, 6)) for r in hits.collect())
    assert got == [(1, 1, 10, round(1 / math.sqrt(2), 6)), (1, 2, 11, round(1 / math.sqrt(2), 6)),
                   (3, 1, 10, 0.0), (3, 2, 11, 0.0)]


def test_blocks_meet_without_a_row_for_every_pair(spark, monkeypatch):
    monkeypatch.setattr(R, "BLOCK", 7)  # several blocks on both sides
    monkeypatch.setattr(R, "AT_ONCE", 3)
    # made-up texts: many equal scores, across blocks
    notes = [(i, " ".join(f"w{i % m}" for m in (2, 3, 5))) for i in range(60)]
    asked = [(i, f"w{i % 4} w{i % 5} {'x' * (i % 3)}") for i in range(30)]
    hits = R.top_k(R.sparse_vectors(spark.createDataFrame(asked, "question_id bigint, prompt string"), "question_id", "prompt"),
                   R.sparse_vectors(spark.createDataFrame(notes, "doc_id bigint, body string"), "doc_id", "body"), 4)
    assert sorted((r.question_id, r["rank"], r.doc_id, round(r.score, 9)) for r in hits.collect()) == brute_top_k(notes, asked, 4)


def test_prompts(spark):
    qs = spark.createDataFrame([(1, "sys", "Why?"), (2, None, "")],
                               "question_id bigint, system_message string, prompt string")
    hits = spark.createDataFrame([(1, 2, 20, 0.5), (1, 1, 10, 0.9)], "question_id bigint, rank int, doc_id bigint, score double")
    docs = spark.createDataFrame([(10, "first"), (20, "second")], "doc_id bigint, text string")
    got = {r.question_id: (r.system_message, r.context, r.prompt) for r in R.assemble_prompts(qs, hits, docs).collect()}
    assert got == {1: ("sys", ["first", "second"], "first\n\nsecond\n\nWhy?"), 2: (None, [], "")}
