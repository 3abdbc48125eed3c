"""Section retrieval against a comparison of all pairs."""

from __future__ import annotations

import math
import re

import pytest

from cabstack.operators import dense_retrieval as D
from cabstack.plans.retrieval_jobs import retrieve_note_sections


def letters(text: str) -> list[float]:
    """An embedder made up for the test: how often each vowel occurs."""
    return [text.count(c) for c in "aeiou"]


@pytest.mark.parametrize("embedder, block", [(D.hashed_terms, 4096), (letters, 3)])
def test_sections_rank_as_in_a_full_comparison(spark, sf001, monkeypatch, embedder, block):
    monkeypatch.setattr(D, "QUESTIONS_A_BLOCK", block)
    notes = spark.read.parquet(f"{sf001}/release_notes.parquet").collect()
    sections = []
    for note in notes:
        lines, starts = (note.body or "").split("\n"), [0]
        starts += [i for i, line in enumerate(lines) if i and line.startswith("#")]
        for n, (a, b) in enumerate(zip(starts, [*starts[1:], len(lines)])):
            text = re.sub(r"^\s+|\s+$", "", "\n".join(lines[a:b]))
            vector = embedder(text)
            if any(vector):
                sections.append((note.doc_id, n, text, vector, math.hypot(*vector)))
    wanted = {}
    for question in spark.read.parquet(f"{sf001}/chat_questions.parquet").collect():
        asked = embedder(question.prompt)
        if any(asked):
            scored = sorted((-round(sum(a * b for a, b in zip(asked, v)) / math.hypot(*asked) / size, 10), doc, n, text)
                            for doc, n, text, v, size in sections)
            wanted |= {(question.question_id, rank): (doc, n, -score, text) for rank, (score, doc, n, text) in enumerate(scored[:3], 1)}
    got = retrieve_note_sections(spark, sf001, embedder=embedder).collect()
    assert {(r.question_id, r["rank"]): (r.doc_id, r.section, round(r.score, 10), r.text) for r in got} == wanted and len(got) == len(wanted) > 10
    assert spark.table("release_note_sections").columns == ["doc_id", "section", "text", "embedding"]
