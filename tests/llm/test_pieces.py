"""Piece encoding against the sentencepiece library, on delivered and made-up texts."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
import sentencepiece

from cabstack.llm import pieces

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


def made_up_texts() -> list[str]:
    draw = random.Random(3)
    parts = [*"  ▁▁ab\n\t.,é漢字梦のﬁ\x00​xyz<s>01'", "in", " the", " " * 9, "😀", "é", "</s>", "<0x41>", "it's", ".com"]
    return ["".join(draw.choices(parts, k=draw.randint(0, 40))) for _ in range(3000)] + [" " * 5000, "a" * 30_000, "漢字梦の" * 3000]


def test_parts_equal_the_library(library):
    texts = made_up_texts()
    wanted = [(len(ids), " ".join(map(str, ids)), library.decode(ids)) for ids in library.encode(texts, add_eos=True)]
    with open(MODEL, "rb") as file:
        assert pieces.PieceBpe(file.read()).batch(texts) == wanted


def test_documents_equal_the_library(spark, sf001, library):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    got = {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in pieces.encode_pieces(docs, MODEL, with_ids=False).collect()}
    for row in docs.collect():
        ids = library.encode(row.text or "", add_eos=True)
        digests = (hashlib.sha256(x.encode()).hexdigest() for x in (" ".join(map(str, ids)), library.decode(ids)))
        assert got[row.doc_id] == (len(ids), *digests)


def test_odd_rows_have_defined_results(spark):
    rows = [(1, None, "x"), (1, None, "x"), (None, "", "x"), (2, "Two  words", "x"), (2, "Two  words", "x")]
    got = pieces.encode_pieces(spark.createDataFrame(rows, "doc_id long, text string, decoded string"), MODEL).collect()
    assert [(r.doc_id, r.n_tokens, r.decoded) for r in got] == [(1, 1, "")] * 2 + [(None, 1, "")] + [(2, 4, "Two  words")] * 2
    assert all(len(r.token_ids) == r.n_tokens and r.token_ids[-1] == 2 for r in got)
    assert pieces.encode_pieces(spark.createDataFrame([], "doc_id long, text string"), MODEL).count() == 0
