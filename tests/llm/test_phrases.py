"""Collocations against a plain count, on small texts made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from cabstack.llm import phrases

SCHEMA = "doc_id long, text string, lang string, size int, phrase string, shard string, entry string, n string"
WORDS = ["Oak", "elm", "ASH", "fir", "yew", "É", "é", "|", "a b", "bay"]


def made_up_rows(seed: int) -> list[tuple]:
    draw = random.Random(seed)
    texts = [None, "", " \t", "...", "oak elm " * 400, "x" * 50_000]
    for _ in range(120):
        words = draw.choices(WORDS, [9, 8, 7, 5, 3, 2, 2, 1, 1, 1], k=draw.randint(0, 60))
        texts.append("".join(w + draw.choices([" ", "\t", "  ", ", ", ".", "\n", "\x0b"], [20, 2, 2, 1, 1, 1, 1])[0] for w in words))
    rows = [(i, t, [None, "und", "en", "en", "fr"][i % 5], 0, "", "", "", "") for i, t in enumerate(texts)]
    return rows + rows[8:14]  # repeated rows


def plain(rows, longest, least, top):
    count, words = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            found = re.findall("[^\x20\x09]+", piece)
            words[lang or "und"] += len(found)
            count[lang or "und"].update(tuple(found[i:i + k]) for k in range(1, longest + 1) for i in range(len(found) - k + 1))
    out = []
    for lang, f in count.items():
        ranked = []
        for p, a in f.items():
            if len(p) < 2 or a < least:
                continue
            longer = [f[q] for q in f if len(q) > len(p) and f[q] >= least and any(q[i:i + len(p)] == p for i in range(len(q)))]
            if any(100 * b >= 50 * a for b in longer):
                continue
            cut = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            ranked.append((-cut[0], -a, " ".join(p).encode(), cut[2], cut[3]))
        out += [(lang, i, p.decode(), -a, left, right, words[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("longest, entries", [(3, 1 << 20), (4, 1 << 16), (3, 4)])  # with 4, most phrases share an entry
def test_collocations_equal_a_plain_count(spark, longest, entries):
    rows = made_up_rows(longest)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    got = sorted(map(tuple, phrases.collocations(docs, longest, top=50, entries=entries).collect()))
    assert got == plain(rows, longest, 10, 50) and len(got) > 30


def test_scores_of_very_frequent_phrases_stay_exact(spark, monkeypatch):
    a, left, right = 3_000_000_019, 5_000_000_029, 4_000_000_007
    counts = [("en", 0, "", 10**12), ("en", 1, "x", left), ("en", 1, "y", right), ("en", 2, "x y", a)]
    monkeypatch.setattr(phrases, "count_phrases", lambda *_: spark.createDataFrame(counts, "lang string, size int, phrase string, n long"))
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).first().score == 10**6 * a * a // (left * right)


def test_no_texts_have_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
