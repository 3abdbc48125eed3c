"""Byte-pair encoding and decoding of whole texts with a word-level vocabulary file.

A text is cut at white space and every distinct piece is encoded once per task. New pieces
of many texts are merged together: their symbols lie in one flat array, each round looks up
all neighbouring pairs by binary search in the sorted table of merges, and every word applies
its pair of lowest rank.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from cabstack.llm.common import map_slices

#: A task keeps at most about twice this many encoded pieces.
MAX_PIECES = 120_000


def byte_letters() -> list[str]:
    """The printable character that stands for each byte value in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the others take the code points from
    256 on, in order.
    """
    shown = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(others)) for b in range(256)]


class WordBpe:
    """A vocabulary with word ends, read from a tokenizer's JSON file.

    It covers files of this kind: NFC, white space removed, lower case, pieces split by the
    file's own pattern, bytes written as letters, and a word-end mark on each piece's last symbol.
    Strings of special tokens in a text become those tokens.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.split = regex.compile(split["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_cut = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.tokens = {i: t for t, i in (vocab | self.special).items()}
        letters = byte_letters()
        self.inner = np.array([vocab[c] for c in letters], np.int64)
        self.final = np.array([vocab[c + end] for c in letters], np.int64)
        self.size = max(self.tokens) + 1
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.rank = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)  # by rank
        self.numbers = list(map(str, range(self.size)))
        self.pieces: dict[str, tuple[int, str, str]] = {}
        self.older: dict[str, tuple[int, str, str]] = {}

    def encode_words(self, words: list[bytes]) -> tuple[list[int], list[int]]:
        """Token ids of many words in one list, and where each word's ids end; no word may be empty."""
        sizes = np.array([len(w) for w in words], np.int64)
        data = np.frombuffer(b"".join(words), np.uint8)
        symbol, word = self.inner[data], np.repeat(np.arange(len(words)), sizes)
        last = np.cumsum(sizes) - 1
        symbol[last] = self.final[data[last]]
        done_symbol, done_word = [], []
        while len(symbol):
            rank = np.full(len(symbol), len(self.merged))
            key = symbol[:-1] * self.size + symbol[1:]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = (self.keys[at] == key) & (word[:-1] == word[1:])
            rank[:-1][known] = self.rank[at[known]]
            starts = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(word))))
            over = best == len(self.merged)
            done_symbol.append(symbol[over])
            done_word.append(word[over])
            hit = (rank == best) & ~over
            # in a run of overlapping pairs, as in "aaaa", every other one is merged
            place = np.arange(len(hit))
            run = np.maximum.accumulate(np.where(hit & ~np.concatenate([[False], hit[:-1]]), place, 0))
            hit &= (place - run) % 2 == 0
            symbol[hit] = self.merged[best[hit]]
            stay = ~over & ~np.concatenate([[False], hit[:-1]])
            symbol, word = symbol[stay], word[stay]
        symbol, word = np.concatenate(done_symbol), np.concatenate(done_word)
        ends = np.cumsum(np.bincount(word, minlength=len(words)))
        return symbol[np.argsort(word, kind="stable")].tolist(), ends.tolist()

    def decode(self, ids) -> str:
        """Tokens joined by blanks, special tokens included."""
        return " ".join(map(self.tokens.__getitem__, ids))

    def learn(self, pieces: set[str]) -> None:
        """Encode unseen white-space-free pieces and keep their count, ids and decoded text.

        Pieces that were not met again since the last overflow are forgotten at the next.
        """
        if len(self.pieces) > MAX_PIECES:
            self.older, self.pieces = self.pieces, {}
        new = pieces - self.pieces.keys()
        again = new & self.older.keys()
        self.pieces.update((p, self.older[p]) for p in again)
        new = list(new - again)
        words, last = [], []
        for piece in new:
            # capital sigma always gives the same small letter, wherever it stands
            text = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
            words += self.split.findall(text)
            last.append(len(words))
        flat, ends = self.encode_words([w.encode() for w in words]) if words else ([], [])
        lo = 0
        for piece, n in zip(new, last):
            hi = ends[n - 1] if n else 0
            ids = flat[lo:hi]
            self.pieces[piece] = (hi - lo, " ".join([self.numbers[i] for i in ids]), self.decode(ids))
            lo = hi

    def parts(self, text: str) -> list[str]:
        """A text cut at white space and around special tokens."""
        if not any(s in text for s in self.special):
            return _cut(text)
        out = []
        for part in self.special_cut.split(text):
            out += [part] if part in self.special else _cut(part)
        return out

    def batch(self, texts: list[str]) -> list[tuple[int, str, str]]:
        """For each text its number of tokens, its ids joined by blanks and its decoded text."""
        parts = [self.parts(t) for t in texts]
        self.learn(set().union(*parts) - self.special.keys() if parts else set())
        known = self.pieces | {s: (1, str(i), s) for s, i in self.special.items()} if any(
            s in t for t in texts for s in self.special) else self.pieces
        out = []
        for part in parts:
            count, ids, decoded = zip(*map(known.__getitem__, part)) if part else ((), (), ())
            if 0 in count:  # a piece without tokens leaves no blank
                ids, decoded = filter(None, ids), filter(None, decoded)
            out.append((sum(count), " ".join(ids), " ".join(decoded)))
        return out


_ODD_BLANKS = regex.compile("[\x1c-\x1f]")
_WHITE = regex.compile(r"\p{White_Space}+")


def _cut(text: str) -> list[str]:
    # str.split also cuts at four control characters that are no white space here
    return [p for p in _WHITE.split(text) if p] if _ODD_BLANKS.search(text) else text.split()


def encode_documents(docs: DataFrame, vocabulary: str, columns: tuple[str, ...] = ("doc_id",),
                     with_ids: bool = True) -> DataFrame:
    """``columns`` of each document with ``n_tokens``, ``token_ids`` and ``decoded`` text.

    ``vocabulary`` is the tokenizer file's path, read where the job is started. Null texts
    read as empty: no tokens, no text. Without ``with_ids`` the last two columns are replaced
    by SHA-256 digests ``ids_sha256`` (decimal ids joined by blanks) and ``decoded_sha256``.
    """
    with open(vocabulary, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def make():
        bpe = WordBpe(shared.value)

        def handle(batch):
            rows = bpe.batch([t or "" for t in batch.column("text").to_pylist()])
            if with_ids:
                ids = pa.array([[int(i) for i in r[1].split()] for r in rows], pa.list_(pa.int32()))
                last = [ids, pa.array([r[2] for r in rows], pa.string())]
            else:
                last = [pa.array([hashlib.sha256(r[k].encode()).hexdigest() for r in rows], pa.string()) for k in (1, 2)]
            return pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array([r[0] for r in rows], pa.int64()), *last],
                                              [*columns, "n_tokens", *names])
        return handle

    names = ["token_ids", "decoded"] if with_ids else ["ids_sha256", "decoded_sha256"]
    kinds = ["array<int>", "string"] if with_ids else ["string", "string"]
    fields = ", ".join(f"`{c}` {kind}" for c, kind in docs.select(*columns).dtypes)
    return map_slices(docs.select(*dict.fromkeys([*columns, "text"])), make,
                      f"{fields}, n_tokens long, {names[0]} {kinds[0]}, {names[1]} {kinds[1]}")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of every document's ids and decoded text."""
    return encode_documents(spark.read.parquet(f"{root}/documents.parquet"),
                            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), with_ids=False)
