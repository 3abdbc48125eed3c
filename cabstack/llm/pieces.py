"""Encode and decode whole texts with a merge-type vocabulary of text pieces.

A text's characters are joined step by step: an agenda holds all neighbouring symbols that
form a piece, ordered by the piece's score, and the best pair is joined first. Parts of a text
that no piece can bridge are encoded on their own, each distinct one once per task, and
checked there against the sentencepiece library.
"""

from __future__ import annotations

import hashlib
import os
import re
from heapq import heapify, heappop, heappush

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from cabstack.llm.common import map_slices

#: Stands for a blank in pieces.
BLANK = "▁"
#: A task keeps at most about twice this many encoded parts, none of more than ``LONG_PART`` characters.
MAX_PARTS = 250_000
LONG_PART = 60
#: Cost of joining symbols that form no piece.
NO_PIECE = float("inf")


class PieceBpe:
    """The vocabulary of a merge-type model file with byte fallback."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model, num_threads=1)
        pieces = dict(enumerate(map(self.library.id_to_piece, range(self.library.vocab_size()))))
        self.byte = {i: int(t[1:-1], 16) for i, t in pieces.items() if self.library.is_byte(i)}
        self.byte_id = {b: i for i, b in self.byte.items()}
        control = {i for i in pieces if self.library.is_control(i)}
        self.id = {t: i for i, t in pieces.items() if not (i in self.byte or i in control or self.library.is_unknown(i))}
        self.text = {i: "" if i in control else t.replace(BLANK, " ") for i, t in pieces.items()}
        self.number = {i: str(i) for i in pieces}
        self.cost = {t: -self.library.get_score(i) for t, i in self.id.items()}  # the least is joined first
        # a blank joins what follows it, or other blanks; characters of no longer piece stand alone
        longer = [t for t in self.id if len(t) > 1]
        if any(BLANK in t.lstrip(BLANK) for t in longer):
            raise ValueError("the vocabulary has pieces with a blank after other characters")
        joint = {c for t in longer for c in t} - {BLANK}
        # marks follow only other marks and blanks within a piece, so a part may end before them
        pairs = {t[i:i + 2] for t in longer for i in range(len(t) - 1)}
        marks, before = {c for c in joint if not (c.isalpha() or c.isdecimal())}, None
        while marks != before:
            before, marks = marks, marks - {b for a, b in pairs if a not in marks and a != BLANK}
        mark, other = ("".join(map(re.escape, sorted(s))) for s in (marks, joint - marks))
        #: a character of its own; the library puts a blank before every text, which must not touch a part
        self.apart = next(c for c in map(chr, range(32)) if c not in joint and self.library.normalize(c) == BLANK + c)
        self.cut = re.compile(f"{BLANK}*[{mark}]+[{other}]*|{BLANK}*[{other}]+|{BLANK}+|[^{BLANK}{mark}{other}]+")
        self.parts: dict[str, tuple[int, str, str]] = {}
        self.older: dict[str, tuple[int, str, str]] = {}

    def encode(self, text: str) -> list[int]:
        """Ids of a normalised text, whose blanks are written as in pieces."""
        out = []
        for s in self._join(text) if len(text) <= LONG_PART else self._join_long(text):
            out += [self.id[s]] if s in self.id else [self.byte_id[b] for b in s.encode()]
        return out

    def _join(self, text: str) -> list[str]:
        """The symbols of a short text; its agenda is a list with the cost of joining each symbol to the next."""
        symbol, cost = list(text), self.cost.get
        agenda = [cost(a + b, NO_PIECE) for a, b in zip(symbol, symbol[1:])]
        while agenda and (least := min(agenda)) < NO_PIECE:
            i = agenda.index(least)
            symbol[i] += symbol.pop(i + 1)
            del agenda[i]
            if i < len(agenda):
                agenda[i] = cost(symbol[i] + symbol[i + 1], NO_PIECE)
            if i:
                agenda[i - 1] = cost(symbol[i - 1] + symbol[i], NO_PIECE)
        return symbol

    def _join_long(self, text: str) -> list[str]:
        """The same for any length; the agenda is a heap, where pairs stay after one of the two was joined to another."""
        symbol, cost = list(text), self.cost
        after, before = list(range(1, len(symbol) + 1)), list(range(-1, len(symbol) - 1))
        agenda = [(cost[a + b], i, a + b) for i, (a, b) in enumerate(zip(symbol, symbol[1:])) if a + b in cost]
        heapify(agenda)
        while agenda:
            _, i, joined = heappop(agenda)
            j = after[i]
            if symbol[i] is None or j == len(symbol) or symbol[i] + symbol[j] != joined:
                continue
            symbol[i], symbol[j] = joined, None
            after[i] = k = after[j]
            if k < len(symbol):
                before[k] = i
                if joined + symbol[k] in cost:
                    heappush(agenda, (cost[joined + symbol[k]], i, joined + symbol[k]))
            h = before[i]
            if h >= 0 and symbol[h] + joined in cost:
                heappush(agenda, (cost[symbol[h] + joined], h, symbol[h] + joined))
        return [s for s in symbol if s is not None]

    def decode(self, ids: list[int]) -> str:
        """The text of ids, with the blank in front that encoding adds; control ids have none."""
        if self.byte.keys().isdisjoint(ids):
            return "".join(map(self.text.__getitem__, ids))
        parts = (bytes([self.byte[i]]) if i in self.byte else self.text[i].encode() for i in ids)
        return b"".join(parts).decode("utf-8", "replace")

    def learn(self, parts: set[str]) -> dict[str, tuple[int, str, str]]:
        """Encode unseen parts; returns those too long to be kept. Parts not met since the last overflow are forgotten."""
        if len(self.parts) > MAX_PARTS:
            self.older, self.parts = self.parts, {}
        new = parts - self.parts.keys()
        again = new & self.older.keys()
        self.parts.update((p, self.older[p]) for p in again)
        new = list(new - again)
        skip = len(self.library.encode(self.apart))
        wanted = self.library.encode([self.apart + p for p in new])
        long = {}
        for part, same in zip(new, wanted):
            ids = self.encode(part)
            if ids != same[skip:]:
                raise ValueError(f"the library encodes {part[:80]!r} as {same[skip:][:80]}, not as {ids[:80]}")
            (self.parts if len(part) <= LONG_PART else long)[part] = len(ids), " ".join(map(self.number.__getitem__, ids)), self.decode(ids)
        return long

    def batch(self, texts: list[str]) -> list[tuple[int, str, str]]:
        """For each text its number of ids with the end's, the ids joined by blanks, and their text."""
        end = self.library.eos_id()
        cut = [self.cut.findall(self.library.normalize(t)) if t else [] for t in texts]
        known = self.learn(set().union(*cut))
        known = self.parts | known if known else self.parts
        out = []
        for parts in cut:
            count, ids, text = zip(*map(known.__getitem__, parts)) if parts else ((), (), ())
            out.append((sum(count) + 1, " ".join([*ids, str(end)]), "".join(text)[1:]))
        return out


def encode_pieces(docs: DataFrame, model: str, with_ids: bool = True) -> DataFrame:
    """``doc_id`` of each document with ``n_tokens``, ``token_ids`` and ``decoded`` text.

    ``model`` is the vocabulary file's path, read where the job is started. Every text ends with the end id, which
    counts as a token; null texts read as empty and have no other. Repeated rows are encoded alike. Without
    ``with_ids`` the last two columns are replaced by SHA-256 digests ``ids_sha256`` (decimal ids joined
    by blanks) and ``decoded_sha256``.
    """
    with open(model, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    names = ["token_ids", "decoded"] if with_ids else ["ids_sha256", "decoded_sha256"]

    def make():
        bpe = PieceBpe(shared.value)

        def handle(batch):
            n, ids, text = zip(*bpe.batch([t or "" for t in batch.column("text").to_pylist()]))
            if with_ids:
                last = [pa.array([list(map(int, i.split())) for i in ids], pa.list_(pa.int32())), pa.array(text, pa.string())]
            else:
                last = [pa.array([hashlib.sha256(x.encode()).hexdigest() for x in column], pa.string()) for column in (ids, text)]
            return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n, pa.int64()), *last], ["doc_id", "n_tokens", *names])
        return handle

    kinds = ["array<int>", "string"] if with_ids else ["string", "string"]
    return map_slices(docs.select("doc_id", "text"), make,
                      f"doc_id {dict(docs.dtypes)['doc_id']}, n_tokens long, {names[0]} {kinds[0]}, {names[1]} {kinds[1]}")


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of every document's piece ids and decoded text."""
    return encode_pieces(spark.read.parquet(f"{root}/documents.parquet"),
                         os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), with_ids=False)
