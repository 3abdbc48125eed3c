"""Find and mask personal data, and the words that would still give it away.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers. All words of texts
with any of them are tested by how often they occur in the corpus without it: a word that mostly
occurs together with one address or number, or mostly in texts with any personal data, reveals
it even after the address itself is masked, so such words are masked too, wherever they stand
in these texts.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstack.llm.common import Words, as_bytes, map_slices, stage

KINDS = ("email", "ip", "card", "phone")
TERM = "term"
#: A word reveals an address or number if it occurs with it in this share of all documents with the word.
DISCLOSURE = 0.5
#: Documents without personal data that every word is taken to have on top of those counted.
SMOOTHING = 0.5
#: Bits of the filter that keeps uninteresting words out of the counting shuffle (1 MiB).
FILTER_BITS = 23

# A match can only begin where a run of digits begins, which keeps long runs linear.
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")


def luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, number of the kind, end) of all personal data in a text, in that order."""
    found = []
    if "@" in text:
        free = 0
        for m in _DOMAIN.finditer(text):
            before = text[free:m.start()]
            local = len(before) - len(before.rstrip(_LOCAL))
            if local:
                found.append((m.start() - local, 0, m.end()))
            free = m.end() if local else m.start() + 1  # no local part goes back beyond an @
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
                found.append((m.start(), 1, m.end()))
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append((m.start(), 2, m.end()))
        if "+" in text:
            found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_DIGIT.findall(m[0])) <= 15]
    return sorted(found)


def _identity(text: str, start: int, kind: int, end: int) -> int:
    """A stable number for an address or number, however it is spaced or capitalised."""
    value = re.sub(r"[ ().-]", "", text[start:end]) if kind > 1 else text[start:end].lower()
    return int.from_bytes(hashlib.md5(f"{KINDS[kind]}:{value}".encode()).digest()[:8], "little", signed=True)


def open_words(text: str, spans: list[tuple[int, int, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of all words outside the spans."""
    raw = text.encode()
    words = Words([raw], letters_only=True)
    if len(raw) == len(text):
        start, end = words.start, words.end
    else:  # from bytes to code points
        points = np.concatenate([[0], np.cumsum((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80)])
        start, end = points[words.start], points[words.end]
    free = np.ones(len(start), bool)
    for a, _, b in spans:
        free[np.searchsorted(end, a, "right"):np.searchsorted(start, b)] = False
    return words.hash[free].view(np.int64), start[free], end[free]


_WORDS = "array<struct<term:bigint,start:int,`end`:int>>"


def find_base(docs: DataFrame) -> DataFrame:
    """``doc_id``, counts per kind, spans, their identities, and the words outside them, for every document.

    ``text_key`` names texts with personal data by their digest; it is null for all others.
    """
    def make():
        def handle(batch):
            rows = {k: [] for k in ("spans", "entities", "key")}
            open_ = [(np.empty(0, np.int64),) * 3]
            offsets = np.zeros(batch.num_rows + 1, np.int32)
            counts = np.zeros((batch.num_rows, len(KINDS)), np.int64)
            for n, text in enumerate(batch.column("text").to_pylist()):
                spans = base_spans(text or "")
                for _, kind, _ in spans:
                    counts[n, kind] += 1
                rows["spans"].append([{"start": a, "kind": k, "end": b} for a, k, b in spans])
                rows["entities"].append(sorted({_identity(text, *s) for s in spans}))
                if spans:
                    open_.append(open_words(text, spans))
                offsets[n + 1] = offsets[n] + (len(open_[-1][0]) if spans else 0)
                rows["key"].append(hashlib.md5(text.encode()).hexdigest() if spans else None)
            span = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))
            term, start, end = map(np.concatenate, zip(*open_))
            words = pa.StructArray.from_arrays([pa.array(term), pa.array(start, pa.int32()), pa.array(end, pa.int32())], ["term", "start", "end"])
            return pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c) for c in counts.T), pa.array(rows["spans"], span),
                 pa.array(rows["entities"], pa.list_(pa.int64())), pa.ListArray.from_arrays(pa.array(offsets), words),
                 pa.array(rows["key"], pa.string())],
                ["doc_id", *(f"n_{k}" for k in KINDS), "base", "entities", "words", "text_key"])
        return handle
    return map_slices(docs.select("doc_id", "text"), make,
                      f"doc_id {dict(docs.dtypes)['doc_id']}, {', '.join(f'n_{k} long' for k in KINDS)}, "
                      f"base array<struct<start:int,kind:int,`end`:int>>, entities array<bigint>, words {_WORDS}, text_key string")


def document_frequency(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``term`` and ``n_docs``, the number of documents with it, for the given word hashes.

    A fixed-size bit filter made of ``terms`` lets tasks drop most other words before
    anything is shuffled; however many terms there are, the counts stay exact.
    """
    slot = F.shiftrightunsigned("term", 64 - FILTER_BITS)
    bits = (terms.select(F.shiftright(slot, 6).alias("at"), F.expr(f"shiftleft(1L, int(shiftrightunsigned(term, {64 - FILTER_BITS}) & 63))").alias("bit"))
            .groupBy("at").agg(F.bit_or("bit").alias("bits")).toPandas())
    table = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    table[bits["at"].to_numpy(np.int64)] = bits["bits"].to_numpy(np.int64)
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def make():
        wanted = shared.value.view(np.uint64)

        def handle(batch):
            words = Words(as_bytes(batch.column("text")), letters_only=True)
            slots = words.hash >> np.uint64(64 - FILTER_BITS)
            hit = (wanted[(slots >> np.uint64(6)).astype(np.int64)] >> (slots & np.uint64(63))) & np.uint64(1) == 1
            text, term = words.text[hit], words.hash[hit]
            order = np.lexsort((text, term))
            text, term = text[order], term[order]
            new = np.concatenate([[True], (text[1:] != text[:-1]) | (term[1:] != term[:-1])])[:len(term)]
            found, count = np.unique(term[new], return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(count, pa.int64())], ["term", "n"])
        return handle

    counted = map_slices(docs.select("text"), make, "term long, n long")
    return counted.groupBy("term").agg(F.sum("n").alias("n_docs")).join(terms, "term", "left_semi")


def revealing_spans(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``text_key`` with ``terms``, the spans of words that reveal personal data in their text.

    A word reveals an address or number if most documents with the word hold that one; a word of
    a single text always does. It also does if far more documents with the word hold personal data of
    any kind than documents at large, which finds names that stand with a new address each time.
    """
    texts = stage(found.where("text_key is not null").groupBy("text_key")
                  .agg(F.first("entities").alias("entities"), F.first("words").alias("words"), F.count(F.lit(1)).alias("n")), "private-texts")
    words = texts.select("text_key", F.explode("words").alias("x")).select("text_key", "x.*")
    once = texts.select("text_key", "n", F.explode(F.array_distinct("words.term")).alias("term"))
    pooled = stage(once.groupBy("term").agg(F.count(F.lit(1)).alias("n_texts"), F.sum("n").alias("n_private")), "private-terms")
    counts = stage(pooled.join(document_frequency(docs, pooled.select("term")), "term"), "term-counts")
    mostly = F.col("n_both") >= DISCLOSURE * (F.col("n_docs") + SMOOTHING)

    # an address of one text needs no counting: its documents are that text's copies
    in_text = (once.join(counts.where(F.col("n_docs") + SMOOTHING <= F.col("n_private") / DISCLOSURE), "term")
               .withColumn("n_both", F.col("n")).where(mostly).select("text_key", "term"))
    holders = texts.select("text_key", F.explode("entities").alias("entity"))
    shared = stage(holders.join(holders.groupBy("entity").count().where("count > 1").select("entity"), "entity"), "shared-entities")
    pairs = shared.join(once, "text_key")
    joint = (pairs.groupBy("entity", "term").agg(F.sum("n").alias("n_both")).join(counts, "term").where(mostly).select("entity", "term"))
    with_shared = pairs.join(joint, ["entity", "term"]).select("text_key", "term")

    private, whole = found.agg(F.count("text_key"), F.count(F.lit(1))).first()
    chance = private / max(whole, 1)
    # where personal data is common, words meet it by accident, so more texts have to agree
    trust = F.col("n_texts") * (1 - chance) ** 2 / (F.col("n_texts") * (1 - chance) ** 2 + SMOOTHING)
    excess = trust * (F.col("n_private") / F.col("n_docs") - chance)
    anywhere = once.join(counts.where(excess > DISCLOSURE * (1 - chance)).select("term"), "term").select("text_key", "term")

    revealing = in_text.unionByName(with_shared).unionByName(anywhere).distinct()
    return (words.join(revealing, ["text_key", "term"]).groupBy("text_key")
            .agg(F.array_sort(F.collect_set(F.struct("start", F.lit(len(KINDS)).alias("kind"), "end"))).alias("terms")))


def personal_data(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, counts ``n_email`` to ``n_phone``, the spans ``base``, and ``terms``.

    Spans are (start, kind, end) in code points, end exclusive. A null text has none.
    """
    found = stage(find_base(docs), "personal-data")
    terms = stage(revealing_spans(docs, found), "revealing-terms")
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    columns = ["doc_id", *(f"n_{k}" for k in KINDS), "base"]
    with_data = found.where("text_key is not null").join(terms, "text_key", "left").select(*columns, F.coalesce("terms", none).alias("terms"))
    return found.where("text_key is null").select(*columns, none.alias("terms")).unionByName(with_data)


def mask(text: str, spans: list[tuple[int, int, int]]) -> str:
    """Replace every span by its kind in brackets; overlapping spans share the first one's."""
    out, done = [], 0
    for start, kind, end in sorted(spans):
        if start >= done:
            out += [text[done:start], f"[{(*KINDS, TERM)[kind].upper()}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def mask_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data and revealing words masked in ``text``; other columns stay.

    A column ``n_chars`` is set to the new length. Null texts stay null.
    """
    found = stage(find_base(docs), "personal-data")
    terms = stage(revealing_spans(docs, found), "revealing-terms")
    names = docs.columns
    extra = "mask_terms" + "_" * max(map(len, names))  # longer than any name that is taken
    keyed = docs.join(terms.select(F.col("text_key").alias(extra + "key"), F.col("terms").alias(extra)),
                      F.coalesce(F.md5(F.col("text").cast("binary")), F.lit("")) == F.col(extra + "key"), "left")

    def make():
        def handle(batch):
            texts = []
            for text, terms in zip(batch.column("text").to_pylist(), batch.column(extra).to_pylist()):
                spans = [*base_spans(text or ""), *((t["start"], t["kind"], t["end"]) for t in terms or [])]
                texts.append(mask(text, spans) if spans else text)
            return pa.RecordBatch.from_arrays([pa.array(texts, pa.string()) if c == "text" else batch.column(c) for c in names], names)
        return handle

    masked = map_slices(keyed.select(*names, extra), make, ", ".join(f"`{c}` {t}" for c, t in docs.dtypes))
    return masked.withColumn("n_chars", F.length("text").cast(dict(docs.dtypes)["n_chars"])) if "n_chars" in docs.columns else masked


def span_text(spans: str) -> Column:
    """Spans as kind:start:end, joined by commas."""
    kinds = F.array(*map(F.lit, (*KINDS, TERM)))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(kinds, s["kind"] + 1), s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and spans of personal data and revealing words in every document."""
    found = personal_data(spark.read.parquet(f"{root}/documents.parquet"))
    return (found.withColumn("all", F.array_sort(F.concat("base", "terms")))
            .select("doc_id", *(f"n_{k}" for k in KINDS), F.sha2(span_text("base").cast("binary"), 256).alias("base_sha256"),
                    span_text("all").alias("spans")))
