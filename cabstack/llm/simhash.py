"""Near-duplicate groups by SimHash fingerprints.

A text's fingerprint holds, for each of 64 bits, the majority vote of its word shingles'
hashes; similar texts get fingerprints that differ in few bits. Fingerprints within the
radius are found by comparing bit planes: a block of fingerprints is stored as 64 rows of
bits, one row per bit position, so that one bitwise operation updates the distance to 64
fingerprints at once.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstack.llm.common import as_bytes, map_slices, stage
from cabstack.llm.components import components, merge_roots

SEED = 42
#: A fingerprint has this many parts of equal width; with up to two differing bits at least two parts are equal.
PARTS = 4
#: Groups of fingerprints with equal parts are split again by parts of their other bits from this size on.
SPLIT_FROM = 4096
#: Small groups are packed into blocks of about this many fingerprints.
BLOCK = 4096


def fingerprint(text: bytes, shingle: int) -> int:
    """64-bit majority vote over the XXH64 hashes of a text's word shingles; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = ends[min(shingle, len(words)) - 1:]
    hashed = xxhash.xxh64_intdigest
    hashes = np.array([hashed(joined[a:b], SEED) for a, b in zip(starts.tolist(), last.tolist())], np.uint64)
    votes = sum(np.unpackbits(hashes[i:i + 65536].view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
                for i in range(0, len(hashes), 65536))
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.uint64)[0])


def with_fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and the ``fingerprint`` (as a signed long) of each document; null texts read as empty."""
    def make():
        def handle(batch):
            prints = np.array([fingerprint(t, shingle) for t in as_bytes(batch.column("text"))], np.uint64)
            return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))],
                                              ["doc_id", "fingerprint"])
        return handle
    return map_slices(docs.select("doc_id", "text"), make,
                      f"doc_id {dict(docs.dtypes)['doc_id']}, fingerprint long")


def near_pairs(queries: np.ndarray, block: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs (query, block member) of fingerprints that differ in at most ``radius`` bits.

    The block's bit planes are compared plane by plane. Distances are kept as vertical
    binary counters, updated by carry and save; words of 64 members are left out as soon as
    all their counters have passed the radius.
    """
    lanes = -(-len(block) // 64)
    padded = np.zeros(lanes * 64, np.uint64)
    padded[:len(block)] = block
    bits = np.unpackbits(padded.view(np.uint8), bitorder="little").reshape(-1, 64)
    planes = np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(np.uint64)  # 64 x lanes
    q, lane = np.repeat(np.arange(len(queries)), lanes), np.tile(np.arange(lanes), len(queries))
    digits = max(1, radius.bit_length())
    counter = [np.zeros(len(q), np.uint64) for _ in range(digits)]
    over = np.zeros(len(q), np.uint64)
    full = np.uint64(0xFFFFFFFFFFFFFFFF)
    for bit in range(64):
        flip = np.where((queries[q] >> np.uint64(bit)) & np.uint64(1), full, np.uint64(0))
        carry = planes[bit][lane] ^ flip
        for k in range(digits):
            counter[k], carry = counter[k] ^ carry, counter[k] & carry
        over |= carry
        if bit % 8 == 7:
            live = (over | _above(counter, radius)) != full
            if not live.all():
                q, lane, over = q[live], lane[live], over[live]
                counter = [c[live] for c in counter]
            if not len(q):
                break
    near = ~(over | _above(counter, radius))
    hit, member = np.nonzero(np.unpackbits(near.view(np.uint8), bitorder="little").reshape(-1, 64))
    j = lane[hit] * 64 + member
    return q[hit][j < len(block)], j[j < len(block)]


def _above(counter: list[np.ndarray], radius: int) -> np.ndarray:
    """Bits of the members whose counter holds more than ``radius``."""
    above, equal = np.zeros_like(counter[0]), ~np.zeros_like(counter[0])
    for k in reversed(range(len(counter))):
        if radius >> k & 1:
            equal &= counter[k]
        else:
            above |= equal & counter[k]
            equal &= ~counter[k]
    return above


def forest(prints: np.ndarray, radius: int, step: int = 256) -> np.ndarray:
    """For each fingerprint of a block the smallest index that it reaches over links within the block."""
    root = np.arange(len(prints))
    for lo in range(0, len(prints), step):
        a, b = near_pairs(prints[lo:lo + step], prints, radius)
        root = merge_roots(root, a + lo, b)
    return root


def fingerprint_links(prints: DataFrame, radius: int = 2) -> DataFrame:
    """Links ``a``, ``b`` that connect the ids of all fingerprints at most ``radius`` bits apart.

    ``prints`` has one row per distinct ``fingerprint`` with its ``node`` number. Fingerprints
    meet when at least PARTS - radius of their parts are equal. Large groups are split again by
    the same rule over their remaining 32 bits, after which a group shares 48 bits and so
    holds at most 65,536 distinct fingerprints. Each group gives a spanning forest instead
    of all its pairs.
    """
    if not 0 <= radius <= 2:
        raise ValueError("radius must be 0, 1 or 2")

    def key(width: int, offsets: tuple[int, ...], tag: int):
        parts = [F.shiftrightunsigned("fingerprint", o).bitwiseAND((1 << width) - 1) for o in offsets]
        return F.struct(F.lit(tag).alias("tag"), F.shiftleft(parts[0], width).bitwiseOR(parts[1]).alias("bits"))

    chosen = list(combinations(range(PARTS), 2))
    first = [key(16, (16 * i, 16 * j), t) for t, (i, j) in enumerate(chosen)]
    rows = prints.select("node", "fingerprint", F.explode(F.array(*first)).alias("key"))
    size = stage(rows.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "fingerprint-groups")
    rows = rows.join(size, "key")
    # the 32 bits outside the equal parts, again in four parts of which two are equal
    again = F.when(F.lit(False), F.array(key(8, (0, 8), 0)))
    for t, equal in enumerate(chosen):
        left = [16 * p + 8 * half for p in range(PARTS) if p not in equal for half in (0, 1)]
        again = again.when(F.col("key.tag") == t, F.array(*(key(8, pair, s) for s, pair in enumerate(combinations(left, 2)))))
    whole = F.array(F.struct(F.lit(-1).alias("tag"), F.lit(0).cast("long").alias("bits")))
    rows = rows.withColumn("sub", F.explode(F.when(F.col("n") > SPLIT_FROM, again).otherwise(whole)))
    groups = (rows.groupBy("key", "sub").agg(F.collect_list(F.struct("node", "fingerprint")).alias("members"))
              .where(F.size("members") > 1).select("members"))

    def link(batches):
        nodes, prints_, held = [], [], 0
        for batch in batches:
            lists = batch.column("members")
            offsets, flat = lists.offsets.to_numpy(), lists.values
            node, fp = flat.field("node").to_numpy(), flat.field("fingerprint").to_numpy()
            for lo, hi in zip(offsets[:-1], offsets[1:]):
                nodes.append(node[lo:hi])
                prints_.append(fp[lo:hi])
                held += hi - lo
                if held >= BLOCK:
                    yield edges(nodes, prints_)
                    nodes, prints_, held = [], [], 0
        if held:
            yield edges(nodes, prints_)

    def edges(nodes, prints_):
        node, at = np.unique(np.concatenate(nodes), return_index=True)
        root = forest(np.concatenate(prints_)[at].view(np.uint64), radius)
        joined = np.flatnonzero(root != np.arange(len(root)))
        return pa.RecordBatch.from_arrays([pa.array(node[joined]), pa.array(node[root[joined]])], ["a", "b"])

    return groups.mapInArrow(link, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every document.

    Documents are linked when their fingerprints differ in at most ``radius`` bits; a
    component is named by its smallest ``doc_id``. Texts without words share fingerprint
    zero. Rows with a null ``doc_id`` join their fingerprint's component but never name it;
    if no row of it has an id, its component is null. Repeated rows stay repeated.
    """
    prints = stage(with_fingerprints(docs, shingle), "fingerprints")
    classes = stage(prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "classes")
    found = components(fingerprint_links(classes, radius))
    named = stage(classes.join(found, "node", "left")
                  .select("fingerprint", F.coalesce("component", "node").alias("component_id")), "class-components")
    return prints.join(named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """The rows of ``docs`` that stay when every near-duplicate group keeps its smallest ``doc_id``.

    If that id occurs in several rows, one of them stays for each fingerprint that the group has under it; its
    rows in other groups go. Rows with a null ``doc_id`` stay, since nothing can name them.
    """
    groups = stage(near_duplicate_groups(docs, shingle, radius), "near-duplicates")
    dropped = groups.where("doc_id <> component_id").select("doc_id").distinct()
    kept = docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
    repeated = stage(groups.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"), F.expr("bool_or(doc_id = component_id)").alias("names"))
                     .where("n > 1 AND names").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return kept
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "text").join(repeated, "doc_id", "left_semi")
    prints = with_fingerprints(rows.select("text").distinct().select(F.col("text").alias("doc_id"), "text"), shingle)
    own = groups.where("doc_id = component_id").select("doc_id", "fingerprint")
    again = (rows.join(prints.withColumnRenamed("doc_id", "printed"), F.col("text").eqNullSafe(F.col("printed")))
             .join(own, ["doc_id", "fingerprint"], "left_semi").dropDuplicates(["doc_id", "fingerprint"]).select("row.*"))
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(again)


def document_simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents: 3-word shingles, at most 2 differing bits."""
    groups = near_duplicate_groups(spark.read.parquet(f"{root}/documents.parquet"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
