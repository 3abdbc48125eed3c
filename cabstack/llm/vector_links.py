"""Link vectors of nearly equal direction, exactly.

The cosine limit is a largest distance between unit vectors. A sketch of a vector holds a few of its
coordinates after a random rotation and the length of the rest, so two sketches are never further apart
than their vectors. All sketches of a label are compared, in pieces that meet pair by pair; only
vectors whose sketches come close enough to another one travel whole, to be compared exactly.
"""

from __future__ import annotations

import hashlib
import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstack.llm.common import stage
from cabstack.llm.components import components, merge_roots

#: Rotated coordinates in a sketch.
SKETCH = 16
#: Labels with more vectors are cut into pieces of about this size.
PIECE = 1 << 17
#: Sketches compared at once, on each side.
BLOCK = 1024
#: Sketches are stored in half precision, which moves each by less than half of this.
ROUNDING = 1e-3


@lru_cache(maxsize=8)
def directions(size: int) -> np.ndarray:
    """The same random orthonormal directions for every vector of a size."""
    return np.linalg.qr(np.random.default_rng(size).normal(size=(size, min(size, SKETCH))))[0]


def unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)  # keeps squares from over- or underflowing
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def sketches(vectors: np.ndarray) -> np.ndarray:
    seen = unit(vectors) @ directions(vectors.shape[1])
    rest = np.sqrt(np.maximum(0, 1 - (seen * seen).sum(1)))
    return np.column_stack([seen, rest]).astype(np.float16)


def _with_keys(vectors: DataFrame) -> DataFrame:
    """``vectors`` with the digest, size and sketch of each usable vector; null for those that link with nothing."""
    def keys(batches):
        for batch in batches:
            key, size, sketch, usable = ([None] * batch.num_rows for _ in range(4))
            for i, (label, v) in enumerate(zip(batch.column("label").to_pylist(), batch.column("embedding"))):
                v = None if label is None or not v.is_valid or v.values.null_count else v.values.to_numpy().astype(np.float64)
                if v is not None and len(v) and np.isfinite(v).all() and v.any():
                    usable[i], key[i], size[i] = v, hashlib.md5((v + 0.0).tobytes()).digest(), len(v)
            for n in {n for n in size if n}:
                rows = [i for i, m in enumerate(size) if m == n]
                for i, s in zip(rows, sketches(np.stack([usable[i] for i in rows]))):
                    sketch[i] = s.tobytes()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(key, pa.binary()), pa.array(size, pa.int32()), pa.array(sketch, pa.binary())],
                                             [*batch.schema.names, "key", "size", "sketch"])
    fields = ", ".join(f"`{c}` {t}" for c, t in vectors.dtypes)
    return vectors.mapInArrow(keys, f"{fields}, key binary, size int, sketch binary")


def close(a: np.ndarray, b: np.ndarray, cosine: float, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Which sketches of ``a`` and of ``b`` have one on the other side that is near enough for a link.

    With ``same``, both are one set, whose members don't meet themselves."""
    a, b = a.astype(np.float32), b.astype(np.float32)
    half_a, half_b = ((s * s).sum(1, keepdims=True) / 2 for s in (a, b))
    # one product gives minus half the squared distance
    a, b = np.hstack([a, -half_a, np.ones_like(half_a)]), np.hstack([b, np.ones_like(half_b), -half_b])
    least = -(math.sqrt(max(0.0, 2 * (1 - cosine))) + ROUNDING) ** 2 / 2 - 1e-5
    near_a, near_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
    for i in range(0, len(a), BLOCK):
        for j in range(i if same else 0, len(b), BLOCK):
            found = a[i:i + BLOCK] @ b[j:j + BLOCK].T
            if same and i == j:
                np.fill_diagonal(found, -np.inf)
            if found.max() >= least:
                near_a[i:i + BLOCK] |= (found >= least).any(1)
                near_b[j:j + BLOCK] |= (found >= least).any(0)
    return (near_a | near_b,) * 2 if same else (near_a, near_b)


def _candidates(classes: DataFrame, cosine: float) -> DataFrame:
    """``label``, ``key`` and ``piece`` of vectors that may have links, for every pair of pieces (``row``, ``col``) where they may."""
    label = f"label {dict(classes.dtypes)['label']}"
    pieces = classes.groupBy("label", "size").agg(F.ceil(F.count(F.lit(1)) / PIECE).cast("int").alias("pieces"))
    placed = classes.join(pieces, ["label", "size"]).withColumn("piece", F.pmod(F.xxhash64("key"), F.col("pieces")).cast("int"))

    def pack(table):
        return pa.table({**{c: table.column(c)[:1] for c in ("label", "size", "pieces", "piece")},
                         **{c: pa.array([b"".join(table.column(c).to_pylist())], pa.binary()) for c in ("key", "sketch")}})

    packed = placed.select("label", "size", "pieces", "piece", "key", "sketch").groupBy("label", "size", "piece").applyInArrow(
        pack, f"{label}, size int, pieces int, piece int, key binary, sketch binary")
    other = F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))
    met = packed.withColumn("other", other).withColumns({"row": F.least("piece", "other"), "col": F.greatest("piece", "other")})

    def compare(table):
        sides = []
        for key, sketch, size in zip(*(table.column(c).to_pylist() for c in ("key", "sketch", "size"))):
            sides.append((np.frombuffer(key, "V16"), np.frombuffer(sketch, np.float16).reshape(-1, min(size, SKETCH) + 1)))
        row, col = table.column("row")[0].as_py(), table.column("col")[0].as_py()
        if len(sides) == 1:
            near = close(sides[0][1], sides[0][1], cosine, True)[:1] if row == col else [np.zeros(len(sides[0][0]), bool)]
        else:
            near = close(sides[0][1], sides[1][1], cosine, False)
        found = [(k.tobytes(), p) for (keys, _), hit, p in zip(sides, near, table.column("piece").to_pylist()) for k in keys[hit]]
        return pa.table({"label": pa.repeat(table.column("label")[0], len(found)), "row": pa.array([row] * len(found), pa.int32()),
                         "col": pa.array([col] * len(found), pa.int32()), "piece": pa.array([p for _, p in found], pa.int32()),
                         "key": pa.array([k for k, _ in found], pa.binary())})

    return met.groupBy("label", "size", "row", "col").applyInArrow(compare, f"{label}, row int, col int, piece int, key binary")


def _verify(table: pa.Table, cosine: float) -> pa.Table:
    """Links between the vectors of two pieces, or within one."""
    table = table.take(list({k: i for i, k in enumerate(table.column("key").to_pylist())}.values()))  # ids may repeat
    node, weight, piece = (table.column(c).to_numpy() for c in ("node", "copies", "piece"))
    row, col = table.column("row")[0].as_py(), table.column("col")[0].as_py()
    vectors = unit(np.stack(table.column("embedding").to_numpy()).astype(np.float64))
    left, right = np.flatnonzero(piece == row), np.flatnonzero(piece == col)
    links, root = np.zeros(len(node)), np.arange(len(node))
    step = max(1, (1 << 21) // max(1, len(right)))
    for lo in range(0, len(left), step):
        x = left[lo:lo + step]
        linked = (vectors[x] @ vectors[right].T >= cosine) & (node[x][:, None] != node[right])
        some = linked.any(1)
        if not some.any():
            continue
        x, linked = x[some], linked[some]
        count = linked.astype(np.float64)  # whole numbers, which stay exact
        links[x] += count @ weight[right]
        if row != col:
            links[right] += weight[x] @ count
        root = merge_roots(root, x, right[linked.argmax(1)])
        i, j = np.nonzero(linked & (root[x][:, None] != root[right]))
        root = merge_roots(root, x[i], right[j])
    some, joined = np.flatnonzero(links), np.flatnonzero(root != np.arange(len(root)))
    return pa.table({"a": pa.array(np.concatenate([node[some], node[joined]]), pa.int64()),
                     "b": pa.array(np.concatenate([node[some], node[root[joined]]]), pa.int64()),
                     "n": pa.array(np.concatenate([links[some].astype(np.int64), np.zeros(len(joined), np.int64)]), pa.int64())})


def link_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Per vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Vectors link if their labels and sizes are
    equal and their cosine reaches the limit. A null label, and a vector that is null, empty, zero or holds
    nulls or non-finite numbers, links with nothing. Equal vectors are compared once and
    counted as often as they occur. A component is named by its smallest ``vec_id``.
    """
    keyed = _with_keys(vectors.select("vec_id", "embedding", "label"))
    rows = stage(keyed.drop("embedding"), "vectors")
    classes = stage(rows.where("key is not null and vec_id is not null").groupBy("label", "key").agg(
        F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"), F.first("size").alias("size"), F.first("sketch").alias("sketch")), "vector-classes")
    asked = stage(_candidates(classes, cosine), "vector-candidates").join(classes.select("label", "key", "node", "copies"), ["label", "key"])
    whole = keyed.select("label", "key", F.col("vec_id").alias("node"), "embedding")
    found = stage(asked.join(whole, ["label", "key", "node"]).withColumn("size", F.size("embedding")).groupBy("label", "size", "row", "col").applyInArrow(
        lambda t: _verify(t, cosine), "a long, b long, n long"), "vector-links")
    counts = found.where("a = b").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    named = stage(classes.select("label", "key", "node", "copies").join(counts, "node", "left")
                  .join(components(found.select("a", "b")), "node", "left")
                  .select("label", "key", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                          F.coalesce("component", "node").alias("component_id")), "vector-components")
    own = rows.select("vec_id", "label", "key")
    linked = own.where("key is not null").join(named, ["label", "key"], "left").select("vec_id", "n_links", "component_id")
    alone = own.where("key is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def embedding_links(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate vectors of the whole embedding table."""
    return link_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
