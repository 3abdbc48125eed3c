"""A trie of all conversations, which shows where they share their first turns and where they part.

Turns are reduced to digests. A node of the compacted trie is a place where conversations part
or end; its edge covers the turns since the node above. A node is found by its handle: the
prefix at that depth on its edge that is divisible by the largest power of two. A conversation
locates the node where it leaves the trie by a binary search over such depths, so that it looks up
about as many handles as its number of turns has binary digits. Conversations are inserted in
batches: all look for their exit, one of those that go on alike is added, and the others search on
from there. Edges are expanded to a row for every turn at the end.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstack.llm.common import stage

#: Key of the root: the digest of no turns.
ROOT = hashlib.md5().digest()
#: Conversation ids are joined to texts in ranges of this many.
ID_RANGE = 10_000

_NODE = "key binary, depth int, top int, parent binary, before long, keys array<binary>, sizes array<long>"


def turn_lists(conversations: DataFrame) -> DataFrame:
    """``conv_id`` and its ``turns`` in order, each with a ``key`` (digest of role and text) and the text's ``size`` in bytes.

    Turns without a number come first, turns of equal number in the order of their digests; a null role or text
    reads as empty. Rows without ``conv_id`` belong to no conversation.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    key = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    turns = conversations.where("conv_id is not null").select(
        "conv_id", F.struct(F.col("turn").isNotNull().alias("numbered"), F.coalesce("turn", F.lit(0)).alias("turn"), key.alias("key"),
                            F.octet_length(text).cast("long").alias("size")).alias("turn"))
    return turns.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns")).select(
        "conv_id", F.transform("turns", lambda t: F.struct(t["key"].alias("key"), t["size"].alias("size"))).alias("turns"))


def _paths(lists: DataFrame) -> DataFrame:
    """``conv_id``, the digests of all its prefixes (``path``) and of the whole (``end``), and its text ``sizes``."""
    def chain(batches):
        for batch in batches:
            paths = []
            for keys in batch.column("keys").to_pylist():
                running, path = hashlib.md5(), []
                for key in keys:
                    running.update(key)
                    path.append(running.digest())
                paths.append(path)
            ends = [p[-1] if p else ROOT for p in paths]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(ends, pa.binary()), pa.array(paths, pa.list_(pa.binary())),
                                              batch.column("sizes")], ["conv_id", "end", "path", "sizes"])
    return lists.select("conv_id", F.col("turns.key").alias("keys"), F.col("turns.size").alias("sizes")).mapInArrow(
        chain, "conv_id long, end binary, path array<binary>, sizes array<long>")


def fattest(low: Column, high: Column) -> Column:
    """The number above ``low``, up to ``high``, that is divisible by the largest power of two."""
    digits = F.length(F.bin(low.bitwiseXOR(high))) - 1
    return F.call_function("shiftleft", F.call_function("shiftright", high, digits), digits)


def _total(sizes: Column) -> Column:
    return F.aggregate(sizes, F.lit(0).cast("long"), lambda a, b: a + b)


def _locate(waiting: DataFrame, nodes: DataFrame, steps: int) -> DataFrame:
    """``waiting`` with ``depth``, up to which each conversation follows the trie, and the ``edge`` it leaves or ends on.

    ``found`` is the depth of a node on its way. An edge is null for those that leave at a node.
    """
    handle = F.element_at("keys", fattest(F.col("top"), F.col("depth")) - F.col("top"))
    handles = nodes.where("depth > 0").select(handle.alias("handle"), "key", F.col("depth").alias("at"), "top")
    nowhere = F.concat("end", F.lit(b"-"))  # no key has this length
    length = F.size("path")
    waiting = waiting.withColumn("limit", length)
    for _ in range(steps):
        middle = fattest(F.col("found"), F.col("limit"))
        asked = waiting.withColumn("middle", F.when(F.col("found") < F.col("limit"), middle))
        asked = asked.withColumn("handle", F.coalesce(F.get("path", F.col("middle") - 1), nowhere)).join(handles, "handle", "left")
        through = F.coalesce(F.get("path", F.col("at") - 1) == F.col("key"), F.lit(False))
        waiting = asked.select(
            *(c for c in waiting.columns if c not in ("found", "limit")),
            F.when(F.col("at").isNull(), F.col("found")).when(through, F.col("at")).otherwise(F.col("top")).alias("found"),
            F.when(F.col("middle").isNull() | through, F.col("limit")).when(F.col("at").isNull(), F.col("middle") - 1)
            .otherwise(F.col("top")).alias("limit"))
    edges = nodes.where("depth > 0").select(F.col("keys")[0].alias("next"), F.col("key").alias("edge"), F.col("keys").alias("edge_keys"))
    located = waiting.drop("limit").withColumn("next", F.coalesce(F.get("path", F.col("found")), nowhere)).join(edges, "next", "left")
    # a prefix's digest stands for all turns before it, so equal digests are the shared turns
    shared = F.coalesce(F.size(F.array_intersect("edge_keys", "path")), F.lit(0))
    return located.withColumn("depth", F.col("found") + F.when(F.col("edge").isNull(), 0).otherwise(shared)).drop("next", "edge_keys")


def _insert(nodes: DataFrame, located: DataFrame) -> DataFrame:
    """``nodes`` with edges cut where conversations leave or end, and a new leaf for each way to go on."""
    cuts = located.where("edge is not null").groupBy(F.col("edge").alias("key")).agg(F.collect_set("depth").alias("cuts"))
    bounds = F.array_sort(F.array_distinct(F.concat(F.array("top", "depth"), F.coalesce("cuts", F.array().cast("array<int>")))))
    part = nodes.where("depth > 0").join(cuts, "key", "left").withColumn("bounds", bounds).select(
        "*", F.explode(F.sequence(F.lit(1), F.size("bounds") - 1)).alias("i"))
    low, high = F.col("bounds")[F.col("i") - 1], F.col("bounds")[F.col("i")]
    skip, length = low - F.col("top"), high - low
    cut = part.select(F.col("keys")[high - F.col("top") - 1].alias("key"), high.alias("depth"), low.alias("top"),
                      F.when(skip == 0, F.col("parent")).otherwise(F.get("keys", skip - 1)).alias("parent"),
                      (F.col("before") + _total(F.slice("sizes", F.lit(1), skip))).alias("before"),
                      F.slice("keys", skip + 1, length).alias("keys"), F.slice("sizes", skip + 1, length).alias("sizes"))
    onward = located.where(F.col("depth") < F.size("path"))
    chosen = onward.groupBy(F.col("path")[F.col("depth")].alias("next")).agg(
        F.min_by(F.struct("end", "depth", "path", "sizes"), F.xxhash64("end")).alias("c")).select("c.*")
    rest = F.size("path") - F.col("depth")
    leaves = chosen.select(F.col("end").alias("key"), F.size("path").alias("depth"), F.col("depth").alias("top"),
                           F.coalesce(F.get("path", F.col("depth") - 1), F.lit(ROOT)).alias("parent"),
                           _total(F.slice("sizes", F.lit(1), F.col("depth"))).alias("before"),
                           F.slice("path", F.col("depth") + 1, rest).alias("keys"), F.slice("sizes", F.col("depth") + 1, rest).alias("sizes"))
    return nodes.where("depth = 0").unionByName(cut).unionByName(leaves)


def build_trie(classes: DataFrame) -> DataFrame:
    """The compacted trie of distinct conversations (``end``, ``path``, ``sizes``), one row a node.

    ``depth`` is a node's number of turns and ``top`` that of its ``parent``; ``keys`` and ``sizes`` belong to the turns
    between them, and ``before`` is the bytes of all earlier ones.
    """
    spark = classes.sparkSession
    nodes = stage(spark.createDataFrame([(ROOT, 0, 0, None, 0, [], [])], _NODE), "trie")
    steps = (classes.agg(F.max(F.size("path"))).first()[0] or 0).bit_length()
    waiting = classes.where(F.size("path") > 0).select("end", "path", "sizes", F.lit(0).alias("found"))
    while not waiting.isEmpty():
        located = stage(_locate(waiting, nodes, steps), "trie-exits")
        nodes = stage(_insert(nodes, located), "trie")
        waiting = located.join(nodes.select(F.col("key").alias("end")), "end", "left_anti").select(
            "end", "path", "sizes", F.col("depth").alias("found"))
    return nodes


def _subtree_sums(nodes: DataFrame, sums: list[str], least: str) -> DataFrame:
    """``key`` with each column added up (``least``: its minimum) over the node and all nodes below.

    Every step doubles the distance from which a node has gathered, so deep tries take few steps.
    """
    state = stage(nodes.select("key", F.col("parent").alias("up"), *sums, least), "trie-sums")
    while not state.where("up is not null").isEmpty():
        gained = state.where("up is not null").groupBy(F.col("up").alias("key")).agg(
            *(F.sum(c).alias(f"more_{c}") for c in sums), F.min(least).alias(f"more_{least}"))
        above = state.where("up is not null").select(F.col("key").alias("up"), F.col("up").alias("further"))
        state = stage(state.join(gained, "key", "left").join(above, "up", "left").select(
            "key", F.col("further").alias("up"), *((F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).alias(c) for c in sums),
            F.least(least, f"more_{least}").alias(least)), "trie-sums")
    return state.drop("up")


def _joined_ids(members: DataFrame) -> DataFrame:
    """For each ``end`` the SHA-256 of its conversation ids in order, joined by commas.

    Ids are joined in ranges first; a hash then takes in one range after the other.
    """
    parts = members.groupBy("end", F.floor(F.col("conv_id") / ID_RANGE).alias("range")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids"))

    def digest(batches):
        last, running = None, None
        for batch in batches:
            done = []
            for end, ids in zip(batch.column("end").to_pylist(), batch.column("ids").to_pylist()):
                if end == last:
                    running.update(b"," + ids.encode())
                    continue
                if running:
                    done.append((last, running.hexdigest()))
                last, running = end, hashlib.sha256(ids.encode())
            yield rows(done)
        if running:
            yield rows([(last, running.hexdigest())])

    def rows(done):
        return pa.RecordBatch.from_arrays([pa.array([e for e, _ in done], pa.binary()), pa.array([h for _, h in done], pa.string())],
                                          ["end", "ends_sha256"])
    return parts.repartition("end").sortWithinPartitions("end", "range").select("end", "ids").mapInArrow(digest, "end binary, ends_sha256 string")


def shared_prefixes(lists: DataFrame) -> DataFrame:
    """One row for every distinct sequence of first turns that conversations have, from none on.

    ``lists`` comes from :func:`turn_lists`; conversations may be without turns. Returns ``conv_id`` (the smallest
    that begins so), ``depth`` (turns), ``parent_conv_id`` (that of one turn less), ``n_convs`` that begin so, ``n_children``
    (ways to go on), ``n_leaves`` (those below that end all), ``saved_tokens`` (bytes of text that the trie
    stores once instead of once a conversation, here and below) and ``ends_sha256`` (digest of the ids that end here).
    No conversations have no rows.
    """
    paths = stage(_paths(lists), "conversation-paths")
    classes = stage(paths.groupBy("end").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
                                             F.first("path").alias("path"), F.first("sizes").alias("sizes")), "conversation-classes")
    if classes.isEmpty():
        return paths.sparkSession.createDataFrame([], "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
                                                      "n_leaves long, saved_tokens long, ends_sha256 string")
    nodes = build_trie(classes)
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("key")).agg(F.count(F.lit(1)).alias("n_children"))
    own = classes.select(F.col("end").alias("key"), "conv_id", "n_convs", (F.col("n_convs") * _total(F.col("sizes"))).alias("unshared"))
    nodes = stage(nodes.join(own, "key", "left").join(children, "key", "left").select(
        *nodes.columns, "conv_id", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_convs", "unshared", "n_children"))), "trie-nodes")
    leaf = (F.col("n_children") == 0).cast("long")
    summed = _subtree_sums(nodes.withColumns({"n_leaves": leaf, "stored": _total(F.col("sizes"))}),
                           ["n_convs", "unshared", "n_leaves", "stored"], "conv_id")
    above = summed.select(F.col("key").alias("parent"), F.col("conv_id").alias("above"))
    whole = (nodes.select("key", "depth", "top", "parent", "before", "sizes", "n_children").join(summed, "key")
             .join(above, "parent", "left").join(_joined_ids(paths.select("end", "conv_id")).withColumnRenamed("end", "key"), "key", "left"))
    turn = whole.select("*", F.explode(F.when(F.col("depth") == 0, F.array(F.lit(0))).otherwise(F.sequence(F.col("top") + 1, "depth"))).alias("d"))
    last = F.col("d") == F.col("depth")
    earlier = _total(F.slice("sizes", F.lit(1), F.greatest(F.col("d") - F.col("top") - 1, F.lit(0))))  # bytes on the edge before turn d
    saved = (F.col("unshared") - F.col("n_convs") * (F.col("before") + earlier)) - (F.col("stored") - earlier)
    return turn.select(
        "conv_id", F.col("d").cast("long").alias("depth"),
        F.when(F.col("d") == F.col("top") + 1, F.col("above")).when(F.col("d") > 0, F.col("conv_id")).alias("parent_conv_id"),
        "n_convs", F.when(last, F.col("n_children")).otherwise(F.lit(1)).cast("long").alias("n_children"), "n_leaves",
        saved.alias("saved_tokens"), F.when(last & F.col("ends_sha256").isNotNull(), F.col("ends_sha256")).otherwise(F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
