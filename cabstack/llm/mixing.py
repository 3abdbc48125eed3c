"""Sample a corpus to target shares of sources, languages and topics.

Token weights are raked (iterative proportional fitting): each pass scales the weights so
that one marginal after the other meets its target, until all of them do. No combination of
source, language and topic can give more tokens than it has, so the scarcest value decides how
much of the corpus stays. Documents are then drawn with probabilities that carry the raked
weights into the sample. All passes work on one row per combination, never on documents.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabstack.llm.common import stage

#: Words are counted in so many classes, whatever the size of the vocabulary.
CLASSES = 1 << 16
#: Words in more than this share of a language's texts don't tell a topic.
COMMON = 0.05
#: So many word classes tell topics.
TELLING = 4096
MARGINS = ("source", "lang", "topic")
#: Columns that a mix adds.
ADDED = ("mix_tokens", "mix_topic", "mix_weight", "mix_probability", "mix_selected")
#: Marginals count as met when none is off by more than this share of its target.
TOLERANCE = 1e-3
MAX_SWEEPS = 50
#: Part of the largest possible sample that is drawn; the last tenth would take several times as many passes.
ROOM = 0.9
#: After so many passes without an end, the sample is made smaller.
PATIENCE = 8
#: Up to so many combinations of source, language and topic, some tens of MB, are raked in memory.
LOCAL_CELLS = 1 << 16


def _classes(text: str, lang: str) -> Column:
    """The different classes, numbers below ``CLASSES``, of words of five letters or more, by the word and its language."""
    words = F.regexp_extract_all(F.lower(F.col(text)), F.lit(r"\p{L}{5,}"), F.lit(0))
    return F.array_distinct(F.transform(words, lambda w: F.pmod(F.xxhash64(F.col(lang), w), F.lit(CLASSES)).cast("int")))


def telling_classes(docs: DataFrame, classes: Column | None = None) -> list[int]:
    """The ``TELLING`` most widespread word classes that tell a subject, the most widespread first.

    Texts are counted over the whole corpus, by language. Classes in over ``COMMON`` of a
    language's texts belong to the language, not to a subject. ``classes`` is a column with the
    texts' classes, if they are known."""
    classes = _classes("text", "lang") if classes is None else classes
    counts = stage(docs.select("lang", F.explode(F.array_append(classes, F.lit(-1))).alias("class"))
                   .groupBy("lang", "class").count(), "mix-classes")
    texts = counts.where("class = -1").select(F.col("lang").alias("l"), F.col("count").alias("texts"))
    share = F.col("count") / F.col("texts")
    found = counts.join(texts, F.col("lang").eqNullSafe(F.col("l"))).where((F.col("class") >= 0) & (F.col("count") > 1) & (share <= COMMON))
    best = found.groupBy("class").agg(F.max(share).alias("share")).orderBy(F.desc("share"), "class").limit(TELLING)
    return [r[0] for r in best.collect()]


def word_topic(telling: list[int], text: str = "text", lang: str = "lang", topics: int = 8, classes: Column | None = None) -> Column:
    """One of ``topics`` groups, by the most widespread telling word anywhere in a text.

    The table has no topics; texts on one subject share its most usual word. Texts without
    a telling word have no topic (null). ``classes`` as in :func:`telling_classes`."""
    if not telling:
        return F.lit(None).cast("int")
    first = F.get(F.array_intersect(F.array(*map(F.lit, telling)), _classes(text, lang) if classes is None else classes), F.lit(0))
    return F.when(first.isNotNull(), F.pmod(F.xxhash64(first), F.lit(topics)).cast("int"))


def token_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def tempered_shares(cells: DataFrame, margin: str, power: float) -> DataFrame:
    """Target shares of a marginal: its present token shares raised to ``power``, summing to 1."""
    raised = cells.groupBy(margin).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("share"))
    total = raised.agg(F.sum("share")).first()[0]
    return raised.select(margin, (F.col("share") / F.lit(total)).alias("share"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], local: int = LOCAL_CELLS) -> DataFrame:
    """``cells`` with a ``weight``, their tokens scaled until every marginal has its target share, and a ``probability``.

    The probability is the part of a cell's tokens that the sample takes. Samples are nearly as large as the
    value with the fewest tokens for its target allows, or smaller if the marginals can't all be met so.

    ``cells`` has the marginal columns and positive ``tokens``; each target has a value of its marginal
    and a ``share``. A null is a value of its own, save in ``topic``: cells without one are left
    out of that marginal. Other values without a target get weight zero, and shares of values that no cell has are spread over the others. If the targets
    contradict each other (an empty combination), the last of ``MAX_SWEEPS`` passes stands.

    A pass over few cells is far less work than a Spark job: up to ``local`` cells are raked in
    memory, more of them by Spark, with the same passes.
    """
    total, n_cells = cells.agg(F.sum("tokens"), F.count(F.lit(1))).first()
    if not total:
        return cells.select(*cells.columns, F.col("tokens").cast("double").alias("weight"), F.lit(1.0).alias("probability"))
    present, size = {}, 1 / ROOM
    for margin, target in targets.items():
        share = _counted(cells, margin).agg(F.sum("tokens")).first()[0] or 0
        here = _counted(target, margin).join(cells.select(F.col(margin).alias("value")).distinct(),
                           F.col(margin).eqNullSafe(F.col("value")), "left_semi").where("share > 0")
        here = stage(here, "mix-targets")
        sum_ = here.agg(F.sum("share")).first()[0]
        present[margin] = here.select(F.col(margin).alias("value"), (F.col("share") * F.lit(share / (sum_ or 1))).alias("goal"))
        has = cells.groupBy(F.col(margin).alias("v")).agg(F.sum("tokens").alias("has"))
        size = min(size, present[margin].join(has, F.col("value").eqNullSafe(F.col("v"))).agg(F.min(F.col("has") / F.col("goal"))).first()[0] or 1.0)
    raked = (_LocalCells if n_cells <= local else _SparkCells)(cells, present)
    size = min(1.0, size * ROOM)
    for sweep in range(1, MAX_SWEEPS + 1):
        short, over = raked.sweep(size)
        if max(short, -over) < TOLERANCE:
            break
        if sweep % PATIENCE == 0 and sweep < MAX_SWEEPS:
            size *= min(0.9, 1 / (1 + short))
    part = F.least(F.lit(1.0), F.col("pull"))
    return raked.rows().select(*cells.columns, (F.col("tokens") * part / F.lit(size)).alias("weight"), part.alias("probability"))


def _counted(rows: DataFrame, margin: str) -> DataFrame:
    """The rows that take part in a marginal."""
    return rows.where("topic IS NOT NULL") if margin == "topic" else rows


class _LocalCells:
    """Cells in memory, each with its ``pull``: what its tokens are multiplied by, 1 at most counting."""

    def __init__(self, cells: DataFrame, goals: dict[str, DataFrame]):
        self.schema, self.spark = cells.schema, cells.sparkSession
        self.cells = cells.collect()
        self.tokens = np.array([c["tokens"] for c in self.cells], float)
        self.pull = np.ones(len(self.cells))
        self.margins = []
        for margin, goal in goals.items():
            number: dict = {}
            value = np.array([number.setdefault(c[margin], len(number)) for c in self.cells])
            wanted = dict(goal.collect())
            inside = np.array([margin != "topic" or c[margin] is not None for c in self.cells])
            self.margins.append((value, np.array([wanted.get(v, 0.0) for v in number]), inside))

    def sweep(self, size: float) -> tuple[float, float]:
        """Scale to one marginal after the other; returns how far cells were raised and lowered at most."""
        gaps = [np.zeros(len(self.pull))]
        for value, goal, inside in self.margins:
            now = np.bincount(value, self.tokens * np.minimum(1.0, self.pull), len(goal))
            scale = np.divide(goal * size, now, out=np.zeros(len(goal)), where=now > 0)
            free = np.where(inside, scale[value], 1.0)
            self.pull = self.pull * free
            gaps.append(free - 1)
        left = np.array(gaps)[:, self.pull > 0]
        return float(left.max(initial=0.0)), float(left.min(initial=0.0))

    def rows(self) -> DataFrame:
        made = self.spark.createDataFrame([(*c, float(p)) for c, p in zip(self.cells, self.pull, strict=True)],
                                          T.StructType([*self.schema.fields, T.StructField("pull", T.DoubleType())]))
        return stage(made, "mix-raked")  # Spark then knows its size when it plans joins


class _SparkCells:
    """The same for any number of cells, in a table that each pass writes anew."""

    def __init__(self, cells: DataFrame, goals: dict[str, DataFrame]):
        self.margins, raked = list(goals), cells.withColumn("pull", F.lit(1.0))
        for margin, goal in goals.items():
            raked = (raked.join(goal, F.col(margin).eqNullSafe(F.col("value")), "left")
                     .withColumn(f"goal_{margin}", F.coalesce("goal", F.lit(0.0))).drop("value", "goal"))
        self.raked = stage(raked, "mix-goals")

    def sweep(self, size: float) -> tuple[float, float]:
        raked, gaps = self.raked, [F.lit(0.0)]
        for margin in self.margins:
            taken = F.col("tokens") * F.least(F.lit(1.0), F.col("pull"))
            now = _counted(raked, margin).groupBy(F.col(margin).alias("value")).agg(F.sum(taken).alias("now"))
            free = (F.when(F.col("now").isNull(), 1.0)  # only cells outside the marginal lack a sum
                    .when(F.col("now") > 0, F.col(f"goal_{margin}") * F.lit(size) / F.col("now")).otherwise(0.0))
            raked = (raked.join(now, F.col(margin).eqNullSafe(F.col("value")), "left").withColumn(f"free_{margin}", free)
                     .withColumn("pull", F.col("pull") * F.col(f"free_{margin}")).drop("value", "now"))
            gaps.append(F.col(f"free_{margin}") - 1)
        raked = stage(raked, "mix-sweep")
        short, over = raked.where("pull > 0").agg(F.max(F.greatest(*gaps)), F.min(F.least(*gaps))).first()
        self.raked = raked.drop(*(f"free_{m}" for m in self.margins))
        return short or 0.0, over or 0.0

    def rows(self) -> DataFrame:
        return self.raked


def with_probabilities(docs: DataFrame, targets: dict[str, DataFrame] | None = None, power: float = 0.7) -> DataFrame:
    """``docs`` with the columns ``mix_tokens``, ``mix_topic``, ``mix_weight``, ``mix_probability`` and ``mix_selected``.

    ``targets`` holds the wanted shares per marginal (``source``, ``lang``, ``topic``); by
    default every marginal's present shares are flattened with ``power``. How many
    tokens stay follows from the targets. The draw depends on ``doc_id`` alone, so reruns and repeated rows agree.
    Nulls count as one more source or language; texts without a topic take part in the other two marginals
    only. Columns of an earlier mix are replaced. Documents without words have nothing to
    weigh and are always kept.
    """
    # the row travels as one column, so that no name in it can clash; texts are taken apart once, all later passes read the result
    read = stage(docs.select(F.struct(*(docs[c] for c in docs.columns if c not in ADDED)).alias("row"), "doc_id", "source", "lang",
                             token_count().alias("mix_tokens"), _classes("text", "lang").alias("classes")), "mix-words")
    classes = F.col("classes")
    sized = read.select("row", "doc_id", "source", "lang", "mix_tokens", word_topic(telling_classes(read, classes), classes=classes).alias("topic"))
    cells = stage(sized.where("mix_tokens > 0").groupBy(*MARGINS).agg(F.sum("mix_tokens").alias("tokens")), "mix-cells")
    targets = targets or {m: tempered_shares(cells.where("topic IS NOT NULL") if m == "topic" else cells, m, power) for m in MARGINS}
    rates = rake(cells, targets).select(*(F.col(m).alias(f"cell_{m}") for m in MARGINS), (F.col("weight") / F.col("tokens")).alias("mix_weight"),
                                        F.col("probability").alias("cell_probability"))
    match = reduce(Column.__and__, (F.col(m).eqNullSafe(F.col(f"cell_{m}")) for m in MARGINS))
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("mix")), 11) / F.lit(float(1 << 53))
    chance = F.when(F.col("mix_tokens") == 0, 1.0).otherwise(F.col("cell_probability"))
    return (sized.join(rates, match, "left").withColumn("mix_probability", F.coalesce(chance, F.lit(0.0)))
            .select("row.*", "mix_tokens", F.col("topic").alias("mix_topic"), "mix_weight", "mix_probability",
                    (draw < F.col("mix_probability")).alias("mix_selected")))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Every document's tokens, topic, raked weight, probability and whether it is drawn."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "source", "lang")
    mixed = with_probabilities(docs)
    return mixed.select("doc_id", "source", "lang", F.col("mix_topic").alias("topic"), F.col("mix_tokens").alias("n_tokens"),
                        F.col("mix_weight").alias("weight"), F.col("mix_probability").alias("probability"),
                        F.col("mix_selected").alias("selected"))
