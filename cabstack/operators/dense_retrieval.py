"""Retrieval with vectors of the caller's choice.

An embedder is any function from a text to a vector of fixed length. Texts are embedded by
the tasks that read them. Questions are taken in blocks of bounded size; every task compares its
own vectors with a block and keeps the best ``k`` for each question, so only those are shuffled.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabstack.session import stored_side

Embedder = Callable[[str], Sequence[float]]
#: Questions that are compared at once, and rows that a task compares with them at once.
QUESTIONS_A_BLOCK = 4096
ROWS_AT_ONCE = 256

_TERM = re.compile(r"[^\W_]+")


def hashed_terms(text: str) -> list[float]:
    """A stand-in for an embedding model: 64 numbers that each term raises or lowers by 1, as the bits of its MD5 say."""
    total = np.zeros(64)
    for term in _TERM.findall(text):
        total += np.unpackbits(np.frombuffer(hashlib.md5(term.lower().encode()).digest()[:8], np.uint8)) * 2.0 - 1
    return total.tolist()


def embed(rows: DataFrame, text: str, embedder: Embedder, vector: str = "embedding") -> DataFrame:
    """``rows`` with the vector of a text column; null texts read as empty."""
    @F.pandas_udf("array<double>")
    def vectors(texts: pd.Series) -> pd.Series:
        return texts.fillna("").map(lambda t: [float(x) for x in embedder(t)])
    return rows.withColumn(vector, vectors(text))


def nearest(questions: DataFrame, rows: DataFrame, k: int, question_id: str, row_ids: list[str], vector: str = "embedding") -> DataFrame:
    """``question_id``, ``rank``, the row's ids and the cosine ``score`` of each question's ``k`` best rows.

    Scores that are equal to twelve digits rank by the ids. Vectors of zeros are skipped."""
    usable = F.exists(vector, lambda x: x != 0)
    questions = stored_side(questions.where(usable).select(question_id, vector))
    ordered = rows.where(usable).select(*row_ids, vector).sortWithinPartitions(*row_ids)
    blocks = -(-questions.count() // QUESTIONS_A_BLOCK)
    block = F.pmod(F.xxhash64(question_id), F.lit(max(blocks, 1)))
    schema = ", ".join(f"`{c}` {t}" for c, t in [*questions.select(question_id).dtypes, *rows.select(*row_ids).dtypes]) + ", score double"
    found = [_best(questions.where(block == i).toPandas(), ordered, k, question_id, row_ids, vector, schema) for i in range(blocks)]
    if not found:
        found = [ordered.sparkSession.createDataFrame([], schema)]
    best = Window.partitionBy(question_id).orderBy(F.desc("score"), *row_ids)
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= k).select(question_id, F.col("rank").cast("int").alias("rank"), *row_ids, "score")


def _best(asked: pd.DataFrame, rows: DataFrame, k: int, question_id: str, row_ids: list[str], vector: str, schema: str) -> DataFrame:
    def unit(vectors: pd.Series) -> np.ndarray:
        stacked = np.stack(vectors.to_list()).astype(float)
        return stacked / np.linalg.norm(stacked, axis=1, keepdims=True)

    ids, wanted = asked[question_id], unit(asked[vector]) if len(asked) else None

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if wanted is None:
            return
        score, names = np.empty((len(ids), 0)), np.empty((len(ids), 0, len(row_ids)), object)
        for batch in batches:
            for lo in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.iloc[lo:lo + ROWS_AT_ONCE]
                score = np.hstack([score, np.round(wanted @ unit(part[vector]).T, 12)])
                own = part[row_ids].to_numpy(object)
                names = np.concatenate([names, np.broadcast_to(own, (len(ids), *own.shape))], axis=1)
                # rows come in the order of their ids, which a stable sort keeps among equal scores
                top = np.argsort(-score, axis=1, kind="stable")[:, :k]
                score, names = np.take_along_axis(score, top, 1), np.take_along_axis(names, top[:, :, None], 1)
        if score.size:
            flat = names.reshape(-1, len(row_ids))
            yield pd.DataFrame({question_id: np.repeat(ids.to_numpy(), score.shape[1]),
                                **{c: flat[:, i] for i, c in enumerate(row_ids)}, "score": score.ravel()})
    return rows.mapInPandas(compare, schema)
