"""Turn a table of raw documents into training tokens, stage by stage.

Toxic documents go, one document of every near-duplicate group stays, personal data is
masked, documents are drawn to a balanced mix of sources, languages and topics, and what is
left is encoded. Each stage's result is written to the shared checkpoint folder and read
again by the next, so a failed run costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cabstack.llm.bpe import encode_documents
from cabstack.llm.common import stage
from cabstack.llm.mixing import with_probabilities
from cabstack.llm.privacy import mask_documents
from cabstack.llm.simhash import drop_near_duplicates
from cabstack.llm.toxicity import drop_toxic, fit_toxicity


def drop_rejected(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labelled ones, doesn't reject."""
    model = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return drop_toxic(docs, model)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group whose SimHash fingerprints differ in at most two bits."""
    return drop_near_duplicates(docs, shingle=3, radius=2)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data and the words that reveal it masked in their texts."""
    return mask_documents(docs)


def balance_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn so that sources, languages and topics approach their target shares."""
    return with_probabilities(docs).where("mix_selected").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document, with the decoded text."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_rejected),
    ("near duplicates", drop_copies),
    ("personal data", mask_personal_data),
    ("mix", balance_mix),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
