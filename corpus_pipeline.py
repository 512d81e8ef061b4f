"""From raw documents to a tokenized training mix.

Each stage takes the documents that the one before kept and returns a table
with the same columns; the last one adds token ids. Stages are written to the
cluster's shared folder, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schedina.llm.bpe import decode, encode
from schedina.llm.inputs import read_table, tokenizer_file
from schedina.llm.language import UNKNOWN, fit, predict
from schedina.llm.mixing import mix
from schedina.llm.personal_data import mask_personal_data
from schedina.llm.shingles import keep_one
from schedina.sources.storage import materialised


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told; those without text or letters go. Without labels to learn from all stay."""
    parser = fit(docs)
    return docs if parser is None else predict(docs, parser).where(F.col("lang_pred") != UNKNOWN).select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles."""
    return keep_one(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data masked, and their length brought up to date."""
    return mask_personal_data(docs).withColumn("n_chars", F.coalesce(F.length("text").cast("long"), F.col("n_chars")))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    return mix(docs)


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their token ids; ``text`` is what the ids decode to.

    The ids are written before they are decoded, so that an executor holds the workers of one step at a time.
    """
    vocabulary = tokenizer_file("byte_bpe_50k.json")
    return decode(materialised(encode(docs, vocabulary), "token-ids"), vocabulary)


STAGES = [
    ("language", known_language),
    ("near duplicates", distinct_documents),
    ("personal data", without_personal_data),
    ("source mix", mixed_sources),
    ("tokens", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialised(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
