"""From raw documents to packed training sequences.

Each stage takes the documents its predecessor kept and is written before the
next one reads it, so a lost executor costs no more than its own tasks. Texts in
no known language go first, then texts of poor quality, then near duplicates but
one of each group; what is left is mixed to the sources' target weights and
packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placement_analytics.llm import languages, mixing, packing, quality, simhash
from placement_analytics.llm.queries import tokenizer_file
from placement_analytics.llm.workspace import Workspace


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are in no language known from the labelled ones, such as those without letters."""
    return languages.keep_identified(docs)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that score below one half for quality, as learned from ``labels``."""
    return quality.keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the smallest doc_id, of each group of near copies."""
    return simhash.keep_one(docs, shingle_words=3, max_bits=3)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that the sources' words come near their target weights."""
    return mixing.mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut token ids into sequences of power-of-two length; the columns are those of ``packing.pack``."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near duplicates", without_near_duplicates),
    ("source mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents in ``sf_dir`` and return the packed sequences."""
    workspace = Workspace(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = workspace.save(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
