"""The text operators over whole tables of a folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placement_analytics.llm import domain, embeddings, languages, licences, mixing, neighbours, packing, quality, simhash, tokenfiles, topk
from placement_analytics.llm.workspace import Workspace


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer's file, in the folder that TOKENIZER_DIR names unless one is given."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of the packed documents, with a checksum of its token ids."""
    packed = packing.pack(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), shingle_words=3, max_bits=3)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    return languages.identify(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources takes from every document."""
    taken = mixing.mix(_table(spark, folder, "documents"))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document."""
    return quality.assess(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named in every document."""
    return licences.scan(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    vectors = _table(spark, folder, "embeddings")
    return topk.search(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def neighbours_of_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest vectors found for every twentieth embedding."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.search(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and duplicate group of every embedding."""
    return embeddings.near_duplicates(_table(spark, folder, "embeddings"), least_cosine=0.9)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, read back from the files they were written to."""
    path = f"{Workspace(spark).root}/token-files"
    tokenfiles.write(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), path)
    return tokenfiles.read(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def domain_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How much every document reads like those labelled as good and not toxic."""
    good = _table(spark, folder, "labels").where("quality = 1 and coalesce(toxic, 0) = 0")
    return domain.score(_table(spark, folder, "documents"), good)
