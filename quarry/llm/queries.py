"""Named jobs over the ``documents``, ``labels`` and ``pages`` tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.digest_index import exact_duplicates
from quarry.llm.katz import score_texts
from quarry.llm.language_id import identify, learn_languages
from quarry.llm.ordinal_quality import fit_quality, grade_texts
from quarry.llm.page_text import extract_main_text
from quarry.llm.sequence_packing import pack_documents
from quarry.llm.simhash import near_duplicates
from quarry.llm.source_mixing import mix_sources
from quarry.llm.token_store import read_token_store, write_token_store
from quarry.llm.toxicity import ToxicityModel
from quarry.llm.work import held_out
from quarry.session import new_work_dir, table_path


def _documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, "documents"))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_id_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token ids, and list from the written files where each one lies."""
    path = new_work_dir(spark, "token-store")
    write_token_store(_documents(spark, sf_dir), path, _tokenizer("word_bpe_49k.json"), end_id=1)
    return read_token_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def exact_text_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents repeat the text of another one, and which row of each group stays."""
    return exact_duplicates(_documents(spark, sf_dir))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many copies of each document make a mix whose sources have the wanted weights."""
    return mix_sources(_documents(spark, sf_dir))


def similar_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash of each document, and the group of documents that near fingerprints connect."""
    return near_duplicates(_documents(spark, sf_dir))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 1,024 tokens with next to no padding."""
    return pack_documents(_documents(spark, sf_dir), _tokenizer("byte_bpe_50k.json"), end_id=0)


def graded_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Grade all documents: 0 poor, 1 well written but toxic, 2 well written and clean.

    ``score`` is the probability of a well written text, and ``selected`` marks the documents where it
    is at least one half.
    """
    docs = _documents(spark, sf_dir)
    ratings = spark.read.parquet(table_path(sf_dir, "labels")).select(
        "doc_id", (F.col("quality") * (2 - F.coalesce("toxic", F.lit(0)))).alias("grade"))
    graded = grade_texts(docs, fit_quality(docs, ratings, levels=3))
    score = F.col("tails")[0]
    return graded.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "expected_grade", score.alias("score"),
                         F.col("tails")[1].alias("clean_score"), (score >= 0.5).cast("int").alias("predicted"),
                         (score >= 0.5).alias("selected"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of all documents, by models learned from those whose language is known."""
    docs = _documents(spark, sf_dir)
    found = identify(docs, learn_languages(docs))
    return found.withColumn("held_out", held_out(F.col("doc_id")))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document is toxic, by a model learned from the labelled ones."""
    docs = _documents(spark, sf_dir)
    scores = ToxicityModel(docs, spark.read.parquet(table_path(sf_dir, "labels"))).score(docs)
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article text of all web pages."""
    return extract_main_text(spark.read.parquet(table_path(sf_dir, "pages")))


def text_log_probabilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probability of all documents under a word-pair model learned from six sevenths of them."""
    docs = _documents(spark, sf_dir)
    held_back = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scored = score_texts(docs, ~held_back)
    return scored.select("doc_id", held_back.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
