"""From raw documents to packed training sequences, stage by stage.

Every stage but the last returns rows with the columns of ``documents``; the last one returns the
pieces of the packed sequences. The stages expect distinct document ids.
"""

from __future__ import annotations

import os
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.digest_index import exact_duplicates
from quarry.llm.sequence_packing import pack_documents
from quarry.llm.simhash import near_duplicates
from quarry.llm.source_mixing import mix_sources
from quarry.llm.toxicity import ToxicityModel
from quarry.llm.work import stored_alone
from quarry.session import table_path


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` less the ids in ``rejected``; rows without an id stay."""
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    return _without(docs, ToxicityModel(docs, labels).score(docs).where("score >= 0.5"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with equal text, the one with the largest id."""
    return _without(docs, exact_duplicates(docs).where("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that near fingerprints connect, the one with the smallest id."""
    return _without(docs, near_duplicates(docs, shingle=3, distance=2).where("doc_id <> component_id"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes it: not at all, once or twice.

    Rows that share an id share what the mix takes of them: the first rows by text get one copy more where it does not divide.
    """
    same = Window.partitionBy("doc_id")
    taken = mix_sources(docs).groupBy(F.col("doc_id").alias("taken")).agg(F.sum("copies").alias("_copies"))
    rows = docs.withColumns({"_rows": F.count("*").over(same), "_nth": F.row_number().over(same.orderBy("text"))})
    rows = rows.join(taken, rows["doc_id"].eqNullSafe(taken["taken"]))
    own = F.expr("_copies div _rows + if(_nth <= _copies % _rows, 1, 0)")
    return rows.withColumn("_own", own).where("_own > 0").withColumn(
        "_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_own").cast("long")))).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents in sequences of 1,024 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=0)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a data folder, each one written before the next reads it.

    What a stage writes for its own use is removed once its result is written.
    """
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored_alone(spark, partial(stage, spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
