"""From raw documents to training data, stage by stage.

Each stage takes the session, the documents that the stage before it left and
the folder of tables, and returns a DataFrame. ``run`` writes every stage's
result to shared storage, so a later stage never repeats an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portpulse.llm.decontamination import without_benchmark_documents
from portpulse.llm.jaccard import similar_groups
from portpulse.llm.language import identify_language, train_language_model
from portpulse.llm.pieces import encode_documents
from portpulse.llm.pii import replace_personal_data
from portpulse.llm.queries import piece_model, surrogate_key
from portpulse.llm.storage import stored

#: A document stays if one language is at least this probable.
LANGUAGE_SCORE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that the labelled documents have."""
    told = identify_language(docs, train_language_model(docs))
    return told.where((F.col("lang_pred") != "und") & (F.col("score") >= LANGUAGE_SCORE)).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near copies."""
    kept = similar_groups(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return without_benchmark_documents(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, personal data replaced by surrogates."""
    replaced = replace_personal_data(docs, surrogate_key(spark)).select(*docs.columns)
    return replaced.withColumn("n_chars", F.length("text").cast("long"))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's piece ids, with its language and source."""
    return encode_documents(docs, piece_model()).select("doc_id", "lang", "source", "piece_ids")


STAGES = [
    ("language", known_language),
    ("near copies", one_of_each_group),
    ("benchmark text", without_benchmarks),
    ("personal data", without_personal_data),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
