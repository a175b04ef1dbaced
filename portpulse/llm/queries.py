"""The corpus jobs as queries over a folder of tables."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portpulse.llm.alignment import Tokenizers, align_documents, link_support
from portpulse.llm.decontamination import find_benchmark_text
from portpulse.llm.jaccard import similar_groups
from portpulse.llm.language import identify_language, train_language_model
from portpulse.llm.licences import find_licences
from portpulse.llm.line_index import LineIndex
from portpulse.llm.neighbours import nearest
from portpulse.llm.pieces import PieceModel, decode_documents, encode_documents
from portpulse.llm.pii import replace_personal_data
from portpulse.llm.resampling import resample
from portpulse.llm.secret_scan import find_secrets, labelled_findings, train_secret_model
from portpulse.llm.sharding import shard_documents
from portpulse.llm.suffixes import remove_repeated_strings

SHARDS = 40
NEIGHBOURS = 20
#: Every row whose id this divides is a nearest-neighbour query.
QUERY_STEP = 20


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def piece_model() -> PieceModel:
    """The 32,000-piece vocabulary of the folder that TOKENIZER_DIR names."""
    return PieceModel.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def surrogate_key(spark: SparkSession) -> str:
    """The secret that surrogates are drawn with: the session's setting, which makes
    runs repeatable, or else a new random one."""
    return spark.conf.get("spark.portpulse.surrogateKey", None) or secrets.token_hex(32)


def encoded_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's piece ids, and whether they decode to the very text."""
    model = piece_model()
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    both = decode_documents(encode_documents(docs, model), model)
    return both.select("doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"), F.col("decoded").eqNullSafe(F.col("text")).alias("restored"))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document is benchmark text, and from which items."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    found = find_benchmark_text(docs, _table(spark, tables, "benchmark")).select("doc_id", "found.*")
    hits = F.size("hits").cast("long")
    return found.select(
        "doc_id", "n_words", hits.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hits > 0).alias("contaminated"),
    )


def secret_findings(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in each document: counts by pattern, and all spans."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    found = find_secrets(docs, train_secret_model(labelled_findings(docs)))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"] != "model")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))


def private_data_replaced(spark: SparkSession, tables: str) -> DataFrame:
    """The documents with personal data replaced by surrogates."""
    return replace_personal_data(_table(spark, tables, "documents").select("doc_id", "text"), surrogate_key(spark))


def licence_findings(spark: SparkSession, tables: str) -> DataFrame:
    """Licence notices and texts in each document, with their lines."""
    return find_licences(_table(spark, tables, "documents"))


def repeated_strings_removed(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document without strings that an earlier one has."""
    cut = remove_repeated_strings(_table(spark, tables, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's language, learned from three quarters of the documents."""
    docs = _table(spark, tables, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = train_language_model(docs.where(~held_out))
    return identify_language(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """A shard and a slot for each document; shards are near equal in bytes."""
    dealt = shard_documents(_table(spark, tables, "documents"), SHARDS)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "tokens")


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's shingle count and its group of near copies."""
    return similar_groups(_table(spark, tables, "documents"))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The nearest vectors of every twentieth embedding."""
    vectors = _table(spark, tables, "embeddings").select("vec_id", "embedding")
    return nearest(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0), NEIGHBOURS)


def repeated_lines_removed(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document without lines that many documents repeat."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    left = LineIndex(spark).insert(docs).without_repeated_lines(docs)
    return left.select("doc_id", "lines.n_lines", "lines.n_dropped", F.sha2("lines.kept", 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """How two tokenizers' tokens of each document match, and how usual the links are."""
    folder = os.environ["TOKENIZER_DIR"]
    tokenizers = Tokenizers.load(os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    aligned = align_documents(_table(spark, tables, "documents").select("doc_id", "text"), tokenizers)
    digest = F.when(F.col("aligned.n_a") == 0, "").otherwise(F.sha2("aligned.groups", 256)).alias("groups_sha256")
    counted = link_support(aligned.select("doc_id", *[f"aligned.{c}" for c in ("n_a", "n_b", "n_groups", "n_links")], digest, "aligned.link_a", "aligned.link_b"))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def documents_like_benchmark(spark: SparkSession, tables: str) -> DataFrame:
    """A tenth of the documents, drawn towards the benchmark's words, ranked."""
    docs = _table(spark, tables, "documents")
    return resample(docs, _table(spark, tables, "benchmark")).select("doc_id", "n_features", "weight", "score", "rank")
