"""The corpus operators over the tables of a folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantwise.llm import alignment, bpe, context_tree, exact, language, lines, merkle, packing, quality, simhash, surrogates, vectors, wrappers
from tenantwise.llm.common import remainder


def table(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{path}/{name}.parquet")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def surrogate_key() -> str:
    """The secret that surrogates derive from; without one in SURROGATE_KEY, a fixed key for trials."""
    return os.environ.get("SURROGATE_KEY", "trial-key")


def simhash_duplicates(spark: SparkSession, path: str) -> DataFrame:
    """Near-duplicate groups of documents: 3-word shingles, at most 2 differing bits."""
    groups = simhash.simhash_groups(table(spark, path, "documents"), shingle=3, radius=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def personal_data(spark: SparkSession, path: str) -> DataFrame:
    """Documents with personal data and secrets replaced by surrogates."""
    return surrogates.replace_personal_data(table(spark, path, "documents"), surrogate_key()).select("doc_id", "text", "n_entities")


def quality_scores(spark: SparkSession, path: str) -> DataFrame:
    """Quality of every document, by a model that has seen four of five labels."""
    docs = table(spark, path, "documents")
    model = quality.train_quality(docs, table(spark, path, "labels").where(remainder("doc_id", 5) != 0))
    return quality.score_quality(docs, model).select("doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), "score", "predicted")


def vector_duplicates(spark: SparkSession, path: str) -> DataFrame:
    """Embeddings of one label with a cosine of 0.93 or more."""
    return vectors.near_vectors(table(spark, path, "embeddings"), 0.93)


def line_cleaning(spark: SparkSession, path: str) -> DataFrame:
    """Counts and verdict of line-first cleaning."""
    return lines.clean_documents(table(spark, path, "documents"), with_text=False)


def page_texts(spark: SparkSession, path: str) -> DataFrame:
    """Main text of every web page."""
    return wrappers.extract_main_text(table(spark, path, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_languages(spark: SparkSession, path: str) -> DataFrame:
    """Language of every document, by a network that has seen three of four."""
    docs = table(spark, path, "documents")
    network = language.train_language(docs.where(remainder("doc_id", 4) != 2))
    return language.identify_language(docs, network).select("doc_id", (remainder("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def text_likelihood(spark: SparkSession, path: str) -> DataFrame:
    """log10 probability of every document, learned from six of seven."""
    return context_tree.score_texts(table(spark, path, "documents"), remainder("doc_id", 7) == 2)


def packed_sequences(spark: SparkSession, path: str) -> DataFrame:
    """Documents as token sequences of 2048."""
    return packing.pack_documents(table(spark, path, "documents"), tokenizer_file(), capacity=2048, end_id=1)


def encoded_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document's token ids and their decoding, as digests."""
    return bpe.encode_digests(table(spark, path, "documents"), tokenizer_file())


def exact_copies(spark: SparkSession, path: str) -> DataFrame:
    """Which documents are equal but for white space, and which one of each group stays."""
    return exact.exact_copies(table(spark, path, "documents"))


def aligned_tokens(spark: SparkSession, path: str) -> DataFrame:
    """How a byte-level and a piece tokenizer cut every document."""
    folder = os.environ["TOKENIZER_DIR"]
    return alignment.align_tokens(table(spark, path, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))


def dataset_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Merkle proofs of every document, checked against a copy in which a third of the texts are in lower case."""
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    text = F.when(remainder("doc_id", 3) == 0, F.translate("text", letters, letters.lower())).otherwise(F.col("text"))
    return merkle.manifest(table(spark, path, "documents"), received={"text": text})
