"""From raw documents to packed training sequences.

    python corpus_pipeline.py FOLDER    # holds documents.parquet and labels.parquet
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantwise.llm import language, packing, quality, simhash, surrogates
from tenantwise.llm.common import saved
from tenantwise.llm.queries import surrogate_key, table, tokenizer_file


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from all labels."""
    model = quality.train_quality(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))
    return quality.score_quality(docs, model, keep=True).where("predicted = 1").select(docs.columns)


#: How sure the network must be to overrule the language that a document is named with.
SURE = 0.8


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a letter whose text is in the language they are named with.  A missing ``lang`` is filled in.

    A document goes if the network is sure of another language.  Where it has
    no answer, as when no document names a language to learn, documents stay
    and a missing ``lang`` stays null.
    """
    lettered = docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify_language(lettered, language.train_language(lettered), keep=True)
    heard = F.nullif(F.col("lang_pred"), F.lit(language.UNKNOWN))
    misnamed = F.coalesce((heard != F.col("lang")) & (F.col("score") >= SURE), F.lit(False))
    return found.where(~misnamed).withColumn("lang", F.coalesce("lang", heard)).select(docs.columns)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id.

    Rows are told apart by a number of their own, so null and repeated ids lose no text.
    """
    numbered = saved(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    groups = simhash.simhash_groups(numbered, "_row", shingle=3, radius=2).select("_row", "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    first = groups.join(numbered.select("_row", "doc_id"), "_row").groupBy("component_id").agg(F.min(order)["_row"].alias("_row"))
    return numbered.join(first, "_row", "left_semi").select(docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The same documents with surrogates for personal data and secrets; n_chars follows."""
    changed = surrogates.replace_personal_data(docs, surrogate_key())
    return changed.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack_documents(docs, tokenizer_file(), capacity=2048, end_id=1)


STAGES = [
    ("quality", keep_good),
    ("language", keep_identified),
    ("near-duplicates", keep_distinct),
    ("personal data", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents, each one's result written before the next reads it."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    from tenantwise.session import build_session

    run(build_session(), sys.argv[1]).show()
