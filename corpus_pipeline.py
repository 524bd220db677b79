"""Corpus pipeline: language filtering, near-duplicate removal, passage deduplication and sequence packing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routebook.llm.jobs import pack_documents
from routebook.llm.language import filter_by_language_confidence, train_language_model
from routebook.llm.minhash import deduplicate_by_cluster, cluster_near_duplicates
from routebook.llm.passages import remove_repeated_passages
from routebook.sources.tables import Tables
from routebook.workspace import resolve_output_dir


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters, an unknown script, or a language confidence below 0.5.

    The model is trained on the documents' own labels. If no model can be trained, all documents are kept.
    """
    model = train_language_model(docs)
    return filter_by_language_confidence(docs, model) if model.languages else docs


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the document with the smallest ID."""
    return deduplicate_by_cluster(docs, cluster_near_duplicates(docs))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long passages, keeping each only in the first document that contains it.

    Modified documents have ``n_chars`` recomputed and are dropped if no words remain. Others are unchanged.
    """
    deduped_df = remove_repeated_passages(
        docs.select("doc_id", "text", F.struct("*").alias("row"))
    )
    is_unchanged = F.col("removed_words") == 0
    updated_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    row = F.when(is_unchanged, F.col("row")).when(
        F.col("text").rlike(r"\S"), updated_row
    )
    # Avoid a filter here: predicate pushdown would evaluate the passage removal twice.
    return deduped_df.select(F.inline(F.array_compact(F.array(row))))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks, with token IDs, into 2,048-token sequences."""
    return pack_documents(docs)


STAGES = [
    ("language_id", filter_by_language),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeats),
    ("packing", pack),
]


def run(
    spark: SparkSession, sf_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed chunks.

    Each stage writes Parquet to a directory named after it, which the next stage reads as input.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    docs = Tables(spark, sf_dir).read("documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs
