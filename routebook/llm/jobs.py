"""Jobs that run the corpus operators on the tables in a data directory, using production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routebook.llm.chat import format_conversations
from routebook.llm.embedding_dedup import find_near_duplicate_vectors
from routebook.llm.language import identify_languages, train_language_model
from routebook.llm.minhash import cluster_near_duplicates
from routebook.llm.neighbours import build_graph, search_graph
from routebook.llm.packing import SequenceLimits, pack_texts
from routebook.llm.passages import remove_repeated_passages
from routebook.llm.pieces import (
    decode_pieces,
    encode_pieces,
    ids_digest,
    load_piece_model,
)
from routebook.llm.token_files import read_token_files, write_token_files
from routebook.llm.tokens import TextEncoder, resolve_vocabulary_path
from routebook.session import configured
from routebook.sources.tables import Tables
from routebook.workspace import materialize, resolve_output_dir

# Plain documents can be split at any token, so sequences can be packed almost full.
DOCUMENT_LIMITS = SequenceLimits(
    tokens=2048, segments=128, loss_tokens=2048, max_gap=16
)
# Limit memory use: an encode/decode task runs two Python workers, and each holds several copies of a batch,
# as does Spark for each worker.
_SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with cosine similarity of at least 0.95, keeping the smallest id in each cluster."""
    return find_near_duplicate_vectors(Tables(spark, data_dir).read("embeddings"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A 20% split is ``held_out`` from training to evaluate accuracy."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    docs = Tables(spark, data_dir).read("documents").withColumn("held_out", fold == 0)
    model = train_language_model(docs.where(~F.col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also appear in a document with a smaller id."""
    return remove_repeated_passages(
        Tables(spark, data_dir).read("documents").select("doc_id", "text")
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with SentencePiece, returning digests for auditing the tokenisation."""
    model = load_piece_model(
        spark, resolve_vocabulary_path("piece_bpe_32k.model", tokenizer_dir)
    )
    encoded = encode_pieces(
        Tables(spark, data_dir).read("documents").select("doc_id", "text"),
        model,
        add_end=True,
    )
    audit = decode_pieces(encoded, model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        ids_digest().alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
    with configured(spark, _SMALL_BATCHES):
        return materialize(audit)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the five nearest neighbours of each one whose id is divisible by 50."""
    embeddings = Tables(spark, data_dir).read("embeddings")
    return search_graph(
        build_graph(embeddings), embeddings.where(F.col("vec_id") % 50 == 0), k=5
    )


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as training text after a minimum-cost repair of its role order."""
    return format_conversations(Tables(spark, data_dir).read("conversations"))


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into sequences of 2,048 word-level tokens, with token ids and a checksum for each segment."""
    encoder = TextEncoder(
        docs.sparkSession,
        resolve_vocabulary_path("word_bpe_49k.json", tokenizer_dir),
        end_id=1,
    )
    return pack_texts(docs, encoder, DOCUMENT_LIMITS).withColumn(
        "ids_crc32", F.crc32("ids")
    )


def packed_documents(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences and return the position of each document segment."""
    segments = pack_documents(Tables(spark, data_dir).read("documents"), tokenizer_dir)
    return segments.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 75% Jaccard similarity of five-word shingles, keeping the smallest id in each cluster."""
    return cluster_near_duplicates(Tables(spark, data_dir).read("documents"))


def token_corpus(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as binary token files, then read them back to return each one's position and checksum."""
    encoder = TextEncoder(
        spark, resolve_vocabulary_path("byte_bpe_50k.json", tokenizer_dir), end_id=0
    )
    tokens_dir = f"{resolve_output_dir(spark, output_dir)}/tokens"
    write_token_files(Tables(spark, data_dir).read("documents"), encoder, tokens_dir)
    return read_token_files(spark, tokens_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
