"""Predefined reports that run each operator with production settings on a data directory.

The directory contains the ``documents``, ``benchmark``, ``labels`` and ``embeddings`` Parquet tables.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwatch.llm import (
    chat,
    decontamination,
    jaccard_join,
    language_model,
    line_dedup,
    mixing,
    repeats,
    token_files,
    toxicity,
    vector_dedup,
)
from shopwatch.llm.frames import in_fold, text_bytes
from shopwatch.session import scratch_path

TOXIC_FROM = 0.3
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SETTINGS = {"budget": 1.5, "max_copies": 2}
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item within an edit distance of 10% of its length."""
    docs = read_table(spark, data_dir, "documents")
    leaks = decontamination.find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    return leaks.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        F.array_min("leaks.distance").alias("least_distance"),
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias("items"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing duplicate substrings of at least 400 bytes."""
    deduplicated = repeats.remove_repeats(
        read_table(spark, data_dir, "documents"), min_length=400
    )
    n_bytes = F.length(text_bytes()).cast("long")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's same-label matches (cosine similarity >= 0.93) and its cluster."""
    return vector_dedup.link_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.93
    )


def compute_chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, parse the output back, and hash the turns and loss-masked text.

    Returns one row per conversation, with ``valid`` and ``first_fault`` as defined by
    `chat.validate_conversations`.

    Partial SHA-256 digests cannot be merged, so each conversation must fit in a single row.
    """
    return chat.apply_with_skew_isolation(turns, _compute_digests)


def _compute_digests(turns: DataFrame) -> DataFrame:
    pieces = chat.parse_packed_text(
        chat.pack_segments(chat.render_chat_segments(turns))
    )
    lines = F.transform(
        "turns", lambda turn: F.format_string("%s\n%s\n", turn.role, turn.text)
    )
    texts = F.struct("piece", F.array_join(lines, "").alias("transcript"), "loss_text")
    conversations = pieces.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        F.sum(F.length("text")).alias("formatted_chars"),
        F.sort_array(F.collect_list(texts)).alias("texts"),
        F.min("first_fault").alias("first_fault"),
        F.max_by("may_end", "piece").alias("may_end"),
    )
    loss_text = F.array_join("texts.loss_text", "")
    return conversations.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("texts.transcript", ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        (F.isnull("first_fault") & F.col("may_end")).alias("valid"),
        "first_fault",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a mix 1.5 times the corpus size."""
    docs = read_table(spark, data_dir, "documents")
    planned = mixing.plan_mix(
        docs, mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS), **MIX_SETTINGS
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return planned.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files and report the location and checksum of each document's token ids."""
    return tokenize_and_verify(read_table(spark, data_dir, "documents"))


def tokenize_and_verify(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files, read them back, and return each document's offset, length and CRC-32.

    `output_dir` defaults to a new directory under the shared checkpoint directory. The tokenizer is
    loaded from `tokenizer_dir`, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    output_dir = output_dir or scratch_path(docs.sparkSession, "tokens")
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    token_files.write_token_files(docs, output_dir, tokenizer_path, END_ID)
    tokenized = token_files.read_token_files(docs.sparkSession, output_dir)
    return tokenized.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def similar_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document without near-duplicates of earlier lines (Jaccard similarity >= 0.8)."""
    cleaned = line_dedup.remove_similar_lines(
        read_table(spark, data_dir, "documents"), 0.8
    )
    return cleaned.select(
        "doc_id",
        F.col("n_lines").cast("long"),
        F.size("removed_lines").cast("long").alias("n_removed"),
        "text",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity probability and whether it was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    scored = train_toxicity_model(docs, read_table(spark, data_dir, "labels")).score(
        docs
    )
    predicted = (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    return scored.select("doc_id", in_fold(4, 2).alias("held_out"), "score", predicted)


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Train on three quarters of the labels, holding out the rest for evaluation."""
    return toxicity.fit_toxicity(docs, labels.filter(~in_fold(4, 2)))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by three-word shingles (Jaccard similarity >= 0.9)."""
    docs = read_table(spark, data_dir, "documents")
    return jaccard_join.cluster_near_duplicates(docs, shingle_words=3, threshold=0.9)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with language models trained on six sevenths of the corpus."""
    scored = language_model.score_texts(
        read_table(spark, data_dir, "documents"), ~in_fold(7, 2)
    )
    return scored.select(
        "doc_id",
        (~F.col("trains")).alias("held_out"),
        *(
            "n_tokens",
            "n_known",
            "train_tokens",
            "base_score",
            "score",
            "bits_per_byte",
        ),
    )
