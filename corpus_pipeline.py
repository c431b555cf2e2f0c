"""Pipeline that turns raw documents into token files for training.

Each stage consumes the output of the previous one. All but the last preserve the ``documents``
schema; after mixing, a document that is sampled twice appears as two rows.

    spark-submit corpus_pipeline.py DATA_DIR TOKEN_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwatch.llm import decontamination, jaccard_join, mixing, queries
from shopwatch.llm.frames import saved, workspace
from shopwatch.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on ``labels`` and drop the documents it flags."""
    model = queries.train_toxicity_model(
        docs, queries.read_table(spark, sf_dir, "labels")
    )
    return model.drop_toxic(docs, queries.TOXIC_FROM)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (0.8 Jaccard on five-word shingles)."""
    return jaccard_join.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or near match of a ``benchmark`` item."""
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of the total word count."""
    weights = mixing.assign_round_robin_weights(docs, queries.SOURCE_WEIGHTS)
    return mixing.mix_sources(docs, weights, **queries.MIX_SETTINGS)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the token files, then read back and return each document's location and checksum."""
    return queries.tokenize_and_verify(docs, folder)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, token_folder: str | None = None) -> DataFrame:
    """Run `STAGES` on the documents in `sf_dir`, staging output as Parquet in the shared folder."""
    *cleaning_stages, (_, final_stage) = STAGES
    docs = queries.read_table(spark, sf_dir, "documents")
    with workspace() as checkpoint:
        for _, stage in cleaning_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return saved(final_stage(spark, docs, sf_dir, token_folder), "corpus")


def main() -> None:
    parser = argparse.ArgumentParser(description="Clean, mix and tokenize a corpus.")
    parser.add_argument(
        "data_dir", help="holds documents, labels and benchmark as Parquet"
    )
    parser.add_argument("token_folder", help="a new folder for the token files")
    args = parser.parse_args()
    token_index = run(
        build_session("corpus-pipeline"), args.data_dir, args.token_folder
    )
    token_index.agg(
        F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    ).show()


if __name__ == "__main__":
    main()
