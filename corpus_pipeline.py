"""Convert raw documents to token files: filter, deduplicate, decontaminate, mix and tokenize.

spark-submit corpus_pipeline.py DATA_DIR TOKEN_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from millrace.llm import queries
from millrace.llm.decontamination import decontaminate
from millrace.llm.mixing import apply_mix
from millrace.llm.near_dedup import drop_near_duplicates
from millrace.llm.schema import BENCHMARK, DOCUMENTS
from millrace.llm.toxicity import drop_toxic
from millrace.plans.lineage import IterationCheckpointer
from millrace.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labels in `sf_dir`."""
    return drop_toxic(
        docs, queries.train_toxicity_model(DOCUMENTS.read(spark, sf_dir), sf_dir)
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in `sf_dir`."""
    return decontaminate(docs, BENCHMARK.read(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the standard source mix, preserving their IDs."""
    return apply_mix(docs, queries.plan_standard_mix(docs))


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files to shared storage; return each document's location, length and checksum."""
    return queries.write_and_audit_tokens(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("source_mix", mix_sources),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str, token_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the documents in `sf_dir`, checkpointing between stages.

    Each checkpoint is released once the next one is written. Token files only last for the
    lifetime of the Spark application unless `token_dir` is set.
    """
    docs = DOCUMENTS.read(spark, sf_dir)
    checkpointer = IterationCheckpointer(spark)
    for _, stage in STAGES[:-1] if token_dir else STAGES:
        docs = checkpointer.advance(stage(spark, docs, sf_dir))
    return queries.write_and_audit_tokens(docs, token_dir) if token_dir else docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Prepare a corpus and write it as token ids."
    )
    parser.add_argument(
        "data_dir", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("token_folder", help="new folder for the token files")
    arguments = parser.parse_args()
    written = run(
        build_session("corpus-pipeline"), arguments.data_dir, arguments.token_folder
    )
    written.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()
