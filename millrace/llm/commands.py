"""CLI commands for `python -m millrace.llm`. Every input is a Parquet table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.llm import (
    chat,
    credentials,
    decontamination,
    mixing,
    token_output,
    toxicity,
)
from millrace.llm.encoding import Encoder
from millrace.llm.exact_dedup import drop_exact_duplicates
from millrace.llm.language import identify_languages
from millrace.llm.language_model import fit_language_model
from millrace.llm.line_dedup import remove_repeated_lines
from millrace.llm.minhash import SimilarityConfig
from millrace.llm.near_dedup import drop_near_duplicates
from millrace.llm.token_shards import ShardLayout


def drop_toxic(
    spark: SparkSession,
    documents: str,
    labels: str,
    threshold: float = toxicity.THRESHOLD,
) -> DataFrame:
    """Drop documents classified as toxic by a model trained on --labels (doc_id, toxic)."""
    df = spark.read.parquet(documents)
    model = toxicity.fit_toxicity(df, spark.read.parquet(labels))
    return toxicity.drop_toxic(df, model, threshold)


def drop_copies(spark: SparkSession, documents: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace and keeping the smallest id."""
    return drop_exact_duplicates(spark.read.parquet(documents))


def drop_near_copies(
    spark: SparkSession, documents: str, percent: int = SimilarityConfig.percent
) -> DataFrame:
    """Drop near-duplicates that share --percent of their shingles, keeping the smallest id."""
    return drop_near_duplicates(
        spark.read.parquet(documents), SimilarityConfig.of_at_least(percent)
    )


def drop_repeated_lines(
    spark: SparkSession, documents: str, min_block_chars: int = 20
) -> DataFrame:
    """Remove blocks of lines that also appear in a document with a smaller id."""
    return remove_repeated_lines(spark.read.parquet(documents), min_block_chars)


def drop_leaks(spark: SparkSession, documents: str, benchmark: str) -> DataFrame:
    """Drop documents that contain an item from --benchmark (item_id, text)."""
    return decontamination.decontaminate(
        *map(spark.read.parquet, (documents, benchmark))
    )


def list_leaked_items(spark: SparkSession, documents: str, benchmark: str) -> DataFrame:
    """List the --benchmark (item_id, text) items found in the corpus, with document counts."""
    return decontamination.find_leaked_items(
        *map(spark.read.parquet, (documents, benchmark))
    )


def find_secrets(
    spark: SparkSession, documents: str, samples: str | None = None
) -> DataFrame:
    """Find secret spans using a model trained on --samples (sample, is_secret) or the corpus."""
    df = spark.read.parquet(documents)
    training_samples = (
        spark.read.parquet(samples)
        if samples
        else credentials.generate_training_samples(df)
    )
    return credentials.find_secrets(df, credentials.fit_secret_model(training_samples))


def find_languages(spark: SparkSession, pages: str, examples: str) -> DataFrame:
    """Identify each page's language using a model trained on --examples (doc_id, text, lang)."""
    model = fit_language_model(spark.read.parquet(examples))
    return identify_languages(spark.read.parquet(pages), model)


def mix(
    spark: SparkSession,
    documents: str,
    weights: str,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Resample documents according to the mixture --weights (source, weight)."""
    df = spark.read.parquet(documents)
    plan = mixing.plan_mix(
        df, spark.read.parquet(weights), share, max_epochs, seed=seed
    )
    return mixing.apply_mix(df, plan)


def format_chats(spark: SparkSession, messages: str, branches: int = 1) -> DataFrame:
    """Format reply trees or a flat log of turns as conversations with loss masks."""
    df = spark.read.parquet(messages)
    if "parent_id" in df.columns:
        return chat.format_conversations(df, branches=branches)
    return chat.format_log(df)


def write_tokens(
    spark: SparkSession,
    documents: str,
    folder: str,
    tokenizer: str,
    end_id: int,
    sequence_length: int = ShardLayout.sequence_length,
) -> DataFrame:
    """Tokenize with a --tokenizer file, write shards to a new --folder and return the manifest."""
    df = spark.read.parquet(documents)
    layout = ShardLayout(sequence_length)
    return token_output.write_tokens(df, folder, Encoder(tokenizer), end_id, layout)
