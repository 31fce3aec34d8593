"""Queries that run the corpus operators on a data directory with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import credentials, mixing, token_output, toxicity
from millrace.llm.decontamination import detect_contamination
from millrace.llm.encoding import Encoder
from millrace.llm.exact_dedup import find_exact_duplicates
from millrace.llm.language import identify_languages
from millrace.llm.language_model import fit_language_model
from millrace.llm.line_dedup import remove_repeated_lines
from millrace.llm.near_dedup import find_near_duplicates
from millrace.llm.schema import BENCHMARK, DOCUMENTS, LABELS, PAGES
from millrace.plans.lineage import make_scratch_folder

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the mix."""
    return plan_standard_mix(DOCUMENTS.read(spark, data_dir))


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of near-duplicates."""
    return find_near_duplicates(DOCUMENTS.read(spark, data_dir))


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark item, if any, each document contains."""
    return detect_contamination(
        DOCUMENTS.read(spark, data_dir), BENCHMARK.read(spark, data_dir)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was held out of training."""
    documents = DOCUMENTS.read(spark, data_dir)
    scored = toxicity.score_toxicity(
        documents, train_toxicity_model(documents, data_dir)
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted", "passages"
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates."""
    return find_exact_duplicates(DOCUMENTS.read(spark, data_dir))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest for the fixed patterns.

    Each span covers the full match, so an assignment's span starts at the keyword.
    """
    documents = DOCUMENTS.read(spark, data_dir)
    model = credentials.fit_secret_model(
        credentials.generate_training_samples(documents)
    )
    fixed_kinds = ("assign", "access", "hex")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def to_sortable_match(span: Column) -> Column:
        rank = F.array_position(F.lit(list(credentials.KINDS)), span["kind"])
        name = F.concat_ws(":", span["kind"], span["match_start"], span["end"])
        return F.struct(
            span["match_start"].alias("start"), rank.alias("rank"), name.alias("name")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(spans, to_sortable_match))["name"], ","
        )

    return credentials.find_secrets(documents, model).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in fixed_kinds
        ),
        F.sha2(format_spans(filter_spans(*fixed_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each page's language with a text model trained on the documents' language labels."""
    model = fit_language_model(DOCUMENTS.read(spark, data_dir))
    return identify_languages(PAGES.read(spark, data_dir), model)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocks of lines that also occur in an earlier document."""
    return remove_repeated_lines(DOCUMENTS.read(spark, data_dir))


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files and return each document's position, length and checksum in them."""
    return write_and_audit_tokens(DOCUMENTS.read(spark, data_dir))


def plan_standard_mix(documents: DataFrame) -> DataFrame:
    """Plan a mix that preserves the total word count, cycling `SOURCE_WEIGHTS` over the sources."""
    return mixing.plan_mix(
        documents, mixing.assign_cyclic_weights(documents, SOURCE_WEIGHTS)
    )


def train_toxicity_model(documents: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labels in `data_dir`, holding out a quarter of them."""
    labels = LABELS.read(documents.sparkSession, data_dir)
    return toxicity.fit_toxicity(documents, labels.filter(~_is_held_out()))


def write_and_audit_tokens(
    documents: DataFrame,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token files to `output_dir` (a scratch directory by default) and read them back."""
    spark = documents.sparkSession
    output_dir = output_dir or make_scratch_folder(spark, "tokens")
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    token_output.write_tokens(
        documents, output_dir, Encoder(tokenizer_path, by_word=True), END_ID
    )
    return token_output.audit_tokens(spark, output_dir)


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
