"""Write a tokenized corpus as a folder of Arrow shards, with a manifest that records their order."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.encoding import Encoder, batch_by_size
from millrace.llm.expressions import or_empty
from millrace.llm.tasks import map_rows
from millrace.llm.token_shards import ShardLayout, ShardReader, write_shard
from millrace.operators.ranking import with_running_total
from millrace.plans.lineage import materialize
from millrace.sources import files

_MANIFEST = "manifest"
_SHARD_COLUMNS = (
    "shard int, file string, n_documents long, n_tokens long, n_sequences long"
)
_BYTES_AT_ONCE = 8 * 1024 * 1024
_BYTES_PER_ROW = 128


def write_tokens(
    documents: DataFrame,
    folder: str,
    encoder: Encoder,
    eos_id: int,
    layout: ShardLayout = ShardLayout(),
) -> DataFrame:
    """Encode `documents` (doc_id, text) and write them by ascending id, each followed by `eos_id`.

    Each task writes one id range to a uniquely named file, on any file system that both Spark and
    Arrow can access. The manifest is written last and lists only files from successful task
    attempts, so orphan files from a lost executor are never read. Raises `FileExistsError` if the
    folder already has a manifest. Returns the manifest.

    A null or empty text is written as just `eos_id`, and a long text spans multiple sequences.
    Duplicate rows are kept; ties on id are broken by a hash of the text, and null ids sort last.
    Other columns are ignored, and empty input produces an empty manifest.
    """
    spark = documents.sparkSession
    if not 0 <= eos_id < encoder.n_ids:
        raise ValueError(f"the tokenizer has no id {eos_id}")
    if files.exists(spark, f"{folder}/{_MANIFEST}"):
        raise FileExistsError(f"{folder} holds token ids already")
    files.make_folder(spark, folder)
    uri, encoder = files.as_uri(spark, folder), encoder.for_tasks(spark)

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        shard_id = TaskContext.get().partitionId()
        filename = f"tokens-{shard_id:06d}-{uuid.uuid4().hex}.arrow"
        if counts := write_shard(
            f"{uri}/{filename}", _encode_documents(rows, encoder, eos_id), layout
        ):
            yield shard_id, filename, *counts

    texts_df = documents.select("doc_id", or_empty("text").cast("binary").alias("text"))
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    shards_df = materialize(map_rows(sorted_df, write_partition, _SHARD_COLUMNS))
    offsets_df = with_running_total(shards_df, [], ["shard"], F.col("n_tokens"))
    manifest_df = offsets_df.withColumnRenamed("before", "first_token").drop("total")
    manifest_df.coalesce(1).write.parquet(f"{folder}/{_MANIFEST}")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest (shard, file, n_documents, n_tokens, n_sequences, first_token)."""
    return spark.read.schema(f"{_SHARD_COLUMNS}, first_token long").parquet(
        f"{folder}/{_MANIFEST}"
    )


def audit_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read the shards in `folder` and return doc_id, start, n_tokens and ids_crc32 per document.

    `start` is the document's token offset in the corpus, excluding padding.
    """
    uri = files.as_uri(spark, folder)

    def read_shards(shards: Iterator[tuple]) -> Iterator[tuple]:
        for _, filename, first_token in shards:
            for doc_id, start, n_tokens, checksum in ShardReader(
                f"{uri}/{filename}"
            ).documents():
                yield doc_id, first_token + start, n_tokens, checksum

    manifest_df = read_manifest(spark, folder).select("shard", "file", "first_token")
    # Set the partition count explicitly, or Spark would size tasks by the manifest, not the shards.
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    schema_ddl = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return map_rows(
        manifest_df.repartitionByRange(n_partitions, "shard"), read_shards, schema_ddl
    )


def _encode_documents(
    rows: Iterator[tuple], encoder: Encoder, eos_id: int
) -> Iterator[tuple[int | None, np.ndarray]]:
    eos_bytes = np.array([eos_id], encoder.type_code).tobytes()
    for batch in batch_by_size(
        rows, _BYTES_AT_ONCE, lambda row: _BYTES_PER_ROW + len(row[1])
    ):
        doc_ids, texts = zip(*batch)
        for doc_id, token_bytes in zip(doc_ids, encoder.encode(texts)):
            yield doc_id, np.frombuffer(token_bytes + eos_bytes, encoder.type_code)
