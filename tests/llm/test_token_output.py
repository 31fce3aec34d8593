import os
import random
import struct
import zlib
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark import TaskContext
from tokenizers import Tokenizer

from millrace.llm import encoding, queries
from millrace.llm.encoding import Encoder
from millrace.llm.schema import DOCUMENTS
from millrace.llm.token_output import audit_tokens, write_tokens
from millrace.llm.token_shards import ShardLayout, ShardReader
from tests.build import collect_sorted_rows
from tests.llm.corpus import documents, generate_text

TEXT_FRAGMENTS = [
    *" \t\n\v\f\r\x1c\x85\xa0\u0301'.7Σİé😀",
    "s",
    "Word",
    "ÀΣž",
    "J",
    "\u030c",
    "!?",
]
TEXT_FRAGMENTS += ["<|endoftext|>", "<|ENDOFTEXT|>", '"', " ", " "]


def get_tokenizer_path(filename: str = queries.TOKENIZER_FILE) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], filename))


def compute_expected_token_ids(
    texts, tokenizer_file: str = queries.TOKENIZER_FILE
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_file))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


def compute_expected_audit(
    rows: list[tuple], tokenizer_file: str = queries.TOKENIZER_FILE
) -> list[tuple]:
    expected, offset = [], 0
    for (doc_id, _), ids in zip(
        rows, compute_expected_token_ids((text for _, text in rows), tokenizer_file)
    ):
        expected.append(
            (doc_id, offset, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        offset += len(ids)
    return expected


@pytest.fixture(scope="module")
def encoder() -> Encoder:
    return Encoder(get_tokenizer_path(), by_word=True)


def test_per_word_encoding_matches_tokenizer_even_when_cache_is_full(
    encoder, monkeypatch
):
    monkeypatch.setattr(encoding, "_REMEMBERED_WORDS", 200)
    rng = random.Random(11)
    texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=25)) for _ in range(2000)]
    for text, ids in zip(texts, compute_expected_token_ids(texts)):
        assert (
            memoryview(encoder.encode([text.encode()])[0]).cast("H").tolist()
            == ids[:-1]
        )


def test_whitespace_preserving_tokenizer_requires_whole_text_encoding(spark, tmp_path):
    path = get_tokenizer_path("byte_bpe_50k.json")
    rows = [(1, " two  words\n")]
    with pytest.raises(ValueError, match="word by word"):
        Encoder(path, by_word=True)
    write_tokens(documents(spark, rows), str(tmp_path), Encoder(path), 1)
    assert collect_sorted_rows(
        audit_tokens(spark, str(tmp_path))
    ) == compute_expected_audit(rows, "byte_bpe_50k.json")


def test_edge_case_rows_round_trip_in_order_through_fixed_length_sequences(
    spark, encoder, tmp_path, uncoalesced
):
    rng = random.Random(12)
    output_dir = tmp_path / "token ids"
    rows = [(-5, None), (-4, ""), (-3, '" "'), (-2, "twice"), (-2, "twice")]
    rows += [(n, generate_text(rng, 30_000 if n == 7 else n)) for n in range(60)] + [
        (None, "last")
    ]
    corpus_df = documents(spark, reversed(rows))
    manifest = sorted(
        write_tokens(
            corpus_df, str(output_dir), encoder, 1, ShardLayout(16, 4)
        ).collect()
    )
    actual = sorted(
        collect_sorted_rows(audit_tokens(spark, str(output_dir))),
        key=lambda row: row[1],
    )
    assert actual == compute_expected_audit(rows) and len(manifest) > 3

    token_stream = []
    baseline_bytes = pa.total_allocated_bytes()
    for entry in manifest:
        shard = ShardReader((output_dir / entry.file).as_uri())
        assert (len(shard), len(token_stream)) == (entry.n_sequences, entry.first_token)
        for ids, mask in shard:
            assert len(ids) == len(mask) == 16 and not ids[mask.true_count :].any()
            assert (
                not ids.flags.owndata and pa.total_allocated_bytes() <= baseline_bytes
            )
            token_stream += ids[: mask.true_count].tolist()
    assert token_stream == [
        token_id
        for ids in compute_expected_token_ids(text for _, text in rows)
        for token_id in ids
    ]
    with pytest.raises(FileExistsError):
        write_tokens(corpus_df, str(output_dir), encoder, 1)


def test_shard_from_failed_task_attempt_is_ignored(spark, tmp_path):
    class FailOnceEncoder(Encoder):
        def encode(self, texts):
            for index, ids in enumerate(Encoder.encode(self, texts)):
                if index == 9 and TaskContext.get().attemptNumber() == 0:
                    raise ConnectionError("a made-up loss of the executor")
                yield ids

    rows = [(n, f"text number {n}") for n in range(20)]
    encoder = FailOnceEncoder(get_tokenizer_path())
    manifest_df = write_tokens(
        documents(spark, rows), str(tmp_path), encoder, 1, ShardLayout(4, 2)
    )
    assert len(list(tmp_path.glob("*.arrow"))) > manifest_df.count()
    assert collect_sorted_rows(
        audit_tokens(spark, str(tmp_path))
    ) == compute_expected_audit(rows)


def test_empty_input_writes_no_shards(spark, encoder, tmp_path):
    assert write_tokens(documents(spark, []), str(tmp_path), encoder, 1).isEmpty()
    assert audit_tokens(spark, str(tmp_path)).isEmpty() and not list(
        tmp_path.glob("*.arrow")
    )


def test_query_matches_reference_tokenizer(spark, small_data_dir):
    rows = collect_sorted_rows(DOCUMENTS.read(spark, small_data_dir), "doc_id", "text")
    assert collect_sorted_rows(
        queries.token_ids(spark, small_data_dir)
    ) == compute_expected_audit(rows)
