"""Read and write token shards: Arrow IPC files of fixed-length token id sequences.

| Column         | Type                    | Description                                    |
|----------------|-------------------------|------------------------------------------------|
| input_ids      | fixed-size list of uint | concatenated documents, then zero padding      |
| attention_mask | fixed-size list of bool | false for the padding in the last row          |
| doc_ids        | list of int64           | the documents that start in this sequence      |
| doc_offsets    | list of int32           | their start offsets within the sequence        |

The file is an uncompressed Arrow stream with a footer that indexes its batches. All batches but
the last have the same number of rows, so any sequence can be read with a single lookup. Reads are
zero-copy if the file is memory-mapped.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs


@dataclass(frozen=True)
class ShardLayout:
    """The dimensions of a shard's record batches."""

    sequence_length: int = 2048
    batch_rows: int = 256


def write_shard(
    uri: str, documents: Iterable[tuple[int | None, np.ndarray]], layout: ShardLayout
) -> tuple[int, int, int] | None:
    """Pack documents (id, token ids) into a new file, one batch at a time.

    Returns the document, token and sequence counts. Empty input writes no file and returns None.
    """
    batches = _batches(documents, layout)
    if (batch := next(batches, None)) is None:
        return None
    filesystem, path = fs.FileSystem.from_uri(uri)
    n_documents = n_tokens = n_sequences = 0
    with filesystem.open_output_stream(path) as sink, pa.ipc.new_file(
        sink, batch.schema
    ) as writer:
        while batch is not None:
            writer.write_batch(batch)
            n_documents += len(batch["doc_ids"].values)
            n_tokens += batch["attention_mask"].values.true_count
            n_sequences += batch.num_rows
            batch = next(batches, None)
    return n_documents, n_tokens, n_sequences


class ShardReader:
    """Reader for one shard. Local files are memory-mapped; remote files are read batch by batch."""

    def __init__(self, uri: str):
        filesystem, path = fs.FileSystem.from_uri(uri)
        is_local = isinstance(filesystem, fs.LocalFileSystem)
        source = pa.memory_map(path) if is_local else filesystem.open_input_file(path)
        self._file = pa.ipc.open_file(source)
        self._batch_rows = int(self._file.schema.metadata[b"batch_rows"])

    def __len__(self) -> int:
        last_index = self._file.num_record_batches - 1
        return last_index * self._batch_rows + self._file.get_batch(last_index).num_rows

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return the token ids and attention mask of one sequence as zero-copy views."""
        batch_index, row = divmod(index, self._batch_rows)
        if not 0 <= batch_index < self._file.num_record_batches:
            raise IndexError(index)
        batch = self._file.get_batch(batch_index)
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )

    def documents(self) -> Iterator[tuple[int | None, int, int, int]]:
        """Yield each document's id, start offset, token count and CRC-32 of its uint32 tokens."""
        doc_id, start, n_tokens, checksum = None, 0, 0, 0
        for batch_index in range(self._file.num_record_batches):
            batch = self._file.get_batch(batch_index)
            sequences = batch["input_ids"]
            offsets = batch["doc_offsets"]
            token_ids = (
                sequences.flatten().filter(batch["attention_mask"].flatten()).to_numpy()
            )
            row_indices = offsets.value_parent_indices().to_numpy()
            boundaries = (
                row_indices * sequences.type.list_size + offsets.flatten().to_numpy()
            )
            continuation, *chunks = np.split(token_ids.astype("<u4"), boundaries)
            n_tokens = n_tokens + len(continuation)
            checksum = zlib.crc32(continuation, checksum)
            for next_id, chunk in zip(batch["doc_ids"].flatten().to_pylist(), chunks):
                if n_tokens:
                    yield doc_id, start, n_tokens, checksum
                doc_id = next_id
                start = start + n_tokens
                n_tokens = len(chunk)
                checksum = zlib.crc32(chunk)
        yield doc_id, start, n_tokens, checksum


def _batches(
    documents: Iterable[tuple[int | None, np.ndarray]], layout: ShardLayout
) -> Iterator[pa.RecordBatch]:
    capacity = layout.sequence_length * layout.batch_rows
    chunks, doc_starts, n_buffered = [], [], 0
    for doc_id, token_ids in documents:
        doc_starts.append((doc_id, n_buffered))
        while len(token_ids):
            chunk = token_ids[: capacity - n_buffered]
            token_ids = token_ids[capacity - n_buffered :]
            chunks.append(chunk)
            n_buffered += len(chunk)
            if n_buffered == capacity:
                yield _build_record_batch(np.concatenate(chunks), doc_starts, layout)
                chunks, doc_starts, n_buffered = [], [], 0
    if n_buffered:
        yield _build_record_batch(np.concatenate(chunks), doc_starts, layout)


def _build_record_batch(
    token_ids: np.ndarray, doc_starts: list[tuple], layout: ShardLayout
) -> pa.RecordBatch:
    seq_len = layout.sequence_length
    padded = np.pad(token_ids, (0, -len(token_ids) % seq_len))
    mask = np.pad(np.ones(len(token_ids), bool), (0, -len(token_ids) % seq_len))
    doc_ids = pa.array([doc_id for doc_id, _ in doc_starts], pa.int64())
    start_offsets = np.array([offset for _, offset in doc_starts], np.int32)
    list_offsets = pa.array(
        np.searchsorted(start_offsets, np.arange(0, len(padded) + 1, seq_len)),
        pa.int32(),
    )
    columns = {
        "input_ids": pa.FixedSizeListArray.from_arrays(pa.array(padded), seq_len),
        "attention_mask": pa.FixedSizeListArray.from_arrays(pa.array(mask), seq_len),
        "doc_ids": pa.ListArray.from_arrays(list_offsets, doc_ids),
        "doc_offsets": pa.ListArray.from_arrays(
            list_offsets, pa.array(start_offsets % seq_len)
        ),
    }
    return pa.record_batch(columns, metadata={"batch_rows": str(layout.batch_rows)})
