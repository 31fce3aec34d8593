"""Encode texts as token ids with a pretrained tokenizer."""

from __future__ import annotations

import copy
import os
from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

MAX_TOKENIZER_BYTES = 64 * 1024 * 1024

# A tokenizer uses roughly 100 times its input size in memory.
_BYTES_PER_CALL = 256 * 1024
_BYTES_PER_SENTENCE = 4096
_REMEMBERED_WORDS = 500_000
_LONGEST_REMEMBERED = 64
# Latin, Greek or Cyrillic letters that lowercase to one character, plus any trailing punctuation.
_PLAIN_WORD = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-įı-žΑ-ΡΣ-Ωα-ωЀ-џ]+)(?P<stop>[.,;:!?]*)$"
_PROBE_TEXT = "It's  a Test,\n\tof 12 WÖRTER?! \u0301 (and\r\nspaces). ".encode()


def batch_by_size(
    items: Iterable, limit: int, size: Callable[[object], int] = len
) -> Iterator[list]:
    """Yield batches of `items`, flushing each as soon as its total size reaches `limit`."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size(item) + 1
        if batch_size >= limit:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


class Encoder:
    """Encode full texts with a `tokenizers` tokenizer file, without adding special tokens.

    `by_word` requires a tokenizer that lowercases, drops whitespace, splits punctuation from
    letters and uses an end-of-word suffix. A word's ids are then independent of context, so each
    distinct word is encoded only once. This is several times faster and produces identical ids.
    """

    def __init__(self, path: str, by_word: bool = False):
        if Path(path).stat().st_size > MAX_TOKENIZER_BYTES:
            raise ValueError(
                f"tokenizer is larger than {MAX_TOKENIZER_BYTES} bytes: {path}"
            )
        self._loaded = SimpleNamespace(value=(Tokenizer.from_file(path), {}))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.n_ids = max(vocabulary.values()) + 1
        self.type_code = "H" if self.n_ids <= 2**16 else "I"

        self._by_word = by_word
        self._ends_word = np.zeros(self.n_ids, bool)
        if suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            self._ends_word[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True
        if by_word and self.encode([_PROBE_TEXT]) != self._encode_each([_PROBE_TEXT]):
            raise ValueError(f"this tokenizer cannot be applied word by word: {path}")

    def for_tasks(self, spark: SparkSession) -> Encoder:
        """Return a copy backed by a broadcast variable.

        Each Python worker loads it once, so the worker's tasks share a word cache.
        """
        encoder = copy.copy(self)
        encoder._loaded = spark.sparkContext.broadcast((self._tokenizer, {}))
        return encoder

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Return the token ids of each UTF-8 text, packed into bytes using `type_code`."""
        if not self._by_word:
            return self._encode_each(texts)
        word_lists = pc.ascii_split_whitespace(
            pa.array(texts, pa.binary()).view(pa.string())
        )
        words = word_lists.flatten().dictionary_encode()
        letters, punctuation = pc.extract_regex(words.dictionary, _PLAIN_WORD).flatten()
        ids = pc.binary_join_element_wise(
            self._looked_up(pc.ascii_lower(letters), self._encode_plain),
            self._looked_up(
                pc.coalesce(punctuation, words.dictionary), self._encode_each
            ),
            b"",
            null_handling="replace",
        )
        ids_per_text = pa.ListArray.from_arrays(
            word_lists.offsets, ids.take(words.indices)
        )
        return pc.binary_join(ids_per_text, b"").to_pylist()

    @property
    def _tokenizer(self) -> Tokenizer:
        return self._loaded.value[0]

    @property
    def _known(self) -> dict[bytes, bytes]:
        return self._loaded.value[1]

    def _looked_up(self, parts: pa.Array, encode: Callable[[list], list]) -> pa.Array:
        """Look up the token ids of `parts`, encoding only the distinct cache misses."""
        cache = self._known
        dict_encoded = parts.dictionary_encode()
        distinct = (
            dict_encoded.dictionary.view(pa.binary())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        misses = [part for part in distinct if part not in cache]
        cache.update(zip(misses, encode(misses)))
        ids = pa.array([cache[part] for part in distinct], pa.binary())
        for part in reversed(misses):
            if len(cache) > _REMEMBERED_WORDS or len(part) > _LONGEST_REMEMBERED:
                del cache[part]
        return ids.take(dict_encoded.indices)

    def _encode_plain(self, words: list[bytes]) -> list[bytes]:
        """Encode each batch of words as a single text, then split the ids at word boundaries."""
        encoded = []
        for batch in batch_by_size(words, _BYTES_PER_SENTENCE):
            (packed,) = self._encode_each([b" ".join(batch)])
            ids = np.frombuffer(packed, self.type_code)
            end_offsets = (
                (np.flatnonzero(self._ends_word[ids]) + 1) * ids.itemsize
            ).tolist()
            if len(end_offsets) == len(batch):
                encoded += (
                    packed[start:end] for start, end in pairwise([0, *end_offsets])
                )
            else:
                encoded += self._encode_each(batch)
        return encoded

    def _encode_each(self, texts: Sequence[bytes]) -> list[bytes]:
        # Disable tokenizer parallelism because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        decoded = (text.decode(errors="replace") for text in texts)
        return [
            array(self.type_code, encoding.ids).tobytes()
            for batch in batch_by_size(decoded, _BYTES_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]
