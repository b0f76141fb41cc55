"""Corpus-scale tokenisation: each worker encodes a distinct word once and caches its token ids.

Byte-level BPE tokenizers never merge across word boundaries. A text can therefore be split into chunks
at those boundaries, and its ids are the concatenated ids of its chunks. Most chunks are cache hits.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable
from itertools import chain, pairwise
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillworks.llm import ragged
from tillworks.llm.words import hash_spans

T = TypeVar("T")
TokenIds = tuple[np.ndarray, np.ndarray]

ENCODE_BYTES = 1 << 20
# Each worker's chunk cache has 2 ** TABLE_BITS slots and capacity for four times as many ids: 64 MB in total.
TABLE_BITS = 21

_CHUNKS_PER_CALL = 128
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = np.array([0xC2, 0x9A, 0x80, 0x81], np.uint8)
# A whitespace-prefixed word whose characters keep their length under case mapping and Unicode composition.
_PLAIN_WORD = "^[ \n][!-;=-~À-ÿ]+$"
# The characters that represent a space and a newline in byte-level vocabularies.
_BYTE_LEVEL_WHITESPACE = "ĠĊ"
_PROBE_TEXT = "It's  a test,\n\n of 12.5 words... and  spaces.\nÜber alles , \n x"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return f"{directory or os.environ['TOKENIZER_DIR']}/{name}"


def read_tokenizer_json(spark: SparkSession, path: str) -> str:
    """Read a tokenizer's JSON from the local filesystem, falling back to any storage that Spark supports."""
    if os.path.isfile(path):
        with open(path, encoding="utf-8") as file:
            return file.read()
    return spark.read.text(path, wholetext=True).first()[0]


class WorkerSingleton(Generic[T]):
    """An object that each Python worker builds once from broadcast ``arguments`` and reuses across tasks."""

    def __init__(self, spark: SparkSession, factory: Callable[..., T], *arguments):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> T:
        """Return this worker's instance, building it on first use."""
        state = self._shared.value
        if "instance" not in state:
            state["instance"] = self._build(*state["arguments"])
        return state["instance"]


def split_chunks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split texts into chunks and return the raw bytes, per-chunk byte offsets and per-text chunk offsets.

    Splits occur where whitespace follows a non-whitespace character, and where a full stop or comma
    follows a-z. A null text has no chunks.
    """
    data, text_offsets = ragged.from_binary(texts)
    before, after = data[:-1], data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((after == ord(" ")) | (after == ord("\n"))) & (
        before > ord(" ")
    )
    multibyte_ends = np.flatnonzero(is_boundary[1:-1] & (before >= 0x80))
    is_boundary[
        multibyte_ends[np.isin(data[multibyte_ends - 1], _WIDE_SPACE_BYTES)] + 1
    ] = False
    is_boundary[1:-1] |= ((after == ord(".")) | (after == ord(","))) & (
        before - np.uint8(ord("a")) < 26
    )
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    return data, chunk_offsets, np.searchsorted(chunk_offsets, text_offsets)


class CachingChunkEncoder:
    """Encodes texts, calling ``encode_chunks`` only for cache misses.

    Chunks are keyed by a 64-bit hash that maps to two candidate slots. Early chunks tend to be the
    frequent ones, so entries are never evicted, and a chunk that doesn't fit isn't cached.
    """

    def __init__(
        self,
        encode_chunks: Callable[[pa.Array], TokenIds],
        table_bits: int = TABLE_BITS,
    ):
        self._encode_chunks = encode_chunks
        self._shift = 64 - table_bits
        # Each slot holds a hash and the packed span of its ids (start << 32 | count); 0 marks an empty slot.
        self._table = np.frombuffer(bytearray(16 << table_bits), np.int64).reshape(
            -1, 2
        )
        self._ids = np.empty(0, np.int32)
        self._used = 1
        self._room = 4 << table_bits

    def encode(self, texts: pa.Array) -> TokenIds:
        """Return the flattened token ids and each text's offsets into them."""
        data, chunk_offsets, text_offsets = split_chunks(texts)
        hashes = hash_spans(data, chunk_offsets[:-1], chunk_offsets[1:])
        slots = (hashes >> self._shift).view(np.int64)
        hashes = hashes.view(np.int64)
        spans = self._look_up(slots, hashes)
        misses = np.flatnonzero(spans == 0)
        spans[misses] = self._look_up(slots[misses] ^ 1, hashes[misses])
        misses = misses[spans[misses] == 0]

        _, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        unique_misses = misses[first_indices]
        chunks = (
            ragged.to_binary(data, chunk_offsets).take(unique_misses).view(pa.string())
        )
        spans[misses] = self._learn(
            slots[unique_misses], hashes[unique_misses], *self._encode_chunks(chunks)
        )[inverse]
        counts = spans & 0xFFFFFFFF
        return (
            self._ids.take(ragged.concat_ranges(spans >> 32, counts)),
            ragged.offsets_from_counts(counts)[text_offsets],
        )

    def _look_up(self, slots: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        entries = self._table.take(slots, axis=0)
        return entries[:, 1] * (entries[:, 0] == hashes)

    def _learn(
        self,
        slots: np.ndarray,
        hashes: np.ndarray,
        ids: np.ndarray,
        offsets: np.ndarray,
    ) -> np.ndarray:
        """Store new chunks' ids and return their packed spans. Ids that don't fit the cache last only this batch."""
        start, end = self._used, self._used + len(ids)
        if end > len(self._ids):
            self._ids.resize(end + end // 8, refcheck=False)
        self._ids[start:end] = ids
        spans = (start + offsets[:-1]) << 32 | np.diff(offsets)
        if end <= self._room:
            self._used = end
            pending = np.arange(len(slots))
            for candidate_slots in (slots, slots ^ 1):
                insertable = pending[self._table[candidate_slots[pending], 1] == 0]
                self._table[candidate_slots[insertable]] = np.column_stack(
                    [hashes[insertable], spans[insertable]]
                )
                pending = pending[
                    self._table[candidate_slots[pending], 0] != hashes[pending]
                ]
        return spans


class LibraryEncoder:
    """Encodes texts with the ``tokenizers`` library, without truncation, padding or added special tokens."""

    def __init__(self, tokenizer_json: str):
        # Spark already runs one worker per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memory = CachingChunkEncoder(self._encode_chunks)
        vocabulary = self._tokenizer.get_vocab()
        word_suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._widths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._widths[list(vocabulary.values())] = [
            len(token.removesuffix(word_suffix or "").lstrip(_BYTE_LEVEL_WHITESPACE))
            for token in vocabulary
        ]
        self._added = {
            token.content: token_id
            for token_id, token in self._tokenizer.get_added_tokens_decoder().items()
        }
        probe = pa.array([" ".join([_PROBE_TEXT, *self._added, _PROBE_TEXT])])
        self._by_chunks = np.array_equal(
            self._memory.encode(probe)[0], self._encode_each(probe)[0]
        )

    def encode(self, texts: pa.Array, eos_id: int) -> TokenIds:
        """Encode each text and append ``eos_id``. Chunking is skipped if the tokenizer uses cross-word context."""
        ids, offsets = (
            self._memory.encode(texts)
            if self._by_chunks
            else self._encode_each(texts.fill_null(""))
        )
        return np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))

    def _encode_each(self, texts: pa.Array) -> TokenIds:
        encode = self._tokenizer.encode_batch_fast
        id_lists = [
            encode([text], add_special_tokens=False)[0].ids
            for text in texts.to_pylist()
        ]
        offsets = ragged.offsets_from_counts(np.fromiter(map(len, id_lists), np.int64))
        return (
            np.fromiter(chain.from_iterable(id_lists), np.int32, offsets[-1]),
            offsets,
        )

    def _encode_together(self, chunks: pa.Array) -> np.ndarray:
        """Return the chunks' concatenated ids, encoding in batches to amortise the library's per-call overhead."""
        data, offsets = ragged.from_binary(chunks)
        batches = ragged.to_binary(
            data, np.append(offsets[:-1:_CHUNKS_PER_CALL], len(data))
        )
        return self._encode_each(batches.view(pa.string()))[0]

    def _encode_chunks(self, chunks: pa.Array) -> TokenIds:
        is_plain = pc.match_substring_regex(chunks, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        parts = self._encode_words(chunks.filter(is_plain)), self._encode_marked(
            chunks.filter(~is_plain)
        )
        indices = (
            np.where(
                is_plain,
                np.cumsum(is_plain),
                np.count_nonzero(is_plain) + np.cumsum(~is_plain),
            )
            - 1
        )
        return ragged.from_binary(
            pa.concat_arrays([ragged.to_binary(*part) for part in parts]).take(indices),
            np.int32,
        )

    def _encode_words(self, words: pa.Array) -> TokenIds:
        """Encode plain words as concatenated text and recover the word boundaries from the token lengths."""
        ids = self._encode_together(words)
        token_ends = ragged.offsets_from_counts(self._widths[ids])
        word_ends = ragged.offsets_from_counts(pc.binary_length(words).to_numpy() - 1)
        offsets = np.searchsorted(token_ends, word_ends)
        if token_ends[-1] != word_ends[-1] or (token_ends[offsets] != word_ends).any():
            return self._encode_marked(words)
        return ids, offsets

    def _encode_marked(self, chunks: pa.Array) -> TokenIds:
        """Encode arbitrary chunks, using a special token as a separator."""
        if not self._added or not len(chunks):
            return self._encode_each(chunks)
        separator, separator_id = next(iter(self._added.items()))
        ids = self._encode_together(pc.binary_join_element_wise(chunks, separator, ""))
        # A chunk may contain the special token itself, so only the last occurrence per chunk is a boundary.
        last_occurrences = (
            np.cumsum(pc.count_substring(chunks, separator).to_numpy() + 1) - 1
        )
        occurrences = np.flatnonzero(ids == separator_id)
        if len(occurrences) != last_occurrences[-1] + 1:
            return self._encode_each(chunks)
        boundaries = occurrences[last_occurrences]
        return np.delete(ids, boundaries), np.append(
            0, boundaries - np.arange(len(boundaries))
        )


def broadcast_library_encoder(
    spark: SparkSession, tokenizer_path: str
) -> WorkerSingleton[LibraryEncoder]:
    """Return a per-worker ``LibraryEncoder``. Only the driver needs access to the tokenizer file."""
    return WorkerSingleton(
        spark, LibraryEncoder, read_tokenizer_json(spark, tokenizer_path)
    )


def checksums(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the CRC-32 of each list of ids, serialised as little-endian unsigned 32-bit integers."""
    uint32_ids = ids.astype("<u4")
    return np.array(
        [
            zlib.crc32(uint32_ids[start:end])
            for start, end in pairwise(offsets.tolist())
        ],
        np.int64,
    )
