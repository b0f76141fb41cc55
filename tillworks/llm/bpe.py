"""Linear-time byte-pair encoding (BPE) using backtracking, and decoding using an offset table.

A token sequence is the BPE encoding of its bytes if and only if the same holds for every adjacent pair
(van Antwerpen and Neubeck, "So many tokens, so little time", 2024), so merges need not be simulated. The
encoder takes the longest token at each position, found by an Aho-Corasick automaton, and falls back
to shorter ones when it is incompatible with the previous token.
"""

from __future__ import annotations

import json
import re
import sys
from array import array
from collections.abc import Iterable

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers

from tillworks.llm import ragged
from tillworks.llm.batches import map_texts
from tillworks.llm.tokenizing import (
    ENCODE_BYTES,
    CachingChunkEncoder,
    TokenIds,
    WorkerSingleton,
    read_tokenizer_json,
)

MAX_CACHED_PAIRS = 600_000

# Tokenizer files map these bytes to their Latin-1 characters, and all others to consecutive code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Byte-level pre-tokenizer regex, with placeholders for the letter, digit and whitespace classes.
_SPLIT_TEMPLATE = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
_CHAR_CLASSES = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


class Codec:
    """Encodes and decodes columns with the byte-level BPE tokenizer in a ``tokenizer.json`` file."""

    def __init__(self, spark: SparkSession, tokenizer_path: str):
        definition = read_tokenizer_json(spark, tokenizer_path)
        _validate_settings(json.loads(definition))
        self._encoder = WorkerSingleton(
            spark, _get_cached_encoder, definition, build_split_pattern()
        )
        self._decoder = WorkerSingleton(spark, Decoder, definition)

    def encode(self, docs: DataFrame) -> DataFrame:
        """Replace each row's ``text`` with token ``ids``. Special tokens in the text map to their own ids.

        Null or empty text produces no ids. Rows are encoded independently, so duplicates and null document ids
        have no effect. Text is never truncated, and an empty input produces an empty result.
        Other columns pass through, except one named ``ids``.
        """
        encoder = self._encoder
        return map_texts(
            docs,
            lambda texts: [ragged.to_lists(*encoder.get().encode(texts))],
            "ids array<int>",
            ENCODE_BYTES,
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Encode as in ``encode``, then decode the ids back to ``text``. Both steps share one Python worker."""
        encoder, decoder = self._encoder, self._decoder

        def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
            ids = ragged.to_lists(*encoder.get().encode(texts))
            return [ids, decoder.get().decode(ids)]

        return map_texts(
            docs, encode_and_decode, "ids array<int>, text string", ENCODE_BYTES
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to text, including special tokens. A null array decodes to an empty string.

        Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
        """
        decoder = self._decoder

        @F.arrow_udf("string")
        def decoded(id_lists: pa.Array) -> pa.Array:
            return decoder.get().decode(id_lists)

        return decoded(ids)


class Encoder:
    """Backtracking BPE encoder. Bytes are stored as Latin-1 strings, one character per byte."""

    def __init__(self, definition: str, pattern: str):
        settings = json.loads(definition)
        vocab = settings["model"]["vocab"]
        bytes_by_id = _token_bytes(settings)
        self._special = {
            token["content"]: token["id"] for token in settings["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._at_special = re.compile(
            "(" + ("|".join(map(re.escape, longest_first)) or "(?!)") + ")"
        )
        self._split = re.compile(pattern)

        self._size = max(bytes_by_id) + 1
        self._lengths = [len(bytes_by_id.get(token, "")) for token in range(self._size)]
        self._ranks, self._parts = [-1] * self._size, [None] * self._size
        self._merge_ranks: dict[int, int] = {}
        self._compatible: dict[int, bool] = {}
        for rank, merge in enumerate(settings["model"]["merges"]):
            left_text, right_text = (
                merge.split(" ") if isinstance(merge, str) else merge
            )
            left, right, token = (
                vocab[left_text],
                vocab[right_text],
                vocab[left_text + right_text],
            )
            # A merge is reachable only if no earlier merge crosses the boundary between its two parts.
            if (
                self._reachable(left)
                and self._reachable(right)
                and self._stay_apart(left, right)
            ):
                self._ranks[token], self._parts[token] = rank, (left, right)
                self._merge_ranks[left * self._size + right] = rank

        tokens = {
            text: token for token, text in bytes_by_id.items() if self._reachable(token)
        }
        self._automaton, self._shorter = ahocorasick.Automaton(), [None] * self._size
        for text, token in tokens.items():
            self._automaton.add_word(text, (token, len(text) - 1))
            prefixes = (text[:end] for end in range(len(text) - 1, 0, -1))
            self._shorter[token] = next(
                (tokens[prefix] for prefix in prefixes if prefix in tokens), None
            )
        self._automaton.make_automaton()

    def encode(self, texts: Iterable[str]) -> TokenIds:
        """Return a flat array of token ids and the offsets that delimit each text."""
        ids, offsets = array("i"), [0]
        for text in texts:
            for part in self._at_special.split(text):
                if part in self._special:
                    ids.append(self._special[part])
                    continue
                for word in self._split.findall(part):
                    ids.extend(self._encode_word(word.encode().decode("latin-1")))
            offsets.append(len(ids))
        return np.array(ids, np.int32), np.array(offsets)

    def _encode_word(self, word: str) -> list[int]:
        lengths = self._lengths
        pair_cache = self._compatible
        vocab_size = self._size
        longest_match: list[int | None] = [0] * (len(word) + 1)
        for last_pos, (token, start_offset) in self._automaton.iter(word):
            longest_match[last_pos - start_offset] = token

        tokens, pos, token = [], 0, longest_match[0]
        while pos < len(word):
            if token is None:
                # No valid encoding has a token boundary here. Mark the position so it is not retried.
                longest_match[pos] = None
                pos -= lengths[tokens[-1]]
                token = self._shorter[tokens.pop()]
                continue
            end = pos + lengths[token]
            is_valid = longest_match[end] is not None
            if is_valid and tokens:
                pair_key = tokens[-1] * vocab_size + token
                if (is_valid := pair_cache.get(pair_key)) is None:
                    is_valid = self._stay_apart(tokens[-1], token)
                    if len(pair_cache) < MAX_CACHED_PAIRS:
                        pair_cache[pair_key] = is_valid
            if is_valid:
                tokens.append(token)
                pos, token = end, longest_match[end]
            else:
                token = self._shorter[token]
        return tokens

    def _reachable(self, token: int) -> bool:
        return self._lengths[token] == 1 or self._parts[token] is not None

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check whether BPE encodes the pair's bytes as exactly these two tokens. Used to fill the pair cache lazily.

        Undoes the tokens' merges, latest first. At each step, the two parts at the boundary must not
        have a merge that would apply earlier. Between merges of equal rank, the leftmost applies first.
        """
        rank_limit = sys.maxsize
        while (
            self._merge_ranks.get(left * self._size + right, rank_limit) >= rank_limit
        ):
            if self._ranks[left] > self._ranks[right]:
                rank_limit = self._ranks[left]
                left = self._parts[left][1]
            elif self._ranks[right] >= 0:
                rank_limit = self._ranks[right] + 1
                right = self._parts[right][0]
            else:
                return True
        return False


class Decoder:
    """Decodes token ids using a contiguous buffer of token bytes and an offset table indexed by id."""

    def __init__(self, definition: str):
        settings = json.loads(definition)
        bytes_by_id = {
            token: text.encode("latin-1")
            for token, text in _token_bytes(settings).items()
        }
        bytes_by_id |= {
            token["id"]: token["content"].encode() for token in settings["added_tokens"]
        }
        # The last entry is an empty placeholder for out-of-vocabulary ids.
        entries = [bytes_by_id.get(token, b"") for token in range(max(bytes_by_id) + 2)]
        self._bytes = np.frombuffer(b"".join(entries), np.uint8)
        self._offsets = ragged.offsets_from_counts(
            np.array([len(entry) for entry in entries])
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to a string."""
        lookup = ragged.to_binary(self._bytes, self._offsets)
        texts = []
        for row in id_lists.fill_null([]):
            ids = row.values.fill_null(-1).to_numpy().astype(np.uint64)
            data, _ = ragged.from_binary(lookup.take(np.minimum(ids, len(lookup) - 1)))
            texts.append(str(data, "utf-8", "replace"))
        return pa.array(texts, pa.string())


def build_split_pattern() -> str:
    """Build the pre-tokenizer regex with its character classes expanded to explicit code point ranges.

    Each Unicode version adds letters, so the classes come from the regex engine that tokenizer files target.
    """
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    all_chars = str(code_points, "utf-32-le")
    classes = {}
    for name, class_pattern in _CHAR_CLASSES.items():
        matched_chars = normalizers.Replace(
            Regex(f"[^{class_pattern}]+"), ""
        ).normalize_str(all_chars)
        codes = np.frombuffer(matched_chars.encode("utf-32-le"), "<u4")
        runs = np.split(codes, np.flatnonzero(np.diff(codes) > 1) + 1)
        classes[name] = "".join(f"\\U{run[0]:08x}-\\U{run[-1]:08x}" for run in runs)
    return _SPLIT_TEMPLATE.format(**classes)


def _get_cached_encoder(definition: str, pattern: str) -> CachingChunkEncoder:
    encoder = Encoder(definition, pattern)
    return CachingChunkEncoder(lambda chunks: encoder.encode(chunks.to_pylist()))


def _build_byte_decoder() -> dict[int, int]:
    non_printable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    return {byte: byte for byte in _PRINTABLE_BYTES} | dict(
        enumerate(non_printable, 0x100)
    )


def _token_bytes(settings: dict) -> dict[int, str]:
    byte_decoder = _build_byte_decoder()
    return {
        token: text.translate(byte_decoder)
        for text, token in settings["model"]["vocab"].items()
    }


def _validate_settings(settings: dict) -> None:
    model = settings["model"]
    pre_tokenizer = settings["pre_tokenizer"] or {}
    is_supported = (
        model["type"] == "BPE"
        and not any(model.get(option) for option in _UNSUPPORTED_OPTIONS)
        and all(
            chr(code_point) in model["vocab"] for code_point in _build_byte_decoder()
        )
        and not settings["normalizer"]
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token[flag]
            for token in settings["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        )
    )
    if not is_supported:
        raise ValueError(
            "Only plain byte-level BPE is supported: no normaliser, prefix space or word markers"
        )
