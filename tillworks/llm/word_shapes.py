"""Language-independent word shape features for the PII tagger.

``Ana.Ruiz@mail7.example.org,`` has the shape ``Aa.Aa@a0.a.a,``: a digit maps to 0, an uppercase letter to A, and a
run of other letters to a single a. A corpus has few distinct shapes, so features are computed once per shape.
"""

from __future__ import annotations

import re
import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillworks.llm import ragged
from tillworks.llm.pii_patterns import extract_digits, is_ipv4, passes_luhn
from tillworks.llm.words import find_words

# Punctuation that can surround a value without being part of it.
OPENING_PUNCTUATION = "\"'([{<*"
CLOSING_PUNCTUATION = "\"')]}>*.,;:!?#$%&|"
# Relative positions of the words whose shapes contribute to a word's features.
CONTEXT_WINDOW = (0, -2, -1, 1, 2)

# Context cue words by group, lowercased and trimmed of punctuation. A cue word's shape is tagged with its group.
CUES = {
    "title": "mr mrs ms mx miss dr prof herr frau mme sra",
    "greeting": "contact dear name named regards signed attn",
    "given": (
        "alice anna carlos charles daniel david elizabeth emily emma fatima george hans james jennifer john joseph"
        " juan julia laura linda lucas maria marie mary michael mohammed olivia patricia paul peter pierre richard"
        " robert sarah sophie susan thomas william"
    ),
    "street": "street st road rd avenue ave lane drive boulevard blvd",
    "common": "the he she it we they you this that there his her but and in on at",
    "phone": "tel phone telephone mobile fax call telefon",
    "secret": "token password passwd pwd secret key apikey bearer",
    "ssn": "ssn",
    "at": "[at] (at)",
    "dot": "[dot] (dot)",
}
_CUE_WORDS = [word for words in CUES.values() for word in words.split()]
_CUE_GROUPS = np.array(
    [group_id for group_id, words in enumerate(CUES.values()) for _ in words.split()]
)
# Punctuation that may surround a cue, and a pattern for setting names ending in a secret cue, such as DB_PASSWORD.
_CUE_MARKS = "\"'{.,:="
_SECRET_SETTING = re.compile(
    rf"[_?&.-]({CUES['secret'].replace(' ', '|')})[{_CUE_MARKS}]*$", re.IGNORECASE
)

_CLASS_OF_BYTE = np.frombuffer(
    bytes.maketrans(
        (string.digits + string.ascii_uppercase + string.ascii_lowercase).encode()
        + bytes(range(128, 256)),
        b"0" * 10 + b"A" * 26 + b"a" * (26 + 128),
    ),
    np.uint8,
)
_SPACE = string.whitespace


class WordShapes(NamedTuple):
    """The words in a batch of texts: byte spans in ``data``, shapes (``shapes[shape_of[word]]``) and line offsets."""

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    shapes: list[str]
    shape_of: np.ndarray
    by_line: np.ndarray

    def neighbours(self, distance: int) -> np.ndarray:
        """Return the shape id at ``distance`` from each word, padding outside its line with the last shape, ``""``."""
        shape_ids = np.roll(self.shape_of, -distance)
        line_starts = self.by_line[:-1]
        line_ends = self.by_line[1:]
        counts = np.minimum(line_ends - line_starts, abs(distance))
        shape_ids[
            ragged.concat_ranges(
                line_starts if distance < 0 else line_ends - counts, counts
            )
        ] = (len(self.shapes) - 1)
        return shape_ids


def compute_word_shapes(texts: pa.Array) -> WordShapes:
    """Split texts into words and compute their shapes. A shape may end in a space and a cue or validation tag."""
    data, bounds, starts, ends, _ = find_words(texts)
    splits = _value_starts(data, starts, ends)
    starts, ends = (
        np.insert(offsets, np.searchsorted(offsets, splits), splits)
        for offsets in (starts, ends)
    )
    classes = _CLASS_OF_BYTE[data]
    keep_mask = np.ones(len(data), bool)
    keep_mask[1:] = (classes[1:] != ord("a")) | (classes[:-1] != ord("a"))
    keep_mask[starts] = True
    is_word_start = np.zeros(len(data), bool)
    is_word_start[starts] = True
    shape_bytes = classes[keep_mask]
    encoded = _extract_trimmed_words(
        shape_bytes, np.flatnonzero(is_word_start[keep_mask])
    ).dictionary_encode()
    shape_to_id = {
        shape: shape_id for shape_id, shape in enumerate(encoded.dictionary.to_pylist())
    }
    shape_ids = encoded.indices.to_numpy().copy()
    words = _extract_trimmed_words(data, starts)

    base_shapes = list(shape_to_id)
    groups = list(CUES)
    needs_validation = [
        shape.count("0") >= 4 or "_" in shape or shape[-1] in "=:"
        for shape in base_shapes
    ]
    candidates = np.flatnonzero(np.array(needs_validation, bool)[shape_ids])
    for index, word in zip(candidates, words.take(candidates).to_pylist()):
        shape_ids[index] = shape_to_id.setdefault(
            base_shapes[shape_ids[index]] + _validation_tag(word), len(shape_to_id)
        )
    cue_ids = (
        pc.index_in(
            pc.ascii_lower(pc.ascii_trim(words, _CUE_MARKS)), pa.array(_CUE_WORDS)
        )
        .fill_null(-1)
        .to_numpy()
    )
    cue_positions = np.flatnonzero(cue_ids >= 0)
    pairs = (
        encoded.indices.to_numpy()[cue_positions] * len(groups)
        + _CUE_GROUPS[cue_ids[cue_positions]]
    )
    pairs, inverse = np.unique(pairs, return_inverse=True)
    tagged_shapes = [
        f"{base_shapes[pair // len(groups)]} {groups[pair % len(groups)]}"
        for pair in pairs
    ]
    shape_ids[cue_positions] = np.array(
        [shape_to_id.setdefault(shape, len(shape_to_id)) for shape in tagged_shapes],
        np.int32,
    )[inverse]
    line_offsets = np.searchsorted(
        starts, np.append(bounds, np.flatnonzero(data == ord("\n")))
    )
    return WordShapes(
        data,
        bounds,
        starts,
        ends,
        [*shape_to_id, ""],
        shape_ids,
        np.unique(line_offsets),
    )


def _value_starts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Find where a value or the next key starts inside a word, as in ``key=value&more`` or ``{"key":"value"}``."""

    def is_any_of(positions: np.ndarray, chars: bytes) -> np.ndarray:
        return np.isin(data[positions], np.frombuffer(chars, np.uint8), kind="sort")

    delimiters = np.flatnonzero(is_any_of(slice(None), b"=:,&"))
    word_index = np.searchsorted(starts, delimiters, side="right") - 1
    delimiters, word_index = (
        values[(delimiters > starts[word_index]) & (delimiters + 1 < ends[word_index])]
        for values in (delimiters, word_index)
    )
    is_colon = is_any_of(delimiters, b":")
    is_only_colon = (
        is_colon
        & (np.bincount(word_index, is_colon)[word_index] == 1)
        & (_CLASS_OF_BYTE[data[delimiters - 1]] != ord("0"))
    )
    is_key_end = (
        is_any_of(delimiters, b"=&")
        | is_any_of(delimiters - 1, b"\"'")
        | is_only_colon & ~is_any_of(delimiters + 1, b"/")
    )
    return (
        delimiters[
            is_key_end
            & ~is_any_of(delimiters - 1, b"=")
            & ~is_any_of(delimiters + 1, b"=&")
        ]
        + 1
    )


def _extract_trimmed_words(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pc.ascii_rtrim(
        ragged.to_binary(data, np.append(starts, len(data))).view(pa.string()), _SPACE
    )


def _validation_tag(word: str) -> str:
    if _SECRET_SETTING.search(word[-32:]):
        return " secret"
    stripped = word.lstrip(OPENING_PUNCTUATION).rstrip(CLOSING_PUNCTUATION)
    digits = extract_digits(word)
    return (
        " ip"
        if is_ipv4(stripped)
        else " luhn" if 13 <= len(digits) <= 19 and passes_luhn(digits) else ""
    )


def shape_features(shape: str, distance: int) -> list[str]:
    """Return the features contributed by a word with this shape at ``distance`` from the word being tagged."""
    base_shape, _, tag = shape.partition(" ")
    if tag in CUES:
        return [
            f"{distance}:cue={tag}",
            f"{distance}:cue={tag}/{re.sub('A+a?', 'A', base_shape)}",
        ]
    stripped = base_shape.lstrip(OPENING_PUNCTUATION).rstrip(CLOSING_PUNCTUATION)
    short_shape = re.sub(r"([A0])\1+", r"\1", stripped)
    n_digits = stripped.count("0")
    n_transitions = len(re.findall("0(?=[aA])|[aA](?=0)", short_shape))
    if n_transitions >= 4:
        # In a random-looking alphanumeric string, the exact order of letters and digits carries no signal.
        short_shape = re.sub("[aA0]+", "x", short_shape)
        n_digits = 0
    features = [
        f"outline={short_shape}",
        f"form={short_shape}/{min(n_digits, 20)}/{tag}",
        f"mixed={min(n_transitions // 2, 3)}",
    ]
    if stripped != "a" and stripped != "Aa":
        features += [
            f"open={base_shape[:1] in OPENING_PUNCTUATION and base_shape[:1]}",
            f"close={base_shape[-1:] in CLOSING_PUNCTUATION and base_shape[-1:]}",
        ]
    elif distance < 0:
        features += [f"whole={base_shape == stripped}"]
    if distance == 0:
        features += ["any", f"length={len(stripped).bit_length()}", f"check={tag}"]
        features += [f"has={char}" for char in sorted(set(stripped))]
    return [f"{distance}:{feature}" for feature in features]
