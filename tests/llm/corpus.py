"""Small test corpora and helpers. All texts, addresses and numbers are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable
from unittest import mock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tillworks.llm.words import Words
from tillworks.sources.inputs import create_parameter_table

_SYLLABLES = ["ka", "lo", "mi", "ren", "tus", "é", "or", "bel", "an", "shi", "pü", "ne"]
# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    *(
        "n_words",
        "KEPT",
        "row",
        "rest",
        "first",
        "block",
        "count",
        "_salt",
        "spans",
        "ids",
        "score",
        "words",
        "terms",
    ),
    *(
        "fingerprint",
        "shard",
        "key",
        "label",
        "text_hash",
        "starts",
        "host",
        "mined",
        "present",
        "odd.name",
    ),
)
# Two words whose hashes collide in the low 32 bits.
HASH32_COLLISION_PAIR = ("102121", "142674")


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace (reference implementation)."""
    return re.findall(r"[^ \t-\r]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words with random line breaks."""
    rng, words = random.Random(seed), []
    for i in range(n_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        word = word.capitalize() if not words or "." in words[-1] else word
        words.append(
            word
            + (
                "."
                if i == n_words - 1
                else rng.choice([" "] * 24 + [", ", ". ", ". ", ".\n"])
            )
        )
    return "".join(words)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\r\x0b\x0c"),
    (4, "one"),
    (
        5,
        "No\u00a0break\u2003space, \x00 nul, 😀 emoji, İ, ΑΣ, e\u0301 and 漢字。\r\nIt's <|endoftext|>  done \n\n",
    ),
    (6, generate_text(1, 60)),
    (6, generate_text(1, 60)),
    (6, generate_text(2, 60)),
    (None, generate_text(3, 40)),
    (None, None),
    (-7, generate_text(1, 60).upper()),
    (2**62, generate_text(4, 30_000)),
    (8, "x" * 20_000),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 2
) -> DataFrame:
    """Create a DataFrame with columns ``doc_id, text``."""
    return create_parameter_table(
        spark, rows, StructType.fromDDL("doc_id long, text string")
    ).repartition(num_partitions)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Append ``COLLIDING_COLUMNS``, each with its own name as a literal value."""
    return df.select("*", *[F.lit(name).alias(name) for name in COLLIDING_COLUMNS])


def force_word_hash_collisions(num_buckets: int):
    """Return a patch limiting word hashes to ``num_buckets`` values. It also affects tasks, which ship the package's code."""
    original_hashes = Words.hashes
    return mock.patch.object(
        Words, "hashes", lambda words: original_hashes(words) % num_buckets * 2 + 2
    )


def reference_token_ids(
    tokenizer_path: str, texts: Iterable[str | None]
) -> list[list[int]]:
    """Return the token ids from encoding each full text directly with the tokenizers library."""
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]
