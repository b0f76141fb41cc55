"""A small labelled seed dataset for bootstrapping the PII tagger until you have labelled data of your own.

All examples are synthetic. The tagger only uses word shapes, so values are random characters in common layouts.
"""

from __future__ import annotations

import random
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillworks.llm.pii_patterns import extract_digits, passes_luhn
from tillworks.llm.word_shapes import CUES
from tillworks.sources.inputs import create_parameter_table

SCHEMA = "text string, spans array<struct<kind string, start long, end long>>"

# Layout placeholders: 9 = digit, B = number up to 255, H = hex digit, X = letter or digit, C = uppercase letter,
# w = word, G = given name, S = street type, F = common word.
# In a context, {} marks the value. Each kind maps to (layouts, contexts); None holds negatives that resemble PII.
_BARE_CONTEXTS = ("{}", "{}", "{}", "{},", "{}.", "({})")
_GROUPED_LAYOUTS = (
    ("9999", "9999 99"),
    ("CCCC", "9999 99"),
    ("9999", "9999"),
    ("9999", "9999 9999 999"),
)
_FORMATS_BY_KIND = {
    "email": (
        (
            "w@w.w",
            "w.w@w.w",
            "w.99@w9.w.w",
            "Cw_w@w-w.w.w",
            "w [at] w [dot] w",
            "w.w (at) w.w",
        ),
        _BARE_CONTEXTS,
    ),
    "ip": (("B.B.B.B", "HHHH:HHHH:HHHH:HHHH:HHHH:HHHH:HHHH:HHHH"), _BARE_CONTEXTS),
    "card": (("9" * 16, "9" * 15, "9999-9999-9999-9999"), _BARE_CONTEXTS),
    "phone": (
        (
            "+9 (999) 999-9999",
            "+99 99 9999 9999",
            "+99999999999",
            "(999) 999-9999",
            "999-999-9999",
            "999.999.9999",
        ),
        ("{}", "{}", "{},", "{}.", "Tel. {}", "phone: {}", "call {}"),
    ),
    "ssn": (("999-99-9999",), (*_BARE_CONTEXTS, "SSN: {}")),
    "iban": (
        ("CC" + "9" * 20, "CC99CCCC" + "9" * 14, "CC" + "9" * 25)
        + tuple(f"CC99 {bank} 9999 9999 {end}" for bank, end in _GROUPED_LAYOUTS),
        _BARE_CONTEXTS,
    ),
    "secret": (
        (
            "H" * 40,
            "H" * 32,
            "X" * 24,
            "X" * 40,
            "w_" + "X" * 32,
            "w-" + "X" * 20,
            "X" * 10,
            "w9w99",
            "Cw99!w",
            "w999",
        ),
        (
            *(
                'token = "{}"',
                "api_key = '{}'",
                "password: {}",
                "secret = {}",
                "Bearer {}",
                "KEY: {}",
                "pwd:{}",
            ),
            *(
                'secret="{}"',
                "passwd={}",
                "APP_TOKEN={}",
                '"key": "{}",',
                '"token":"{}"',
                "password is {}",
            ),
        ),
    ),
    "name": (
        ("Cw", "Cw Cw", "Cw C. Cw", "Cw Cw-Cw", "G Cw"),
        ("Mr. {}", "Mrs. {},", "Dr. {}.", "Ms {}", "Prof. {}"),
    ),
    "name when greeted": (
        ("Cw Cw", "G Cw", "G"),
        ("Dear {},", "Name: {}", "signed {}.", "named {}", "Regards, {}"),
    ),
    "name alone": (
        ("G Cw", "G Cw", "G C. Cw", "G Cw-Cw"),
        (*_BARE_CONTEXTS, "Contact {} at", "and {}"),
    ),
    "address": (
        ("9 Cw S", "99 Cw S", "999 Cw S", "9999 Cw Cw S", "999C Cw S"),
        (*_BARE_CONTEXTS, "at {},"),
    ),
    None: (
        (
            *(
                "9",
                "99",
                "999",
                "9999",
                "99999",
                "9.9",
                "9.99.9",
                "9,999",
                "$99.99",
                "99%",
                "99:99",
                "9999-9999",
            ),
            *(
                "9999-99-99",
                "99.99.9999",
                "99/99/9999",
                "999-9-99-999999-9",
                "9" * 16,
                "9" * 10,
                "8B.8B.8B.8B8",
            ),
            *(
                "Cw Cw",
                "Cw Cw Cw",
                "CCC",
                "CCCCC!!",
                "w.w",
                "w.w.w",
                "w-w",
                "w9",
                "w = 99",
                'w = "w"',
                "w://w.w/w/999",
            ),
            *(
                "w | w",
                "w###",
                "w " + "H" * 40,
                "key w",
                "token w",
                "secret Cw",
                "call w",
                "call 99",
                "password",
                "@w",
            ),
            *(
                "w=w",
                "w=99",
                'w="w"',
                "w:w",
                '"w":"w"',
                "w=" + "H" * 32,
                "key=w",
                "9999 9999",
                "CC99 w",
                "w9w99",
            ),
            *(
                "Cw Dr. F w",
                "Dr. F Cw",
                "F Cw Cw",
                "Cw S",
                "99 Cw Cw",
                "in 9999 the",
                "G w",
                "Contact Cw",
            ),
            *("the street", "9999 9999 9999 9999", "99 9999 9999 9999 99"),
        ),
        _BARE_CONTEXTS,
    ),
}
_ALPHABETS = {
    "9": string.digits,
    "H": "0123456789abcdef",
    "X": string.ascii_letters + string.digits,
    "C": string.ascii_uppercase,
    "B": [str(number) for number in range(256)],
    **{
        symbol: CUES[group].title().split()
        for symbol, group in (("G", "given"), ("S", "street"), ("F", "common"))
    },
}
_FILLER_LETTERS = string.ascii_lowercase + "éñöü"
_FILLER_PUNCTUATION = ("",) * 12 + (",", ",", ".", ".", "!", "?", ":")
_FILLER_PUNCTUATION += ("!!", ".!!", "...", "***", "###", "$$$", "%%", " |", " &")


def generate_seed_examples(
    spark: SparkSession, per_layout: int = 14, seed: int = 0
) -> DataFrame:
    """Generate ``text, spans`` rows of filler words: ``per_layout`` examples per PII layout, plus negative examples."""
    rng = random.Random(seed)
    rows = [
        (" ".join(_generate_filler_words(rng, 1 + i % 8)), [])
        for i in range(20 * per_layout)
    ]
    for kind, (layouts, contexts) in _FORMATS_BY_KIND.items():
        for layout in layouts * (per_layout if kind else per_layout // 2):
            value = _fill_layout(layout, rng)
            while kind == "card" and not passes_luhn(extract_digits(value)):
                value = _fill_layout(layout, rng)
            prefix, suffix = rng.choice(contexts).split("{}")
            before = " ".join([*_generate_filler_words(rng, rng.randrange(5)), prefix])
            after = " ".join(
                [
                    suffix,
                    *_generate_filler_words(
                        rng, rng.randrange(4), lower=kind == "name"
                    ),
                ]
            )
            spans = (
                [
                    {
                        "kind": kind.split()[0],
                        "start": len(before),
                        "end": len(before + value),
                    }
                ]
                if kind
                else []
            )
            rows.append((before + value + after, spans))
    return create_parameter_table(spark, rows, StructType.fromDDL(SCHEMA))


def _generate_filler_words(
    rng: random.Random, count: int, lower: bool = False
) -> list[str]:
    """Generate random words cased like prose, a headline or all-caps text."""
    case_fns = (
        [str.lower]
        if lower
        else rng.choice(
            [[str.lower] * 3 + [str.title]] * 3 + [[str.title], [str.upper]]
        )
    )
    random_words = (
        "".join(rng.choices(_FILLER_LETTERS, k=rng.randint(1, 12)))
        for _ in range(count)
    )
    words = (
        word if rng.random() < 0.8 else rng.choice(_ALPHABETS["F"])
        for word in random_words
    )
    return [
        rng.choice(case_fns)(word) + rng.choice(_FILLER_PUNCTUATION) for word in words
    ]


def _fill_layout(layout: str, rng: random.Random) -> str:
    def expand_symbol(symbol: str) -> str:
        if symbol == "w":
            return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 8)))
        return rng.choice(_ALPHABETS.get(symbol, symbol))

    return "".join(map(expand_symbol, layout))
