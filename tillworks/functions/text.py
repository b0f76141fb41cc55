"""String parsing and formatting for ids, stock codes, shelf lives and addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillworks.functions.labels import map_label

# Days per shelf-life unit. Any other unit is treated as days.
SHELF_LIFE_UNITS = {"weeks": 7, "months": 30, "years": 365}
INDEFINITE_SHELF_LIFE = 1000


def make_id(prefix: str, *parts: Column) -> Column:
    """Join ``prefix`` and ``parts`` with underscores. Return null if any part is null."""
    return F.concat(
        F.lit(prefix), *[F.concat(F.lit("_"), part.cast("string")) for part in parts]
    )


def id_number(identifier: Column | str) -> Column:
    """Extract an id's numeric suffix (up to 18 digits after an underscore), or null if there is none."""
    return F.regexp_extract(identifier, r"_([0-9]{1,18})\z", 1).try_cast("long")


def stock_code(name: Column | str) -> Column:
    """Abbreviate a name to at most four uppercase letters.

    Uses the first letter and subsequent consonants of the singular form, e.g. Berries -> BRRY.
    """
    letters = F.regexp_replace(F.lower(name), r"[^a-z\s]", "")
    singular = F.when(
        letters.endswith("ies"), F.regexp_replace(letters, r"ies\z", "ys")
    ).otherwise(F.regexp_replace(letters, r"(?<!s)s\z", ""))
    abbreviation = F.regexp_replace(
        F.regexp_replace(singular, r"\s", ""), r"(?!^)[aeiou]", ""
    )
    return F.upper(F.substring(abbreviation, 1, 4))


def shelf_life_days(text: Column) -> Column:
    """Convert a shelf life such as '3 weeks' or 'Indefinite' to days. Return null if it can't be parsed."""
    pattern = r"\A([0-9]{1,6}) (\S+)\z"
    count = F.regexp_extract(text, pattern, 1).try_cast("int")
    days_per_unit = map_label(F.regexp_extract(text, pattern, 2), SHELF_LIFE_UNITS, 1)
    return F.when(text == "Indefinite", INDEFINITE_SHELF_LIFE).otherwise(
        count * days_per_unit
    )


def parse_address(address: Column | str) -> tuple[Column, Column]:
    """Extract the neighbourhood and region from an address ending in 'neighbourhood, region, city'."""
    parts = F.split(address, ", ")
    is_complete = F.size(parts) >= 3
    return tuple(
        F.when(is_complete, F.try_element_at(parts, F.lit(index))) for index in (-3, -2)
    )
