"""Small lookup tables inlined as column expressions to avoid a join or broadcast."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def map_label(
    label: Column | str, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Look up ``label`` in ``mapping``, returning ``default`` if the label is null or missing."""
    lookup = F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))
    return F.coalesce(F.try_element_at(lookup, label), F.lit(default))


def explode_sections(labels: Mapping[str, Column]) -> Column:
    """Explode each row into one row per report section, with ``section`` and ``label`` columns.

    One aggregation over the result then computes every section in a single scan.
    """
    pairs = [
        F.struct(F.lit(section).alias("section"), label.cast("string").alias("label"))
        for section, label in labels.items()
    ]
    return F.inline(F.array(*pairs))
