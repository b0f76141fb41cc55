"""Row-by-row reference implementation of the inventory rules, used to verify the Spark jobs."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta


@dataclass
class Batch:
    restock_date: date
    expiry_date: date | None
    units: int


class Stockroom:
    """Replays ``lines`` in input order. ``moves`` counts units by product, day and movement type."""

    def __init__(
        self,
        lines: list[dict],
        schedule: list[dict],
        products: list[dict],
        opening: Iterable[tuple[str, Batch]] = (),
    ):
        self.shelf_life = {
            product["product_id"]: product["shelf_life"] for product in products
        }
        self.bookings = defaultdict(list)
        for restock in schedule:
            self.bookings[restock["restock_date"]].append(restock)
        self.batches: dict[str, list[Batch]] = {
            product_id: [] for product_id in self.shelf_life
        }
        for product_id, batch in opening:
            self.batches.get(product_id, []).append(batch)
        self.moves: Counter = Counter()
        seen_days, seen_ids = set(), set()
        for line in lines:
            day = line["order_datetime"].date()
            if day not in seen_days and day in self.bookings:
                self._restock(day)
                self._clean_up(day)
            if (
                line["line_order_id"] not in seen_ids
                and line["product_id"] in self.batches
                and line["quantity"] > 0
            ):
                self._deduct(line["product_id"], day, line["quantity"])
            seen_days.add(day)
            seen_ids.add(line["line_order_id"])

    def _restock(self, day: date) -> None:
        for restock in self.bookings[day]:
            product_id = restock["product_id"]
            units = restock["prod_lookup_qty"]
            if product_id in self.batches and units is not None:
                shelf_life = self.shelf_life[product_id]
                self.batches[product_id].append(
                    Batch(
                        day,
                        None if shelf_life is None else day + timedelta(shelf_life),
                        max(units, 0),
                    )
                )
                self.moves[product_id, day, "received"] += max(units, 0)

    def _clean_up(self, day: date) -> None:
        for product_id, batches in self.batches.items():
            for batch in batches:
                if (
                    batch.units
                    and batch.expiry_date is not None
                    and batch.expiry_date < day
                ):
                    self.moves[product_id, day, "expired"] += batch.units
                    batch.units = 0

    def _deduct(self, product_id: str, day: date, demand: int) -> None:
        for batch in sorted(
            self.batches[product_id], key=lambda batch: batch.expiry_date or date.max
        ):
            allocated = min(demand, batch.units)
            batch.units -= allocated
            demand -= allocated
            self.moves[product_id, day, "sold"] += allocated
        self.moves[product_id, day, "lost"] += demand

    def closing(self) -> list[tuple]:
        """Return closing stock as (product id, restock date, expiry date, remaining units) rows."""
        remaining = Counter()
        for product_id, batches in self.batches.items():
            for batch in batches:
                remaining[
                    product_id, batch.restock_date, batch.expiry_date
                ] += batch.units
        return [(*key, units) for key, units in remaining.items() if units]

    def log(self) -> list[tuple]:
        """Return restock and expiry movements as (product id, day, reason, units) rows."""
        reasons = {"received": "Restock", "expired": "Expired"}
        return [
            (product_id, day, reasons[kind], units)
            for (product_id, day, kind), units in self.moves.items()
            if kind in reasons
        ]

    def totals(self) -> list[tuple]:
        """Return each product id with its total units received, sold, lost, expired and on hand."""
        unit_totals = Counter()
        for (product_id, _, kind), units in self.moves.items():
            unit_totals[product_id, kind] += units
        kinds = ("received", "sold", "lost", "expired")
        return [
            (
                product_id,
                *[unit_totals[product_id, kind] for kind in kinds],
                sum(batch.units for batch in batches),
            )
            for product_id, batches in self.batches.items()
        ]


def sort_by_time(lines: list[dict]) -> list[dict]:
    """Return the order lines sorted by timestamp, then line id."""
    return sorted(
        lines, key=lambda line: (line["order_datetime"], line["line_order_id"])
    )
