"""Track per-product stock in Spark's keyed state, for streams with frequent, small micro-batches.

Two queries are chained. The first deduplicates order lines, triggers restocks, and aggregates demand by
product and day, so even a hot product yields one small row of events. The second keeps each product's
lots in state and applies those events to them. Products are hashed into a fixed number of shards, with one
state row each, because Spark's per-row Python call costs far more than processing a product's events.

A micro-batch that triggers no restock reads neither the products nor the schedule, and loads and saves only
the shards of the products it sold. The inventory rules match ``operators.shelves``.

State starts empty or is seeded from a ``StockCount``, so an existing retailer need not replay its history.
"""

from __future__ import annotations

import json
import uuid
from bisect import insort
from collections.abc import Callable, Iterable, Iterator
from datetime import date
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType

from tillworks.functions.arrays import array_literal, count_up_to
from tillworks.functions.dates import order_date
from tillworks.operators.joins import repartition_by_keys
from tillworks.operators.replay import MOVEMENT_COLUMNS, build_audit_log
from tillworks.operators.restocking import get_scheduled_deliveries
from tillworks.operators.shelves import RestockEvent
from tillworks.operators.vendors import assign_random_offer
from tillworks.sources import folders, formats
from tillworks.sources.schemas import (
    DATE,
    BOOLEAN,
    INT,
    LONG,
    ORDER_LINES_SCHEMA,
    STRING,
    TIMESTAMP_NTZ,
    extend_schema,
    make_schema,
)
from tillworks.streaming.base import (
    NO_STATE_ROW_COUNT_SETTINGS,
    FileSinkJob,
    parse_batch_id,
)
from tillworks.streaming.once import deduplicate_stream
from tillworks.streaming.stock import RestockScheduleJob
from tillworks.workspace import stage

# Actions that follow a restock event, in execution order. Python code handles dates as days since the Unix epoch.
_RECEIVE, _DISCARD, _SELL = range(3)
_NO_EXPIRY = 2**31 - 1
# Batch ID of the initial stock count, which sorts before the first micro-batch.
_STOCK_COUNT_MARKER = -1
# Number of state shards. Checkpointed state depends on it, so it must not change.
RACKS = 1 << 14

_STEP_SCHEMA = make_schema(
    firing=INT, action=INT, arrival=LONG, day=INT, units=LONG, expiry=INT
)
_EVENTS_SCHEMA = make_schema(
    product_id=STRING,
    delivery=LONG,
    fired_days=ArrayType(INT),
    steps=ArrayType(_STEP_SCHEMA),
)
_TOTALS_FIELDS = dict.fromkeys(MOVEMENT_COLUMNS, LONG)
# Shard state is stored as JSON. Totals follow MOVEMENT_COLUMNS order, and each lot is [expiry, restock day, units].
_SHARD_STATE_TYPE = ArrayType(
    make_schema(
        product_id=STRING, totals=ArrayType(LONG), lots=ArrayType(ArrayType(LONG))
    )
)
_LOT_SCHEMA = make_schema(expiry=INT, restocked=INT, units=LONG)
_MOVEMENTS_SCHEMA = make_schema(
    product_id=STRING, delivery=LONG, day=INT, **_TOTALS_FIELDS, booked=BOOLEAN
)


class StockCount(NamedTuple):
    """Snapshot of the ``batches`` in stock at the end of ``day``, in the stock_batches schema.

    The snapshot covers sales and scheduled deliveries through that day, however late their lines arrive.
    Empty batches and unknown products are excluded. A batch with no expiry date never expires, and
    a restock date that is null or after ``day`` is treated as ``day``.
    """

    batches: DataFrame
    day: date


def _make_step(
    firing: Column, action: int, day: str, *, arrival: Column | None = None
) -> Column:
    expiry = (
        F.coalesce(F.unix_date("expiry_date"), F.lit(_NO_EXPIRY))
        if action == _RECEIVE
        else None
    )
    fields = (
        firing,
        F.lit(action),
        F.lit(arrival),
        F.unix_date(day),
        "units",
        F.lit(expiry),
    )
    return F.struct(*fields).cast(_STEP_SCHEMA).alias("step")


def _group_steps_by_product(
    steps: DataFrame, delivery: int, fired_days: Column
) -> DataFrame:
    events = repartition_by_keys(steps, "product_id").groupBy("product_id")
    events = events.agg(F.sort_array(F.collect_list("step")).alias("steps"))
    batch_columns = {
        "delivery": F.lit(delivery).cast(LONG),
        "fired_days": F.transform(fired_days, F.unix_date),
    }
    return formats.conform_to_schema(events.withColumns(batch_columns), _EVENTS_SCHEMA)


def _events_to_json() -> Column:
    """Serialize an events row to JSON, with one array per step field.

    All products in a micro-batch share ``fired_days``, so it is nested as a JSON string and parsed only once.
    """
    step_arrays = [
        F.col("steps")[name].alias(name)
        for name in ("firing", "action", "day", "units", "expiry")
    ]
    return F.to_json(
        F.struct(
            "product_id",
            "delivery",
            F.to_json("fired_days").alias("fired_days"),
            *step_arrays,
        )
    )


def _make_state_update_fn() -> (
    Callable[[tuple, Iterable[pd.DataFrame], GroupState], Iterator[pd.DataFrame]]
):
    """Build the per-shard state update function as a closure, so it runs on executors without this package."""
    received_idx, sold_idx, lost_idx, expired_idx, booked_idx = range(5)
    columns = _MOVEMENTS_SCHEMA.names
    restock_days_cache: dict[str, list[int]] = {}

    def apply_events(events: dict, lots: list[list[int]]) -> dict[int, list[int]]:
        """Apply one micro-batch's sorted steps to ``lots`` in place and return the stock movements by day."""
        if (restock_days := restock_days_cache.get(events["fired_days"])) is None:
            restock_days = restock_days_cache[events["fired_days"]] = json.loads(
                events["fired_days"]
            )
        movements, cleanups_done = {}, 0

        def discard_expired(cleanup_days: list[int]) -> None:
            if cleanup_days and lots[0][0] < max(cleanup_days):
                for day in cleanup_days:
                    while lots and lots[0][0] < day:
                        movements.setdefault(day, [0, 0, 0, 0, 0])[
                            expired_idx
                        ] += lots.pop(0)[2]

        steps = zip(
            events["firing"],
            events["action"],
            events["day"],
            events["units"],
            events["expiry"],
        )
        for restock_number, action, day, units, expiry in steps:
            # Each restock discards expired lots after receiving goods and before applying sales.
            cleanups_due = restock_number - (action < _DISCARD)
            if cleanups_due > cleanups_done:
                if lots:
                    discard_expired(restock_days[cleanups_done:cleanups_due])
                cleanups_done = cleanups_due
            if (day_totals := movements.get(day)) is None:
                day_totals = movements[day] = [0, 0, 0, 0, 0]
            if action == _RECEIVE:
                day_totals[received_idx] += units
                day_totals[booked_idx] = events["delivery"] != _STOCK_COUNT_MARKER
                if units:
                    insort(lots, [expiry, day, units])
            else:
                unfilled = units
                while lots and lots[0][2] <= unfilled:
                    unfilled -= lots.pop(0)[2]
                if lots:
                    lots[0][2], unfilled = lots[0][2] - unfilled, 0
                day_totals[sold_idx] += units - unfilled
                day_totals[lost_idx] += unfilled
        if lots:
            discard_expired(restock_days[cleanups_done:])
        return movements

    def update_state(
        key: tuple, pdfs: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        shard = (
            {stock["product_id"]: stock for stock in json.loads(state.get[0])}
            if state.exists
            else {}
        )
        event_rows = [
            json.loads(payload) for pdf in pdfs for payload in pdf["events"].tolist()
        ]
        product_ids = []
        batch_ids = []
        days = []
        movement_rows = []
        for events in sorted(event_rows, key=lambda row: row["delivery"]):
            product_id = events.get("product_id")
            stock = shard.setdefault(
                product_id,
                {"product_id": product_id, "totals": [0, 0, 0, 0], "lots": []},
            )
            movements = apply_events(events, stock["lots"])
            stock["totals"] = [
                sum(units) for units in zip(stock["totals"], *movements.values())
            ]
            product_ids += [product_id] * len(movements)
            batch_ids += [events["delivery"]] * len(movements)
            days += movements
            movement_rows += movements.values()
        state.update((json.dumps(list(shard.values()), separators=(",", ":")),))
        if days:
            *units, booked_flags = np.array(movement_rows, np.int64).T
            keys = (
                np.array(product_ids, object),
                np.array(batch_ids, np.int64),
                np.array(days, np.int32),
            )
            yield pd.DataFrame(
                dict(zip(columns, (*keys, *units, booked_flags > 0))), copy=False
            )

    return update_state


class StockLedgerStream(FileSinkJob):
    """The second query of ``LiveStock``. Writes a ledger of stock movements by micro-batch, product and day."""

    schema = _EVENTS_SCHEMA
    output = make_schema(
        product_id=STRING, delivery=LONG, day=DATE, booked=BOOLEAN, **_TOTALS_FIELDS
    )

    def plan(self, stream: DataFrame) -> DataFrame:
        # A pandas DataFrame is built per shard, and one string column is far cheaper to convert than nested columns.
        shard_id = F.pmod(F.xxhash64("product_id"), F.lit(RACKS))
        events = stream.select(
            shard_id.alias("rack"), _events_to_json().alias("events")
        )
        ledger = events.groupBy("rack").applyInPandasWithState(
            _make_state_update_fn(),
            _MOVEMENTS_SCHEMA,
            make_schema(shelves=STRING),
            "append",
            GroupStateTimeout.NoTimeout,
        )
        return ledger.withColumn("day", F.date_from_unix_date("day"))

    def contents(self) -> DataFrame:
        """Read totals and ``lots`` from the state store for every product that has had an event."""
        shards = self.stored_state(make_schema(rack=LONG, shelves=STRING))
        return shards.select(
            F.inline(F.from_json("shelves", _SHARD_STATE_TYPE))
        ).select(
            "product_id",
            *[
                F.col("totals")[index].alias(name)
                for index, name in enumerate(MOVEMENT_COLUMNS)
            ],
            F.transform(
                "lots", lambda lot: F.struct(lot[0], lot[1], lot[2]).cast(_LOT_SCHEMA)
            ).alias("lots"),
        )


class LiveStock(RestockScheduleJob):
    """Maintains the same stock levels as ``StockUpdater``, at a cost that scales with micro-batch size.

    ``catch_up`` runs both queries in sequence. To run them continuously, call ``start`` on this job
    and on its ``shelves``. ``remember`` sets how long line IDs are retained; see ``once.deduplicate_stream``.
    An initial ``count`` is recorded as received units and must be passed again on every restart.
    """

    schema = extend_schema(ORDER_LINES_SCHEMA, arrived_at=TIMESTAMP_NTZ)
    state_settings = NO_STATE_ROW_COUNT_SETTINGS

    def __init__(
        self,
        spark: SparkSession,
        landing_dir: str,
        folder: str,
        schedule: DataFrame,
        products: DataFrame,
        vendor_offers: DataFrame | None = None,
        arrival: Column | None = None,
        remember: str | None = None,
        count: StockCount | None = None,
    ):
        schedule = (
            schedule
            if count is None
            else schedule.where(F.col("restock_date") > count.day)
        )
        super().__init__(
            spark, landing_dir, folder, schedule, products, vendor_offers, arrival
        )
        self.remember, self.count = remember, count
        self.shelves = StockLedgerStream(spark, f"{folder}/events", f"{folder}/shelves")
        folders.make_dir(spark, self.shelves.landing_dir)

    def plan(self, stream: DataFrame) -> DataFrame:
        lines = stream.select(
            "line_order_id", "product_id", "order_datetime", "quantity", "arrived_at"
        )
        lines = (
            lines if self.count is None else lines.where(order_date() > self.count.day)
        )
        return deduplicate_stream(lines, ["line_order_id"], remember=self.remember)

    def start(self, **trigger) -> StreamingQuery:
        published_labels = folders.list_names(self.spark, self.shelves.landing_dir)
        count_labels = [] if self.count is None else [f"count_{self.count.day}"]
        if (
            published_labels
            and [name for name in published_labels if name.startswith("count_")]
            != count_labels
        ):
            raise ValueError(
                f"The job in {self.folder} must go on with the stock count that it began with, if any"
            )
        for label in count_labels:
            self._publish(label, self._counted)
        return super().start(**trigger)

    def apply(self, delivery: DataFrame, label: str) -> None:
        lines = stage(delivery)
        self._publish(
            label,
            lambda: self._events(
                lines, self._fire(lines, label), parse_batch_id(label)
            ),
        )

    def _publish(self, label: str, build_events: Callable[[], DataFrame]) -> None:
        """Atomically publish events to the ledger stream, unless ``label`` has already been published."""
        target_path = f"{self.shelves.landing_dir}/{label}"
        if not folders.exists(self.spark, target_path):
            staging_path = (
                f"{self.shelves.landing_dir}-waiting/{label}-{uuid.uuid4().hex}"
            )
            build_events().write.parquet(staging_path)
            folders.move(self.spark, {staging_path: target_path})

    def _counted(self) -> DataFrame:
        """Build the initial events from the stock count. A product's batches with the same dates form one lot."""
        batches, count_date = self.count
        lots = (
            batches.where(F.col("on_hand_qty") > 0)
            .groupBy(
                "product_id",
                F.least("restock_date", F.lit(count_date)).alias("day"),
                "expiry_date",
            )
            .agg(F.sum("on_hand_qty").alias("units"))
            .join(self.products, "product_id", "left_semi")
        )
        return _group_steps_by_product(
            lots.select("product_id", _make_step(F.lit(0), _RECEIVE, "day")),
            _STOCK_COUNT_MARKER,
            array_literal([], "date"),
        )

    def _events(
        self, lines: DataFrame, firings: list[RestockEvent], batch_id: int
    ) -> DataFrame:
        """Build one events row per product affected by the micro-batch. Its step count grows with dates, not lines."""
        firings = sorted(firings)
        restock_dates = array_literal([restock.day for restock in firings], "date")
        arrivals = array_literal([restock.arrival for restock in firings], "bigint")
        prior_restock_count = count_up_to(arrivals, self.arrival, len(firings))
        steps = (
            lines.where((F.col("quantity") > 0) & F.col("product_id").isNotNull())
            .groupBy(
                "product_id",
                prior_restock_count.alias("firing"),
                order_date().alias("day"),
            )
            .agg(F.min(self.arrival).alias("arrival"), F.sum("quantity").alias("units"))
            .select(
                "product_id",
                _make_step(F.col("firing"), _SELL, "day", arrival=F.col("arrival")),
            )
        )
        if firings:
            receive_step = _make_step(
                F.array_position(restock_dates, F.col("restock_date")),
                _RECEIVE,
                "restock_date",
            )
            deliveries = get_scheduled_deliveries(
                self._bookings(firings), self.products
            )
            steps = steps.union(deliveries.select("product_id", receive_step))
            # A restock discards expired lots for all perishable products, even those with no sales or receipts.
            # A batch from the stock count may expire even if its product has no shelf life.
            perishable = self.products.where(
                F.col("shelf_life").isNotNull() | F.lit(self.count is not None)
            )
            steps = steps.unionByName(
                perishable.select("product_id"), allowMissingColumns=True
            )
        return _group_steps_by_product(steps, batch_id, restock_dates)

    def catch_up(self) -> StreamingQuery:
        """Process all available input through both queries and return the completed ledger query."""
        super().catch_up()
        return self.shelves.catch_up()

    def totals(self) -> DataFrame:
        """Return the units received, sold, lost, expired and on hand for each product."""
        product_stock = self.products.select("product_id").join(
            self.shelves.contents(), "product_id", "left"
        )
        totals = product_stock.select("product_id", *MOVEMENT_COLUMNS).fillna(0)
        return totals.withColumn(
            "on_hand", F.col("received") - F.col("sold") - F.col("expired")
        )

    def inventory(self) -> DataFrame:
        """Return the stock batches that currently have units on hand."""
        return (
            self.shelves.contents()
            .select("product_id", F.inline("lots"))
            .select(
                "product_id",
                F.date_from_unix_date("restocked").alias("restock_date"),
                F.date_from_unix_date(F.nullif("expiry", F.lit(_NO_EXPIRY))).alias(
                    "expiry_date"
                ),
                F.col("units").alias("on_hand_qty"),
            )
        )

    def ledger(self) -> DataFrame:
        """Return stock movements per known product and day with activity. Sales count on their order date."""
        daily_totals = self.shelves.read().groupBy("product_id", "day")
        daily_totals = daily_totals.agg(
            *[F.sum(name).alias(name) for name in MOVEMENT_COLUMNS],
            F.bool_or("booked").alias("booked"),
        )
        return daily_totals.join(self.products, "product_id", "left_semi")

    def inventory_log(self) -> DataFrame:
        """Return the log of all restocks and discards so far, each with an assigned vendor."""
        return assign_random_offer(build_audit_log(self.ledger()), self.vendor_offers)
