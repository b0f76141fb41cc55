"""Warehouse table constraints, enforced during loading and reported on by the audits."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import DataType, DecimalType, StructType

from tillworks.sources.schemas import (
    BUILT_TABLE_SCHEMAS,
    INT,
    PRICE,
    PRODUCTS_SCHEMA,
    RATE,
    make_schema,
)

ID_WIDTH = 25


@dataclass(frozen=True)
class TableConstraints:
    """Constraints for a single table.

    ``links`` maps each foreign key column to the table it references. Only the ``parent`` foreign key is
    enforced: a row is loaded only if its parent exists, and deletes cascade. ``widths`` are maximum lengths
    in Unicode code points. ``decimals`` are the target types for numbers that arrive as doubles or in a
    wider type. For a composite primary key, ``key_with`` holds the columns other than ``key``.
    """

    key: str | None = None
    key_with: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    widths: Mapping[str, int] = field(default_factory=dict)
    decimals: Mapping[str, DataType] = field(default_factory=dict)
    links: Mapping[str, str] = field(default_factory=dict)
    parent: str | None = None

    @property
    def parent_table(self) -> str | None:
        """The table referenced by the ``parent`` foreign key."""
        return self.links.get(self.parent)


def _ids(*columns: str) -> dict[str, int]:
    return dict.fromkeys(columns, ID_WIDTH)


# Declared keys, column widths and decimal types. Parent tables are listed before their children.
SOURCE_CONSTRAINTS = {
    "stores": TableConstraints(
        key="store_id",
        required=("store_id",),
        widths={
            **_ids("store_id"),
            "region": 7,
            "neighbourhood": 15,
            "store_size": 6,
            "parking_space": 12,
        },
    ),
    "employees": TableConstraints(
        key="emp_id",
        required=("emp_id",),
        widths={
            **_ids("emp_id", "store_id"),
            "name": 35,
            "gender": 6,
            "ph_num": 16,
            "email": 75,
            "address": 100,
            "department": 16,
            "role": 24,
        },
        decimals={"hourly_rate": DecimalType(10, 2)},
        links={"store_id": "stores"},
        parent="store_id",
    ),
    "products": TableConstraints(
        key="product_id",
        required=("product_id",),
        widths={
            **_ids("product_id", "store_id"),
            "category": 24,
            "subcategory": 28,
            "product_name": 60,
            "variant": 59,
        },
        decimals={"rating": DecimalType(3, 1)},
        links={"store_id": "stores"},
        parent="store_id",
    ),
    "vendor_offers": TableConstraints(
        key="vendor_unique_id",
        required=("vendor_unique_id",),
        widths={
            **_ids("vendor_unique_id", "vendor_id", "product_id"),
            "vendor_name": 50,
        },
        links={"product_id": "products"},
        parent="product_id",
    ),
    "restock_schedule": TableConstraints(
        required=("product_id", "restock_date", "prod_lookup_qty"),
        links={"product_id": "products"},
        parent="product_id",
    ),
    "shoppers": TableConstraints(
        key="customer_id",
        required=("customer_id",),
        widths={
            **_ids("customer_id"),
            "name": 50,
            "gender": 6,
            "phone_number": 16,
            "email": 75,
            "address": 100,
            "recurring": 30,
        },
    ),
    "order_lines": TableConstraints(
        key="line_order_id",
        required=("line_order_id", "order_datetime", "quantity"),
        widths=_ids(
            "line_order_id",
            "order_id",
            "customer_id",
            "product_id",
            "store_id",
            "cashier_id",
        ),
        links={
            "customer_id": "shoppers",
            "product_id": "products",
            "store_id": "stores",
            "cashier_id": "employees",
        },
        parent="product_id",
    ),
    "stock_batches": TableConstraints(
        required=("on_hand_qty",), links={"product_id": "products"}
    ),
    "cart_visits": TableConstraints(),
}


# Tables loaded after a build: the source products and all built tables except the holiday restock dates.
BUILT_SOURCE_SCHEMAS = {
    "products": PRODUCTS_SCHEMA,
    **{
        name: schema
        for name, schema in BUILT_TABLE_SCHEMAS.items()
        if name != "holiday_restock"
    },
}
_NUMBER_TYPES = {
    "rating": DecimalType(3, 1),
    "markup": RATE,
    **dict.fromkeys(
        ("hourly_rate", "cost_price", "per_item_cost", "unit_price"), PRICE
    ),
    "prod_lookup_qty": INT,
}
_PARENT_TABLES = {"store_id": "stores", "product_id": "products"}


def _derive_constraints(
    table: str,
    key: str,
    *extra_key_columns: str,
    like: str | None = None,
    parent: str | None = None,
) -> dict:
    """Derive a built table's constraints, inheriting string column widths from the source table ``like``."""
    columns = BUILT_SOURCE_SCHEMAS[table].names
    widths = {
        **(SOURCE_CONSTRAINTS[like].widths if like else {}),
        **_ids(*[name for name in columns if name.endswith("_id")]),
    }
    rules = TableConstraints(
        key=key,
        key_with=extra_key_columns,
        widths={name: widths[name] for name in columns if name in widths},
        decimals={
            name: _NUMBER_TYPES[name] for name in columns if name in _NUMBER_TYPES
        },
        links={parent: _PARENT_TABLES[parent]} if parent else {},
        parent=parent,
    )
    return {table: rules}


BUILT_CONSTRAINTS = {
    **_derive_constraints("stores", "store_id", like="stores"),
    **_derive_constraints("customers", "customer_id", like="shoppers"),
    **_derive_constraints("holiday_lookup", "calendar_day"),
    **_derive_constraints("holiday_dates", "calendar_day"),
    **_derive_constraints("discount_dates", "discount_date"),
    **_derive_constraints("restock_dates", "restock_date"),
    **_derive_constraints("staffing", "emp_id", like="employees", parent="store_id"),
    **_derive_constraints(
        "assortment", "product_id", like="products", parent="store_id"
    ),
    **_derive_constraints("products", "product_id", like="products", parent="store_id"),
    **_derive_constraints("vendor_prices", "vendor_unique_id", parent="product_id"),
    **_derive_constraints("markup_discount", "product_id", parent="product_id"),
    **_derive_constraints(
        "inventory_lookup", "product_id", "restock_date", parent="product_id"
    ),
    **_derive_constraints("orders", "line_order_id", parent="product_id"),
}


def get_warehouse_schema(
    source_schema: StructType, rules: TableConstraints
) -> StructType:
    """Return a table's warehouse schema: the source schema with the declared numeric types applied."""
    return make_schema(
        **{
            column.name: rules.decimals.get(column.name, column.dataType)
            for column in source_schema
        }
    )
