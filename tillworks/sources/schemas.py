"""Schemas for source and built tables. Timestamps are in store-local time, without a time zone."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
TIMESTAMP_LTZ = TimestampType()
RATE = DecimalType(5, 2)
PRICE = DecimalType(10, 2)
WIDE_PRICE = DecimalType(18, 2)
TOTAL = DecimalType(28, 2)


def make_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of ``schema`` with ``columns`` appended."""
    return StructType([*schema, *make_schema(**columns)])


def get_columns_of_type(schema: StructType, *types: type[DataType]) -> list[str]:
    """Return the names of columns whose data type is one of ``types``."""
    return [field.name for field in schema if isinstance(field.dataType, types)]


ORDER_LINES_SCHEMA = make_schema(
    line_order_id=STRING,
    order_id=STRING,
    customer_id=STRING,
    product_id=STRING,
    store_id=STRING,
    cashier_id=STRING,
    order_datetime=TIMESTAMP_NTZ,
    quantity=INT,
    final_price=PRICE,
    return_time=TIMESTAMP_NTZ,
    money_return=BOOLEAN,
)

PRODUCTS_SCHEMA = make_schema(
    product_id=STRING,
    store_id=STRING,
    category=STRING,
    subcategory=STRING,
    product_name=STRING,
    variant=STRING,
    cost_price=PRICE,
    shelf_life=INT,
    rating=DOUBLE,
    markup=RATE,
    normal_day_discount=RATE,
    holiday_discount=RATE,
)

PRICE_RULES_SCHEMA = make_schema(
    product_id=STRING, markup=RATE, normal_day_discount=RATE, holiday_discount=RATE
)

STORES_SCHEMA = make_schema(
    store_id=STRING,
    region=STRING,
    neighbourhood=STRING,
    pop_density=INT,
    store_size=STRING,
    parking_space=STRING,
    category=STRING,
    zip_codes=INT,
)

EMPLOYEES_SCHEMA = make_schema(
    emp_id=STRING,
    store_id=STRING,
    name=STRING,
    age=INT,
    gender=STRING,
    ph_num=STRING,
    email=STRING,
    address=STRING,
    department=STRING,
    role=STRING,
    hourly_rate=DOUBLE,
)

SHOPPERS_SCHEMA = make_schema(
    customer_id=STRING,
    name=STRING,
    age=INT,
    gender=STRING,
    phone_number=STRING,
    email=STRING,
    address=STRING,
    recurring=STRING,
    membership=INT,
)

VENDOR_OFFERS_SCHEMA = make_schema(
    vendor_unique_id=STRING,
    vendor_id=STRING,
    vendor_name=STRING,
    delivery_fee=PRICE,
    product_id=STRING,
    per_item_cost=PRICE,
)

RESTOCK_SCHEDULE_SCHEMA = make_schema(
    product_id=STRING, restock_date=DATE, prod_lookup_qty=INT
)

STOCK_BATCHES_SCHEMA = make_schema(
    product_id=STRING, on_hand_qty=INT, restock_date=DATE, expiry_date=DATE
)

CART_VISITS_SCHEMA = make_schema(
    visit_id=LONG,
    visit_date=DATE,
    income=INT,
    family_size=INT,
    store_location=STRING,
    discount_flag=INT,
    holiday=STRING,
    cart_size=INT,
)

CALENDAR_EVENTS_SCHEMA = make_schema(
    event_no=LONG,
    kind=STRING,
    name=STRING,
    event_date=DATE,
    days_before=INT,
    basket_impact=DOUBLE,
    traffic_factor=DOUBLE,
    boosted_categories=ArrayType(STRING),
)

MASTER_CATALOGUE_SCHEMA = make_schema(
    entry_no=LONG,
    category=STRING,
    subcategory=STRING,
    shelf_life_text=STRING,
    markup_factor=RATE,
    normal_day_eligible=BOOLEAN,
    holiday_eligible=BOOLEAN,
    season=STRING,
    goods=ArrayType(
        make_schema(name=STRING, cost=PRICE, list_price=PRICE, rating=DOUBLE)
    ),
    variants=ArrayType(make_schema(name=STRING, multiplier=RATE)),
)

LANDING_LINES_SCHEMA = make_schema(file_name=STRING, line_no=LONG, line_text=STRING)

ORDER_ARRIVALS_SCHEMA = make_schema(line_order_id=STRING, arrived_at=TIMESTAMP_NTZ)

SOURCE_TABLE_SCHEMAS = {
    "order_lines": ORDER_LINES_SCHEMA,
    "products": PRODUCTS_SCHEMA,
    "stores": STORES_SCHEMA,
    "employees": EMPLOYEES_SCHEMA,
    "shoppers": SHOPPERS_SCHEMA,
    "vendor_offers": VENDOR_OFFERS_SCHEMA,
    "restock_schedule": RESTOCK_SCHEDULE_SCHEMA,
    "stock_batches": STOCK_BATCHES_SCHEMA,
    "cart_visits": CART_VISITS_SCHEMA,
    "calendar_events": CALENDAR_EVENTS_SCHEMA,
    "master_catalogue": MASTER_CATALOGUE_SCHEMA,
    "landing_lines": LANDING_LINES_SCHEMA,
    "order_arrivals": ORDER_ARRIVALS_SCHEMA,
}

ORDER_LINES_BY_DATE_SCHEMA = extend_schema(ORDER_LINES_SCHEMA, order_date=DATE)

BUILT_TABLE_SCHEMAS = {
    "stores": StructType(
        [column for column in STORES_SCHEMA if column.name != "category"]
    ),
    "staffing": make_schema(
        emp_id=STRING,
        store_id=STRING,
        post_no=INT,
        department=STRING,
        role=STRING,
        hourly_rate=DOUBLE,
    ),
    "assortment": make_schema(
        product_id=STRING,
        store_id=STRING,
        category=STRING,
        subcategory=STRING,
        product_name=STRING,
        variant=STRING,
        cost_price=WIDE_PRICE,
        shelf_life=INT,
    ),
    "orders": make_schema(
        line_order_id=STRING,
        order_date=DATE,
        product_id=STRING,
        quantity=INT,
        day_type=STRING,
        discount=RATE,
        unit_price=WIDE_PRICE,
        line_total=TOTAL,
    ),
    "customers": SHOPPERS_SCHEMA,
    "holiday_lookup": make_schema(calendar_day=DATE, holiday_name=STRING),
    "holiday_dates": make_schema(calendar_day=DATE),
    "holiday_restock": make_schema(restock_date=DATE),
    "discount_dates": make_schema(discount_date=DATE),
    "inventory_lookup": make_schema(
        product_id=STRING,
        restock_date=DATE,
        period_days=INT,
        total_sold=LONG,
        prod_lookup_qty=LONG,
    ),
    "restock_dates": make_schema(restock_date=DATE),
    "vendor_prices": make_schema(
        product_id=STRING,
        vendor_unique_id=STRING,
        vendor_id=STRING,
        delivery_fee=PRICE,
        per_item_cost=WIDE_PRICE,
    ),
    "markup_discount": make_schema(
        product_id=STRING,
        markup=PRICE,
        normal_day_eligible=BOOLEAN,
        holiday_eligible=BOOLEAN,
        normal_day_discount=RATE,
        holiday_discount=RATE,
    ),
}
