"""Names and declared schemas of the tables shared between jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

SALES = "fact_sales"
STORES = "dim_store"
PRODUCTS = "dim_product"
CUSTOMERS = "dim_customer"
PROMOTIONS = "dim_promotion"
RETURNS = "fact_returns"
SALES_FEED = "fact_sales_feed"
CUSTOMER_FEED = "dim_customer_feed"
ENRICHED_SALES = "fact_sales_enriched"
CUSTOMER_FEATURES = "ml_customer_features"

SALE_DATE = "transaction_date"
AMOUNTS = ("gross_revenue", "cost", "discount_amount", "net_revenue", "gross_margin")

# Maps each sales foreign key to the dimension table in which it is the primary key.
DIMENSIONS = {
    "store_id": STORES,
    "product_id": PRODUCTS,
    "customer_id": CUSTOMERS,
    "promotion_id": PROMOTIONS,
}

_LONG = LongType()
_INT = IntegerType()
_DOUBLE = DoubleType()
_TEXT = StringType()
_DATE, _TIME = DateType(), TimestampNTZType()

_SALE_COLUMNS = {
    "transaction_id": _LONG,
    "store_id": _LONG,
    "product_id": _LONG,
    "customer_id": _LONG,
    "promotion_id": _LONG,
    "quantity": _INT,
    "unit_price": _DOUBLE,
    "transaction_ts": _TIME,
    "transaction_date": _DATE,
}
_CUSTOMER_COLUMNS = {"customer_id": _LONG, "loyalty_tier": _TEXT, "signup_date": _DATE}


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    SALES: _schema(**_SALE_COLUMNS),
    STORES: _schema(store_id=_LONG, country=_TEXT, region=_TEXT, store_type=_TEXT),
    PRODUCTS: _schema(product_id=_LONG, category=_TEXT, brand=_TEXT, unit_cost=_DOUBLE),
    CUSTOMERS: _schema(**_CUSTOMER_COLUMNS),
    PROMOTIONS: _schema(promotion_id=_LONG, promotion_type=_TEXT, discount_pct=_DOUBLE),
    RETURNS: _schema(
        return_id=_LONG,
        transaction_id=_LONG,
        store_id=_LONG,
        quantity=_INT,
        refund_amount=_DOUBLE,
        return_ts=_TIME,
        note=_TEXT,
    ),
    SALES_FEED: _schema(delivery_id=_LONG, **_SALE_COLUMNS, changed_ts=_TIME),
    CUSTOMER_FEED: _schema(change_id=_LONG, **_CUSTOMER_COLUMNS, changed_ts=_TIME),
    ENRICHED_SALES: _schema(
        **_SALE_COLUMNS,
        country=_TEXT,
        region=_TEXT,
        store_type=_TEXT,
        category=_TEXT,
        brand=_TEXT,
        unit_cost=_DOUBLE,
        loyalty_tier=_TEXT,
        promotion_type=_TEXT,
        discount_pct=_DOUBLE,
        gross_revenue=_DOUBLE,
        cost=_DOUBLE,
        discount_amount=_DOUBLE,
        net_revenue=_DOUBLE,
        gross_margin=_DOUBLE,
    ),
    CUSTOMER_FEATURES: _schema(
        customer_id=_LONG,
        total_gross_revenue=_DOUBLE,
        total_discount=_DOUBLE,
        total_revenue=_DOUBLE,
        total_cost=_DOUBLE,
        total_gross_margin=_DOUBLE,
        total_quantity=_LONG,
        transaction_count=_LONG,
        promoted_transaction_count=_LONG,
        avg_discount_pct=_DOUBLE,
        distinct_categories=_LONG,
        distinct_brands=_LONG,
        distinct_stores=_LONG,
        distinct_promotion_types=_LONG,
        loyalty_tier=_TEXT,
        primary_region=_TEXT,
        first_purchase_date=_DATE,
        last_purchase_date=_DATE,
        avg_transaction_value=_DOUBLE,
        gross_margin_pct=_DOUBLE,
        promo_transaction_pct=_DOUBLE,
        customer_tenure_days=_INT,
        days_since_last_purchase=_INT,
        churn_label=_INT,
    ),
}


class SchemaError(ValueError):
    """Raised when a declared column is missing or has the wrong data type."""


def get_column_names(table: str) -> list[str]:
    """Return a table's declared column names in schema order."""
    return SCHEMAS[table].fieldNames()


def check_schema(table: str, actual_schema: StructType) -> None:
    """Raise ``SchemaError`` listing every missing or mistyped column; extra columns are allowed."""
    actual_types = {field.name: field.dataType for field in actual_schema}
    errors = []
    for field in SCHEMAS[table]:
        actual = actual_types.get(field.name)
        if actual is None:
            errors.append(f"{field.name} is missing")
        elif actual != field.dataType and (actual, field.dataType) != (
            TimestampType(),
            _TIME,
        ):
            errors.append(
                f"{field.name} is {actual.simpleString()}, not {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaError(
            f"{table} does not match its declared schema: {'; '.join(errors)}"
        )


def validate_and_select(table: str, df: DataFrame) -> DataFrame:
    """Validate ``df`` with ``check_schema`` and select the table's declared columns."""
    check_schema(table, df.schema)
    return (
        df
        if df.columns == get_column_names(table)
        else df.select(*get_column_names(table))
    )
