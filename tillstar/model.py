"""Definitions of the sale event and the six star schema tables, shared by all jobs."""

from dataclasses import dataclass

# Sale event fields and their types, in the order they appear in messages.
EVENT_FIELDS = {
    "id": "bigint",
    "customer_first_name": "string",
    "customer_last_name": "string",
    "customer_age": "int",
    "customer_email": "string",
    "customer_country": "string",
    "customer_postal_code": "string",
    "customer_pet_type": "string",
    "customer_pet_name": "string",
    "customer_pet_breed": "string",
    "seller_first_name": "string",
    "seller_last_name": "string",
    "seller_email": "string",
    "seller_country": "string",
    "seller_postal_code": "string",
    "product_name": "string",
    "product_category": "string",
    "product_price": "decimal(10,2)",
    "product_quantity": "int",
    "sale_date": "string",
    "sale_customer_id": "bigint",
    "sale_seller_id": "bigint",
    "sale_product_id": "bigint",
    "sale_quantity": "int",
    "sale_total_price": "decimal(12,2)",
    "store_name": "string",
    "store_location": "string",
    "store_city": "string",
    "store_state": "string",
    "store_country": "string",
    "store_phone": "string",
    "store_email": "string",
    "pet_category": "string",
    "product_weight": "decimal(10,2)",
    "product_color": "string",
    "product_size": "string",
    "product_brand": "string",
    "product_material": "string",
    "product_description": "string",
    "product_rating": "decimal(3,1)",
    "product_reviews": "int",
    "product_release_date": "string",
    "product_expiry_date": "string",
    "supplier_name": "string",
    "supplier_contact": "string",
    "supplier_email": "string",
    "supplier_phone": "string",
    "supplier_address": "string",
    "supplier_city": "string",
    "supplier_country": "string",
}
NUMERIC_FIELDS = {
    name: dtype for name, dtype in EVENT_FIELDS.items() if dtype != "string"
}
DECIMAL_FIELDS = {
    name: dtype for name, dtype in NUMERIC_FIELDS.items() if dtype.startswith("decimal")
}
INTEGER_FIELDS = {
    name: dtype for name, dtype in NUMERIC_FIELDS.items() if name not in DECIMAL_FIELDS
}


def to_ddl(fields: dict[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in fields.items())


# `seq` is the arrival sequence number. Every message and event carries it, because Spark reads
# in parallel and has no inherent row order from which to determine the latest event.
MESSAGE_SCHEMA = "seq bigint, sent_at timestamp, payload binary"
EVENT_SCHEMA = f"seq bigint, sent_at timestamp, {to_ddl(EVENT_FIELDS)}"
RAW_SCHEMA = f"seq bigint, {to_ddl(dict.fromkeys(EVENT_FIELDS, 'string'))}"

# Full sort key for arrival order. Each launch of a load on a topic starts a new `generation`, because a recreated
# topic resets its sequence numbers. `tiebreak` orders messages whose `seq` is equal or missing.
ARRIVAL_ORDER_FIELDS = {"generation": "int", "seq": "bigint", "tiebreak": "string"}
# Metadata stored with a quarantined message or row so that it can be traced and replayed later.
PROVENANCE_FIELDS = ARRIVAL_ORDER_FIELDS | {
    "partition_no": "bigint",
    "offset_no": "bigint",
}


@dataclass(frozen=True)
class StarColumn:
    """A star schema column with its source event field and, for text columns, its maximum length."""

    name: str
    type: str
    field: str
    limit: int | None = None


@dataclass(frozen=True)
class StarTable:
    """A star schema table. A dimension is keyed by its first column; the fact table has no key."""

    name: str
    columns: tuple[StarColumn, ...]
    keyed: bool = True

    @property
    def key(self) -> StarColumn:
        return self.columns[0]

    @property
    def names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def attributes(self) -> list[str]:
        return self.names[1:]

    @property
    def limited(self) -> list[StarColumn]:
        return [column for column in self.columns if column.limit]

    @property
    def schema(self) -> str:
        return to_ddl({column.name: column.type for column in self.columns})


def _make_column(name: str, max_length: int | None = None) -> StarColumn:
    source_field = name if name in EVENT_FIELDS else f"sale_{name}"
    return StarColumn(name, EVENT_FIELDS[source_field], source_field, max_length)


# Star schema tables. Columns are in table order, and maximum text lengths are in code points.
CUSTOMER = StarTable(
    "dim_customer",
    (
        _make_column("customer_id"),
        _make_column("customer_first_name", 100),
        _make_column("customer_last_name", 100),
        _make_column("customer_email", 150),
        _make_column("customer_age"),
        _make_column("customer_country", 100),
        _make_column("customer_postal_code", 20),
        _make_column("customer_pet_type", 50),
        _make_column("customer_pet_name", 100),
        _make_column("customer_pet_breed", 100),
    ),
)
SELLER = StarTable(
    "dim_seller",
    (
        _make_column("seller_id"),
        _make_column("seller_first_name", 100),
        _make_column("seller_last_name", 100),
        _make_column("seller_email", 150),
        _make_column("seller_country", 100),
        _make_column("seller_postal_code", 20),
    ),
)
PRODUCT = StarTable(
    "dim_product",
    (
        _make_column("product_id"),
        _make_column("product_name", 200),
        _make_column("product_category", 100),
        _make_column("product_brand", 100),
        _make_column("product_price"),
        _make_column("product_weight"),
        _make_column("product_color", 50),
        _make_column("product_size", 20),
        _make_column("product_material", 100),
        _make_column("product_rating"),
        _make_column("product_reviews"),
        _make_column("pet_category", 50),
    ),
)
STORE = StarTable(
    "dim_store",
    (
        _make_column("store_name", 200),
        _make_column("store_location", 200),
        _make_column("store_city", 100),
        _make_column("store_state", 100),
        _make_column("store_country", 100),
        _make_column("store_phone", 50),
        _make_column("store_email", 150),
    ),
)
SUPPLIER = StarTable(
    "dim_supplier",
    (
        _make_column("supplier_name", 200),
        _make_column("supplier_contact", 200),
        _make_column("supplier_email", 150),
        _make_column("supplier_phone", 50),
        _make_column("supplier_address", 200),
        _make_column("supplier_city", 100),
        _make_column("supplier_country", 100),
    ),
)
FACT = StarTable(
    "fact_sales",
    (
        StarColumn("sale_date", "date", "sale_date"),
        _make_column("customer_id"),
        _make_column("product_id"),
        _make_column("seller_id"),
        _make_column("quantity"),
        _make_column("total_price"),
    ),
    keyed=False,
)

DIMENSIONS = (CUSTOMER, SELLER, PRODUCT, STORE, SUPPLIER)
# Dimensions referenced by the fact table, and dimensions keyed by name only.
ID_DIMENSIONS = (CUSTOMER, PRODUCT, SELLER)
NAME_KEYED_DIMENSIONS = (STORE, SUPPLIER)
STAR_TABLES = (*DIMENSIONS, FACT)
