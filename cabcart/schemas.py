"""Schema definitions for the shop tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class TableSchema:
    """A table's name, ordered column types, and default values for omitted columns.

    ``long_name`` is used where the name alone would be ambiguous, such as in a data directory.
    A dump may use either name.
    """

    name: str
    columns: Mapping[str, str]
    defaults: Mapping[str, int] = field(default_factory=dict)
    prefix: str = ""

    @property
    def long_name(self) -> str:
        """The table name with its prefix, if any."""
        return self.prefix + self.name

    @property
    def ddl(self) -> str:
        """The column definitions for a ``CREATE TABLE`` statement."""
        return ", ".join(
            f"{name} {dtype}"
            + (f" DEFAULT {self.defaults[name]}" if name in self.defaults else "")
            for name, dtype in self.columns.items()
        )


PRODUCTS = TableSchema(
    "products",
    {
        "id": "bigint",
        "created_at": "timestamp_ntz",
        "category": "string",
        "ean": "string",
        "price": "double",
        "quantity": "int",
        "rating": "double",
        "title": "string",
        "vendor": "string",
    },
    defaults={"quantity": 5000},
)

USERS = TableSchema(
    "users",
    {
        "id": "bigint",
        "created_at": "timestamp_ntz",
        "name": "string",
        "email": "string",
        "address": "string",
        "city": "string",
        "state": "string",
        "zip": "string",
        "birth_date": "string",
        "latitude": "double",
        "longitude": "double",
        "password": "string",
        "source": "string",
    },
    prefix="shop_",
)

ORDERS = TableSchema(
    "orders",
    {
        "id": "bigint",
        "created_at": "timestamp_ntz",
        "user_id": "bigint",
        "product_id": "bigint",
        "discount": "double",
        "quantity": "int",
        "subtotal": "double",
        "tax": "double",
        "total": "double",
    },
    prefix="shop_",
)

REVIEWS = TableSchema(
    "reviews",
    {
        "id": "bigint",
        "created_at": "timestamp_ntz",
        "reviewer": "string",
        "product_id": "bigint",
        "rating": "int",
        "body": "string",
    },
)

SHOP_TABLES = {table.name: table for table in (PRODUCTS, USERS, ORDERS, REVIEWS)}

REJECTED_STATEMENTS = TableSchema(
    "rejected_statements",
    {
        "table_name": "string",
        "line_id": "bigint",
        "reason": "string",
        "line_text": "string",
        "dump_file": "string",
        "load_id": "string",
    },
)
