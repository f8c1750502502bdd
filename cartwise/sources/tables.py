"""Source tables: logical names, fixed schemas and the Parquet reader.

The raw data is six grocery tables plus the order event feed.  Each lives in a
folder as ``<folder>/<file name>.parquet``.  The order table is delivered as
``user_orders`` but is called ``orders`` in reports, as in the source system.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L = T.LongType()
S = T.StringType()
D = T.DoubleType()
TS = T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Column names and types of every source table, in file order.
SCHEMAS: dict[str, T.StructType] = {
    "user_orders": _schema(
        ("order_id", L), ("user_id", L), ("eval_set", S), ("order_number", L),
        ("order_dow", L), ("order_hour_of_day", L), ("days_since_prior_order", D),
    ),
    "products": _schema(("product_id", L), ("product_name", S), ("aisle_id", L), ("department_id", L)),
    "order_products_prior": _schema(
        ("order_id", L), ("product_id", L), ("add_to_cart_order", L), ("reordered", L),
    ),
    "order_products_train": _schema(
        ("order_id", L), ("product_id", L), ("add_to_cart_order", L), ("reordered", L),
    ),
    "aisles": _schema(("aisle_id", L), ("aisle", S)),
    "departments": _schema(("department_id", L), ("department", S)),
    "order_feed": _schema(
        ("event_id", L), ("order_id", L), ("user_id", L), ("placed_at", TS),
        ("received_at", TS), ("channel", S),
    ),
}

# The six batch source tables, in report order, with the name reports use for each.
REPORT_NAMES: dict[str, str] = {
    "user_orders": "orders",
    "products": "products",
    "order_products_prior": "order_products_prior",
    "order_products_train": "order_products_train",
    "aisles": "aisles",
    "departments": "departments",
}

BATCH_TABLES = tuple(REPORT_NAMES)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one source table with its declared schema (columns in declared order)."""
    schema = SCHEMAS[name]
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass(frozen=True)
class Sources:
    """The six batch source tables as DataFrames."""

    orders: DataFrame
    products: DataFrame
    prior: DataFrame
    train: DataFrame
    aisles: DataFrame
    departments: DataFrame

    def by_file_name(self) -> dict[str, DataFrame]:
        return {
            "user_orders": self.orders,
            "products": self.products,
            "order_products_prior": self.prior,
            "order_products_train": self.train,
            "aisles": self.aisles,
            "departments": self.departments,
        }

    @staticmethod
    def from_frames(frames: dict[str, DataFrame]) -> "Sources":
        return Sources(
            orders=frames["user_orders"],
            products=frames["products"],
            prior=frames["order_products_prior"],
            train=frames["order_products_train"],
            aisles=frames["aisles"],
            departments=frames["departments"],
        )


def load_sources(spark: SparkSession, folder: str) -> Sources:
    """Lazily read the six batch tables from ``folder``."""
    return Sources.from_frames({n: read_table(spark, folder, n) for n in BATCH_TABLES})


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Read the order event feed as a bounded table."""
    return read_table(spark, folder, "order_feed")
