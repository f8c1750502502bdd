"""Full-refresh build of the staging views, the enriched line table and the marts.

Order of work: five staging views (nothing stored), then the enriched line
table, written once and read back by both line consumers, then the order and
product marts, then the user mart from the stored order mart.  Each stored
table is replaced in full, so a second run over the same input stores the
same rows, and a run stopped part way is repaired by running it again.
Published marts get a new version instead, which takes over once it is complete.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.functions import partitions_for
from cartwise.plans import models
from cartwise.sources.sinks import ensure_namespace, expose_view, publish_table, write_table
from cartwise.sources.tables import Sources

STORED_MODELS = ("int_order_products_joined", "fct_orders", "dim_products", "dim_users")


@dataclass(frozen=True)
class Marts:
    """Stored tables of one build, read back from their files."""

    staging: dict[str, DataFrame]
    joined: DataFrame
    fct_orders: DataFrame | None = None
    dim_products: DataFrame | None = None
    dim_users: DataFrame | None = None

    def stored(self) -> dict[str, DataFrame]:
        tables = {
            "int_order_products_joined": self.joined,
            "fct_orders": self.fct_orders,
            "dim_products": self.dim_products,
            "dim_users": self.dim_users,
        }
        return {k: v for k, v in tables.items() if v is not None}


def build_marts(
    sources: Sources,
    out_dir: str,
    models_wanted: tuple[str, ...] = STORED_MODELS,
    expose_staging: bool = True,
    namespace: str | None = None,
) -> Marts:
    """Build the stored models named in ``models_wanted`` (with what they need) under ``out_dir``.

    With a ``namespace``, which is created if it does not exist, the marts are
    published there: each build adds a version, and sessions see the newest.
    """
    wanted = set(models_wanted)
    if "dim_users" in wanted:
        wanted.add("fct_orders")
    stg = models.staging(sources)
    if expose_staging:
        for name, df in stg.items():
            expose_view(df, name)
    joined = write_table(
        models.int_order_products_joined(
            stg["stg_order_products"], stg["stg_products"], stg["stg_aisles"], stg["stg_departments"]
        ),
        f"{out_dir}/int_order_products_joined",
    ).select(*models.JOINED_COLUMNS)
    if namespace:
        ensure_namespace(joined.sparkSession, namespace)

    def store(mart: DataFrame, name: str) -> DataFrame:
        if namespace:
            return publish_table(mart, namespace, name, f"{out_dir}/{name}")
        return write_table(mart, f"{out_dir}/{name}")

    fct = dimp = dimu = None
    if "fct_orders" in wanted:
        fct = store(models.fct_orders(stg["stg_orders"], joined), "fct_orders")
    if "dim_products" in wanted:
        dimp = store(models.dim_products(joined), "dim_products")
    if "dim_users" in wanted:
        dimu = store(models.dim_users(fct.repartition(partitions_for(fct), "user_id")), "dim_users")
    return Marts(stg, joined, fct, dimp, dimu)


def model_row_counts(spark: SparkSession, marts: Marts) -> DataFrame:
    """(model_name, row_count) for each stored table, counted from the stored files."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("model_name"), "row_count"
        )
        for name, df in marts.stored().items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
