"""Runnable jobs: each takes a session and the folder holding the source tables.

A job reads the tables it needs from ``source_dir``, runs one model, report,
check or stream, and returns the result as a DataFrame.  Jobs whose result
must be stored write below the shared folder named by ``spark.checkpoint.dir``
(see :mod:`cartwise.session`) and return the stored rows, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.operators import baskets, checks, rules, similar_names, sketches, suites
from cartwise.plans import (
    demand, history, models, profiling, publish, recommend, reorder_model, reports, sampling, testing, validation,
)
from cartwise.plans.pipeline import STORED_MODELS, build_marts, model_row_counts
from cartwise.session import job_dir
from cartwise.streaming import absences, feed
from cartwise.sources.sinks import write_table
from cartwise.sources.tables import load_sources, read_feed, table_path


def _marts(spark: SparkSession, source_dir: str, job: str, wanted: tuple[str, ...]):
    return build_marts(load_sources(spark, source_dir), job_dir(spark, job, source_dir), wanted)


# Staging views ---------------------------------------------------------------

def stg_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.stg_orders(load_sources(spark, source_dir).orders)


def stg_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.stg_products(load_sources(spark, source_dir).products)


def stg_aisles(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.stg_aisles(load_sources(spark, source_dir).aisles)


def stg_departments(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.stg_departments(load_sources(spark, source_dir).departments)


def stg_order_products(spark: SparkSession, source_dir: str) -> DataFrame:
    s = load_sources(spark, source_dir)
    return models.stg_order_products(s.prior, s.train)


# Stored models ---------------------------------------------------------------

def int_order_products_joined(spark: SparkSession, source_dir: str) -> DataFrame:
    return _marts(spark, source_dir, "int_order_products_joined", ()).joined


def fct_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return _marts(spark, source_dir, "fct_orders", ("fct_orders",)).fct_orders


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return _marts(spark, source_dir, "dim_products", ("dim_products",)).dim_products


def dim_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return _marts(spark, source_dir, "dim_users", ("dim_users",)).dim_users


def build_marts_full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    out_dir = job_dir(spark, "build_marts_full_refresh", source_dir)
    marts = build_marts(load_sources(spark, source_dir), out_dir, STORED_MODELS, namespace="cartwise_marts")
    return model_row_counts(spark, marts)


# Discovery reports -------------------------------------------------------------

def table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.table_row_counts(load_sources(spark, source_dir))


def eval_set_split(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.eval_set_split(load_sources(spark, source_dir).orders)


def labeled_union(spark: SparkSession, source_dir: str) -> DataFrame:
    s = load_sources(spark, source_dir)
    return models.labeled_lines(s.prior, s.train)


def order_gap_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.order_gap_histogram(load_sources(spark, source_dir).orders)


def gap_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.gap_null_profile(load_sources(spark, source_dir).orders)


def department_reorder_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    s = load_sources(spark, source_dir)
    return reports.department_reorder_rate(s.prior, s.products, s.departments)


def order_dow_hour_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.order_dow_hour_counts(load_sources(spark, source_dir).orders)


def reorder_rate_by_cart_position(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.reorder_rate_by_cart_position(load_sources(spark, source_dir).prior)


def product_cart_position(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.product_cart_position(load_sources(spark, source_dir).prior)


def user_product_history(spark: SparkSession, source_dir: str) -> DataFrame:
    s = load_sources(spark, source_dir)
    return reports.user_product_history(s.orders, s.prior)


def product_repurchase_interval(spark: SparkSession, source_dir: str) -> DataFrame:
    s = load_sources(spark, source_dir)
    return reports.product_repurchase_interval(s.orders, s.prior)


def user_order_cadence(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.user_order_cadence(load_sources(spark, source_dir).orders)


def products_never_bought(spark: SparkSession, source_dir: str) -> DataFrame:
    s = load_sources(spark, source_dir)
    return reports.products_never_bought(s.products, s.prior, s.train)


# Reports over the enriched lines and the marts -----------------------------------

def _joined(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.joined_lines(load_sources(spark, source_dir))


def aisle_reorder_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.aisle_reorder_rate(_joined(spark, source_dir))


def reorder_rate_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    s = load_sources(spark, source_dir)
    return reports.reorder_rate_by_hour(models.joined_lines(s), s.orders)


def top_products_per_department(spark: SparkSession, source_dir: str) -> DataFrame:
    s = load_sources(spark, source_dir)
    return reports.top_products_per_department(models.joined_lines(s), s.products, s.departments)


def first_reorder_aisle(spark: SparkSession, source_dir: str) -> DataFrame:
    s = load_sources(spark, source_dir)
    return reports.first_reorder_aisle(models.joined_lines(s), s.orders, s.aisles)


def _fct_in_plan(s) -> DataFrame:
    return models.fct_orders(models.stg_orders(s.orders), models.joined_lines(s))


def user_segment_reorder(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.user_segment_reorder(models.dim_users(_fct_in_plan(load_sources(spark, source_dir))))


def department_reorder_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    s = load_sources(spark, source_dir)
    joined = models.joined_lines(s)
    dim = models.dim_users(models.fct_orders(models.stg_orders(s.orders), joined))
    return reports.department_reorder_by_segment(joined, s.orders, dim)


def basket_size_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.basket_size_histogram(_fct_in_plan(load_sources(spark, source_dir)))


def order_size_by_dow(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.order_size_by_dow(_fct_in_plan(load_sources(spark, source_dir)))


def top_reordered_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_reordered_products(models.dim_products(_joined(spark, source_dir)))


def reliable_training_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.reliable_training_users(models.dim_users(_fct_in_plan(load_sources(spark, source_dir))))


# Checks --------------------------------------------------------------------------

def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.not_null(load_sources(spark, source_dir).products, "product_name")


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.unique(load_sources(spark, source_dir).orders, "order_id")


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.accepted_values(load_sources(spark, source_dir).orders, "eval_set", ["prior", "train", "test"])


def check_accepted_range(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.accepted_range(load_sources(spark, source_dir).prior, "reordered", 0, 1)


def check_scoped(spark: SparkSession, source_dir: str) -> DataFrame:
    later_orders = checks.scoped(checks.not_null, "order_number > 1")
    return later_orders(load_sources(spark, source_dir).orders, "days_since_prior_order")


def check_composite_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.composite_grain(load_sources(spark, source_dir).prior, ["order_id", "product_id"])


def check_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    s = load_sources(spark, source_dir)
    return checks.relationships(s.prior, "product_id", s.products, "product_id")


def check_join_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    s = load_sources(spark, source_dir)
    return checks.row_count_changes(
        models.stg_order_products(s.prior, s.train),
        models.joined_lines(s),
        ["order_id", "product_id", "source_label"],
    )


def check_order_sequence(spark: SparkSession, source_dir: str) -> DataFrame:
    return rules.order_sequence_violations(load_sources(spark, source_dir).orders)


def check_reorder_flag_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    s = load_sources(spark, source_dir)
    return rules.reorder_flag_mismatches(s.orders, s.prior, s.train)


def check_order_line_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose lines are not in the line file that their evaluation set calls for."""
    s = load_sources(spark, source_dir)
    return rules.line_file_issues(s.orders, s.prior, s.train)


def check_mart_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    s = load_sources(spark, source_dir)
    m = build_marts(s, job_dir(spark, "check_mart_reconciliation", source_dir))
    return rules.mart_reconciliation(s.orders, m.joined, m.fct_orders, m.dim_products, m.dim_users)


def check_staging_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    stg = models.staging(load_sources(spark, source_dir))
    return suites.ordered_report(suites.run_suite(stg, suites.STAGING_CHECKS))


def check_mart_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _marts(spark, source_dir, "check_mart_suite", STORED_MODELS)
    return suites.ordered_report(suites.run_suite(m.stored(), suites.MART_CHECKS))


def run_data_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """All 61 declared checks, stored as a report (``python -m cartwise`` exits 1 on a failure)."""
    return testing.data_test_report(spark, load_sources(spark, source_dir), job_dir(spark, "run_data_tests", source_dir))


def validate_and_quarantine_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    return validation.validate_sources(load_sources(spark, source_dir), job_dir(spark, "validate_and_quarantine_sources", source_dir))


def mart_bad_row_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many values of each mart differ when it is built without the invalid source rows."""
    return validation.bad_row_impact(load_sources(spark, source_dir), job_dir(spark, "mart_bad_row_impact", source_dir))


# Profiles, cleaning and samples ------------------------------------------------------

def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.column_profile(load_sources(spark, source_dir).by_file_name())


def approx_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.approx_column_profile(load_sources(spark, source_dir).by_file_name())


def dedupe_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    s = load_sources(spark, source_dir)
    return profiling.dedupe_order_lines(s.prior, s.train)


def clean_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.clean_products(load_sources(spark, source_dir).products)


def near_duplicate_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products probably listed twice, under nearly the same name."""
    # The names are read several times: tidy them once.
    tidy = write_table(clean_products(spark, source_dir), job_dir(spark, "near_duplicate_products", source_dir))
    return similar_names.near_duplicate_products(tidy)


def approx_distinct_buyers_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    s = load_sources(spark, source_dir)
    buyers = (
        s.prior.where(F.col("product_id").isNotNull())
        .select("order_id", "product_id")
        .join(s.orders.where(F.col("user_id").isNotNull()).select("order_id", "user_id"), "order_id")
    )
    return sketches.approx_distinct_by(buyers, "product_id", "user_id", "approx_buyers")


def approx_order_size_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    fct = _fct_in_plan(load_sources(spark, source_dir))
    return sketches.approx_quantiles(
        fct.where(F.col("order_size").isNotNull()), "eval_set", "order_size",
        {"p50": 0.5, "p90": 0.9, "p99": 0.99},
    )


def heavy_hitter_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.heavy_hitters(load_sources(spark, source_dir).prior, "product_id", 0.01)


def sample_users(spark: SparkSession, source_dir: str) -> DataFrame:
    s = load_sources(spark, source_dir)
    out = job_dir(spark, "sample_users", source_dir)
    orders, prior, train = sampling.sample_users(s.orders, s.prior, s.train)
    stored = write_table(orders, f"{out}/user_orders")
    write_table(prior, f"{out}/order_products_prior")
    write_table(train, f"{out}/order_products_train")
    return stored


# Market baskets ------------------------------------------------------------------------

def product_pair_cooccurrence(spark: SparkSession, source_dir: str) -> DataFrame:
    return baskets.pair_cooccurrence(load_sources(spark, source_dir).prior)


def frequent_itemsets(spark: SparkSession, source_dir: str) -> DataFrame:
    stored = job_dir(spark, "frequent_itemsets", source_dir) + "/baskets"
    return baskets.frequent_itemsets(load_sources(spark, source_dir).prior, stored_at=stored)


def association_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    # The rules read the itemsets three times: store them once instead of mining three times.
    itemsets = write_table(
        frequent_itemsets(spark, source_dir), job_dir(spark, "association_rules", source_dir) + "/itemsets"
    )
    return baskets.association_rules(itemsets)


# Histories from the event feed ---------------------------------------------------------

def derive_order_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.derive_order_history(read_feed(spark, source_dir))


def derive_reorder_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    s = load_sources(spark, source_dir)
    return history.derive_reorder_flags(
        history.derive_order_history(read_feed(spark, source_dir)), s.prior, s.train
    )


def cohort_order_decay(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.cohort_order_decay(read_feed(spark, source_dir))


def order_return_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely a customer is to order again within so many days, by how many orders they have placed."""
    return history.order_return_curve(read_feed(spark, source_dir))


def check_orders_against_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders that the order table and the event feed do not agree on, with what differs."""
    derived = history.derive_order_history(read_feed(spark, source_dir))
    return history.orders_against_feed(load_sources(spark, source_dir).orders, derived)


def reorder_features_as_of_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Features of each product a user had bought before their latest order, as known at that moment."""
    s = load_sources(spark, source_dir)
    out_dir = job_dir(spark, "reorder_features_as_of_order", source_dir)
    return history.reorder_features_as_of_order(read_feed(spark, source_dir), s.prior, s.train, out_dir)


def forecast_product_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders of each product in each week, with a forecast for every past week and the coming one."""
    s = load_sources(spark, source_dir)
    return demand.forecast_product_demand(read_feed(spark, source_dir), s.prior, s.train, s.products)


# Streams over the order event feed -----------------------------------------------------

def _feed_folders(spark: SparkSession, job: str, source_dir: str) -> feed.StreamFolders:
    out = job_dir(spark, job, source_dir)
    return feed.StreamFolders(table=f"{out}/table", checkpoint=f"{out}/checkpoint")


def _feed_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    # The table is one file or a folder of files.  Spark's file stream refuses the path of a
    # single file, but takes a pattern that matches either.
    return feed.read_feed_stream(spark, table_path(source_dir, "order_feed")[:-1] + "[t]", file_glob="*")


def stream_order_feed_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    folders = _feed_folders(spark, "stream_order_feed_ingest", source_dir)
    feed.ingest_orders(_feed_stream(spark, source_dir), folders)
    return feed.read_ingested(spark, folders.table)


def stream_hourly_order_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    folders = _feed_folders(spark, "stream_hourly_order_counts", source_dir)
    feed.hourly_order_counts(_feed_stream(spark, source_dir), folders)
    emitted = spark.read.schema(feed.hourly_schema()).parquet(folders.table)
    return feed.close_open_hours(spark, emitted, read_feed(spark, source_dir))


def stream_hourly_order_counts_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders per placement hour and channel; a NULL channel is one of its own."""
    by = ("channel",)
    folders = _feed_folders(spark, "stream_hourly_order_counts_by_channel", source_dir)
    feed.hourly_order_counts(_feed_stream(spark, source_dir), folders, by)
    emitted = spark.read.schema(feed.hourly_schema(by)).parquet(folders.table)
    return feed.close_open_hours(spark, emitted, read_feed(spark, source_dir), by)


def stream_shopping_bursts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Follow-up orders: runs of orders that a user places within a day of each other."""
    folders = _feed_folders(spark, "stream_shopping_bursts", source_dir)
    feed.shopping_bursts(_feed_stream(spark, source_dir), folders)
    emitted = spark.read.schema(feed.BURST_SCHEMA).parquet(folders.table)
    return feed.close_open_bursts(spark, emitted, read_feed(spark, source_dir))


def stream_overdue_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers who stayed away for twice their usual time between orders, once per absence."""
    folders = _feed_folders(spark, "stream_overdue_customers", source_dir)
    absences.overdue_customers(_feed_stream(spark, source_dir), folders)
    return spark.read.schema(absences.ABSENCE_SCHEMA).parquet(folders.table)


def stream_late_order_report(spark: SparkSession, source_dir: str) -> DataFrame:
    folders = _feed_folders(spark, "stream_late_order_report", source_dir)
    feed.late_events(_feed_stream(spark, source_dir), folders)
    return spark.read.schema(feed.LATE_SCHEMA).parquet(folders.table)


def stream_user_activity_state(spark: SparkSession, source_dir: str) -> DataFrame:
    folders = _feed_folders(spark, "stream_user_activity_state", source_dir)
    feed.user_activity(_feed_stream(spark, source_dir), folders)
    return feed.current_user_activity(spark, folders.table)


# Publishing ----------------------------------------------------------------------------

def publish_segment_report_view(spark: SparkSession, source_dir: str) -> DataFrame:
    out_dir = job_dir(spark, "publish_segment_report_view", source_dir)
    build_marts(load_sources(spark, source_dir), out_dir, ("dim_users",), namespace="cartwise")
    return publish.publish_segment_report(spark, "cartwise")


def publish_validated_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Marts built from valid source rows; those whose checks all pass become the published tables."""
    out_dir = job_dir(spark, "publish_validated_marts", source_dir)
    return validation.publish_validated_marts(load_sources(spark, source_dir), out_dir, "cartwise_published")


# Reorder prediction ----------------------------------------------------------------------

def reorder_prediction_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held-out users' candidate products, scored by a model fitted on the other users."""
    return reorder_model.fit_reorder_model(
        load_sources(spark, source_dir), job_dir(spark, "reorder_prediction_model", source_dir)
    ).held_out


def reorder_prediction_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each product a test user has bought before is in their next basket."""
    return reorder_model.score_test_users(
        load_sources(spark, source_dir), job_dir(spark, "reorder_prediction_scores", source_dir)
    )


def reorder_predictability_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """How well reorders can be predicted for users the model has not seen, by how long they have been customers."""
    s = load_sources(spark, source_dir)
    scored = reorder_model.score_unseen(s, job_dir(spark, "reorder_predictability_by_segment", source_dir))
    return reorder_model.ranking_by_segment(scored, reports.user_segments(models.dim_users(_fct_in_plan(s))))


# Recommendations -------------------------------------------------------------------------

def recommend_new_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten products for each customer that they have never bought but are likely to want."""
    s = load_sources(spark, source_dir)
    purchases = reports.user_product_history(s.orders, s.prior)
    return recommend.recommend_new_products(purchases, s.products, job_dir(spark, "recommend_new_products", source_dir))
