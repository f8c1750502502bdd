"""The published view follows its table in every session and equals the DataFrame report."""

from cartwise.plans import publish, reports
from cartwise.plans.pipeline import build_marts
from cartwise.sources.sinks import ensure_namespace, publish_table
from tests.compare import normalized
from tests.test_golden import make_sources

SCHEMA = (
    "user_id long, total_prior_orders long, max_order_number long, avg_order_size double, "
    "avg_reorder_ratio double, has_capped_order long, is_train_user boolean"
)
# Made-up users: one per segment, a user without prior orders, NULL averages, and a tie at a half.
USERS = [
    (1, 2, 3, 5.5, 0.125, 0, True),
    (2, 3, 4, 6.0, 0.124, 1, False),
    (3, 5, 6, None, None, 1, False),
    (4, 12, 13, 10.0, 0.5, 0, True),
    (5, 25, 26, 9.9, 0.9, 1, False),
    (6, 0, 1, None, None, 0, True),
]


def segments(df):
    return normalized(reports.user_segment_reorder(df).collect())


def test_view_matches_report_and_follows_rebuilds_in_every_session(spark, tmp_path):
    ensure_namespace(spark, "publish_test")
    first, second = spark.createDataFrame(USERS, SCHEMA), spark.createDataFrame(USERS[:2], SCHEMA)
    publish_table(first, "publish_test", "dim_users", str(tmp_path))
    view = publish.publish_segment_report(spark, "publish_test")
    other = spark.newSession().table(f"publish_test.{publish.VIEW_NAME}")
    assert normalized(view.collect()) == normalized(other.collect()) == segments(first)

    publish_table(second, "publish_test", "dim_users", str(tmp_path))
    for session in (spark, other.sparkSession):
        again = session.table(f"publish_test.{publish.VIEW_NAME}").collect()
        assert normalized(again) == segments(second) and [r.user_count for r in again] == [2]
    assert normalized(other.collect()) == segments(first)  # a query that began before the rebuild


def test_enriched_lines_are_stored_without_sorting(spark, tmp_path):
    # One folder per label would make Spark sort all lines before it writes them.
    joined = build_marts(make_sources(spark), str(tmp_path), ("dim_products",)).joined
    assert {f.split("/")[-2] for f in joined.inputFiles()} == {"int_order_products_joined"}
    assert {r["source_label"] for r in joined.select("source_label").collect()} == {"prior", "train"}
