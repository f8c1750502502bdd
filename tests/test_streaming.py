"""Stream jobs resume after a stop: feeding files in two runs gives the one-run result."""

import datetime as dt
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from cartwise import jobs
from cartwise.sources.tables import SCHEMAS, read_table


def _land(folder, table, lo, hi, part):
    ids = table.column("event_id")
    mask = pc.and_(pc.greater_equal(ids, lo), pc.less(ids, hi))
    pq.write_table(table.filter(mask), f"{folder}/feed-{part:03d}.parquet")


@pytest.fixture()
def split_feed(data_root):
    table = pq.read_table(f"{data_root}/sf0.001/order_feed.parquet").sort_by("event_id")
    ids = table.column("event_id").to_pylist()
    cuts = [ids[0], ids[len(ids) // 4], ids[len(ids) // 2], ids[3 * len(ids) // 4], ids[-1] + 1]
    return table, cuts


def plain_bursts(events):
    """Sort each user's events and cut where more than a day lies between two."""
    by_user, found = {}, set()
    for e in sorted((e for e in events if e["received_at"] - e["placed_at"] <= dt.timedelta(hours=48)), key=lambda e: e["placed_at"]):
        runs = by_user.setdefault(e["user_id"], [])
        if not runs or e["placed_at"] - runs[-1][-1]["placed_at"] > dt.timedelta(hours=24):
            runs.append([])
        runs[-1].append(e)
    for user, runs in by_user.items():
        found |= {(user, r[0]["placed_at"], r[-1]["placed_at"], len({e["order_id"] for e in r})) for r in runs if len({e["order_id"] for e in r}) > 1}
    return found


def plain_absences(events):
    end = max(e["received_at"] for e in events)
    users = {}
    for e in events:
        if e["received_at"] - e["placed_at"] <= dt.timedelta(hours=48):
            orders = users.setdefault(e["user_id"], {})
            orders[e["order_id"]] = min(e["placed_at"], orders.get(e["order_id"], e["placed_at"]))
    found = set()
    for user, orders in users.items():
        placed = sorted((at, order) for order, at in orders.items())
        for i, (at, order) in enumerate(placed[1:], 1):
            micros = (at - placed[0][0]) // dt.timedelta(microseconds=1)
            overdue = at + dt.timedelta(microseconds=2 * micros // i)
            back = i + 1 < len(placed) and placed[i + 1][0] <= overdue
            if not back and overdue + dt.timedelta(hours=48) < end:
                found.add((user, order, at, overdue))
    return found


@pytest.fixture()
def feed_in_parts(spark, tmp_path):
    """A source folder whose feed is a folder of two files: made-up orders, one delivered twice, one too late."""
    at, day = dt.datetime(2024, 5, 1), dt.timedelta(days=1)
    rows = [(1, 1, 1, at, at, "app"), (2, 2, 1, at + day, at + day, "web"), (3, 1, 1, at, at + day, "app"), (4, 3, 2, at, at + 3 * day, None)]
    spark.createDataFrame(rows, SCHEMAS["order_feed"]).repartition(2).write.parquet(str(tmp_path / "order_feed.parquet"))
    return str(tmp_path), at, day


def test_late_report_reads_a_feed_in_parts(spark, feed_in_parts):
    folder, at, day = feed_in_parts
    got = jobs.stream_late_order_report(spark, folder).collect()
    assert [tuple(r) for r in got] == [(4, 3, at, at + 3 * day, 3 * 86_400)]


def test_ingest_reads_a_feed_in_parts(spark, feed_in_parts):
    folder, at, day = feed_in_parts
    got = jobs.stream_order_feed_ingest(spark, folder).collect()
    assert sorted(tuple(r) for r in got) == [
        (1, 1, 1, at, at, "app"), (2, 2, 1, at + day, at + day, "web"), (4, 3, 2, at, at + 3 * day, None),
    ]


def test_user_activity_reads_a_feed_in_parts(spark, feed_in_parts):
    folder, at, day = feed_in_parts
    got = jobs.stream_user_activity_state(spark, folder).collect()
    assert sorted(tuple(r) for r in got) == [(1, 2, at, at + day), (2, 1, at, at)]
