"""How many partitions a shuffle needs for its rows to fit the memory of one task."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_PARTITION = 1_000_000


def partitions_for(*tables: DataFrame) -> int:
    """Partitions that hold about ``ROWS_PER_PARTITION`` rows of ``tables`` together; the session's setting at least.

    The session's number of shuffle partitions is fixed, so sorts and aggregates
    over a growing table need ever more memory in each task.  Counts the rows of
    ``tables``, which is cheap for tables as stored.
    """
    setting = int(tables[0].sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(setting, -(-sum(t.count() for t in tables) // ROWS_PER_PARTITION))
