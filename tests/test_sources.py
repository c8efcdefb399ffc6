"""Relational reads through an in-process (embedded, in-memory) Derby database, and extract reads."""

from __future__ import annotations

import pytest

from outpost.sources.relational import scan_relational
from outpost.sources.tables import read_table

DRIVER = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def test_partitioned_read_and_fallback(spark):
    url = "jdbc:derby:memory:outpost_players;create=true"
    rows = spark.range(1, 1001).selectExpr("CAST(id AS INT) AS id", "CONCAT('u', id) AS username")
    rows.write.format("jdbc").option("url", url).option("dbtable", "players").options(**DRIVER) \
        .mode("overwrite").save()
    dead = "jdbc:derby:memory:outpost_missing"  # no create: this node does not answer
    df = scan_relational(spark, [dead, url], "players", DRIVER, partition_column="id", lower_bound=1,
                         upper_bound=1000, num_partitions=4)
    assert df.rdd.getNumPartitions() == 4
    assert df.count() == 1000
    # Spark creates quoted lower-case column names, which Derby then matches only when quoted.
    q = scan_relational(spark, [url], 'SELECT "id" FROM players WHERE "id" <= 10', DRIVER)
    assert q.count() == 10
    with pytest.raises(ConnectionError):
        scan_relational(spark, [dead], "players", DRIVER)


def test_private_columns_stay_out_of_the_scan(spark, small):
    df = read_table(spark, small, "players")
    assert "email" not in df.columns and "password_hash" not in df.columns
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "email" not in plan and "password_hash" not in plan
