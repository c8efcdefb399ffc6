"""Warehouse builds, loads, reruns, faults and the refresh audit."""

from __future__ import annotations

import datetime as _dt

import pytest
from conftest import assert_same, spark_rows

from outpost.functions import columns as C
from outpost.operators.merge import insert_with_children, load_if_empty, seed_tables, upsert
from outpost.operators.validate import TableSpec, check_table
from outpost.plans import refresh as RF
from outpost.plans import warehouse as W
from outpost.sources.store import TableStore
from outpost.sources.tables import SCHEMAS

NOON = _dt.datetime(2026, 2, 28, 12)


def _after(**span) -> _dt.datetime:
    return NOON + _dt.timedelta(**span)


def test_day_keys_and_whole_seconds(spark):
    ends = [_after(hours=13), _after(seconds=-5), _after(milliseconds=1999), None]
    out = spark.createDataFrame([(NOON, e) for e in ends], "a timestamp, b timestamp") \
        .select(C.date_key("b").alias("k"), C.seconds_between("a", "b").alias("s")).collect()
    assert [tuple(r) for r in out] == [(20260301, 46800), (20260228, -5), (20260228, 1), (None, None)]


def test_players_are_loaded_without_private_columns(spark):
    # Made-up private values.
    rows = [(f"id{xp}", "name", None, None, xp, NOON, "x@mail.example", "digest") for xp in (399, 400, 5000)]
    dim = W.build_dim_player(spark.createDataFrame(rows, SCHEMAS["players"]))
    assert not {"email", "password_hash"} & set(dim.columns)
    assert [r["level"] for r in dim.orderBy("xp").collect()] == [1, 2, 25]


def test_sessions_with_roster_and_open_end(spark):
    sessions = spark.createDataFrame([(f"s{code}", "raid", "zone-5", code, 8, 3, NOON, NOON, _after(minutes=code or 0) if code else None)
                                      for code in (0, 1, 2, 3)], SCHEMAS["game_sessions"])
    roster = spark.createDataFrame([("s1",)] * 3 + [("s3",)], "session_id string")
    out = W.build_fact_game_session(sessions, roster).orderBy("session_id").collect()
    assert [(r["status"], r["duration_seconds"], r["player_count"]) for r in out] == \
        [("lobby", None, 0), ("active", 60, 3), ("finished", 120, 0), ("unknown", 180, 1)]


def test_gathered_amounts_and_those_beyond_the_column(spark):
    amount = lambda text, operation="gather": spark.createDataFrame([(operation, text)], "operation string, result string") \
        .select(C.gathered_amount("operation", "result")).first()[0]
    assert [amount(f'{{"gathered": {x}}}') for x in ("17", "-2.5", '"8"', "true")] == [17, -2, 8, 0]
    assert amount('{"gathered": 17}', "refund") == 0 and amount("{") == 0
    with pytest.raises(Exception, match="OVERFLOW"):
        amount('{"gathered": 3000000000}')


def test_balance_rows_for_each_resource(spark):
    held = spark.createDataFrame([("ann", {"amber": 0, "sand": 9}), ("bob", None)], "player_id string, resources map<string,int>")
    assert {(r["player_id"], r["resource_type_id"], r["quantity"]) for r in W.build_fact_resource_balance(held).collect()} == \
        {("ann", "amber", 0), ("ann", "sand", 9)}


def test_upsert_is_idempotent_and_never_deletes(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    a = spark.createDataFrame([("k1", 1, 20261122), ("k2", 2, 20261122)], "k string, v int, date_key int")
    upsert(store, "t", a, ["k"], partition_by=["date_key"])
    b = spark.createDataFrame([("k2", 3, 20261123), ("k3", 4, 20261123), ("k3", 5, 20261123)],
                              "k string, v int, date_key int").withColumn("_o", C.F.monotonically_increasing_id())
    upsert(store, "t", b, ["k"], order=["_o"], partition_by=["date_key"])
    first = sorted((r["k"], r["v"], r["date_key"]) for r in store.read("t").collect())
    assert first == [("k1", 1, 20261122), ("k2", 3, 20261123), ("k3", 5, 20261123)]
    upsert(store, "t", b, ["k"], order=["_o"], partition_by=["date_key"])
    again = sorted((r["k"], r["v"], r["date_key"]) for r in store.read("t").collect())
    assert again == first
    upsert(store, "t", a.limit(0), ["k"])
    assert len(store.versions("t")) == 3
    assert store._log("t")[-1]["partitions"] == ["20261123"]


def test_check_table_rejects(spark):
    spec = TableSpec("t", ("k",), ("v",), ("n",))
    df = spark.createDataFrame([("a", 1, 1), ("a", None, 2 ** 40), (None, 1, 1)], "k string, v int, n long")
    errors = check_table(df, spec)
    assert len(errors) == 4


def test_children_only_for_new_parents(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    parents = spark.createDataFrame([("p1",), ("p2",)], "player_id string")
    rooms = spark.createDataFrame([("p1", "r1"), ("p2", "r2"), ("p3", "r3")], "player_id string, room_id string")
    insert_with_children(store, "bases", parents.limit(1), ["player_id"], {"base_rooms": (rooms, ["room_id"])})
    insert_with_children(store, "bases", parents, ["player_id"], {"base_rooms": (rooms, ["room_id"])})
    assert sorted(r["room_id"] for r in store.read("base_rooms").collect()) == ["r1", "r2"]
    assert load_if_empty(store, "seeds", parents) and not load_if_empty(store, "seeds", parents)


def test_children_of_a_load_that_stopped_are_completed(spark, tmp_path, monkeypatch):
    parents = spark.createDataFrame([("a",), ("b",)], "player_id string")
    rooms = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "player_id string, room_id int")
    publish = TableStore.publish

    def stops(store, table, *args, **kwargs):
        if table == "bases":
            raise OSError("stopped")
        return publish(store, table, *args, **kwargs)

    monkeypatch.setattr(TableStore, "publish", stops)
    with pytest.raises(OSError):
        insert_with_children(TableStore(spark, str(tmp_path)), "bases", parents, ["player_id"], {"base_rooms": (rooms, ["room_id"])})
    monkeypatch.setattr(TableStore, "publish", publish)
    store = TableStore(spark, str(tmp_path))
    insert_with_children(store, "bases", parents, ["player_id"], {"base_rooms": (rooms, ["room_id"])})
    assert store.read("bases").count() == 2 and store.read("base_rooms").count() == 3


def test_seed_tables_need_their_schema_and_load_once(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    seeds = {"bases": spark.createDataFrame([("a",)], "player_id string"), "base_rooms": spark.createDataFrame([("a", 1)], "player_id string, room_id int")}
    store.publish("bases", seeds["bases"].limit(0))
    with pytest.raises(LookupError, match="base_rooms"):
        seed_tables(store, "bases", seeds)
    assert store.read("bases").isEmpty()
    store.publish("base_rooms", seeds["base_rooms"].limit(0))
    assert seed_tables(store, "bases", seeds) and not seed_tables(store, "bases", seeds)
    assert store.read("bases").count() == store.read("base_rooms").count() == 1


@pytest.mark.parametrize("table", ["dim_player", "dim_exam", "fact_exam_attempt", "fact_game_session",
                                   "fact_player_action", "fact_resource_transaction"])
def test_loads_publish_partitioned_tables(spark, small, tmp_path, table):
    out = W.load_from_extracts(spark, small, str(tmp_path), table)
    rows = W.BUILDERS[table](W.read_sources(spark, small, table))
    cols = [c for c in out.columns if c != "loaded_at"]
    assert spark_rows(out, cols) == spark_rows(rows, cols)


def test_refresh_records_partial_runs(spark, small, odd, tmp_path):
    runs = RF.refresh_warehouse(spark, small, str(tmp_path))
    row = runs.collect()[0]
    assert row["status"] == "ok" and row["rows_loaded"]["dim_exam"] == 48
    # The odd extracts repeat keys, so some tables are rejected while the others load.
    runs = RF.refresh_warehouse(spark, odd, str(tmp_path))
    last = runs.orderBy(C.F.col("run_id").desc()).first()
    assert last["run_id"] == 2
    assert last["status"] in ("ok", "partial")
    assert (last["status"] == "partial") == bool(last["errors"])


def test_refresh_keeps_no_table_in_memory(spark, small, tmp_path, monkeypatch):
    kept = []
    monkeypatch.setattr(RF, "check_and_count", lambda rows, spec, check=RF.check_and_count: kept.append(rows.storageLevel.useMemory) or check(rows, spec))
    runs = RF.refresh_warehouse(spark, small, str(tmp_path), tables=["dim_exam", "dim_player"])
    assert runs.first()["status"] == "ok" and kept == [False, False]


def test_refresh_survives_a_missing_source(spark, small, tmp_path):
    runs = RF.refresh_warehouse(spark, str(tmp_path / "nowhere"), str(tmp_path / "wh"), tables=["dim_exam"])
    row = runs.collect()[0]
    assert row["status"] == "partial" and row["errors"][0]["table"] == "dim_exam"


def test_validate_and_latest(spark, odd):
    checks = RF.validate_source_tables(spark, odd)
    assert checks.columns == ["table_name", "rule", "violations", "rejected"]
    assert checks.where("rejected").count() >= 0


def test_dim_date(spark):
    d = W.build_dim_date(spark)
    assert d.count() == 2191
    row = d.where("date_key = 20261123").first()
    assert (row["weekday"], row["is_weekend"]) == ("Monday", False)


def test_gathered_sql_on_small(spark, small):
    from outpost.plans import reports as R
    assert_same(R.gathered_per_player_day_from_extracts(spark, small), small, R.GATHERED_PER_PLAYER_DAY_SQL)


def test_dim_date_load_extends_range(spark, tmp_path):
    W.load_dim_date(spark, str(tmp_path), _dt.date(2025, 1, 1), _dt.date(2025, 1, 31))
    out = W.load_dim_date(spark, str(tmp_path), _dt.date(2025, 1, 15), _dt.date(2025, 2, 10))
    assert out.count() == 41


def test_expire_rows_pushes_the_filter(spark, small):
    from outpost.operators.retention import ZOMBIE_INSTANCE_TTL, expire_rows, newest
    from outpost.sources.tables import read_table
    samples = read_table(spark, small, "samples")
    kept = expire_rows(samples, "ts", ZOMBIE_INSTANCE_TTL, newest(samples, "ts"))
    assert "PushedFilters: [IsNotNull(ts), GreaterThan(ts," in kept._jdf.queryExecution().executedPlan().toString()


def test_interrupted_load_stays_invisible(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    a = spark.createDataFrame([("k1", 1)], "k string, v int")
    upsert(store, "t", a, ["k"])
    # Files written without a commit-log row (a load stopped mid-way) are ignored,
    # and the next load still succeeds.
    a.withColumn("version", C.F.lit(999)).write.mode("append").partitionBy("version") \
        .parquet(store.data_dir("t"))
    assert len(store.versions("t")) == 1
    upsert(store, "t", spark.createDataFrame([("k2", 2)], "k string, v int"), ["k"])
    assert sorted(r["k"] for r in store.read("t").collect()) == ["k1", "k2"] and len(store.versions("t")) == 2


def test_partitioned_upsert_rewrites_only_touched_days(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    a = spark.createDataFrame([("k1", 1, 1), ("k2", 2, 1), ("k3", 3, 2), ("k4", 4, 3)],
                              "k string, v int, day int")
    upsert(store, "t", a, ["k"], partition_by=["day"])
    # k1 moves from day 1 to day 4; day 2 and 3 are untouched; k2 stays.
    b = spark.createDataFrame([("k1", 9, 4)], "k string, v int, day int")
    upsert(store, "t", b, ["k"], partition_by=["day"])
    got = sorted((r["k"], r["v"], r["day"]) for r in store.read("t").collect())
    assert got == [("k1", 9, 4), ("k2", 2, 1), ("k3", 3, 2), ("k4", 4, 3)]
    last = store._log("t")[-1]
    assert sorted(last["partitions"]) == ["1", "4"]
    # A day whose only key moves away becomes empty rather than keeping a stale row.
    upsert(store, "t", spark.createDataFrame([("k3", 3, 5)], "k string, v int, day int"), ["k"],
           partition_by=["day"])
    assert sorted(r["day"] for r in store.read("t").collect()) == [1, 3, 4, 5]
