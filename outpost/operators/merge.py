"""Set-based loads: upsert, insert-if-absent, daily snapshots and parent/child seeds.

The row logic is plain DataFrame algebra (anti join plus union), so Catalyst
plans it as shuffled or broadcast joins. The table functions publish the
result through :class:`~outpost.sources.store.TableStore`; for a partitioned
table only the partitions a load touches are rewritten (the list of touched
partition values, bounded by the number of partitions, is the only thing
collected).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outpost.session import reliable_checkpoint
from outpost.sources.store import TableStore


def last_per_key(df: DataFrame, keys: list[str], order: list[str] | None) -> DataFrame:
    """One row per key: the one that sorts last by ``order`` (the last duplicate wins).

    An aggregate, not a window: partial aggregation collapses a hot key on the
    map side, so no task ever holds all rows of one key.
    """
    if not order:
        return df.dropDuplicates(keys)
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.dropDuplicates(keys)
    picked = F.max_by(F.struct(*[F.col(c) for c in rest]), F.struct(*[F.col(c) for c in order]))
    return df.groupBy(*keys).agg(picked.alias("_row")).select(*keys, "_row.*").select(*df.columns)


def first_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the one that sorts first by ``order``."""
    rest = [c for c in df.columns if c not in keys]
    picked = F.min_by(F.struct(*[F.col(c) for c in rest]), F.struct(*[F.col(c) for c in order]))
    return df.groupBy(*keys).agg(picked.alias("_row")).select(*keys, "_row.*").select(*df.columns)


def earliest_per_group(df: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """The first row of every group by ``order`` (for all groups at once, not one key)."""
    return first_per_key(df, group, order)


def with_every(left: DataFrame, catalogue: DataFrame, item_key: str) -> DataFrame:
    """Each row of ``left`` once for every ``item_key`` of ``catalogue``, which a subquery hands to the rows as an array."""
    items = catalogue.agg(F.array_sort(F.collect_set(item_key))).scalar()
    return left.withColumn("_items", items).withColumn(item_key, F.explode("_items")).drop("_items")


def backfill_missing(left: DataFrame, left_key: str, catalogue: DataFrame, item_key: str,
                     existing: DataFrame) -> DataFrame:
    """Every (left key, catalogue item) pair that ``existing`` lacks.

    The pairs already present are removed with an anti join on both keys, so
    rerunning against a target that holds the result adds nothing.
    """
    pairs = with_every(left.select(left_key), catalogue, item_key)
    return pairs.join(existing.select(left_key, item_key).distinct(), [left_key, item_key], "left_anti")


def merge_rows(target: DataFrame | None, src: DataFrame, keys: list[str]) -> DataFrame:
    """Type-1 merge: rows of ``src`` replace target rows with the same key; new keys are added.

    Target rows whose key is absent from ``src`` are kept unchanged; nothing
    is deleted.
    """
    if target is None:
        return src
    kept = target.join(src.select(*keys), on=keys, how="left_anti")
    return kept.unionByName(src, allowMissingColumns=True).select(*src.columns)


def rows_absent(target: DataFrame | None, src: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``src`` whose key the target does not hold yet."""
    if target is None:
        return src.dropDuplicates(keys)
    return src.dropDuplicates(keys).join(target.select(*keys), on=keys, how="left_anti")


def upsert(store: TableStore, table: str, src: DataFrame, keys: list[str],
           order: list[str] | None = None, loaded_at: _dt.datetime | None = None,
           partition_by: list[str] | None = None, known_rows: int | None = None,
           keys_unique: bool = False, partition_follows_key: bool = False) -> DataFrame:
    """Upsert ``src`` into ``table`` and return the rows submitted.

    Inserts new keys; on a match overwrites every supplied column and
    refreshes ``loaded_at`` whether or not anything changed. Never deletes.
    Within ``src`` the row that sorts last by ``order`` wins; helper columns
    whose names start with ``_`` may carry that order and are dropped before
    writing. An empty input publishes nothing; pass ``known_rows`` when the
    caller has already counted the input, to skip the emptiness probe, and
    ``keys_unique`` when a check has proven the key unique, to skip the
    de-duplication shuffle. If rows with one key always have one partition
    (``partition_follows_key``, or the partition is part of the key), only
    the partitions of the new rows are read.
    """
    stamp = loaded_at or _dt.datetime.now(_dt.timezone.utc)
    rows = src if keys_unique else last_per_key(src, keys, order)
    rows = rows.drop(*[c for c in rows.columns if c.startswith("_")])
    rows = rows.withColumn("loaded_at", F.lit(stamp).cast("timestamp"))
    if (known_rows == 0) if known_rows is not None else rows.isEmpty():
        return rows
    target = store.read(table)
    if partition_by and target is not None:
        part = partition_by[0]
        # Partitions to rewrite: those of the new rows, and those holding old rows of the same
        # keys (a key may change partition). Their number is bounded by the partitions, not rows.
        touched = rows.select(part)
        if not partition_follows_key and part not in keys:
            touched = touched.union(target.join(rows.select(*keys), on=keys, how="left_semi").select(part))
        affected = [r[0] for r in touched.distinct().collect()]
        kept = target.where(F.col(part).isin(affected)).join(rows.select(*keys), on=keys, how="left_anti")
        content = kept.unionByName(rows, allowMissingColumns=True).select(*rows.columns)
        store.publish(table, content, partition_by, cluster_by=keys, partitions=affected)
        return rows
    store.publish(table, merge_rows(target, rows, keys), partition_by, cluster_by=keys)
    return rows


def insert_if_absent(store: TableStore, table: str, src: DataFrame, keys: list[str],
                     partition_by: list[str] | None = None) -> DataFrame:
    """Add rows whose key is new; existing rows win. Returns the rows inserted."""
    target = store.read(table)
    # The rows are looked at, written and returned, but found once.
    new_rows = reliable_checkpoint(rows_absent(target, src, keys))
    if new_rows.isEmpty():
        return new_rows
    if partition_by and target is not None:
        part = partition_by[0]
        affected = [r[0] for r in new_rows.select(part).distinct().collect()]
        content = target.where(F.col(part).isin(affected)).unionByName(new_rows.select(*target.columns))
        store.publish(table, content, partition_by, cluster_by=keys, partitions=affected)
        return new_rows
    merged = new_rows if target is None else target.unionByName(new_rows.select(*target.columns))
    store.publish(table, merged, partition_by, cluster_by=keys)
    return new_rows


def snapshot_load(store: TableStore, table: str, src: DataFrame, keys: list[str],
                  as_of: _dt.date, day_column: str = "snapshot_date_key",
                  loaded_at: _dt.datetime | None = None) -> DataFrame:
    """Stamp rows with the run day and upsert them into that day's snapshot.

    Earlier days stay as they are, and a key that vanished since an earlier
    run of the same day also stays (a rerun upserts, it does not replace).
    """
    day_key = as_of.year * 10000 + as_of.month * 100 + as_of.day
    stamped = src.withColumn(day_column, F.lit(day_key).cast("int"))
    cols = [day_column] + [c for c in src.columns if c != day_column]
    return upsert(store, table, stamped.select(*cols), [day_column, *keys],
                  loaded_at=loaded_at, partition_by=[day_column])


def insert_with_children(store: TableStore, parent_table: str, parents: DataFrame,
                         parent_keys: list[str], children: dict[str, tuple[DataFrame, list[str]]]
                         ) -> dict[str, DataFrame]:
    """Insert absent parents, then the child rows of exactly those new parents.

    ``children`` maps a child table to (rows, child keys); each child row names
    its parent through the parent key columns. Children of parents that were
    already present are not touched, so a rerun adds nothing.
    """
    target = store.read(parent_table)
    new_parents = rows_absent(target, parents, parent_keys)
    # Cut the lineage (reliable checkpoint in the shared folder) so the set of
    # new parents is fixed before the parent table changes.
    new_parents = reliable_checkpoint(new_parents)
    out = {parent_table: new_parents}
    # Parents come last: after a stop in between they are still new, and a rerun adds what is missing.
    for child_table, (rows, child_keys) in children.items():
        fresh = rows.join(new_parents.select(*parent_keys), on=parent_keys, how="left_semi")
        out[child_table] = insert_if_absent(store, child_table, fresh, child_keys)
    if not new_parents.isEmpty():
        merged = new_parents if target is None else target.unionByName(new_parents.select(*target.columns))
        store.publish(parent_table, merged)
    return out


def load_if_empty(store: TableStore, table: str, rows: DataFrame,
                  partition_by: list[str] | None = None) -> bool:
    """Load ``rows`` only when ``table`` holds no rows; True when it loaded."""
    current = store.read(table)
    if current is not None and not current.isEmpty():
        return False
    store.publish(table, rows, partition_by)
    return True


def seed_tables(store: TableStore, main: str, tables: dict[str, DataFrame]) -> bool:
    """Load a set of seed tables only when its ``main`` table holds no rows; True when it loaded.

    All of them must have been created (published, if only without rows): one that is missing means that the service
    that owns them was never set up, and raises ``LookupError`` before anything is loaded. The main table is loaded
    last, so a load that stopped halfway is done again.
    """
    if missing := [t for t in (main, *tables) if not store.exists(t)]:
        raise LookupError(f"create these tables first: {', '.join(sorted(set(missing)))}")
    if not store.read(main).isEmpty():
        return False
    for table in sorted(tables, key=lambda t: t == main):
        store.publish(table, tables[table])
    return True
