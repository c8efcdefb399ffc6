"""Table checks before a load: required columns, 32-bit range and key uniqueness.

One bad row rejects the whole table for the run. The checks run as a single
aggregate pass plus one grouped count for the keys; only a handful of numbers
come back to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INT32_MIN = -(2 ** 31)
INT32_MAX = 2 ** 31 - 1


@dataclass(frozen=True)
class TableSpec:
    """What a warehouse table requires of the rows loaded into it."""

    name: str
    keys: tuple[str, ...]
    required: tuple[str, ...] = ()
    int32: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    extra: dict = field(default_factory=dict)


def check_table(df: DataFrame, spec: TableSpec) -> list[str]:
    """Return the rule violations of ``df`` under ``spec`` (empty when it passes)."""
    return check_and_count(df, spec)[0]


def check_and_count(df: DataFrame, spec: TableSpec) -> tuple[list[str], int]:
    """The rule violations of ``df`` and its row count, from one aggregation job.

    Rows are grouped by the key (one shuffle, combined on the map side); the
    per-key counts then give the duplicate keys, and per-key sums of the null
    and range violations give the column checks.
    """
    required = tuple(dict.fromkeys((*spec.keys, *spec.required)))
    per_key = [F.count(F.lit(1)).alias("n__")]
    per_key += [F.count_if(F.col(c).isNull()).alias(f"null__{c}") for c in required]
    per_key += [F.count_if(F.col(c).isNotNull() & ((F.col(c) < F.lit(INT32_MIN)) | (F.col(c) > F.lit(INT32_MAX))))
                .alias(f"range__{c}") for c in spec.int32]
    grouped = df.groupBy(*spec.keys).agg(*per_key) if spec.keys else df.agg(*per_key)
    totals = [F.sum("n__").alias("rows__"), F.count_if(F.col("n__") > 1).alias("dup__")]
    totals += [F.sum(f"null__{c}").alias(f"null__{c}") for c in required]
    totals += [F.sum(f"range__{c}").alias(f"range__{c}") for c in spec.int32]
    row = grouped.agg(*totals).first()
    errors: list[str] = []
    for c in required:
        n = row[f"null__{c}"]
        if n:
            errors.append(f"{spec.name}: {n} rows with null {c}")
    for c in spec.int32:
        n = row[f"range__{c}"]
        if n:
            errors.append(f"{spec.name}: {n} rows with {c} outside the 32-bit range")
    if spec.keys and row["dup__"]:
        errors.append(f"{spec.name}: {row['dup__']} duplicate keys on ({', '.join(spec.keys)})")
    return errors, int(row["rows__"] or 0)


def check_summary(df: DataFrame, spec: TableSpec) -> DataFrame:
    """The checks of ``spec`` as a one-row-per-rule DataFrame (rule, violations)."""
    required = tuple(dict.fromkeys((*spec.keys, *spec.required)))
    exprs = [F.struct(F.lit(f"not_null:{c}").alias("rule"),
                      F.count_if(F.col(c).isNull()).alias("violations")) for c in required]
    exprs += [F.struct(F.lit(f"int32:{c}").alias("rule"),
                       F.count_if((F.col(c) < F.lit(INT32_MIN)) | (F.col(c) > F.lit(INT32_MAX)))
                       .alias("violations")) for c in spec.int32]
    per_rule = df.agg(F.array(*exprs).alias("r")).select(F.explode("r").alias("r")).select("r.*") \
        if exprs else None
    dup = (df.groupBy(*spec.keys).count().where(F.col("count") > 1)
           .agg(F.count(F.lit(1)).alias("violations"))
           .select(F.lit("unique:" + ",".join(spec.keys)).alias("rule"), "violations"))
    out = dup if per_rule is None else per_rule.unionByName(dup)
    return out.select(F.lit(spec.name).alias("table_name"), "rule", "violations")
