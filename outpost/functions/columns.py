"""Column expressions shared by the warehouse builds and the reports.

All of these are built-in Catalyst expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Integer codes of the player service's enums and their names.
SESSION_STATUS = {0: "lobby", 1: "active", 2: "finished"}
ACTION_TYPE = {0: "chop", 1: "scavenge", 2: "clear", 3: "barricade", 4: "repair", 5: "upgrade"}
ACTION_STATUS = {0: "in_progress", 1: "completed", 2: "cancelled", 3: "completing"}

UNKNOWN = "unknown"
XP_PER_LEVEL = 200


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(value: Column | str) -> Column:
    """UTC day of a date or timestamp as the integer YYYYMMDD; null stays null."""
    v = _col(value)
    return (F.year(v) * 10000 + F.month(v) * 100 + F.dayofmonth(v)).cast("int")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero.

    Works on microseconds so sub-second and negative spans truncate exactly;
    null when either side is null.
    """
    micros = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return F.when(micros >= 0, F.floor(micros / F.lit(1_000_000))) \
        .otherwise(-F.floor(-micros / F.lit(1_000_000))).cast("int")


def decode_enum(code: Column | str, mapping: dict[int, str]) -> Column:
    """Name of an integer code; any other code, null included, is 'unknown'."""
    c = _col(code)
    expr = F.when(c.isNull(), F.lit(UNKNOWN))
    for k, name in mapping.items():
        expr = expr.when(c == F.lit(k), F.lit(name))
    return expr.otherwise(F.lit(UNKNOWN))


def player_level(xp: Column | str) -> Column:
    """Level for an XP total: max(1, floor(xp / 200)), so 0 to 399 XP is level 1."""
    return F.greatest(F.lit(1), F.floor(_col(xp) / F.lit(XP_PER_LEVEL)).cast("int")).cast("int")


def status_flag(status: Column | str, value: str) -> Column:
    """True exactly when ``status`` equals ``value``; false on null."""
    return _col(status).eqNullSafe(F.lit(value))


def json_length(array_text: Column | str) -> Column:
    """Element count of a JSON array held as text; null or unparsable gives 0."""
    return F.coalesce(F.json_array_length(_col(array_text)), F.lit(0)).cast("int")


def gathered_amount(operation: Column | str, result: Column | str) -> Column:
    """``result.gathered`` truncated toward zero, only for the 'gather' operation.

    Any other operation (case-sensitive), a null result, a missing or null key
    or a non-numeric value gives 0. An amount beyond 32 bits is an error, which rejects the load.
    """
    raw = F.get_json_object(_col(result), "$.gathered")
    value = F.coalesce(_trunc_text(raw), F.lit(0))
    return F.when(_col(operation).eqNullSafe(F.lit("gather")), value).otherwise(F.lit(0)).cast("int")


def _trunc_text(text: Column) -> Column:
    """A numeric string truncated toward zero; null when not a number."""
    d = text.try_cast("double")
    return F.when(d >= 0, F.floor(d)).otherwise(F.ceil(d)).try_cast("bigint")


def empty_to(value: Column | str, default: str) -> Column:
    """Null or empty text becomes ``default``."""
    v = _col(value)
    return F.when(v.isNull() | (v == F.lit("")), F.lit(default)).otherwise(v)


def fill_defaults(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Replace nulls (and empty strings for text defaults) with column defaults."""
    out = df
    for name, default in defaults.items():
        if isinstance(default, str):
            out = out.withColumn(name, empty_to(name, default))
        else:
            out = out.withColumn(name, F.coalesce(F.col(name), F.lit(default)))
    return out


def project_public(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Select and rename an allow-list of columns; everything else is pruned."""
    return df.select(*[F.col(src).alias(dst) for dst, src in columns.items()])


def explode_map(df: DataFrame, column: str, key: str = "key", value: str = "value") -> DataFrame:
    """One row per map entry; an empty or null map gives no rows."""
    rest = [c for c in df.columns if c != column]
    return df.select(*rest, F.explode(F.col(column)).alias(key, value))


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp (sessions run in UTC)."""
    return F.to_date(_col(ts))


def round_half_up(value: Column | str, scale: int = 0) -> Column:
    """Decimal half-up rounding, independent of the input's floating type."""
    return F.round(_col(value).cast("decimal(38,10)"), scale)
