"""Reading whole tables or queries from relational service databases over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def scan_relational(spark: SparkSession, urls: list[str], table_or_query: str, properties: dict | None = None,
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read a table (or a ``SELECT``) from the first reachable URL, standbys first.

    With a numeric ``partition_column`` and bounds the read is split into
    ``num_partitions`` parallel range queries; without them it is one query.
    The schema is resolved at the first URL that answers, so an unreachable
    node is skipped and the next one tried.
    """
    errors = []
    is_query = table_or_query.lstrip().lower().startswith("select")
    for url in urls:
        reader = spark.read.format("jdbc").option("url", url)
        for k, v in (properties or {}).items():
            reader = reader.option(k, v)
        reader = reader.option("query" if is_query else "dbtable", table_or_query)
        if partition_column and not is_query:
            reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower_bound)
                      .option("upperBound", upper_bound).option("numPartitions", num_partitions or 8))
        try:
            df = reader.load()
            _ = df.schema  # resolving the schema connects now, so a dead node falls through
            return df
        except Exception as exc:  # try the next node
            errors.append(f"{url}: {type(exc).__name__}")
    raise ConnectionError("no node answered: " + "; ".join(errors))
