"""Fingerprints of documents from all their terms but common ones (I-Match over many lexicons).

Terms that a great share of documents have say little about one of them. All others count, however rare they are:
a language or field with few documents has rare terms alone. A random draw deals the terms out over many small
lexicons; a document's terms in each are sorted and hashed together. Two documents are alike as far as these hashes
agree, so an edit changes a part of a fingerprint and leaves the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from outpost.operators.ordering import with_order_buckets
from outpost.session import reliable_checkpoint

#: Terms that a greater share of all documents has are common. There are no more than five times as many of them as a
#: document has terms on average, at any number of documents.
COMMON = 0.2
#: The first eight bits of a term name its lexicon.
LEXICONS = 256
HASHES = 1 << 16


def terms(text: Column) -> Column:
    """Hashes of the distinct words of ``text`` in lower case."""
    words = F.filter(F.array_distinct(F.split(F.lower(text), r"[^\p{L}\p{N}]+")), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def common_terms(documents: DataFrame, share: float = COMMON) -> DataFrame:
    """The hashes (term) of all words that several rows of ``documents``, and more than ``share`` of them, have."""
    most = max(1, share * documents.count())
    return documents.select(F.explode(terms(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("n")) \
        .where(F.col("n") > most).select("term")


def with_marks(documents: DataFrame, text: str, common: Column, name: str) -> DataFrame:
    """``documents`` with the number and a hash of each lexicon in which ``text`` has terms, as one integer each.

    Terms in ``common`` don't count. A text without others has a hash of all of it instead.
    """
    number = lambda t: F.shiftright(t, 56) + LEXICONS // 2
    # Sorted terms of one lexicon follow one another; each run of them starts where the number changes.
    starts = F.filter(F.transform("_kept", lambda t, i: F.when(~number(t).eqNullSafe(number(F.get("_kept", i - 1))), i)), lambda i: i.isNotNull())
    run = lambda i, k: F.slice("_kept", i + 1, F.coalesce(F.get("_starts", k + 1), F.size("_kept")) - i)
    marks = F.transform("_starts", lambda i, k: number(F.get("_kept", i)) * HASHES + F.pmod(F.xxhash64(run(i, k)), F.lit(HASHES)))
    return documents.withColumn("_kept", F.sort_array(F.array_except(terms(F.col(text)), common))).withColumn("_starts", starts) \
        .withColumn(name, F.when(F.size("_kept") == 0, F.array(F.xxhash64(text))).otherwise(marks)).drop("_kept", "_starts")


def written(marks: str) -> Column:
    """Six hexadecimal digits for each lexicon, or the sixteen of a whole text's hash."""
    digits = lambda m: F.when(m.between(0, LEXICONS * HASHES - 1), 6).otherwise(16)
    return F.array_join(F.transform(marks, lambda m: F.lpad(F.lower(F.hex(m)), digits(m), F.lit("0"))), "")


def likeness(a: str, b: str) -> Column:
    """The share of lexicons with equal hashes among those in which either text has terms."""
    used = F.array_union(*[F.transform(x, lambda m: F.floor(m / HASHES)) for x in (a, b)])
    return F.size(F.array_intersect(a, b)) / F.size(used)


def with_next(documents: DataFrame, columns: list[str]) -> DataFrame:
    """``documents`` with next_<column>: the values of the row before it by doc_id, and of the last row for the first.

    Rows are cut into ranges of doc_id; the last row of a range is also put before the next one, so that
    each range is ordered on its own. One doc_id for each range comes to the driver.
    """
    ranges = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucketed = with_order_buckets(documents, "doc_id", ranges)
    lasts = sorted((r["_bucket"], r["last"]) for r in bucketed.groupBy("_bucket").agg(F.max("doc_id").alias("last")).collect())
    after = {last: lasts[(i + 1) % len(lasts)][0] for i, (_, last) in enumerate(lasts)}
    halo = documents.sparkSession.createDataFrame(list(after.items()), "_last long, _into int")
    spread = bucketed.join(F.broadcast(halo), F.col("doc_id") == F.col("_last"), "left") \
        .withColumn("_copy", F.explode(F.when(F.col("_into").isNull(), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True))))) \
        .withColumn("_bucket", F.when(F.col("_copy"), F.col("_into")).otherwise(F.col("_bucket")))
    order = Window.partitionBy("_bucket").orderBy(F.desc("_copy"), "doc_id", *columns)
    return spread.select("*", *[F.lag(c).over(order).alias(f"next_{c}") for c in columns]).where(~F.col("_copy")) \
        .drop("_bucket", "_last", "_into", "_copy")


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Fingerprints of every row of ``documents`` and of an edited text, and how alike they are.

    The edited text has its last third replaced by the beginning of the next document in descending order of
    doc_id. Columns: doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next.
    Reads doc_id (an integer) and text alone. A null text is an empty one. A table of one row is its own next
    document; an empty table gives an empty result.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    common = reliable_checkpoint(common_terms(texts)).agg(F.sort_array(F.collect_list("term"))).scalar()
    marked = with_marks(texts, "text", common, "marks")
    n = F.length("text")
    third = F.floor(n / 3).cast("int")
    edited = with_next(marked, ["text", "marks"]).select(
        "doc_id", n.cast("long").alias("n_chars"), "marks", "next_marks",
        F.concat(F.substring("text", F.lit(1), n - third), F.substring("next_text", F.lit(1), third)).alias("edited"))
    return with_marks(edited, "edited", common, "edited_marks").select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), written("marks").alias("fingerprint"),
        written("edited_marks").alias("edited_fingerprint"), likeness("marks", "edited_marks").alias("near_edited"),
        likeness("marks", "next_marks").alias("near_next"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of the ``documents`` under ``root``."""
    return fingerprint_documents(spark.read.parquet(f"{root}/documents.parquet"))
