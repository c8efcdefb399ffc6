"""From raw documents to packed training sequences, in stages that each store what they keep.

A stage takes the session, the documents that the stage before kept, and the folder of the tables, and returns
documents with their columns as they were; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outpost.llm import language, mixing, near_duplicates, packing, quality
from outpost.llm.tokens import tokenizer_file
from outpost.session import scratch_path

#: Documents below these are rejected: the quality score, and how familiar a text is against one in a learned language.
QUALITY, FAMILIAR = 0.5, 0.5


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Those that the quality classifier, learned from the folder's labels, doesn't reject."""
    trees = quality.learn(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.with_quality(docs, trees, "_quality").where(F.col("_quality") >= QUALITY).select(*docs.columns)


def documents_in_a_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Those whose text is in one of the languages that documents name; all if none names one.

    The others have no letters, or are mostly made of runs of letters that these languages don't have.
    """
    languages = language.learn(docs)
    if not languages.names:
        return docs
    told = language.with_language(docs, languages, "_language", "_share", "_familiar")
    return told.where((F.col("_language") != language.NO_LANGUAGE) & (F.col("_familiar") >= FAMILIAR)).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of copies; a row that repeats an id goes, too."""
    first = near_duplicates.near_duplicates(docs).where("doc_id = class_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns)


def mixed_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources uses them, to the nearest whole time."""
    uses = mixing.mix_documents(docs).where("size > 0").select("doc_id", F.round(F.col("taken") / F.col("size")).cast("int").alias("_uses"))
    return docs.join(uses.where("_uses > 0"), "doc_id").withColumn("_use", F.explode(F.sequence(F.lit(1), F.col("_uses")))).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Spans of the documents' tokens with their place in sequences of 2048."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality classifier", good_documents),
    ("language ID", documents_in_a_language),
    ("MinHash near-dedup", without_near_duplicates),
    ("mixing sources to target weights", mixed_to_weights),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed pieces of the ``documents`` under ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(out := scratch_path(spark, "pipeline"))
        docs = spark.read.parquet(out)
    return docs
