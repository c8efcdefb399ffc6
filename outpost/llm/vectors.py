"""Links between vectors that point almost the same way, found through a product-quantised index.

Vectors lie in inverted lists by their nearest coarse centroid, with the rest coded by its nearest codeword in
each of several subspaces. A vector is compared with the lists of its nearest centroids: tables of its products
with all codewords give an estimate for every vector of a list, which is off by no more than the length of
what the code leaves out. Pairs that can reach the threshold get their exact cosine.

Equal vectors are one entry with a weight, long lists are split into blocks, and a block reports a count
and a link to the smallest vector of its group for each vector, not the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outpost.llm.components import connected
from outpost.session import reliable_checkpoint, ship_package

COSINE = 0.95
#: The index is fitted on this many vectors at most, drawn by a hash of their ids, and holds all.
FITTED = 32_768
IN_LIST = 256
MOST_LISTS = 4096
PROBES = 8
SUBSPACES = 8
CODEWORDS = 64
BLOCK = 2048


def _centres(x: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """k-means from evenly spaced rows; a centre that loses all rows stays."""
    centres = x[np.linspace(0, len(x) - 1, k).astype(int)].copy()
    for _ in range(rounds):
        own = _nearest(x, centres)
        n = np.bincount(own, minlength=k)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, x)
        centres[n > 0] = sums[n > 0] / n[n > 0, None]
    return centres


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (x @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)


class Index:
    """Coarse centroids and codebooks for unit vectors."""

    def __init__(self, sample: np.ndarray, vectors: int):
        k = int(np.clip(vectors // IN_LIST, 1, min(MOST_LISTS, len(sample))))
        self.centroids = _centres(sample, k)
        rest = sample - self.centroids[_nearest(sample, self.centroids)]
        self.cuts = np.linspace(0, sample.shape[1], min(SUBSPACES, sample.shape[1]) + 1).astype(int)
        self.books = [_centres(rest[:, a:b], min(CODEWORDS, len(rest))) for a, b in zip(self.cuts, self.cuts[1:])]

    def add(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The lists to search for each vector, its own first; its codes; the length of what they leave out."""
        near = x @ self.centroids.T - (self.centroids**2).sum(axis=1) / 2
        probes = np.argsort(-near, axis=1, kind="stable")[:, :PROBES]
        rest = x - self.centroids[probes[:, 0]]
        codes = np.stack([_nearest(rest[:, a:b], book) for a, b, book in zip(self.cuts, self.cuts[1:], self.books)], axis=1)
        for i, (a, b, book) in enumerate(zip(self.cuts, self.cuts[1:], self.books)):
            rest[:, a:b] -= book[codes[:, i]]
        return probes, codes.astype(np.uint8), np.sqrt((rest**2).sum(axis=1))

    def estimates(self, x: np.ndarray, number: int, codes: np.ndarray) -> np.ndarray:
        """Products of each of ``x`` with each coded vector of list ``number``, by table look-up."""
        out = np.repeat((x @ self.centroids[number])[:, None], len(codes), axis=1)
        for i, (a, b, book) in enumerate(zip(self.cuts, self.cuts[1:], self.books)):
            out += (x[:, a:b] @ book.T)[:, codes[:, i]]
        return out


def _matrix(column: pa.Array | pa.ChunkedArray, kind: type) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().astype(kind).reshape(len(column), -1)


def _units(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    x = _matrix(column, np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x**2).sum(axis=1, keepdims=True))


def _smallest(a: np.ndarray, b: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """The smallest label that each row reaches over the links a-b."""
    while True:
        before = labels.copy()
        np.minimum.at(labels, a, labels[b])
        np.minimum.at(labels, b, labels[a])
        if (labels == before).all():
            return labels


#: For each vector, links found with others and the smallest vector of a group that it is in.
FOUND = "entry long, links long, other long"


def _linked(entries: DataFrame, number_of_vectors: int, cosine: float) -> DataFrame:
    """Links between the distinct ``entries`` (embedding, entry, weight) of one size, by blocks of the lists."""
    spark = entries.sparkSession
    sample = entries.orderBy(F.xxhash64("entry")).limit(FITTED).select("embedding").toArrow()
    index = spark.sparkContext.broadcast(Index(_units(sample.column("embedding")), number_of_vectors))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                probes, codes, left = index.value.add(_units(batch.column("embedding")))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(probes.astype(np.int32))), pa.array([c.tobytes() for c in codes]), pa.array(left)],
                                                 names=[*batch.schema.names, "probes", "codes", "left_out"])

    indexed = reliable_checkpoint(entries.mapInArrow(add, "embedding array<double>, entry long, weight long, probes array<int>, codes binary, left_out double"))
    members = indexed.withColumn("list", F.col("probes")[0])
    queries = indexed.withColumn("list", F.explode("probes"))
    blocks = lambda n: F.ceil(n / F.lit(BLOCK)).cast("int")
    sizes = members.groupBy("list").agg(blocks(F.count("*")).alias("member_blocks")).join(queries.groupBy("list").agg(blocks(F.count("*")).alias("query_blocks")), "list")
    one = lambda n: F.array(F.pmod(F.xxhash64("entry"), F.col(n)).cast("int"))
    every = lambda n: F.sequence(F.lit(0), F.col(n) - 1)

    def dealt(side: DataFrame, asks: bool) -> DataFrame:
        known = side.join(F.broadcast(sizes), "list").withColumn("asks", F.lit(asks))
        known = known.withColumn("q", F.explode(one("query_blocks") if asks else every("query_blocks")))
        return known.withColumn("m", F.explode(every("member_blocks") if asks else one("member_blocks"))).drop("member_blocks", "query_blocks")

    def compare(block: pa.Table) -> pa.Table:
        asks = block.column("asks").to_numpy()
        query, member = block.filter(pa.array(asks)), block.filter(pa.array(~asks))
        number = block.column("list")[0].as_py()
        a, b = np.zeros(0, int), np.zeros(0, int)
        if len(query) and len(member):
            x, y = _units(query.column("embedding")), _units(member.column("embedding"))
            codes = np.frombuffer(b"".join(member.column("codes").to_pylist()), np.uint8).reshape(len(member), -1)
            able = index.value.estimates(x, number, codes) + member.column("left_out").to_numpy() >= cosine - 1e-9
            ids, others = query.column("entry").to_numpy(), member.column("entry").to_numpy()
            a, b = np.nonzero(able & (ids[:, None] != others))
            found = np.concatenate([np.einsum("ij,ij->i", x[a[i:i + 65536]], y[b[i:i + 65536]]) for i in range(0, len(a), 65536)] or [np.zeros(0)]) >= cosine
            a, b = a[found], b[found]
        if not len(a):
            return pa.table({"entry": pa.array([], pa.int64()), "links": pa.array([], pa.int64()), "other": pa.array([], pa.int64())})
        # A member that doesn't search the query's own list won't find this pair itself.
        home = _matrix(query.column("probes"), np.int64)[:, 0]
        alone = (_matrix(member.column("probes"), np.int64)[b] != home[a, None]).all(axis=1)
        links = np.append(np.bincount(a, member.column("weight").to_numpy()[b], len(query)), np.bincount(b[alone], query.column("weight").to_numpy()[a[alone]], len(member)))
        both = np.append(ids, others)
        least = _smallest(a, b + len(query), both.copy())
        said = np.unique(np.append(a, b + len(query)))
        return pa.table({"entry": both[said], "links": links[said].astype(np.int64), "other": least[said]})

    return reliable_checkpoint(dealt(queries, True).unionByName(dealt(members, False)).groupBy("list", "q", "m")
                                .applyInArrow(compare, FOUND))


def link_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of ``vectors`` (vec_id, an integer, and embedding).

    Vectors that are null or zero or hold a null or a number that isn't finite link with nothing. Vectors of different
    sizes don't link; each size has an index of its own. An empty table gives an empty result. Other columns aren't read.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    usable = F.col("embedding").isNotNull() & F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf")))) \
        & F.exists("embedding", lambda v: v != 0)
    distinct = reliable_checkpoint(rows.where(usable & F.col("vec_id").isNotNull()).groupBy("embedding").agg(F.min("vec_id").alias("entry"), F.count("*").alias("weight")))
    widths = distinct.groupBy(F.size("embedding").alias("width")).count().where("count > 1").orderBy("width").collect()
    found = spark.createDataFrame([], FOUND)
    for width in widths:
        found = found.unionByName(_linked(distinct.where(F.size("embedding") == width["width"]), width["count"], cosine))
    counts = found.groupBy("entry").agg(F.sum("links").alias("links"))
    groups = connected(found.select(F.col("entry").alias("a"), F.col("other").alias("b")))
    known = distinct.join(counts, "entry", "left").join(groups.withColumnRenamed("node", "entry"), "entry", "left") \
        .select("embedding", (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("links"), F.coalesce("component", "entry").alias("component"))
    return rows.join(known, "embedding", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")) \
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def vector_links(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of the ``embeddings`` under ``root``."""
    return link_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
