"""Near-duplicate vectors by cosine, found with product quantisation.

Vectors are unit length, so a cosine threshold is a distance. Each vector lies in the inverted
list of its nearest coarse centroid, as short codes of its residual. A query looks into the lists of the
nearest few centroids. There, distances to the codes come from small tables; since the error of each
code is stored with it, a vector is passed over only if it is surely too far. What remains is
compared exactly. The centroids come from a bounded sample; every vector is indexed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regimelens.llm.components import connected_components
from regimelens.session import run_folder

SAMPLE_FLOATS = 2_000_000
MAX_LISTS = 1024
CODES = 64
SUBSPACE = 8
BLOCK_ROWS = 2_000
# Lists that a query looks into. A pair is found when either vector meets the other.
PROBES = 8


@dataclass
class Codebook:
    """Coarse centroids and the codes of each subspace of the residuals."""

    centroids: np.ndarray
    parts: list[slice]
    codes: list[np.ndarray]

    def encode(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The list of each vector, its residual's codes, and how far they are from the residual."""
        home = _squares(x, self.centroids).argmin(axis=1)
        residual = x - self.centroids[home]
        chosen = np.stack([_squares(residual[:, p], c).argmin(axis=1) for p, c in zip(self.parts, self.codes)], axis=1)
        rest = residual - np.concatenate([c[chosen[:, m]] for m, c in enumerate(self.codes)], axis=1)
        return home, chosen.astype(np.uint8), np.linalg.norm(rest, axis=1)

    def nearest(self, x: np.ndarray, home: np.ndarray, count: int | None, reach: float) -> list[np.ndarray]:
        """The lists that each row looks into: the nearest ``count``, or all that may hold a vector within ``reach``."""
        far = _squares(x, self.centroids)
        if count is not None:
            return list(np.argpartition(far, min(count, far.shape[1]) - 1, axis=1)[:, :count])
        between = np.sqrt(_squares(self.centroids, self.centroids))[home]
        border = far - far[np.arange(len(x)), home][:, None] <= 2 * between * reach + 1e-9
        border[np.arange(len(x)), home] = True
        return [np.flatnonzero(row) for row in border]


def _squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.maximum((x * x).sum(axis=1)[:, None] - 2 * x @ y.T + (y * y).sum(axis=1), 0)


def _means(x: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """At most k centroids of the rows, by Lloyd's algorithm from evenly spaced rows."""
    centroids = np.unique(x[np.linspace(0, len(x) - 1, min(k, len(x))).astype(int)], axis=0)
    for _ in range(rounds):
        nearest = _squares(x, centroids).argmin(axis=1)
        counts = np.bincount(nearest, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, x)
        centroids = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centroids)
    return centroids


def fit_codebook(sample: np.ndarray, lists: int) -> Codebook:
    """Learns the index from unit vectors."""
    centroids = _means(sample, lists)
    residual = sample - centroids[_squares(sample, centroids).argmin(axis=1)]
    parts = [slice(a, min(a + SUBSPACE, sample.shape[1])) for a in range(0, sample.shape[1], SUBSPACE)]
    return Codebook(centroids, parts, [_means(residual[:, p], CODES) for p in parts])


def similar_vectors(vectors: DataFrame, threshold: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding",
                    label_col: str = "label", probes: int | None = PROBES, lists: int | None = None) -> DataFrame:
    """Per vector: id, n_links, component_id and kept.

    Vectors of equal label and dimension link when their cosine in double precision is at least
    ``threshold``. Null or zero vectors, null labels, and vectors with null or non-finite
    components link with nothing. ``component_id`` is the smallest id reachable by links, and
    only that vector is kept. Ids are integers that don't repeat.

    With more ``probes`` fewer links are missed; with None none is, but each vector is compared with
    nearly all others. ``lists`` is the number of inverted lists, by default one that grows with the table.
    """
    spark = vectors.sparkSession
    folder = run_folder(spark, "vector_dedup")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    usable = rows.filter(F.col("label").isNotNull() & _usable(F.col("vector")))
    # Equal vectors are one node, so that a very common vector costs no more than a rare one.
    usable.groupBy("label", "vector").agg(F.min("id").alias("node"), F.count("*").alias("copies")).write.parquet(
        f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes").withColumn("dim", F.size("vector"))

    sizes = nodes.groupBy("dim").agg(F.count("*").alias("n")).collect()
    found = [_links_of_dimension(nodes.filter(F.col("dim") == r["dim"]), r["dim"], r["n"], threshold, probes, lists,
                                 f"{folder}/index_{r['dim']}") for r in sizes]
    if not found:
        return rows.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"),
                           F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    links = found[0]
    for more in found[1:]:
        links = links.union(more)
    links.write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    components = connected_components(links, "node", "root")
    counted = nodes.select("label", "vector", "node", "copies").join(
        links.groupBy("node").agg(F.sum("n").alias("n")), "node", "left").join(components, "node", "left").select(
        "label", "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"))
    return rows.join(counted, ["label", "vector"], "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        (F.coalesce("component_id", "id") == F.col("id")).alias("kept"))


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_numpy()).astype(np.float64)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _links_of_dimension(nodes: DataFrame, dim: int, count: int, threshold: float, probes: int | None, lists: int | None,
                        table: str) -> DataFrame:
    """(node, n, root) per node and block of the index: linked vectors there, and a node that they all reach."""
    spark = nodes.sparkSession
    share = min(1.0, SAMPLE_FLOATS / dim / count)
    sample = nodes.filter(F.pmod(F.xxhash64("node"), F.lit(1_000_000)) <= share * 1_000_000).select("vector").toPandas()
    if not len(sample):
        sample = nodes.select("vector").limit(1).toPandas()
    lists = lists or min(MAX_LISTS, 1 + int(count ** 0.5 / 2))
    book = spark.sparkContext.broadcast(fit_codebook(_unit(sample["vector"]), lists))
    reach = float(np.sqrt(max(2 - 2 * threshold, 0.0)))

    def index(batches):
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                part = batch.iloc[at:at + BLOCK_ROWS]
                x = _unit(part["vector"])
                home, codes, error = book.value.encode(x)
                yield part.assign(home=home, codes=[c.tobytes() for c in codes], error=error,
                                  probed=book.value.nearest(x, home, probes, reach))

    kept = nodes.select("label", "node", "copies", "vector")
    kind = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept.schema)
    kept.mapInPandas(index, f"{kind}, home int, codes binary, error double, probed array<int>").write.parquet(table)
    indexed = spark.read.parquet(table).withColumn("list", F.col("home"))
    queries = spark.read.parquet(table).drop("codes", "error").withColumn("list", F.explode("probed")).drop("probed")

    # Large lists are dealt out in blocks; every block of queries meets every block of the list.
    place = ["label", "list"]
    def blocks(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(place).agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias(name))
    both = blocks(indexed, "index_blocks").join(blocks(queries, "query_blocks"), place)

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        return df.join(both, place).withColumns({
            own: F.pmod(F.xxhash64("node"), F.col(f"{own}s")).cast("int"),
            other: F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1)),
        }).drop("index_blocks", "query_blocks")

    key = [*place, "index_block", "query_block"]
    return dealt(queries, "query_block", "index_block").groupBy(key).cogroup(
        dealt(indexed, "index_block", "query_block").groupBy(key)
    ).applyInPandas(lambda q, i: _compare(q, i, book.value, threshold, reach), "node long, n long, root long")


def _compare(queries: pd.DataFrame, indexed: pd.DataFrame, book: Codebook, threshold: float, reach: float) -> pd.DataFrame:
    empty = pd.DataFrame({"node": np.zeros(0, np.int64), "n": np.zeros(0, np.int64), "root": np.zeros(0, np.int64)})
    if queries.empty or indexed.empty:
        return empty
    x, y = _unit(queries["vector"]), _unit(indexed["vector"])
    codes = np.frombuffer(b"".join(indexed["codes"]), np.uint8).reshape(len(y), -1)
    limit = (reach + indexed["error"].to_numpy() + 1e-6) ** 2
    residual = x - book.centroids[indexed["list"].iloc[0]]
    pairs = []
    for at in range(0, len(x), 256):
        part = residual[at:at + 256]
        far = sum(_squares(part[:, p], c)[:, codes[:, m]] for m, (p, c) in enumerate(zip(book.parts, book.codes)))
        a, b = np.nonzero(far <= limit)
        a += at
        exact = np.einsum("ij,ij->i", x[a], y[b]) >= threshold
        pairs.append((a[exact], b[exact]))
    a, b = (np.concatenate(side) for side in zip(*pairs))
    left, right = queries["node"].to_numpy()[a], indexed["node"].to_numpy()[b]
    other = left != right
    if not other.any():
        return empty
    a, b, left, right = a[other], b[other], left[other], right[other]
    ids, ends = np.unique(np.concatenate((left, right)), return_inverse=True)
    first, second = ends[:len(left)], ends[len(left):]
    root, before = np.arange(len(ids)), None
    while before is None or (root != before).any():
        before = root.copy()
        np.minimum.at(root, first, root[second])
        np.minimum.at(root, second, root[first])
        root = root[root]
    counts = np.zeros(len(ids), np.int64)
    np.add.at(counts, first, indexed["copies"].to_numpy()[b])
    # The other vector counts the link itself if it looks into this one's list; else the link is counted for it here.
    home, probed = queries["home"].to_numpy()[a], indexed["probed"].to_numpy()[b]
    unseen = np.array([h not in p for h, p in zip(home, probed)])
    np.add.at(counts, second[unseen], queries["copies"].to_numpy()[a[unseen]])
    return pd.DataFrame({"node": ids, "n": counts, "root": ids[root]})
