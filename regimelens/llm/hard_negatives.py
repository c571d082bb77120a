"""Hard negatives by inner product: for an anchor and its best matches, near rows of other labels.

Anchors that point the same way form a cluster and share one list: all candidates, in descending
order of the largest inner product that any direction in the cluster can have with them. An anchor walks
down the list and scores candidates until what is left is certain not to reach its results, so
the results are those of a full search. The rows are dealt into blocks of bounded size; every block of
anchors meets every block of candidates in a task of its own, which gives its best few rows on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regimelens.session import run_folder

ANCHOR_ROWS = 16_384
CANDIDATE_ROWS = 16_384
# Anchors of a block that share one list, on average, and candidates scored at each step down it.
CLUSTER_ROWS = 256
STEP_ROWS = 1_024
# Up to here, doubles hold every sum of products exactly.
_EXACT = 2.0**53


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   least_percent: int = 50, most_percent: int = 95, scale: int = 256, id_col: str = "vec_id",
                   vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Per anchor, positive and rank: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Each component x counts as floor(scale * x), and a row's score is its integer inner product with
    the anchor, which must fit a long; higher scores come first, ties by smaller id. An anchor's
    positives are its first ``positives`` other rows of the same label. The negatives of each are the
    first ``negatives`` rows of other labels that score between ``least_percent`` and
    ``most_percent`` of the positive's score; a positive without any gives no row.

    Rows with a null label or vector, or a null or non-finite component, take no part. Vectors are only
    compared with those of equal length. ``is_anchor`` is a condition on the rows; ids are integers
    that don't repeat. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    folder = run_folder(spark, "hard_negatives")

    def keep(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = keep(vectors.filter(F.col(label_col).isNotNull() & F.coalesce(finite, F.lit(False))).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("anchor")), "rows").withColumn("dim", F.size("vector"))
    # Equal vectors of one label tie in every list, so only the smallest ids can be in a result.
    copies = Window.partitionBy("label", "vector").orderBy("id")
    candidates = keep(rows.drop("anchor").withColumn("copy", F.row_number().over(copies)).filter(
        F.col("copy") <= max(positives + 1, negatives)).drop("copy"), "candidates")
    blocks = {r["dim"]: (r["anchors"], r["candidates"]) for r in _block_counts(rows, candidates).collect()}
    anchors = rows.filter("anchor").select("id", "label", "vector", "dim")

    def search(queries: DataFrame, kind: str, found) -> DataFrame:
        """What ``found`` gives for each block of queries with each block of candidates."""
        sides = _dealt(queries, blocks, 0), _dealt(candidates, blocks, 1)
        key = ["dim", "query_block", "candidate_block"]
        return sides[0].groupBy(key).cogroup(sides[1].groupBy(key)).applyInPandas(found, kind)

    def matching(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        n = len(queries)
        everything = np.full(n, np.iinfo(np.int64).min), np.full(n, np.iinfo(np.int64).max)
        row, other, score = _walk(queries, block, np.arange(n), *everything, positives, same_label=True)
        return pd.DataFrame({"id": queries["id"].to_numpy()[row], "positive_id": other, "positive_score": score})

    def opposing(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        owner = np.repeat(np.arange(len(queries)), queries["positives"].map(len))
        pairs = [p for ps in queries["positives"] for p in ps]
        positive = np.array([p["positive_score"] for p in pairs], np.int64)
        # The scores allowed, as whole numbers: 100 * score lies between two multiples of the positive's.
        low, high = -(-positive * least_percent // 100), positive * most_percent // 100
        row, other, score = _walk(queries, block, owner, low, high, negatives, same_label=False)
        return pd.DataFrame({
            "anchor_id": queries["id"].to_numpy()[owner[row]], "positive_id": [pairs[r]["positive_id"] for r in row],
            "negative_id": other, "positive_score": positive[row], "negative_score": score})

    best = Window.partitionBy("id").orderBy(F.desc("positive_score"), "positive_id")
    matched = keep(
        search(anchors, "id long, positive_id long, positive_score long", matching)
        .withColumn("place", F.row_number().over(best)).filter(F.col("place") <= positives)
        .groupBy("id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")), "positives")
    first = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (
        search(anchors.join(matched, "id"),
               "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long", opposing)
        .withColumn("rank", F.row_number().over(first)).filter(F.col("rank") <= negatives)
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))


def _block_counts(rows: DataFrame, candidates: DataFrame) -> DataFrame:
    """How many blocks the anchors and the candidates of each vector length make up."""
    counts = rows.filter("anchor").groupBy("dim").agg(F.ceil(F.count("*") / ANCHOR_ROWS).cast("int").alias("anchors"))
    return counts.join(candidates.groupBy("dim").agg(
        F.ceil(F.count("*") / CANDIDATE_ROWS).cast("int").alias("candidates")), "dim")


def _dealt(df: DataFrame, blocks: dict[int, tuple[int, int]], side: int) -> DataFrame:
    """Each row in a block of its own side, once for every block of the other side."""
    names = ["query_block", "candidate_block"]
    counts = [F.create_map(*[F.lit(x) for dim, n in blocks.items() for x in (dim, n[k])])[F.col("dim")]
              if blocks else F.lit(None).cast("int") for k in (0, 1)]
    return df.filter(counts[0].isNotNull()).withColumns({
        names[side]: F.pmod(F.xxhash64("id"), counts[side]).cast("int"),
        names[1 - side]: F.explode(F.sequence(F.lit(0), counts[1 - side] - 1))})


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.int64)


def _clusters(directions: np.ndarray) -> Iterator[np.ndarray]:
    """Row numbers of the directions, grouped around evenly spaced ones among them."""
    count = -(-len(directions) // CLUSTER_ROWS)
    centers = directions[np.linspace(0, len(directions) - 1, count).astype(int)]
    nearest = (directions @ centers.T).argmax(axis=1)
    order = np.argsort(nearest, kind="stable")
    yield from np.split(order, np.flatnonzero(np.diff(nearest[order])) + 1)


def _walk(queries: pd.DataFrame, block: pd.DataFrame, owner: np.ndarray, low: np.ndarray, high: np.ndarray, k: int,
          same_label: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(search, id, score) of the first k candidates of each search.

    A search belongs to the query in row ``owner`` and takes scores from ``low`` to ``high``.
    """
    nothing = tuple(np.zeros(0, np.int64) for _ in range(3))
    if not len(owner) or block.empty:
        return nothing
    x, y = _matrix(queries["vector"]), _matrix(block["vector"])
    if x.shape[1] == 0:
        x, y = np.zeros((len(x), 1), np.int64), np.zeros((len(y), 1), np.int64)
    lengths, sizes = (np.linalg.norm(m.astype(np.float64), axis=1) for m in (x, y))
    if lengths.max() * sizes.max() < _EXACT:
        x, y = x.astype(np.float64), y.astype(np.float64)
    # Labels of both sides as numbers, so that they compare quickly whatever their type.
    labels = pd.factorize(pd.concat([queries["label"], block["label"]], ignore_index=True))[0]
    own, others = labels[:len(x)], labels[len(x):]
    ids, own_ids = block["id"].to_numpy(), queries["id"].to_numpy()
    directions = x / np.maximum(lengths, 1e-300)[:, None]
    found = []
    for members in _clusters(directions):
        center = directions[members].mean(axis=0)
        center /= max(np.linalg.norm(center), 1e-300)
        spread = np.arccos(np.clip(directions[members] @ center, -1, 1)).max()
        angle = np.arccos(np.clip(y @ center / np.maximum(sizes, 1e-300), -1, 1))
        # No direction of the cluster is nearer to a candidate than this; the margin covers rounding.
        bound = sizes * (np.cos(np.maximum(angle - spread, 0)) + 1e-7)
        shared = np.argsort(-bound)
        place = np.full(len(x), -1)
        place[members] = np.arange(len(members))
        searches = np.flatnonzero(place[owner] >= 0)
        best = np.full(len(searches), np.iinfo(np.int64).min)  # the score that a new candidate must reach
        hits = nothing
        for at in range(0, len(shared), STEP_ROWS):
            reach = lengths[owner[searches]] * bound[shared[at]] + 1e-6
            walking = np.flatnonzero(reach >= np.maximum(best, low[searches]))
            if not len(walking):
                break
            step = shared[at:at + STEP_ROWS]
            member = owner[searches[walking]]
            needed, at_member = np.unique(member, return_inverse=True)
            scores = (x[needed] @ y[step].T).astype(np.int64)
            allowed = (own[needed][:, None] == others[step]) == same_label
            allowed &= own_ids[needed][:, None] != ids[step]
            scores, allowed = scores[at_member], allowed[at_member]
            allowed &= (scores >= np.maximum(best, low[searches])[walking][:, None]) & (scores <= high[searches][walking][:, None])
            row, column = np.nonzero(allowed)
            new = walking[row], ids[step][column], scores[row, column]
            hits = _first(*(np.concatenate(pair) for pair in zip(hits, new)), k)
            full = np.flatnonzero(np.bincount(hits[0], minlength=len(searches)) == k)
            # Hits are in order of their search, so its last one is the score to reach.
            best[full] = hits[2][np.searchsorted(hits[0], full, "right") - 1]
        found.append((searches[hits[0]], hits[1], hits[2]))
    return tuple(np.concatenate(parts) for parts in zip(*found))


def _first(search: np.ndarray, other: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first k hits of each search: higher scores first, then smaller ids."""
    order = np.lexsort((other, -score, search))
    ordered = search[order]
    order = order[np.arange(len(order)) - np.searchsorted(ordered, ordered) < k]
    return search[order], other[order], score[order]
