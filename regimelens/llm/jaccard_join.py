"""Finds all documents whose sets of word shingles are similar, with a matrix of tokens by groups.

Two sets that are similar enough share a token among the first few of each, in any order of
tokens that is the same for all (here rare tokens first). Where in its set a document has the first shared
token bounds what it can share, so most tokens, and with them most documents, drop out before anything
is joined. What is left is compared in two ways:

1. Documents are grouped around leads, the most typical document of each token. A member is stored as its
   difference from the lead. Two sets differ exactly as their differences do, so members that are near the lead
   are linked through it, and for each of the others only members that share a rare part of its difference are
   compared. Copies and variants of a text so cost about as much as their number, not its square.
2. For pairs in different groups, a matrix holds the union of each group's first tokens with the best position
   there. It bounds the overlap of a document with a group, and only a group that can reach the
   threshold is opened and its members compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regimelens.llm.components import connected_components
from regimelens.llm.shingles import shingle_set
from regimelens.operators.dimension import bounded_broadcast
from regimelens.session import run_folder

# Tokens are counted by hash, in about as many buckets as there are tokens, up to this bound. How common a token is
# matters only roughly: what is kept of each count is how many of the level bounds it exceeds, in two bits.
COUNT_BUCKETS = 1 << 26
LEVEL_BOUNDS = (1, 7, 63)
_PART = 1 << 16
_LEVEL_SHIFT = 57
_MOST_TEXTS = 255  # as many as a count of one byte holds


def similar_documents(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                      percent: int = 80) -> DataFrame:
    """Per document: id, n_shingles and component_id, the smallest id it can reach by links.

    Two documents link when their shared shingles of ``words`` words are at least ``percent``
    of all their shingles. Null texts and texts without words link with nothing. Ids are
    integers; rows that repeat an id count as one document for links.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "jaccard_join")

    def keep(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    # Documents with equal sets are one node from here on.
    nodes = keep(texts.mapInPandas(_describe(words), "id long, n long, node long"), "nodes")
    total = nodes.agg(F.sum("n")).first()[0] or 1
    levels = _token_levels(texts, words, min(COUNT_BUCKETS, max(_PART, 1 << total.bit_length())))
    firsts = keep(texts.select("text").mapInPandas(
        _first_tokens(words, percent, levels), "node long, n int, skipped int, first array<long>").dropDuplicates(["node"]), "firsts")

    def similar(differ: Column | str, n: str = "n", other_n: str = "other_n") -> Column:
        """Whether sets of these sizes that differ in so many tokens can be, or are, similar enough."""
        differ = F.expr(differ) if isinstance(differ, str) else differ
        return differ * (100 + percent) <= (F.col(n) + F.col(other_n)) * (100 - percent)

    # Tokens before the first shared one are in one of the two sets only. The lead of a token has it first.
    # Both uses of the tokens read a written table, take all columns and filter alike, so that they share one shuffle.
    tokens = firsts.filter("n is not null and skipped is not null").select("node", "n", "skipped", F.posexplode("first").alias("at", "token")).select(
        "node", "n", (F.col("at") + F.col("skipped")).alias("at"), "token").repartition("token")
    leads = tokens.groupBy("token").agg(F.min(F.struct("at", "node", "n")).alias("lead"), F.count("*").alias("held")).filter(
        "held > 1").drop("held")
    found = keep(tokens.join(leads, "token").filter((F.col("at") + F.col("lead.at")) * percent <= F.col("n") * (100 - percent)).select(
        "token", "node", "n", "at", F.col("lead.node").alias("lead")), "found")
    paired = found.groupBy("token").agg(F.count("*").alias("held")).filter("held > 1").select("token")
    shared = keep(found.join(paired, "token"), "shared")
    # Every document joins the group of that of its leads which leads most.
    weights = shared.groupBy("lead").agg(F.count("*").alias("weight"))
    chosen = keep(shared.join(weights, "lead").groupBy("node").agg(
        F.max(F.struct("weight", "lead")).alias("best")).select("node", F.col("best.lead").alias("group")), "chosen")
    # Leads are marked here, where rows are short, and not looked for among the sets. One that chose no group is in its own.
    leads = chosen.select(F.col("group").alias("node"), F.lit(True).alias("leads")).distinct()
    groups = keep(chosen.join(leads, "node", "full").select(
        "node", F.coalesce("group", "node").alias("group"), F.coalesce("leads", F.lit(False)).alias("leads")), "groups")

    wanted = groups.join(nodes.groupBy("node").agg(F.min("id").alias("id")), "node")
    sets = keep(texts.join(bounded_broadcast(wanted), "id").select("node", "group", "leads", "text").mapInPandas(
        _ordered_tokens(words, levels), "node long, group long, leads boolean, tokens array<long>"), "sets")
    grown = sets.join(sets.filter("leads").select(F.col("node").alias("group"), F.col("tokens").alias("lead_tokens")), "group")
    # A document that has less than half in common with its lead is better off as a group of its own.
    apart = F.array_sort(F.concat(F.array_except("tokens", "lead_tokens"), F.array_except("lead_tokens", "tokens")))
    alike = F.size("apart") * 3 <= F.col("n") + F.col("lead_n")
    members = keep(
        grown.select("node", "group", F.size("tokens").alias("n"), F.size("lead_tokens").alias("lead_n"), apart.alias("apart"))
        .select("node", F.when(alike, F.col("group")).otherwise(F.col("node")).alias("group"), "n",
                F.when(alike, F.col("lead_n")).otherwise(F.col("n")).alias("lead_n"),
                F.when(alike, F.col("apart")).otherwise(F.array().cast("array<long>")).alias("apart"))
        .withColumn("d", F.size("apart")).withColumn("near", similar("d", other_n="lead_n")), "members")
    groups = members.select("node", "group")
    led = members.filter("near and node != group").select(F.col("node").alias("a"), F.col("group").alias("b"))
    within = _pairs_within_groups(members, similar, percent)
    side = members.select(F.col("node").alias("b"), F.col("n").alias("other_n"), F.col("d").alias("other_d"),
                          F.col("apart").alias("other_apart"))
    inside = keep(within.join(members.select(F.col("node").alias("a"), "n", "d", "apart"), "a").join(side, "b").filter(
        similar(F.col("d") + F.col("other_d") - 2 * F.size(F.array_intersect("apart", "other_apart")))).select("a", "b"), "inside")

    across = keep(_pairs_across_groups(shared.join(groups, "node"), similar), "across")
    # Sets are long, so only those of some pair are shuffled.
    paired_sets = sets.join(bounded_broadcast(
        across.select(F.explode(F.array("a", "b")).alias("node")).distinct()), "node", "left_semi")
    both = F.size(F.array_intersect("tokens", "other_tokens"))
    between = keep(across.join(paired_sets.select(F.col("node").alias("a"), "tokens"), "a").join(
        paired_sets.select(F.col("node").alias("b"), F.col("tokens").alias("other_tokens")), "b").withColumns(
        {"n": F.size("tokens"), "other_n": F.size("other_tokens")}).filter(
        similar(F.col("n") + F.col("other_n") - 2 * both)).select("a", "b"), "between")
    linked = connected_components(led.union(inside).union(between))

    # A component is named by its smallest document, not by its smallest node.
    named = nodes.join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = named.filter("n > 0").groupBy("component").agg(F.min("id").alias("component_id"))
    return named.join(names, "component", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))


def _pairs_within_groups(members: DataFrame, similar: Callable[..., Column], percent: int) -> DataFrame:
    """Pairs (a, b) of one group that may be similar, of which at least one isn't near the lead.

    Two members that are near the lead are linked through it. A pair with another one must share more than half
    of what is left of the second member's difference after the threshold's share, so only its first tokens count.
    """
    near_reach = F.ceil(F.col("d") * 100 / (100 + percent)) + 1
    # How much further from the lead than similar sets are, in 200ths; half of it at least must be shared with a partner.
    excess = F.col("d") * (100 + percent) - (F.col("n") + F.col("lead_n")) * (100 - percent)
    reach = F.when(F.col("near"), near_reach).otherwise(F.col("d") - F.floor(excess / 200) + 1).cast("int")
    # Groups whose members are all near the lead are linked already.
    open_groups = members.filter("not near").select("group").distinct()
    tokens = members.withColumn("first", F.slice("apart", F.lit(1), reach)).join(open_groups, "group", "left_semi").select(
        "node", "group", "n", "d", "near", F.posexplode("first").alias("at", "token"))
    far = tokens.filter("not near").drop("near")
    reached = far.groupBy("group", "token").agg(F.min("d").alias("least_d"), F.max("n").alias("most_n"))
    # A member drops out of a token's list if even the least different of the others there is too far away.
    others = tokens.join(reached, ["group", "token"]).filter(similar("least_d - d + 2 * at", other_n="most_n")).select(
        "group", "token", F.col("node").alias("b"), F.col("n").alias("other_n"), F.col("d").alias("other_d"),
        F.col("at").alias("other_at"))
    shared = F.least(F.col("d") - F.col("at"), F.col("other_d") - F.col("other_at"))
    return far.join(others, (far["group"] == others["group"]) & (far["token"] == others["token"])
                    & (F.col("node") != F.col("b")) & similar(F.col("d") + F.col("other_d") - 2 * shared)
                    ).select(F.least("node", "b").alias("a"), F.greatest("node", "b").alias("b")).distinct()


def _pairs_across_groups(shared: DataFrame, similar: Callable[..., Column]) -> DataFrame:
    """Pairs (a, b) of different groups that may be similar; ``shared`` has a row per document and first token."""
    matrix = shared.groupBy("token", F.col("group").alias("other")).agg(
        F.min("at").alias("least_at"), F.max("n").alias("most_n"))
    split = matrix.groupBy("token").agg(F.min("other").alias("lo"), F.max("other").alias("hi")).filter("lo < hi").select("token")
    opened = shared.join(split, "token").join(matrix, "token").filter(
        (F.col("group") < F.col("other")) & similar("at + least_at", other_n="most_n")).select(
        "token", "other", F.col("node").alias("a"), "n", "at")
    inner = shared.select(F.col("token").alias("t"), F.col("group").alias("g"), F.col("node").alias("b"),
                          F.col("n").alias("other_n"), F.col("at").alias("other_at"))
    return opened.join(inner, (F.col("token") == F.col("t")) & (F.col("other") == F.col("g"))
                       & similar("at + other_at")).select("a", "b").distinct()


def _node(tokens: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(tokens.tobytes(), digest_size=8).digest(), "little", signed=True)


def _describe(words: int):
    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(len(s), _node(s)) for s in (shingle_set(t, words) for t in batch["text"])]
            yield batch[["id"]].assign(n=[n for n, _ in found], node=[node for _, node in found])
    return describe


def _ordered(tokens: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """The tokens as numbers that order them among all tokens, rare ones first: level, then the first bits of the hash."""
    bucket = (tokens % np.uint64(4 * len(levels))).astype(np.int64)
    level = (levels[bucket >> 2] >> (2 * (bucket & 3)).astype(np.uint8)) & 3
    return np.sort((level.astype(np.int64) << _LEVEL_SHIFT) | (tokens >> np.uint64(7)).astype(np.int64))


def _ordered_tokens(words: int, levels: Broadcast):
    def tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["node", "group", "leads"]].assign(tokens=[_ordered(shingle_set(t, words), levels.value) for t in batch["text"]])
    return tokens


def _packed_counts(counts: np.ndarray) -> bytes:
    """The counts that aren't 0, each with its distance from the one before, in less than a byte for most."""
    at = np.flatnonzero(counts)
    gaps = np.diff(at, prepend=0)
    # Bytes of one kind stand together, as high bytes are mostly 0 and counts mostly 1.
    return zstandard.compress(np.concatenate((gaps & 255, gaps >> 8, counts[at])).astype(np.uint8).tobytes())


def _add_counts(total: np.ndarray, packed: bytes) -> None:
    low, high, counts = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(3, -1).astype(np.int64)
    total[np.cumsum(low + (high << 8))] += counts


def _token_levels(texts: DataFrame, words: int, buckets: int) -> Broadcast:
    """How common the tokens of each hash bucket are in all documents, four buckets to a byte."""
    part = min(_PART, buckets)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.uint8)
        for batch in batches:
            for text in batch["text"]:
                # A set holds a token once, and it is rare that two of its tokens share a bucket and count as one.
                at = (shingle_set(text, words) % np.uint64(buckets)).astype(np.int64)
                total[at] += total[at] < _MOST_TEXTS
        yield pd.DataFrame([(i, _packed_counts(counts)) for i, counts in enumerate(total.reshape(-1, part))
                            if counts.any()], columns=["part", "counts"])

    def level(group: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(part, np.int64)
        for counts in group["counts"]:
            _add_counts(total, counts)
        found = sum((total > bound).astype(np.uint8) for bound in LEVEL_BOUNDS).reshape(-1, 4)
        packed = found[:, 0] | found[:, 1] << 2 | found[:, 2] << 4 | found[:, 3] << 6
        return pd.DataFrame({"part": group["part"].iloc[:1], "levels": [packed.tobytes()]})

    counts = texts.select("text").mapInPandas(count, "part int, counts binary")
    levels = np.zeros((buckets // part, part // 4), np.uint8)
    for row in counts.groupBy("part").applyInPandas(level, "part int, levels binary").collect():
        levels[row["part"]] = np.frombuffer(row["levels"], np.uint8)
    return texts.sparkSession.sparkContext.broadcast(levels.ravel())


def _first_tokens(words: int, percent: int, levels: Broadcast):
    """The tokens of each set of which two similar sets must share one, rare ones first.

    Those at the lowest level come before all others and are in one text only. They link nothing, so they are
    skipped and only their number is kept.
    """
    def first(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for batch in batches:
            rows = []
            for text in batch["text"]:
                tokens = shingle_set(text, words)
                node, n = _node(tokens), len(tokens)
                if n and node not in seen:
                    seen.add(node)
                    first = _ordered(tokens, levels.value)[:n - (n * percent + 99) // 100 + 1]
                    skipped = int(np.searchsorted(first, 1 << _LEVEL_SHIFT))
                    rows.append((node, n, skipped, first[skipped:]))
            yield pd.DataFrame(rows, columns=["node", "n", "skipped", "first"])
    return first
