"""Mixing sources to target weights with a multivariate-hypergeometric splitting tree.

Each source's documents fall into permuted blocks. A source gives its blocks whole as often as its
target allows, then a part of them. The blocks of all sources are dealt to output shards by a tree:
a node splits its number of blocks of each source between two halves of its shards with one exact
multivariate-hypergeometric draw, seeded by the node. So every shard has nearly the mixture's
proportions, no block comes twice, and any task can walk the tree for its own blocks alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velomon.session import run_dir
from velomon.sources.tables import read_table

#: Documents of a block, blocks of a shard, and how often a source may come at most.
BLOCK_DOCUMENTS, SHARD_BLOCKS, MOST_TIMES = 500, 64, 3
WEIGHTS = (1.0, 2.0, 3.0)


def source_targets(sizes: list[float], weights: list[float], most_times: float = MOST_TIMES) -> np.ndarray:
    """Shares of the total size by weight; a source's excess over its limit goes to the others."""
    size, weight = np.array(sizes, float), np.array(weights, float)
    target, left, free = np.zeros(len(size)), float(size.sum()), np.ones(len(size), bool)
    while free.any() and left > 0:
        share = left * weight / weight[free].sum()
        over = free & (share > most_times * size)
        if not over.any():
            target[free] = share[free]
            break
        target[over] = most_times * size[over]
        left -= target[over].sum()
        free &= ~over
    return target


class ShardTree:
    """Which shard holds the n-th block of a source; nodes are drawn when a block first passes."""

    def __init__(self, blocks: list[int], shards: int, seed: int):
        self.root, self.shards, self.seed, self.drawn = np.array(blocks, np.int64), shards, seed, {}

    def _split(self, low: int, high: int, blocks: np.ndarray) -> np.ndarray:
        if (low, high) not in self.drawn:
            random = np.random.default_rng([self.seed, low, high])
            first = int(blocks.sum()) * ((high - low) // 2) // (high - low)
            self.drawn[low, high] = random.multivariate_hypergeometric(blocks, first, method="marginals")
        return self.drawn[low, high]

    def shard(self, source: int, place: int) -> int:
        low, high, blocks = 0, self.shards, self.root
        while high - low > 1:
            left, middle = self._split(low, high, blocks), low + (high - low) // 2
            if place < left[source]:
                high, blocks = middle, left
            else:
                place, low, blocks = place - int(left[source]), middle, blocks - left
        return low


def _fit(block: pd.DataFrame) -> pd.DataFrame:
    """Documents of a source's last block that come closest to the words it may still give."""
    block = block.sort_values(["order", "doc_id"])
    room, taken = block.room.iloc[0], []
    for size in block["size"]:
        taken.append(size <= room)
        room -= size if taken[-1] else 0
    taken = np.array(taken)
    if not taken.all():
        least = block["size"].where(~taken).to_numpy().astype(float)
        at = int(np.nanargmin(least))
        taken[at] = least[at] < 2 * room
    return block.loc[taken, ["source_no", "block", "order"]]


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, seed: int = 0, carry: tuple[str, ...] = ()) -> DataFrame:
    """How often each document enters the mix, and in which shards.

    ``docs`` has ``doc_id long, text, source string``; other columns are ignored. Sources in code
    point order, null last, weigh ``weights`` in turn and share the size of the whole corpus in
    words, each up to three times its own size. Returns ``doc_id, size, source_size, target,
    copies``, ``shards``, one per copy, and with ``carry`` the struct ``row`` of its columns. Null and
    empty texts have size 0 and enter as their block does. Rows of a source that repeat an id are
    taken alike; rows without one are known by their text. Reruns give the same mix.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "mix")
    measured = docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), F.coalesce("doc_id", F.xxhash64("text"))).alias("order"), *([F.struct(*(F.col(f"`{c}`") for c in carry)).alias("row")] if carry else []))
    measured.drop("row").write.parquet(f"{folder}/sizes")
    sized = spark.read.parquet(f"{folder}/sizes")
    rows = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    rows.sort(key=lambda r: (r.source is None, (r.source or "").encode()))
    targets = source_targets([r.size for r in rows], [weights[i % len(weights)] for i in range(len(rows))])
    whole = [int(t // r.size) if r.size else 0 for t, r in zip(targets, rows)]
    sources = spark.createDataFrame(
        [(r.source, i, r.size, float(t), w, float(t) - w * r.size, r.n // BLOCK_DOCUMENTS + 1) for i, (r, t, w) in enumerate(zip(rows, targets, whole))],
        "source string, source_no int, source_size long, target double, whole int, rest double, n_blocks long")

    def place(rows: DataFrame) -> DataFrame:
        return (rows.withColumnRenamed("source", "own").join(F.broadcast(sources), F.col("own").eqNullSafe(F.col("source")))
                .withColumn("block", F.pmod("order", "n_blocks")))

    placed = place(sized)

    block_order = Window.partitionBy("source_no", "turn").orderBy(F.xxhash64(F.lit(seed), "turn", "block"), "block")
    blocks = (placed.groupBy("source_no", "block", "whole", "rest").agg(F.sum("size").alias("block_size"))
              .withColumn("turn", F.explode(F.sequence(F.lit(0), F.col("whole"))))
              .withColumn("before", F.sum("block_size").over(block_order) - F.col("block_size"))
              .where("turn < whole or before < rest")
              .withColumn("place", F.row_number().over(Window.partitionBy("source_no").orderBy("turn", "before", "block")) - 1))
    blocks.write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    counts = [0] * len(rows)
    for r in blocks.groupBy("source_no").count().collect():
        counts[r.source_no] = r["count"]
    shards = sum(counts) // SHARD_BLOCKS + 1

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tree = ShardTree(counts, shards, seed)
        for frame in frames:
            yield frame.assign(shard=[tree.shard(s, p) for s, p in zip(frame.source_no, frame.place)])

    dealt = (blocks.select("source_no", "block", "turn", "place", F.expr("before + block_size <= rest").alias("inside"))
             .mapInPandas(deal, "source_no int, block long, turn int, place int, inside boolean, shard int")
             .groupBy("source_no", "block").agg(F.sort_array(F.collect_list(F.struct("turn", "shard", "inside"))).alias("turns")))
    edges = blocks.where("turn = whole and before + block_size > rest").select("source_no", "block", (F.col("rest") - F.col("before")).alias("room"))
    fitted = (placed.select("source_no", "block", "doc_id", "size", "order").join(edges, ["source_no", "block"])
              .groupBy("source_no").applyInPandas(_fit, "source_no int, block long, order long")
              .groupBy("source_no", "block").agg(F.collect_set("order").alias("fits")))
    taken = F.filter("turns", lambda t: (t.turn < F.col("whole")) | t.inside | F.coalesce(F.array_contains("fits", F.col("order")), F.lit(False)))
    chosen = (place(measured if carry else sized).join(dealt.join(fitted, ["source_no", "block"], "left"), ["source_no", "block"], "left")
              .withColumn("shards", F.coalesce(F.transform(taken, lambda t: t.shard), F.array().cast("array<int>"))))
    return chosen.select("doc_id", "size", "source_size", "target", F.size("shards").alias("copies"), "shards", *(["row"] if carry else []))


def mixed_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Words that the mix takes of every document."""
    mix = mix_sources(read_table(spark, table_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "shards")
