"""Prepares a table of documents for training: language, copies, repeats, leaks, mixture.

Each stage takes ``(spark, docs, table_dir)`` with the columns of ``documents`` and returns those
that it keeps; the last returns the mixture. ``run`` writes each stage's result as Parquet to the
shared folder and reads it back for the next, so a lost executor never costs an earlier stage.
Documents are known by ``doc_id``: rows of a source that share one stay or go together. Rows without
one are never taken for copies or leaks, and enter the mixture like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velomon.llm.decontaminate import find_leaks
from velomon.llm.jaccard import near_copy_groups
from velomon.llm.languages import UNDETERMINED, label_languages, train
from velomon.llm.mixing import mix_sources
from velomon.llm.repeats import remove_repeats
from velomon.session import run_dir
from velomon.sources.tables import read_table

#: A text goes if no language has so large a share of its letters.
LEAST_LANGUAGE_SHARE = 0.4


def keep_languages(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Drop texts without a letter and texts that are in no language for the most part.

    Where no row names its language, none can be told from another, and all texts with letters stay.
    """
    model = train(docs)
    if not model.names:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    labels = label_languages(docs, model, carry=tuple(docs.columns))
    return labels.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SHARE)).select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    copies = near_copy_groups(docs).where("component_id <> doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Cut strings of 50 bytes that an earlier document has; texts with nothing left go."""
    others = tuple(c for c in docs.columns if c not in ("doc_id", "text", "n_chars"))
    cut = remove_repeats(docs, carry=others).where("n_bytes = 0 or text <> ''")
    values = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)}
    return cut.select(*(values.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


def drop_leaks(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    leaks = find_leaks(docs, read_table(spark, table_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Documents as often as their source's target asks for, shuffled within their ``shard``."""
    dealt = mix_sources(docs, carry=tuple(docs.columns)).select("row.*", F.posexplode("shards").alias("copy", "shard"))
    return dealt.repartition("shard").sortWithinPartitions("shard", F.xxhash64(F.coalesce("doc_id", F.xxhash64("text")), "copy"))


STAGES = [
    ("language", keep_languages),
    ("near copies", drop_copies),
    ("repeated text", cut_repeats),
    ("benchmark leaks", drop_leaks),
    ("mixture", mix),
]


def run(spark: SparkSession, table_dir: str) -> DataFrame:
    """Apply all stages to the table of documents and return the mixture."""
    docs, folder = read_table(spark, table_dir, "documents"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, table_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
