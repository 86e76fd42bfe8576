"""Turns raw documents into token ids for training, in stages that are each written as a table.

STAGES lists (name, function). A function takes (spark, docs, source): docs is what the stage before
kept, source the folder of the raw tables. All but the last return the columns of documents. Every
stage accepts null and empty texts. Of similar documents one row stays, whatever their ids; where leaks
are dropped, rows that share a doc_id stay or go together, and those without one stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.llm import jobs
from kpiforge.llm.contamination import find_items
from kpiforge.llm.repeats import remove_repeats
from kpiforge.llm.similar import similar_groups
from kpiforge.llm.storage import stored
from kpiforge.llm.tokens import piece_round_trip


def keep_good_quality(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects."""
    scored = jobs.scored_documents(docs, spark.read.parquet(f"{source}/labels.parquet"), score="quality_score")
    return scored.where(F.col("quality_score") >= jobs.LEAST_QUALITY).select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keeps the document with the smallest id of each group whose texts share 80 % of their 5-word shingles.

    One row stays also where copies share an id or have none: such tables are written once more, with a number for each row.
    """
    unique = docs.select(F.count("*") == F.count_distinct("doc_id")).first()[0]
    number = F.col("doc_id") if unique else F.monotonically_increasing_id()
    rows = docs.select(number.alias("row"), F.struct(*docs.columns).alias("doc"))
    rows = rows if unique else stored(rows)
    groups = similar_groups(rows.select(F.col("row").alias("doc_id"), "doc.text")).select(F.col("doc_id").alias("row"), "component_id")
    smallest = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))
    first = rows.select("row", "doc.doc_id").join(groups, "row").groupBy("component_id").agg(smallest.alias("first"))
    return rows.join(first.select("first.row"), "row", "left_semi").select("doc.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Cuts passages of 20 words or more that an earlier document, or the same one earlier, has too."""
    return remove_repeats(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drops the documents that contain a benchmark item."""
    leaks = find_items(docs, jobs.benchmark_items(spark, source)).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Sentencepiece ids of each text, and the text decoded from them: doc_id, ids, decoded."""
    return piece_round_trip(docs, jobs.vocabulary("piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("similar documents", keep_one_of_similar),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("sentencepiece ids", encode_pieces),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """All stages over the documents table of source; returns the last stage's table."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, source))
    return docs
