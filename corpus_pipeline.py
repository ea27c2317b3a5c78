"""From raw documents to a training mix: each stage works on what the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsense.llm.components import stored
from shopsense.llm.decontamination import find_contamination
from shopsense.llm.jaccard_join import join_similar
from shopsense.llm.line_dedup import remove_repeated_lines
from shopsense.llm.passage_quality import add_scores, train
from shopsense.llm.queries import GOOD
from shopsense.llm.source_mixing import mix_sources
from shopsense.sources.tables import read_table

TOXIC = 0.7  # documents with this score are taken for toxic


def _packed(docs: DataFrame) -> DataFrame:
    """Id, text and a struct of the whole row."""
    return docs.select("doc_id", "text", F.struct(*docs.columns).alias("row"))


def _unpacked(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` with the text that a stage left."""
    left = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return found.select(*[left.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that one classifier takes for poor or another for toxic."""
    labels = read_table(spark, sf_dir, "labels")
    models = {f"_{name}": train(docs, labels.select("doc_id", F.col(name).alias("label"))) for name in ("toxic", "quality")}
    return add_scores(docs, models).where((F.col("_quality") >= GOOD) & (F.col("_toxic") < TOXIC)).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that earlier documents have, and documents that lose all their words by it.

    A document that had no words stays as it is.
    """
    left = remove_repeated_lines(_packed(docs), carry="row")
    return _unpacked(left.where((F.col("n_removed") == 0) | F.col("text").rlike(r"[0-9A-Za-z\x{80}-\x{10FFFF}]")), docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of similar ones, and one of repeated rows.

    Later near copies have lost the lines they share with earlier ones, and what is left of them looks
    like nothing else. So documents are compared first by the texts that the folder's table has for their ids,
    then by their texts as they are now. A document whose id is null or not in that table has only the latter.
    """
    whole = read_table(spark, sf_dir, "documents").select("doc_id", "text").join(docs.select("doc_id"), "doc_id", "left_semi")
    copies = join_similar(whole).groupBy("doc_id").agg(F.bool_or("kept").alias("kept")).where("not kept")
    docs = stored(docs.join(copies, "doc_id", "left_anti").select(*docs.columns), "unlike")
    kept = join_similar(docs).where("kept").select(F.col("doc_id").alias("_id"), F.col("copy").alias("_copy"))
    rows = docs.withColumn("_text", F.xxhash64("text"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_copy"))
    return rows.join(kept, same, "left_semi").dropDuplicates(["doc_id", "_text"]).select(*docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten words in a row with a benchmark item."""
    found = find_contamination(_packed(docs), read_table(spark, sf_dir, "benchmark"), carry="row")
    return found.where("not contaminated").select("row.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add how many words of each document the mix takes."""
    return mix_sources(docs)


STAGES = [
    ("quality", drop_low_quality),
    ("lines", drop_repeated_lines),
    ("similar", keep_one_of_similar),
    ("benchmark", drop_benchmark_texts),
    ("mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; what each keeps is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
