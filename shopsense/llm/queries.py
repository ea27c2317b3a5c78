"""Jobs over a folder of tables: each reads its whole table and runs one operator on it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsense.llm.decontamination import find_contamination
from shopsense.llm.exact_dedup import find_exact_copies
from shopsense.llm.filter_audit import audit_text_filters
from shopsense.llm.html_text import extract_main_text
from shopsense.llm.jaccard_join import join_similar
from shopsense.llm.line_dedup import remove_repeated_lines
from shopsense.llm.passage_quality import score_quality
from shopsense.llm.personal_data import find_personal_data
from shopsense.llm.ppm import score_texts
from shopsense.llm.source_mixing import mix_sources
from shopsense.llm.substring_dedup import remove_repeated_passages
from shopsense.llm.vector_dedup import link_near_vectors
from shopsense.sources.tables import read_table

GOOD = 0.3  # documents with this score are taken for good


def every(column: str, n: int) -> Column:
    """True for a fixed n-th of all ids, by checksum; a null id is among them."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % n, F.lit(0)) == 0


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the words left when passages of 13 words that an earlier document has are removed."""
    return remove_repeated_passages(read_table(spark, folder, "documents"), min_words=13).drop("kept_text")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the text left when lines that an earlier document has, but for one word, are removed."""
    return remove_repeated_lines(read_table(spark, folder, "documents"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the words and benchmark items in shared windows of 10 words."""
    found = find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), window=10)
    return found.drop("kept_text")


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its log10 probability under a byte model of nine tenths of the documents."""
    return score_texts(read_table(spark, folder, "documents").withColumn("held_out", every("doc_id", 10)))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many others share four fifths of its runs of five words, and its class."""
    return join_similar(read_table(spark, folder, "documents"), threshold=0.8, words=5).drop("copy")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many of its words a mix takes that weighs sources 1, 2, 3 in turn."""
    found = mix_sources(read_table(spark, folder, "documents"), weights=(1, 2, 3), max_epochs=3)
    return found.select("doc_id", "size", "source_size", "target", "taken", "source")


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Per web page, the text of its article."""
    return extract_main_text(read_table(spark, folder, "pages"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, where it holds e-mail addresses, IP addresses, card and phone numbers."""
    return find_personal_data(read_table(spark, folder, "documents")).drop("redacted")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, a quality score learnt from four fifths of the labelled ids."""
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label")).where(~every("doc_id", 5))
    scored = score_quality(read_table(spark, folder, "documents").select("doc_id", "text"), labels)
    return scored.select("doc_id", every("doc_id", 5).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Per embedding, how many others of its label have a cosine of 0.98, and its component."""
    return link_near_vectors(read_table(spark, folder, "embeddings"), threshold=0.98)


def filter_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Per language, order of five text filters and step, what the filter removes and what it costs."""
    return audit_text_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the newest document with the same text but for capitals."""
    return find_exact_copies(read_table(spark, folder, "documents"))
