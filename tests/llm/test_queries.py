"""Jobs over a folder of tables, with the settings that they run with."""

import hashlib
import zlib

import pytest

from shopsense.llm import queries
from tests.llm.rows import key
from tests.llm.test_copies_and_audit import audit_by_force, lowered
from tests.llm.test_passages_and_lines import contamination_by_force, passages_by_force


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def texts(spark, folder):
    return [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]


def test_passages_of_thirteen_words(spark, folder, texts):
    found = queries.repeated_passages(spark, folder).select("doc_id", "n_words", "n_removed", "kept_sha256")
    assert sorted(map(tuple, found.collect()), key=key) == sorted(passages_by_force(texts, 13), key=key)


def test_benchmark_windows_of_ten_words(spark, folder, texts):
    items = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").limit(40).collect()]
    found = {r.doc_id: r for r in queries.benchmark_overlap(spark, folder).collect()}
    assert len(found) == len(texts)
    for doc_id, n_words, n_hit, *_ in contamination_by_force(texts[:60], items, 10):
        assert found[doc_id].n_words == n_words and found[doc_id].n_hit >= n_hit


def test_exact_copies(spark, folder, texts):
    groups = {}
    for i, text in texts:
        groups.setdefault(lowered(text), []).append(i)
    expected = [(i, max(groups[lowered(t)]), len(groups[lowered(t)]), i == max(groups[lowered(t)]), hashlib.sha256(lowered(t).encode()).hexdigest()) for i, t in texts]
    assert sorted(map(tuple, queries.exact_copies(spark, folder).collect())) == sorted(expected)


def test_filter_orders(spark, folder):
    documents = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang", "text").collect()]
    labels = {r.doc_id: (r.quality, r.toxic) for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    assert sorted(map(tuple, queries.filter_orders(spark, folder).collect())) == sorted(audit_by_force(documents, labels))


def test_split_of_ids(spark):
    """A fixed part of all ids is held out, the same in every run."""
    ids = spark.range(1000).withColumnRenamed("id", "doc_id")
    held = {r.doc_id for r in ids.where(queries.every("doc_id", 5)).collect()}
    assert held == {i for i in range(1000) if zlib.crc32(str(i).encode()) % 5 == 0}
