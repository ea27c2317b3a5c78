"""The stages on documents with odd rows, one after the other."""

import random

import corpus_pipeline


def test_stages(spark, data_root):
    folder = f"{data_root}/sf0.001"
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    first = documents.limit(1)
    odd = spark.createDataFrame([(None, None, None, None, None), (-1, "", "en", None, 0), (-1, "", "en", None, 0), (-2, "one", None, "s", 3)], documents.schema)
    docs = documents.unionByName(first).unionByName(odd)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == documents.columns
        assert 0 < kept.count() <= docs.count()
        docs = spark.createDataFrame(kept.toPandas(), documents.schema)
    assert docs.groupBy("doc_id").count().where("count > 1").count() == 0
    mixed = corpus_pipeline.mix_to_weights(spark, docs, folder)
    assert mixed.count() == docs.count() and "taken" in mixed.columns


def test_no_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    none = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0


def test_toxic_documents_go(spark, tmp_path):
    """Made-up documents of good quality; one word in some of them makes these toxic."""
    rng = random.Random(4)
    made = []
    for i in range(500):
        words = [rng.choice("rain falls on the old mill and river stones near many hills".split()) for _ in range(90)]
        made.append((i, " ".join(words + ["scum"] * (i % 6 == 0))))
    labels = [(i, 1, int(i % 6 == 0)) for i in range(400)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = corpus_pipeline.drop_low_quality(spark, spark.createDataFrame(made, "doc_id long, text string"), str(tmp_path))
    assert {r.doc_id for r in kept.collect() if r.doc_id >= 400} == {i for i in range(400, 500) if i % 6}
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 1  # both models read a text at once, so a task needs one Python process


def test_copies_leave_no_empty_documents(spark):
    texts = ["a b c\nd e f", "a b c\nd e f", "", None, "--", "d e f\n--", "a b c\n日本", "own\nown"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    left = {r.doc_id: r.text for r in corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()}
    assert left == {0: texts[0], 2: "", 3: None, 4: "--", 6: "日本", 7: "own"}


def test_one_of_near_copies_stays(spark, tmp_path):
    """Near copies share all lines but one, which leaves them nothing in common once those lines are gone."""
    rng = random.Random(7)
    line = lambda: " ".join(f"w{rng.randrange(10_000)}" for _ in range(12))
    made = []
    for i in range(12):
        lines = [line() for _ in range(20)]
        made += [(10 * i + k, "\n".join(lines[:-1] + [line()])) for k in range(3)]
    docs = spark.createDataFrame(made, "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for stage in (corpus_pipeline.drop_repeated_lines, corpus_pipeline.keep_one_of_similar):
        docs = stage(spark, docs, str(tmp_path))
    assert {tuple(r) for r in docs.collect()} == {row for row in made if row[0] % 10 == 0}
