"""Features of examined persons: text terms, hashed counts, TF-IDF, category indexes,
one-hot positions, min-max scaling, and one assembled vector per person.

Training persons have measured targets; test persons do not. Every fitted
quantity (document frequencies, category order, min and max) comes from
training persons only. The long-form functions state each block exactly;
``feature_pipeline`` builds the same blocks with Spark ML for the models.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import (IDF, HashingTF, MinMaxScaler, OneHotEncoder, StringIndexer,
                                VectorAssembler)
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsense.functions.text import text_terms

HASH_BUCKETS = 1000


def persons(records: DataFrame, targets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(training, test) person ids: with records and with / without a target row."""
    examined = records.select("vid").distinct()
    labelled = targets.select("vid")
    return examined.join(labelled, "vid", "left_semi"), examined.join(labelled, "vid", "left_anti")


def items_with_role(roles: DataFrame, role: str) -> DataFrame:
    return roles.where(F.col("role") == role).select("table_id")


def text_term_rows(long_values: DataFrame, nlp_items: DataFrame) -> DataFrame:
    """(vid, table_id, terms) for every person and free-text item."""
    return long_values.join(nlp_items, "table_id", "left_semi").select(
        "vid", "table_id", text_terms(F.col("value")).alias("terms"))


def hashed_term_counts(term_rows: DataFrame, buckets: int = HASH_BUCKETS) -> DataFrame:
    """Term counts folded into ``buckets`` hashed positions, with the number of terms."""
    tf = HashingTF(inputCol="terms", outputCol="features", numFeatures=buckets)
    return tf.transform(term_rows).select("vid", "table_id", F.size("terms").cast("long").alias("n_terms"),
                                          "features")


def tf_idf(term_rows: DataFrame, train_ids: DataFrame) -> DataFrame:
    """Per person, item and term: tf, idf = ln((N + 1) / (df + 1)) fitted on training persons, weight.

    N = training persons with a row for the item; df = those whose terms
    contain the term. Terms no training person has get ln(N + 1).
    """
    tf = (term_rows.select("vid", "table_id", F.explode("terms").alias("term"))
          .groupBy("vid", "table_id", "term").agg(F.count("*").alias("tf")))
    train_rows = term_rows.join(train_ids, "vid", "left_semi")
    n = train_rows.groupBy("table_id").agg(F.count("*").alias("n_docs"))
    df = (tf.join(train_ids, "vid", "left_semi")
          .groupBy("table_id", "term").agg(F.count("*").alias("df")))
    out = tf.join(df, ["table_id", "term"], "left").join(n, "table_id", "left")
    idf = F.log((F.coalesce("n_docs", F.lit(0)) + 1.0) / (F.coalesce("df", F.lit(0)) + 1.0))
    return out.select("vid", "table_id", "term", "tf", idf.alias("idf"), (F.col("tf") * idf).alias("weight"))


def category_sizes(long_values: DataFrame, enum_items: DataFrame, train_ids: DataFrame) -> DataFrame:
    """Per enum item: the number of distinct non-null training values."""
    return (long_values.join(enum_items, "table_id", "left_semi").join(train_ids, "vid", "left_semi")
            .where(F.col("value").isNotNull()).groupBy("table_id")
            .agg(F.count_distinct("value").cast("int").alias("size")))


def category_index(long_values: DataFrame, enum_items: DataFrame, train_ids: DataFrame) -> DataFrame:
    """Per enum item and value seen: its index by falling training frequency (ties by value).

    Values unseen in training, and null, take the number of training values.
    """
    vals = long_values.join(enum_items, "table_id", "left_semi")
    counts = (vals.join(train_ids, "vid", "left_semi").where(F.col("value").isNotNull())
              .groupBy("table_id", "value").agg(F.count("*").alias("n")))
    w = Window.partitionBy("table_id").orderBy(F.desc("n"), F.asc("value"))
    ranked = counts.withColumn("index", (F.row_number().over(w) - 1).cast("int"))
    sizes = category_sizes(long_values, enum_items, train_ids)
    seen = vals.select("table_id", "value").distinct()
    out = (seen.join(ranked.select("table_id", "value", "index"), ["table_id", "value"], "left")
           .join(sizes, "table_id", "left"))
    size = F.coalesce("size", F.lit(0))
    return out.select("table_id", "value", F.coalesce("index", size).alias("index"))


def one_hot_positions(long_values: DataFrame, enum_items: DataFrame, train_ids: DataFrame) -> DataFrame:
    """Per person and enum item: vector size (training values) and hot position, null when all zeros."""
    index = category_index(long_values, enum_items, train_ids)
    sizes = category_sizes(long_values, enum_items, train_ids)
    vals = (long_values.join(enum_items, "table_id", "left_semi")
            .join(sizes, "table_id", "left"))
    looked = vals.join(index.withColumnRenamed("value", "v2").withColumnRenamed("table_id", "t2"),
                       (F.col("table_id") == F.col("t2")) & F.col("value").eqNullSafe(F.col("v2")), "left")
    size = F.coalesce("size", F.lit(0))
    hot = F.when(F.col("index") < size, F.col("index"))
    return looked.select("vid", "table_id", size.cast("int").alias("size"), hot.cast("int").alias("hot"))


def min_max_scaled(long_values: DataFrame, numeric_items: DataFrame, train_ids: DataFrame) -> DataFrame:
    """Per person and numerical item: (x - lo) / (hi - lo) with training lo and hi; 0.5 when equal."""
    vals = long_values.join(numeric_items, "table_id", "left_semi").select(
        "vid", "table_id", F.coalesce(F.col("value").try_cast("double"), F.lit(0.0)).alias("x"))
    bounds = (vals.join(train_ids, "vid", "left_semi").groupBy("table_id")
              .agg(F.min("x").alias("lo"), F.max("x").alias("hi")))
    out = vals.join(bounds, "table_id", "inner")
    scaled = F.when(F.col("hi") == F.col("lo"), F.lit(0.5)).otherwise(
        (F.col("x") - F.col("lo")) / (F.col("hi") - F.col("lo")))
    return out.select("vid", "table_id", scaled.alias("scaled"))


def _col(item: str) -> str:
    return f"i_{item}"


def model_input(wide: DataFrame, numeric: list[str], enums: list[str], texts: list[str]) -> DataFrame:
    """One row per person: numerical items as doubles (null 0), enum items as text, terms per text item."""
    cols = [F.coalesce(F.col(f"`{i}`").try_cast("double"), F.lit(0.0)).alias(_col(i)) for i in numeric]
    cols += [F.col(f"`{i}`").alias(_col(i)) for i in enums]
    cols += [text_terms(F.col(f"`{i}`")).alias(_col(i)) for i in texts]
    return wide.select("vid", *cols)


def feature_pipeline(numeric: list[str], enums: list[str], texts: list[str],
                     buckets: int = HASH_BUCKETS) -> Pipeline:
    """Numeric block, TF-IDF text blocks, one-hot category block and min-max scaled block, assembled.

    A document frequency belongs to one position of the vector, so all text items are fitted in one pass.
    """
    stages = []
    blocks = []
    if numeric:
        stages.append(VectorAssembler(inputCols=[_col(i) for i in numeric], outputCol="_num"))
        stages.append(MinMaxScaler(inputCol="_num", outputCol="_scaled"))
        blocks.append("_num")
    if texts:
        counts = [f"_tf_{i}" for i in texts]
        stages += [HashingTF(inputCol=_col(i), outputCol=c, numFeatures=buckets) for i, c in zip(texts, counts, strict=True)]
        stages.append(VectorAssembler(inputCols=counts, outputCol="_tf"))
        stages.append(IDF(inputCol="_tf", outputCol="_tfidf"))
        blocks.append("_tfidf")
    if enums:
        idx = [f"_idx_{i}" for i in enums]
        stages.append(StringIndexer(inputCols=[_col(i) for i in enums], outputCols=idx,
                                    handleInvalid="keep", stringOrderType="frequencyDesc"))
        stages.append(OneHotEncoder(inputCols=idx, outputCols=[f"_oh_{i}" for i in enums], dropLast=True))
        blocks += [f"_oh_{i}" for i in enums]
    if numeric:
        blocks.append("_scaled")
    stages.append(VectorAssembler(inputCols=blocks, outputCol="features", handleInvalid="keep"))
    return Pipeline(stages=stages)
