"""Summaries add up to the rows they are made of, on tables with nulls and repeated rows."""

from pyspark.sql import functions as F

from shopsense.plans import footfall


def test_rejects_add_up(spark, data_root):
    folder = f"{data_root}/odd"
    jobs = footfall.Footfall(spark, folder)
    total = footfall.probe_rejects(spark, folder).agg(F.sum("sightings")).first()[0]
    assert total == jobs.rejects.count() == jobs.sightings.count() - jobs.settled.count() > 0


def test_heatmap_adds_up(spark, data_root):
    folder = f"{data_root}/sf0.001"
    heat = footfall.visit_hour_heatmap(spark, folder)
    shops = {r.shop_id: (r.rows, r.visits) for r in heat.groupBy("shop_id").agg(F.count("*").alias("rows"), F.sum("visits").alias("visits")).collect()}
    log = {r.shop_id: (168, r["count"]) for r in footfall.Footfall(spark, folder).visits.groupBy("shop_id").count().collect()}
    assert shops == log
