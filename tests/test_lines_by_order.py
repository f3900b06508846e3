"""Order lines dealt out by order."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from salesmart.plans import jobs, model
from tests.conftest import rows_of, sample


def test_parts_hold_whole_orders_and_do_not_grow_with_the_table(spark, monkeypatch):
    monkeypatch.setattr(model, "LINES_IN_TASK", 1000)
    found = model.SalesModel(spark, sample("sf0.01"))
    lines = found.lines_by_order.withColumn("_task", F.spark_partition_id()).cache()
    assert sorted(rows_of(lines.drop("_task")), key=repr) == sorted(rows_of(found.lines), key=repr)
    assert lines.groupBy("_task").count().agg(F.max("count")).first()[0] < 3000
    assert lines.groupBy("order_number").agg(F.count_distinct("_task").alias("n")).agg(F.max("n")).first()[0] == 1
    lines.unpersist()


@pytest.mark.parametrize("job", [jobs.products_bought_together, jobs.allocate_stock])
def test_jobs_on_whole_orders_use_these_parts(spark, monkeypatch, job):
    monkeypatch.setattr(model, "LINES_IN_TASK", 1000)
    tasks = -(-spark.read.parquet(f"{sample('sf0.01')}/orderdetails.parquet").count() // 1000)
    dealt = []
    found = model.SalesModel.lines_by_order.func
    monkeypatch.setattr(model.SalesModel, "lines_by_order", property(lambda m: dealt.append(found(m)) or dealt[-1]))
    job(spark, sample("sf0.01"))
    assert [lines.rdd.getNumPartitions() for lines in dealt] == [tasks]
