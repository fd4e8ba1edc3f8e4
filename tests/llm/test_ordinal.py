from __future__ import annotations

from pyspark.sql import functions as F

from orderflow.llm.ordinal import grade
from orderflow.llm.queries import ratings
from orderflow.session import read_table

from .corpora import corpus, frame


def test_held_out_grades_are_in_order(spark, sf_mid):
    labels = read_table(spark, sf_mid, "labels").select("doc_id", (F.col("quality") * (2 - F.col("toxic"))).alias("grade"))
    docs = read_table(spark, sf_mid, "documents")
    judged = grade(docs, labels.where("doc_id % 4 <> 0"), 3).join(labels.where("doc_id % 4 = 0"), "doc_id").toPandas()
    assert judged["selected"][judged["grade"] == 2].mean() > 0.9
    assert judged["selected"][judged["grade"] == 0].mean() < 0.5
    assert judged["expected_grade"][judged["grade"] == 0].mean() + 0.4 < judged["expected_grade"][judged["grade"] == 2].mean()
    assert all(t[0] >= t[1] for t in judged["tail"])


def test_odd_rows_and_no_ratings(spark):
    rows = corpus(1)
    none = spark.createDataFrame([(None, 1), (rows[0][0], None)], "doc_id long, grade int")
    assert grade(frame(spark, rows), none, 3).count() == len(rows)
    assert grade(frame(spark, []), none, 3).count() == 0
    few = spark.createDataFrame([(rows[i][0], i % 3) for i in range(len(rows))], "doc_id long, grade int")
    assert {r.doc_id for r in grade(frame(spark, rows), few, 3).collect()} == {i for i, _ in rows}


def test_unknown_labels_are_no_ratings(spark):
    labels = [(1, 0, None), (2, 0, 1), (3, 1, 1), (4, 1, 0), (5, None, 0), (6, 1, None), (7, None, None)]
    found = ratings(spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert {r.doc_id: r.grade for r in found.collect()} == {1: 0, 2: 0, 3: 1, 4: 2}
