"""Stratified split quotas and membership, row replication, confusion matrix and report."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wordloom.operators import metrics, split


def test_quota_example():
    assert split.split_quotas({0: 58, 1: 341}) == {0: (46, 12), 1: (273, 68)}


def test_quotas_sum_and_single_row_class():
    quotas = split.split_quotas({0: 7, 1: 5, 2: 3})
    assert sum(t for _, t in quotas.values()) == 3  # ceil(0.2 * 15)
    assert sum(tr for tr, _ in quotas.values()) == 12
    with pytest.raises(ValueError):
        split.split_quotas({0: 10, 1: 1})


def docs_frame(spark, partitions):
    rows = [(i, i % 3, 1 + (i % 4 == 0) * 5) for i in range(200)]
    return spark.createDataFrame(rows, "id long, label int, copies long").repartition(partitions)


def test_assignment_meets_quotas_and_ignores_partitioning(spark, monkeypatch):
    monkeypatch.setattr(split, "DOCS_PER_BUCKET", 16)
    first = split.assign_split(docs_frame(spark, 1), "id").collect()
    second = split.assign_split(docs_frame(spark, 7), "id").collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))
    counts = {}
    for r in first:
        c = counts.setdefault(r.label, [0, 0])
        c[0] += r.copies
        c[1] += r.test_copies
    quotas = split.split_quotas({k: v[0] for k, v in counts.items()})
    assert {k: v[1] for k, v in counts.items()} == {k: q[1] for k, q in quotas.items()}
    assert all(0 <= r.test_copies <= r.copies for r in first)


def test_membership_does_not_depend_on_the_number_of_buckets(spark, monkeypatch):
    docs = docs_frame(spark, 3)
    found = []
    for per_bucket in (10**9, docs.count() / 4, docs.count() / 64):
        monkeypatch.setattr(split, "DOCS_PER_BUCKET", per_bucket)
        found.append(sorted(map(tuple, split.assign_split(docs, "id").collect())))
    assert found[0] == found[1] == found[2]


def test_split_rows_has_one_row_per_input_row(spark):
    assigned = spark.createDataFrame([(1, 0, 3, 1), (2, 0, 1, 0), (3, 1, 25_000, 7)],
                                     "id long, label int, copies long, test_copies long")
    rows = split.split_rows(assigned, "id")
    got = {(r["id"], r["split"]): r["n"] for r in rows.groupBy("id", "split").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert got == {(1, "train"): 2, (1, "test"): 1, (2, "train"): 1, (3, "train"): 24_993, (3, "test"): 7}


def test_confusion_matrix_and_report_example(spark):
    actual = [0, 0, 0, 1, 2, 2]
    predicted = [0, 0, 2, 2, 2, 0]
    pairs = spark.createDataFrame(list(zip(actual, predicted)), "actual int, predicted int")
    cells = metrics.confusion_matrix(pairs, 3)
    assert cells.count() == 9
    assert cells.agg(F.sum("n")).first()[0] == 6
    report = {r.row: r for r in metrics.classification_report(cells, ["a", "b", "c"]).collect()}
    assert report["accuracy"].f1 == pytest.approx(0.5)
    assert (report["b"].precision, report["b"].recall, report["b"].f1) == (0.0, 0.0, 0.0)
    assert report["a"].f1 == pytest.approx(0.666667, abs=1e-6)
    assert report["c"].precision == pytest.approx(0.333333, abs=1e-6)
    assert report["c"].f1 == pytest.approx(0.4)
    assert report["macro avg"].precision == pytest.approx(0.333333, abs=1e-6)
    assert report["macro avg"].recall == pytest.approx(0.388889, abs=1e-6)
    assert report["macro avg"].f1 == pytest.approx(0.355556, abs=1e-6)
    assert report["weighted avg"].precision == pytest.approx(0.444444, abs=1e-6)
    assert report["weighted avg"].f1 == pytest.approx(0.466667, abs=1e-6)
    assert report["macro avg"].support == 6
