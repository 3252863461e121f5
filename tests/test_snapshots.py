"""Tables changed by several writers, and versions that nobody needs any more."""

from __future__ import annotations

import os
import shutil

import pytest

from revlens import jobs
from revlens.operators.warehouse import Warehouse
from revlens.session import fresh_dir
from revlens.sources.snapshots import Conflict, Snapshots


def numbers(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "n int")


def content(store, name="a"):
    return sorted(r.n for r in store.read(name).collect())


def test_of_two_writers_one_wins_whole(spark):
    root = fresh_dir(spark, "tests", "snapshots")
    Snapshots(spark, root).publish(a=numbers(spark, 1), b=numbers(spark, 1))
    one, two = Snapshots(spark, root), Snapshots(spark, root)
    grown = one.read("a").union(numbers(spark, 2)), two.read("a").union(numbers(spark, 3))
    two.publish(a=grown[1], b=numbers(spark, 3))
    with pytest.raises(Conflict):
        one.publish(a=grown[0], b=numbers(spark, 2))
    assert content(Snapshots(spark, root)) == [1, 3] and content(Snapshots(spark, root), "b") == [3]
    one.publish(a=one.read("a").union(numbers(spark, 2)))
    assert content(Snapshots(spark, root)) == [1, 2, 3]


def test_a_version_number_is_taken_once(spark):
    store = Snapshots(spark, fresh_dir(spark, "tests", "snapshots"))
    store.publish(a=numbers(spark, 1))
    with pytest.raises(Conflict):
        store._take(1, {"a": "elsewhere"})
    assert store.current()[0] == 1 and content(store) == [1]


def test_expired_folders_can_go(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    root = fresh_dir(spark, "tests", "warehouse")
    for _ in range(3):
        jobs.replace_reviews(spark, data_dir, root)
    store = Warehouse(spark, root).snapshots
    old = store.expired(keep=2)
    assert len(old) == 1 and all(path.startswith(root) for path in old)
    before = jobs.reviews_per_bank(spark, data_dir).count(), store.read("reviews").count()
    for path in old:
        shutil.rmtree(path)  # a folder that this test made
    assert (jobs.reviews_per_bank(spark, data_dir).count(), store.read("reviews").count()) == before


def test_load_takes_a_clean_stage(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    known = spark.read.parquet(os.path.join(data_dir, "bank_apps.parquet")).selectExpr("bank_label AS bank")
    clean = jobs.clean_reviews(spark, data_dir).join(known, "bank", "left_semi")
    loaded = jobs.load_clean_reviews(spark, data_dir, clean=clean)
    assert 0 < loaded.count() <= clean.count()
