"""Packing a stored history and erasing data from it."""

from __future__ import annotations

import json
import os
import tempfile
import uuid
from collections import Counter

import pytest

from changeflow.operators import history
from changeflow.plans import state_jobs
from changeflow.schemas import BRONZE
from tests import brute

DAY_US = 86_400_000_000


@pytest.fixture()
def made(spark):
    """A table of three days, each in several files, with repeats and an empty row."""
    image = lambda i: json.dumps({"id": i, "name": f"made up {i}"})
    rows = [(i % 7, None, image(i % 7), "{}", "c", None, DAY_US * (i % 2), None) for i in range(40)]
    rows += [(None, image(3), None, None, "d", None, DAY_US, None), (3, None, '{"name":"x"}', None, "u", None, 0, None), (None,) * 8]
    name, root = f"history_{uuid.uuid4().hex}", tempfile.mkdtemp(prefix="changeflow-history-")
    history.create(spark, name, f"{root}/first", spark.createDataFrame(rows, BRONZE), files=5)
    return name, root


def _rows(spark, name):
    return Counter(map(tuple, history.read(spark, name).collect()))


def _files(spark, name):
    return {r.day: r.files for r in history.files_per_day(spark, name).collect()}


def test_compaction_keeps_rows_and_lowers_files(spark, made):
    name, root = made
    rows, files = _rows(spark, name), _files(spark, name)
    assert files["1970-01-01"] > 1 and files[history.NO_DAY] == 1
    replaced = history.compact(spark, name, f"{root}/second")
    assert len(replaced) == 2 and all("first" in folder for folder in replaced)
    assert _rows(spark, name) == rows and set(_files(spark, name).values()) == {1}
    assert history.compact(spark, name, f"{root}/third") == []


def test_failed_rewrite_leaves_the_history(spark, made):
    name, root = made
    rows, files = _rows(spark, name), _files(spark, name)
    os.makedirs(f"{root}/taken")
    with pytest.raises(Exception, match="ALREADY_EXISTS"):
        history.compact(spark, name, f"{root}/taken")
    assert _rows(spark, name) == rows and _files(spark, name) == files


def test_erasure_rewrites_only_days_with_the_ids(spark, made):
    name, root = made
    before = history.read(spark, name).collect()
    replaced = history.erase(spark, name, f"{root}/second", spark.createDataFrame([(3,), (None,), (99,)], "id long"))
    assert len(replaced) == 2  # not the day of rows without a time
    want = Counter()
    for r in before:
        row = r.asDict()
        for side in ("before_json", "after_json"):
            if row[side] and json.loads(row[side]).get("id", row["id"]) == 3:
                row[side] = '{"id":3}'
        want[tuple(row.values())] += 1
    assert _rows(spark, name) == want
    assert not any("first" in f for f in spark.table(name).where("day != 'none'").inputFiles())
    assert history.erase(spark, name, f"{root}/third", spark.createDataFrame([(3,)], "id long")) == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_deleted_customers_leave_no_data(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    gone = {r.id for r in state_jobs.deleted_customers(spark, base).collect()}
    want = Counter()
    rows = spark.read.parquet(f"{base}/bronze_customers.parquet").select(*BRONZE.fieldNames()).collect()
    value = lambda text: None if text is None else json.dumps(json.loads(text), sort_keys=True)
    for r in rows:
        row = r.asDict()
        for side in ("before_json", "after_json"):
            image = json.loads(row[side]) if row[side] else None
            owner = brute._int(image.get("id")) if isinstance(image, dict) else None
            owner = row["id"] if owner is None else owner
            row[side] = json.dumps({"id": owner}) if row[side] and owner in gone else value(row[side])
        want[tuple(row.values())] += 1
    got = Counter((r[0], value(r[1]), value(r[2]), *r[3:]) for r in state_jobs.erase_deleted_customers(spark, base).collect())
    assert gone and got == want
