"""Saved catalogs and exports: one file in many blocks, odd texts, cut-off files; all plans are made up."""

from __future__ import annotations

import json
import os
import random

import pytest
from offerlens.sources.exports import EXPORT_COLUMNS, read_combined_csv, write_catalog

TEXTS = ["a", "}", "{", '"', "\\", '\\"', "],[", "é\r\n", "plans", '"plans":[', None, "", " x ", "a,b"]


@pytest.fixture
def small_blocks(spark):
    """Files of a few hundred bytes are split as large ones are elsewhere."""
    names = {"spark.sql.files.maxPartitionBytes": "300", "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in names}
    for k, v in names.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def _save(folder, files: dict[str, str]) -> list[str]:
    for name, text in files.items():
        (folder / name).write_bytes(text.encode())
    return [str(folder / name) for name in files]


def test_every_export_file_names_its_provider(spark, tmp_path):
    schema = "provider string, page_key string, plan_name string, network_type string, price double"
    rows = [("ann", "ann/nbn", "A, \"b\"", "", 60.0), (None, "x", "B\nC", None, None), ("1e3", "y", "", "NBN", 1.5)]
    folders = write_catalog(spark.createDataFrame(rows, schema), str(tmp_path / "out"))
    names = [c for c, _ in EXPORT_COLUMNS]
    for kind, extra in (("csv_pages", []), ("csv_combined", ["page_key"])):
        files = [os.path.join(at, f) for at, _, found in os.walk(folders[kind]) for f in found if f.endswith(".csv")]
        assert len(files) == 3 and all(open(f).readline().strip().split(",") == names + extra for f in files)
    for kind in ("json_pages", "json_combined"):
        files = [os.path.join(at, f) for at, _, found in os.walk(folders[kind]) for f in found if f.endswith(".json")]
        assert sorted(str(json.loads(line)["provider"]) for f in files for line in open(f)) == ["1e3", "None", "ann"]
    back = read_combined_csv(spark, folders["csv_combined"]).select("provider", "page_key", "plan_name", "network_type", "price").collect()
    assert sorted(map(tuple, back), key=str) == sorted(rows, key=str)


def test_exports_have_a_file_for_each_page_not_for_each_task(spark, tmp_path):
    rows = spark.range(0, 800, 1, 8).selectExpr("'ann' AS provider", "concat('page ', id % 20) AS page_key", "cast(id AS string) AS plan_name")
    folders = write_catalog(rows, str(tmp_path / "out"))
    for kind in ("json_pages", "csv_pages"):
        files = [f for _, _, found in os.walk(folders[kind]) for f in found if f.startswith("part-")]
        assert 20 <= len(files) < 30
    assert read_combined_csv(spark, folders["csv_combined"]).select("plan_name").distinct().count() == 800
