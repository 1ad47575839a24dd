"""Input that once could stop a job: long fields, damaged archives, empty columns, tables stored as folders."""

from __future__ import annotations

import datetime as dt
import io
import os
import shutil
import tempfile
import zipfile

import pytest
from loanlens.operators import default_model, quality
from loanlens.schema import ARCHIVE_SCHEMA

LINE = 'B1,"{}",Estonia,2025-01-01,2025-01-02,30,10.5,0,'


def _archive(members: dict[str, str], damage: str | None = None, packing: int = zipfile.ZIP_STORED) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", packing) as z:
        for name, text in members.items():
            z.writestr(name, text)
    made = out.getvalue()
    return made.replace(damage.encode(), damage.upper().encode(), 1) if damage else made


def _sent(spark, *archives_sent: tuple[str, bytes]):
    rows = [(name, dt.datetime(2025, 1, 3 + i), len(c), c) for i, (name, c) in enumerate(archives_sent)]
    return spark.createDataFrame(rows, ARCHIVE_SCHEMA)


def test_summary_keeps_columns_without_values(spark):
    df = spark.createDataFrame([(1.0, None), (3.0, None)], "a double, b double")
    found = {r.column_name: (r.n, r["mean"], r.p50) for r in quality.numeric_summary(df, columns=["a", "b"]).collect()}
    assert found == {"a": (2, 2.0, 2.0), "b": (0, None, None)}


def test_indicators_of_any_countries(spark):
    rows = spark.createDataFrame([("b",), ("a",), ("c",), ("b",)], "country string")
    found = default_model.country_indicators(rows)
    assert sorted((r.country, r.indicators) for r in found.collect()) == [("a", [0, 0]), ("b", [1, 0]), ("b", [1, 0]), ("c", [0, 1])]
    assert default_model.country_indicators(rows.filter("country = 'a'")).first().indicators == []
