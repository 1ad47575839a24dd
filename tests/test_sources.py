"""CSV line parsing and ZIP delivery ingestion, checked against a plain-Python parser."""

from __future__ import annotations

import io
import os
import zipfile

import pyarrow.parquet as pq

import brute
from loanlens.schema import SNAPSHOT_COLUMNS

# Made-up lines for the test, covering quoting, field counts and number formats.
ODD_LINES = [
    "B1,L1,Estonia,2025-01-01,2025-01-02,30,100.5,0.0,",
    '" B1","L1",Estonia,2025-01-01 10:00:00,2025-01-02,30,100.5,0.0,3',
    'B1,L1,"Est, onia","",2025-01-02,30,"1.234,56",0.0,',
    "B1,L1,Estonia,2025-01-01,2025-01-02,abc,100.5,0.0,",
    "B1,L1,Estonia,2025-01-01,2025-01-02,30,100.5",
    "B1,L1,Estonia,2025-01-01,2025-01-02,30,100.5,0.0,,",
    'B1,"L""1",Estonia,,,,,,',
    'B1,L1"x,Estonia,2025-01-01,2025-01-02,30,100.5,0.0,',
    ",,,,,,,,",
    "B1,L1,Estonia,2025-01-01,2025-01-02,99999999999,-5,1e3,",
    "\tB1 ,L1,Netherlands,n/a,2025/01/02,36,-1.5,.5,7",
]


def _expected_archive_rows(tables: str):
    table = pq.read_table(os.path.join(tables, "snapshot_archives.parquet")).to_pylist()
    readable = {}
    for a in table:
        lines = brute.archive_lines(a["content"])
        if lines is not None:
            readable[a["archive_name"]] = (a, lines)
    newest = {}
    for name, (a, _) in readable.items():
        day = name[len("delivery_"):].split("_")[0]
        if day not in newest or a["delivered_at"] > newest[day]["delivered_at"]:
            newest[day] = a
    rows = []
    for a in newest.values():
        for member, no, line in readable[a["archive_name"]][1]:
            if no == 1 or line == "":
                continue
            parsed = brute.parse_line(line)
            if parsed is not None:
                rows.append(tuple(parsed[c] for c in SNAPSHOT_COLUMNS) + (a["archive_name"],))
    unreadable = {a["archive_name"] for a in table} - set(readable)
    return sorted(rows, key=str), unreadable


def test_sql_over_frames_runs_ctes_windows_and_subqueries(spark):
    from loanlens.session import sql_over_frames

    loans = spark.createDataFrame([("b1", 10.0), ("b1", 30.0), ("b2", 5.0), ("b3", None)], "borrower_id string, bal double")
    names = spark.createDataFrame([("b1", "Ann"), ("b2", "Bo")], "borrower_id string, name string")
    out = sql_over_frames(
        """
        WITH t AS (SELECT borrower_id, sum(bal) AS total FROM loans GROUP BY borrower_id)
        SELECT n.name, t.total, rank() OVER (ORDER BY t.total DESC) AS rk
        FROM t JOIN names n USING (borrower_id)
        WHERE t.total > (SELECT min(bal) FROM loans)
        """,
        loans=loans,
        names=names,
    )
    assert [tuple(r) for r in out.orderBy("rk").collect()] == [("Ann", 40.0, 1)]
