"""The feed pipeline against a plain-Python restatement, across a stop and restart."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time
from collections import defaultdict

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import brute
from conftest import data_dir
from loanlens.schema import SNAPSHOT_COLUMNS
from loanlens.streaming import missed_payments


def _expected(lines: pd.DataFrame):
    """Kept rows keyed by (feed_file, line_no), per the ingest rules, in arrival order."""
    seen, kept, counts = set(), {}, {}
    for r in lines.sort_values(["arrived_at", "feed_file", "line_no"]).itertuples():
        c = counts.setdefault(r.feed_file, {"n_lines": 0, "n_blank": 0, "n_malformed": 0, "n_replayed": 0, "n_parsed": 0})
        c["n_lines"] += 1
        if r.line_no == 1:
            continue
        if r.line == "":
            c["n_blank"] += 1
            continue
        parsed = brute.parse_line(r.line)
        if parsed is None:
            c["n_malformed"] += 1
        elif r.line in seen:
            c["n_replayed"] += 1
        else:
            seen.add(r.line)
            c["n_parsed"] += 1
            kept[(r.feed_file, r.line_no)] = tuple(parsed[x] for x in SNAPSHOT_COLUMNS)
    return kept, counts


def _land(lines: pd.DataFrame, folder: str, files: list[str], start: float) -> None:
    """Write the given feed files as parquet files, with modification times in arrival order."""
    for i, name in enumerate(files):
        part = lines[lines["feed_file"] == name]
        path = os.path.join(folder, name.replace(".csv", ".parquet"))
        pq.write_table(pa.Table.from_pandas(part, preserve_index=False), path)
        os.utime(path, (start + i, start + i))


def _missed(lines: pd.DataFrame) -> dict:
    """Alerts worked out from all lines at once: loan -> (borrower, first and last missed day, balance)."""
    rows = defaultdict(list)
    for line in set(lines[lines["line_no"] > 1]["line"]) - {""}:
        r = brute.parse_line(line)
        day = r and brute.parse_date(r["report_date_local"])
        if day and (r["borrower_id"] or "").strip(" ") and (r["loan_id"] or "").strip(" ") and r["loan_issued_at"]:
            rows[r["loan_id"].strip(" ").lower()].append((day, r))
    out = {}
    for loan, own in rows.items():
        paid, owed = defaultdict(float), defaultdict(float)
        for day, r in own:
            paid[day], owed[day] = max(paid[day], r["repaid_amount_day"] or 0), max(owed[day], r["outstanding_balance"] or 0)
        terms = [r["loan_duration"] for _, r in own if r["loan_duration"] is not None]
        for day in sorted(paid):
            week = [day - dt.timedelta(days=n) for n in range(7)]
            if terms and max(terms) <= 60 and all(d in paid and paid[d] <= 0 for d in week) and owed[day] > 0:
                out[loan] = (max(r["borrower_id"].strip(" ") for _, r in own), week[-1], day, owed[day])
                break
    return out


def _standing(spark, changes: str) -> dict:
    return {r.loan_id: tuple(r)[1:] for r in missed_payments.missed_payments(spark, changes).collect()}


def test_missed_payments_with_restarts(spark):
    lines = pq.read_table(os.path.join(data_dir("sf0.01"), "snapshot_feed.parquet")).to_pandas()
    order = lines.groupby("feed_file")["arrived_at"].min().sort_values().index.tolist()
    landing, start, third = tempfile.mkdtemp(prefix="loanlens-feed-"), time.time() - 10_000, len(order) // 3
    for n in (0, third, 2 * third):
        _land(lines, landing, order[n : n + third if n < 2 * third else None], start + n)
        changes = missed_payments.run_missed_payments(spark, landing, max_files_per_trigger=5)
    assert _standing(spark, changes) == _missed(lines) != {}


def test_late_lines_withdraw_an_alert(spark):
    """Lines made up for this test."""
    landing, start = tempfile.mkdtemp(prefix="loanlens-feed-"), time.time() - 10_000

    def land(n: int, *rows: tuple) -> dict:
        """Rows of (loan, day, term, balance, paid)."""
        text = ["header", *(f"b1,{loan},Estonia,2025-12-20,2026-01-{day:02},{term},{owed},{paid}," for loan, day, term, owed, paid in rows)]
        name = f"feed_2026-01-{n:02}_1_01.csv"
        _land(pd.DataFrame({"feed_file": name, "line_no": pd.Series(range(1, len(text) + 1), dtype="int32"), "line": text, "arrived_at": pd.Timestamp("2026-01-09")}), landing, [name], start + n)
        return _standing(spark, missed_payments.run_missed_payments(spark, landing))

    days = [(loan, d, 30, 50.0, 0.0) for loan in ("l1", "l2", "l3") for d in range(1, 8) if (loan, d) != ("l2", 4)]
    alert = ("b1", dt.date(2026, 1, 1), dt.date(2026, 1, 7), 50.0)
    assert land(1, *days) == {"l1": alert, "l3": alert}
    # A payment comes to light for l1, the missing day of l2 arrives, and l3 turns out to run for 90 days.
    assert land(2, ("L1", 3, 30, 40.0, 10.0), ("l2", 4, 30, 50.0, 0.0), ("l3", 2, 90, 50.0, 0.0)) == {"l2": alert}
    assert land(3, ("l1", 8, 30, 40.0, 0.0), ("l1", 9, 30, 40.0, 0.0), ("l1", 10, 30, 45.0, 0.0)) == {"l1": ("b1", dt.date(2026, 1, 4), dt.date(2026, 1, 10), 45.0), "l2": alert}
