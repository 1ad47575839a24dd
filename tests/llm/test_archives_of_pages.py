"""WARC archives: what is written comes back, and damage shows."""

from __future__ import annotations

import hashlib
import io

import pytest

from loanlens.llm import warc


def test_pages_come_back_with_shared_payloads_stored_once(spark):
    long = "<p>é" + "x" * 1000
    html = {1: long, 2: "<p>short", 3: long, 4: None, 5: "", 6: "<p>short", 7: long, 8: "\r\n\r\nhead: er\r\n\r\n" * 200, None: "<b>"}
    pages = spark.createDataFrame([(i, f"https://example.org/a b\n{i}", h, "x") for i, h in html.items()], "page_id long, url string, html string, digest string")
    rows = warc.read_archives(warc.write_archives(pages, warc.archive_folder(spark))).collect()
    assert len(rows) == len(html)
    for r in rows:
        payload = (html[r.page_id] or "").encode()
        revisit = r.page_id in (1, 3)
        assert (r.payload_bytes, r.payload_digest, r.verified) == (len(payload), hashlib.sha1(payload).hexdigest(), True)
        assert (r.record_type, r.refers_to) == (("revisit", 7) if revisit else ("response", None))
        assert (r.payload and bytes(r.payload)) == (None if revisit else payload)


def test_an_empty_table_makes_no_archive(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(warc.write_archives(pages, warc.archive_folder(spark))).count() == 0


def test_damage_is_found():
    payload = b"some page"
    made = warc.record(1, None, payload, hashlib.sha1(payload).hexdigest(), None, "2025-01-01T00:00:00Z")
    whole, second = warc.members(io.BytesIO(made * 2))
    assert whole == second and warc.parse(whole)["verified"]
    assert not warc.parse(whole.replace(b"some page", b"same page"))["verified"]
    with pytest.raises(EOFError):
        list(warc.members(io.BytesIO(made[:-20])))
