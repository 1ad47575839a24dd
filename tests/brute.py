"""Plain-Python restatements used as brute-force references in tests."""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile

NINE = ["borrower_id", "loan_id", "country", "loan_issued_at", "report_date_local",
        "loan_duration", "outstanding_balance", "repaid_amount_day", "days_past_due"]
INTS = {"loan_duration", "days_past_due"}
DOUBLES = {"outstanding_balance", "repaid_amount_day"}


def split_csv(line: str):
    """Fields of one CSV line as (text, quoted) pairs, or None when the quoting is broken."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    break
                buf.append(line[j])
                j += 1
            fields.append(("".join(buf), True))
            i = j + 1
            if i == n:
                return fields
            if line[i] != ",":
                return None
            i += 1
        else:
            j = i
            while j < n and line[j] != ",":
                if line[j] == '"':
                    return None
                j += 1
            fields.append((line[i:j], False))
            if j == n:
                return fields
            i = j + 1


def parse_line(line: str):
    """Typed values of a data line as a dict, or None when the line is malformed."""
    fields = split_csv(line)
    if fields is None or len(fields) != 9:
        return None
    out = {}
    for name, (text, quoted) in zip(NINE, fields):
        value = text if (quoted or text != "") else None
        if name in INTS and value is not None:
            if not re.fullmatch(r"[+-]?\d+", value) or not -(2**31) <= int(value) < 2**31:
                return None
            value = int(value)
        elif name in DOUBLES and value is not None:
            if not re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", value):
                return None
            value = float(value)
        out[name] = value
    return out


def parse_date(text: str | None):
    """Date of a ``YYYY-MM-DD`` text with or without a time of day, or None."""
    if text and re.fullmatch(r"\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?", text):
        try:
            return dt.date.fromisoformat(text[:10])
        except ValueError:
            return None


def archive_lines(content: bytes):
    """(member, line_no, line) of every .csv member, or None for an unreadable archive."""
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return None
    out = []
    for info in zf.infolist():
        if info.filename.lower().endswith(".csv"):
            text = zf.read(info).decode("utf-8")
            lines = text.split("\n")
            if lines and lines[-1] == "":
                lines = lines[:-1]
            out += [(info.filename, i + 1, l) for i, l in enumerate(lines)]
    return out
