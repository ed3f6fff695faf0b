"""A plain-Python statement of the extract rules, for brute-force comparison in tests."""

from __future__ import annotations

import csv
import decimal
import io
import re

from tradestar.customs import (
    AMOUNT_COLUMNS,
    BAD_RECORD_BUDGET,
    HEADER_ALIASES,
    INTEGER_COLUMNS,
    MONTH_NAMES,
    NULL_TOKENS,
    RAW_SOURCE_COLUMNS,
)

DEC = re.compile(r"^[+-]?[0-9]+([.,][0-9]+)?$")
INT = re.compile(r"^[+-]?[0-9]+$")


def clean(h: str) -> str:
    s = h.strip().lower()
    s = "".join(ch for ch in s if ch.isalnum() or ch == "_" or ch.isspace())
    return re.sub(r"\s+", "_", s)


def records(lines: list[str]):
    """(line_no, fields) of data records with at most header-many fields, and the header."""
    ls = list(lines)
    if ls and ls[0].startswith("﻿"):
        ls[0] = ls[0][1:]
    rd = csv.reader(io.StringIO("\n".join(ls), newline=""))
    header, out, dropped = None, [], 0
    while True:
        start = rd.line_num + 1
        try:
            rec = next(rd)
        except StopIteration:
            break
        if header is None:
            header = rec
            continue
        if rec == []:
            continue
        if len(rec) > len(header):
            dropped += 1
            continue
        out.append((start, rec + [None] * (len(header) - len(rec))))
    return header, out, dropped


def parse_dec(t):
    if t is None:
        return None, True
    if not DEC.match(t):
        return None, False
    return decimal.Decimal(t.replace(",", ".")).quantize(decimal.Decimal("0.000001")), True


def parse_int(t):
    if t is None:
        return None, True
    if not INT.match(t):
        return None, False
    v = int(t)
    return (v, True) if -(2 ** 63) <= v < 2 ** 63 else (None, False)


def load_file(file_name: str, lines: list[str]):
    """Typed rows kept from one file (empty when over budget) and its bad-record count."""
    import datetime as dt

    header, recs, _ = records(lines)
    names = [clean(h) for h in (header or [])]
    pos = {}
    for i, n in enumerate(names):
        pos.setdefault(HEADER_ALIASES.get(n, n), i)
    m = re.search(r"_(\d{4})_([A-Z]+)_", file_name)
    period = dt.date(int(m.group(1)), MONTH_NAMES.index(m.group(2)) + 1, 1)
    rows, n_bad = [], 0
    for _, f in recs:
        f = [None if (x is None or x in NULL_TOKENS) else x for x in f]
        row, bad = [], False
        for c in RAW_SOURCE_COLUMNS:
            t = f[pos[c]] if c in pos else None
            if c in INTEGER_COLUMNS:
                v, ok = parse_int(t)
            elif c in AMOUNT_COLUMNS:
                v, ok = parse_dec(t)
            else:
                v, ok = t, True
            bad |= not ok
            row.append(v)
        if bad:
            n_bad += 1
        else:
            rows.append(tuple(row) + (period,))
    return (rows if n_bad <= BAD_RECORD_BUDGET else []), n_bad
