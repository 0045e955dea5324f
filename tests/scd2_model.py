"""A plain-Python statement of the feed parsing and type 2 rules, used as a brute-force oracle."""

from __future__ import annotations

import datetime as dt

HEADER = "customer_id,name,email,phone"


def split_csv(line: str):
    """Fields of a CSV line, or None when quoting is malformed."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            i += 1
            buf = []
            while True:
                if i >= n:
                    return None
                if line[i] == '"':
                    if i + 1 < n and line[i + 1] == '"':
                        buf.append('"')
                        i += 2
                        continue
                    i += 1
                    break
                buf.append(line[i])
                i += 1
            fields.append("".join(buf))
            if i == n:
                return fields
            if line[i] != ",":
                return None
            i += 1
        else:
            j = line.find(",", i)
            if j < 0:
                fields.append(line[i:])
                return fields
            fields.append(line[i:j])
            i = j + 1


def parse(line: str):
    """(status, customer_id, name, email, phone) of a feed line."""
    if line == HEADER:
        return ("header", None, None, None, None)
    if line == "":
        return ("empty", None, None, None, None)
    f = split_csv(line)
    if f is None or len(f) != 4:
        return ("bad_field_count", None, None, None, None)
    vals = [v if v != "" else None for v in f]
    if vals[0] is None:
        return ("no_id", None, None, None, None)
    return ("ok", *vals)


def binary_key(v):
    return (v is not None, v.encode("utf-8") if v is not None else b"")


def tuple_key(t):
    return tuple(binary_key(v) for v in t)


def midnight(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day)


def merge_day(dim: list[dict], feed: list[tuple], day: dt.date) -> list[dict]:
    """One day's merge: feed holds (customer_id, name, email, phone) of ok lines."""
    best = {}
    for cid, *vals in feed:
        t = tuple(vals)
        if cid not in best or tuple_key(t) < tuple_key(best[cid]):
            best[cid] = t
    current = {}
    for r in dim:
        if r["is_current"]:
            current.setdefault(r["customer_id"], []).append(r)
    as_of = midnight(day)
    out = [dict(r) for r in dim]
    by_key = {r["customer_key"]: r for r in out}
    inserted = []
    for cid, vals in best.items():
        rows = current.get(cid, [])
        if not rows:
            inserted.append((cid, vals))
        elif any((r["name"], r["email"], r["phone"]) != vals for r in rows):
            for r in rows:
                by_key[r["customer_key"]]["end_date"] = as_of
                by_key[r["customer_key"]]["is_current"] = False
            inserted.append((cid, vals))
    top = max((r["customer_key"] for r in dim), default=0)
    for rank, (cid, vals) in enumerate(sorted(inserted, key=lambda x: binary_key(x[0])), start=1):
        out.append({"customer_key": top + rank, "customer_id": cid, "name": vals[0], "email": vals[1],
                    "phone": vals[2], "effective_date": as_of, "end_date": None, "is_current": True})
    return out


def _plain_differs(a, b) -> bool:
    return a is not None and b is not None and a != b


def literal_day(dim: list[dict], rows: list[tuple], day: dt.date) -> list[dict]:
    """The original merge: rows hold (line_no, customer_id, name, email, phone) of ok and no-id lines."""
    as_of = midnight(day)
    out = [dict(r) for r in dim]
    feed_by_id = {}
    for line_no, cid, *vals in rows:
        if cid is not None:
            feed_by_id.setdefault(cid, []).append(vals)
    for r in out:
        if r["is_current"] and r["customer_id"] in feed_by_id:
            mine = (r["name"], r["email"], r["phone"])
            if any(any(_plain_differs(a, b) for a, b in zip(mine, f)) for f in feed_by_id[r["customer_id"]]):
                r["end_date"] = as_of
                r["is_current"] = False
    top = max((r["customer_key"] for r in dim), default=0)
    ordered = sorted(rows, key=lambda x: (binary_key(x[1]), x[0]))
    for rank, (line_no, cid, *vals) in enumerate(ordered, start=1):
        out.append({"customer_key": top + rank, "customer_id": cid, "name": vals[0], "email": vals[1],
                    "phone": vals[2], "effective_date": as_of, "end_date": None, "is_current": True})
    return out
