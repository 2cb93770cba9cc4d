"""A plain-Python, file-by-file statement of the intake rules, used to check the Spark jobs.

It follows the rules literally: records are validated one by one and files are loaded in
order, each seeing what earlier files stored. It is meant for the small test tables only.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import Decimal

WHOLE = re.compile(r"^[+-]?[0-9]+(\.0*)?$")
ISO = re.compile(r"^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[Tt ]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:[.,]([0-9]{1,6}))?)?"
                 r"(Z|z|[+-][0-9]{2}:?[0-9]{2})?)?$")
EPOCH = dt.datetime(1970, 1, 1)


def as_object(payload: str):
    try:
        doc = json.loads(payload, parse_float=Decimal)
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


def whole(value):
    if isinstance(value, bool):
        return int(value)
    if isinstance(value, int):
        return value
    if isinstance(value, Decimal):
        return int(value) if value == value.to_integral_value() else None
    if isinstance(value, str):
        text = value.strip()
        if WHOLE.match(text):
            return int(text.split(".")[0])
    return None


def birthday(value):
    if isinstance(value, bool):
        return None
    if isinstance(value, (int, Decimal)):
        number = Decimal(value)
        micros = number * 1000 if abs(number) > Decimal("2e10") else number * 1_000_000
        return EPOCH + dt.timedelta(microseconds=int(micros.to_integral_value()))
    if isinstance(value, str):
        m = ISO.match(value)
        if not m:
            return None
        y, mo, d, h, mi, s, frac, off = m.groups()
        try:
            local = dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0),
                                int((frac or "").ljust(6, "0") or 0))
        except ValueError:
            return None
        if off and off not in ("Z", "z"):
            digits = off[1:].replace(":", "")
            minutes = int(digits[:2]) * 60 + int(digits[2:4])
            local -= dt.timedelta(minutes=minutes if off[0] == "+" else -minutes)
        return local
    return None


def validate(kind: str, doc: dict):
    """(typed record, None) when accepted, else (None, failing field)."""
    fields = ["id", "name"] if kind == "room" else ["id", "name", "birthday", "sex", "room"]
    out = {}
    for f in fields:
        if f not in doc or doc[f] is None:
            return None, f
        raw = doc[f]
        if f in ("id", "room"):
            val = whole(raw)
        elif f == "name":
            val = raw if isinstance(raw, str) else None
        elif f == "sex":
            val = raw if raw in ("M", "F") else None
        else:
            val = birthday(raw)
        if val is None:
            return None, f
        out[f] = val
    return out, None


def run_load(records, stored_rooms: set, stored_students: set):
    """Return (outcomes, inserts, accepted, rejected, unreadable, unknown_rooms) following the rules file by file."""
    files = {}
    for source_file, entry_no, kind, payload in records:
        files.setdefault(source_file, []).append((entry_no, kind, payload))
    order = sorted(files, key=lambda f: (0 if files[f][0][1] == "room" else 1, f))
    rooms, students = set(stored_rooms), set(stored_students)
    outcomes, inserts, accepted, rejected, unreadable, unknown = {}, [], [], [], {}, []
    for f in order:
        rows = sorted(files[f])
        kind = rows[0][1]
        bad_entries = [e for e, _, p in rows if as_object(p) is None]
        valid = []
        for e, _, p in rows:
            doc = as_object(p)
            if doc is None:
                continue
            rec, field = validate(kind, doc)
            if rec is None:
                rejected.append((f, e, kind, field))
            else:
                valid.append((e, rec))
                accepted.append((f, e, kind, rec))
        violation = any(
            len(r["name"]) > 255 or not -2**31 <= r["id"] < 2**31 or (kind == "student" and not -2**31 <= r["room"] < 2**31)
            for _, r in valid)
        first = {}
        for e, r in valid:
            first.setdefault(r["id"], (e, r))
        table = rooms if kind == "room" else students
        new = {i: er for i, er in first.items() if i not in table}
        missing = [(f, e, i, r["room"]) for i, (e, r) in new.items()
                   if kind == "student" and r["room"] is not None and r["room"] not in rooms]
        unknown.extend(missing)
        if bad_entries:
            unreadable[f] = (kind, min(bad_entries))
        failed = bool(bad_entries) or violation or bool(missing)
        if not failed:
            table.update(new)
            inserts.extend((f, e, kind, i, r) for i, (e, r) in new.items())
        outcomes[f] = (kind, "failed" if failed else "loaded", len(rows),
                       None if bad_entries else len(rows) - len(valid),
                       None if bad_entries else len(valid), 0 if failed else len(new))
    return outcomes, inserts, accepted, rejected, unreadable, unknown
