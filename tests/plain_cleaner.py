"""A plain-Python cleaner over raw JSON documents, used to check the Spark jobs independently.

It follows the clean-store rules one document at a time; tests compare the
Spark jobs with it on the small and medium tables.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import re
from collections import Counter, defaultdict

import duckdb

from estatelake.specs import KIND_SPECS, NUMBER_FIELDS, kind_fields

DEC = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")
INT = re.compile(r"^\s*[+-]?\d+\s*$")


def _rows(base, sql):
    con = duckdb.connect()
    for t in ("raw_ads", "clean_listings", "ward_info", "area_info", "region_info", "category_info"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base, t + '.parquet')}')")
    return con.execute(sql).fetchall()


def number(v):
    if v is None or isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and DEC.match(v):
        return float(v.strip())
    return None


def is_bad(v):
    return isinstance(v, str) and not DEC.match(v)


def typed(v, name, typ):
    if name in ("list_time", "orig_list_time"):
        if isinstance(v, int) and not isinstance(v, bool):
            return v
        if isinstance(v, str) and INT.match(v):
            return int(v.strip())
        x = number(v)
        return None if x is None or math.isnan(x) or math.isinf(x) else int(x)
    if typ == "long":
        if isinstance(v, int) and not isinstance(v, bool):
            return v
        if isinstance(v, str) and INT.match(v):
            return int(v.strip())
        x = number(v)
        return int(x) if x is not None and not math.isnan(x) and x == math.floor(x) else None
    if typ == "int":
        if isinstance(v, int) and not isinstance(v, bool):
            return v
        return int(v.strip()) if isinstance(v, str) and INT.match(v) else None
    if typ == "double":
        return number(v)
    if typ == "bool":
        if isinstance(v, bool):
            return v
        if isinstance(v, str) and v.strip().lower() in ("true", "false"):
            return v.strip().lower() == "true"
        return None
    if v is None:
        return None
    if isinstance(v, (dict, list)):
        return json.dumps(v, ensure_ascii=False, separators=(",", ":"))
    return v if isinstance(v, str) else json.dumps(v)


def lookups(base):
    out = {}
    for code, name in (("ward", "ward_name"), ("area", "area_name"), ("region", "region_name"),
                       ("category", "category_name")):
        names = defaultdict(list)
        for c, n in _rows(base, f"SELECT {code}, {name} FROM {code}_info WHERE {code} IS NOT NULL"):
            names[c].append(n)
        out[code] = {c: min((x for x in ns if x is not None), default=None) for c, ns in names.items()}
    return out


def clean_watermark(base, deal, kind):
    best = None
    for (d,) in _rows(base, f"SELECT date FROM clean_listings WHERE deal = '{deal}' AND kind = '{kind}'"):
        t = None
        for fmt in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%d"):
            try:
                t = dt.datetime.strptime(d, fmt)
                break
            except (TypeError, ValueError):
                pass
        if t is not None and (best is None or t > best):
            best = t
    return (best or dt.datetime(1900, 1, 1)).strftime("%Y-%m-%d %H:%M:%S")


def rejects(doc, kind, look):
    if any(is_bad(doc.get(f)) for f in NUMBER_FIELDS):
        return "bad_number"
    if typed(doc.get("ad_id"), "ad_id", "long") is None:
        return "missing_id"
    codes = {c: typed(doc.get(c), c, "int") for c in ("ward", "area", "category", "region")}
    if any(v is None for v in codes.values()):
        return "missing_key"
    checked = ["ward", "area", "region"] + (["category"] if kind == "house" else [])
    if any(codes[c] not in look[c] for c in checked):
        return "unknown_code"
    return None


def clean_kind(base, kind):
    spec = KIND_SPECS[kind]
    fields = kind_fields(kind)
    look = lookups(base)
    docs = [(deal, json.loads(doc)) for deal, doc in _rows(base, f"SELECT deal, doc FROM raw_ads WHERE kind = '{kind}'")]
    modes = {}
    for col in spec.mode_columns:
        for deal in ("sell", "rent"):
            cnt = Counter(typed(d.get(col), col, "int") for dl, d in docs if dl == deal)
            cnt.pop(None, None)
            modes[(deal, col)] = min(cnt, key=lambda v: (-cnt[v], v)) if cnt else None
    best = {}
    marks = {deal: clean_watermark(base, deal, kind) for deal in ("sell", "rent")}
    for deal, d in docs:
        if rejects(d, kind, look):
            continue
        row = {n: typed(d.get(n), n, t) for n, t in fields}
        for col in spec.mode_columns:
            if row[col] is None:
                row[col] = modes[(deal, col)]
        row["ward_name"] = look["ward"][row["ward"]]
        row["area_name"] = look["area"][row["area"]]
        row["region_name"] = look["region"][row["region"]]
        if spec.category_lookup:
            row["category_name"] = look["category"][row["category"]]
        for n, t in fields:
            v = row[n]
            if t == "double" and (v is None or math.isnan(v)):
                row[n] = 0.0
            elif t in ("int", "long") and v is None:
                row[n] = 0
            elif t == "bool" and v is None:
                row[n] = False
            elif t == "string" and v is None:
                row[n] = f"Unknown {n}"
        if row["orig_list_time"] == 0:
            row["orig_list_time"] = row["list_time"]
        local = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=row["list_time"] + 7 * 3_600_000)
        row["date"] = local.strftime("%Y-%m-%d %H:%M:%S")
        if not row["date"] > marks[deal]:
            continue
        key = (deal, row["ad_id"])
        rank = (row["list_time"], row["list_id"])
        if key not in best or rank > best[key][0]:
            best[key] = (rank, row)
    return {k: v[1] for k, v in best.items()}
