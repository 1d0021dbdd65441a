"""Plain-Python readings of the profiling rules, used as brute-force references.

Written from the rules' wording, row by row, independently of the Spark code.
"""

from __future__ import annotations

import math
import re

import pandas as pd

META = {"row_id", "upload_id", "workspace_id", "line_no", "loaded_at"}
WS = re.compile(r"^\s+|\s+$")
DECIMAL = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$")
PLAIN = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?$")
URL_NAME = ["url", "link", "path", "domain", "website", "http", "www", ".com"]
URL_VALUE = ["http://", "https://", "www.", ".com/"]
ID_NAME = ["hash", "sha", "md5", "uuid", "guid", "id", "token", "key"]


def strip(v):
    return None if v is None else WS.sub("", v)


def missing(v) -> bool:
    return v is None or strip(v) == ""


def is_number(v) -> bool:
    t = strip(v)
    return t is not None and bool(DECIMAL.match(t)) and math.isfinite(float(t))


def is_url(name: str, first) -> bool:
    if any(h in name.lower() for h in URL_NAME):
        return True
    return first is not None and any(h in first.lower() for h in URL_VALUE)


def is_id(name: str, first) -> bool:
    if any(h in name.lower() for h in ID_NAME):
        return True
    if first is None:
        return False
    f = first.lower()
    if len(f) > 20 and re.fullmatch(r"[0-9a-f-]+", f):
        return True
    parts = f.split("-")
    return len(parts) >= 4 and all(len(p) in (4, 8, 12) for p in parts)


def _clean(v):
    return None if isinstance(v, float) and math.isnan(v) else v


def datasets(tables: dict[str, pd.DataFrame]):
    """(file_type, upload_id, export columns, rows sorted by row_id)."""
    for ft, df in tables.items():
        cols = [c for c in df.columns if c not in META]
        for up, g in df.groupby("upload_id"):
            yield ft, up, cols, g.sort_values("row_id")


def traits(tables: dict[str, pd.DataFrame]) -> dict:
    out = {}
    for ft, up, cols, g in datasets(tables):
        for pos, c in enumerate(cols, 1):
            vals = [_clean(v) for v in g[c].tolist()]
            present = [v for v in vals if not missing(v)]
            first = vals[0] if vals else None
            out[(ft, up, c)] = dict(
                position=pos, distinct_count=len(set(present)), first_value=first,
                is_url=is_url(c, first), is_id=is_id(c, first), rows=len(g), vals=vals,
                present=present, raw_distinct=len({v for v in vals if v is not None}),
                numeric=bool(present) and all(is_number(v) for v in present))
    return out


def top_items(values: list, k: int) -> list[tuple]:
    counts = pd.Series(values).value_counts() if values else pd.Series(dtype=int)
    return sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:k]
