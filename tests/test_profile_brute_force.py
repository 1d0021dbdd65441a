"""Profiling and role discovery against row-by-row Python readings of their rules."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

import brute
from funnelspark.operators import profile


@pytest.fixture(scope="module")
def tables(sf0001):
    return {"buyers": pd.read_parquet(f"{sf0001}/buyer_rows.parquet"),
            "visitors": pd.read_parquet(f"{sf0001}/visitor_rows.parquet")}


@pytest.fixture(scope="module")
def traits(tables):
    return brute.traits(tables)


@pytest.fixture(scope="module")
def computed(spark, sf0001):
    return profile.profile_tables(spark, sf0001)


def _same(got, want) -> bool:
    if isinstance(got, np.ndarray):
        got = got.tolist()
    if isinstance(want, float) and got is not None:
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9)
    if got is None or (isinstance(got, float) and math.isnan(got)):
        return want is None
    return got == want


def _check(df, keys, want):
    got = {tuple(r[k] for k in keys): r for r in df.toPandas().to_dict("records")}
    assert set(got) == set(want)
    for key, fields in want.items():
        for col, value in fields.items():
            assert _same(got[key][col], value), (key, col, got[key][col], value)


def test_column_traits(computed, traits):
    want = {k: {f: v[f] for f in ("position", "distinct_count", "first_value", "is_url",
                                    "is_id")} for k, v in traits.items()}
    _check(profile.column_traits(computed[2]), ["file_type", "upload_id", "column_name"], want)


def test_column_summaries(computed, traits):
    want = {k: dict(position=v["position"], kind="numeric" if v["numeric"] else "text",
                    distinct_count=v["distinct_count"],
                    null_count=sum(1 for x in v["vals"] if brute.missing(x)),
                    samples=v["present"][:3])
            for k, v in traits.items() if v["position"] <= 20}
    _check(profile.column_summaries(computed[0], computed[2]),
           ["file_type", "upload_id", "column_name"], want)


def test_profile_numeric(computed, traits, tables):
    want = {}
    for ft, up, cols, _ in brute.datasets(tables):
        for c in [c for c in cols if traits[(ft, up, c)]["numeric"]][:10]:
            xs = np.array([float(brute.strip(v)) for v in traits[(ft, up, c)]["present"]])
            want[(ft, up, c)] = dict(min_value=float(xs.min()), max_value=float(xs.max()),
                                     mean_value=float(xs.mean()),
                                     median_value=float(np.median(xs)), sum_value=float(xs.sum()))
    _check(profile.profile_numeric(computed[1], computed[2]),
           ["file_type", "upload_id", "column_name"], want)


def test_profile_categorical(computed, traits, tables):
    want = {}
    for ft, up, cols, _ in brute.datasets(tables):
        for c in [c for c in cols if not traits[(ft, up, c)]["numeric"]][:10]:
            t = traits[(ft, up, c)]
            if t["distinct_count"] < 50:
                items = brute.top_items(t["present"], 5)
                want[(ft, up, c)] = dict(distinct_count=t["distinct_count"],
                                         top_values=[k for k, _ in items],
                                         top_counts=[int(n) for _, n in items])
    _check(profile.profile_categorical(computed[1], computed[2]),
           ["file_type", "upload_id", "column_name"], want)


def test_has_revenue(spark, sf0001, tables):
    want = {}
    for ft, up, cols, g in brute.datasets(tables):
        chosen = None
        for c in cols:
            if any(h in c.lower() for h in profile.REVENUE_NAME_HINTS):
                n = sum(1 for v in g[c] if v is not None and brute.PLAIN.match(brute.strip(v))
                        and float(brute.strip(v)) > 0)
                if n > 0.1 * len(g):
                    chosen = c
                    break
        want[(ft, up)] = dict(has_revenue=chosen is not None, revenue_column=chosen)
    _check(profile.has_revenue_job(spark, sf0001), ["file_type", "upload_id"], want)


def test_resolve_roles(computed, traits, tables):
    want = {}
    for ft, up, cols, g in brute.datasets(tables):
        for role, aliases in profile.DEFAULT_ROLES.items():
            pick = (None, None, None)
            for a in aliases:
                hit = [c for c in cols if c.lower() == a and not traits[(ft, up, c)]["is_url"]]
                if hit:
                    pick = (hit[0], 1, a)
                    break
            if pick[0] is None:
                for a in aliases:
                    hit = [c for c in cols if a in c.lower() and not traits[(ft, up, c)]["is_url"]
                           and traits[(ft, up, c)]["distinct_count"] <= min(len(g) / 2, 100)]
                    if hit:
                        pick = (hit[0], 2, a)
                        break
            want[(ft, up, role)] = {"column_name": pick[0], "pass": pick[1], "alias": pick[2]}
    _check(profile.resolve_roles(computed[2]), ["file_type", "upload_id", "role"], want)


def test_detect_channel_campaign(computed, traits, tables):
    want = {}
    for ft, up, cols, _ in brute.datasets(tables):
        def tainted(c):
            first = [v for v in traits[(ft, up, c)]["vals"] if v is not None][:10]
            return any("http" in v.lower() or "www" in v.lower() or ".com/" in v.lower()
                       for v in first)

        def first_of(cands):
            return cands[0] if cands else None

        ch = None
        for a in profile.CHANNEL_ALIASES:
            ch = first_of([c for c in cols if c.lower() == a and not traits[(ft, up, c)]["is_id"]])
            if ch:
                break
        if ch is None:
            for a in profile.CHANNEL_ALIASES:
                ch = first_of([c for c in cols if a in c.lower()
                               and not traits[(ft, up, c)]["is_id"] and not tainted(c)])
                if ch:
                    break
        if ch is None:
            ch = first_of([c for c in cols if not traits[(ft, up, c)]["is_id"] and not tainted(c)
                           and 3 <= traits[(ft, up, c)]["raw_distinct"] <= 49])
        ca = None
        for a in profile.CAMPAIGN_ALIASES:
            ca = first_of([c for c in cols if c.lower() == a])
            if ca:
                break
        if ca is None:
            for a in profile.CAMPAIGN_ALIASES:
                ca = first_of([c for c in cols if a in c.lower()])
                if ca:
                    break
        if ca is None:
            ca = first_of([c for c in cols if c != ch
                           and 3 <= traits[(ft, up, c)]["raw_distinct"] <= 99])
        want[(ft, up)] = dict(channel_column=ch, campaign_column=ca)
    _check(profile.detect_channel_campaign(computed[0], computed[2]),
           ["file_type", "upload_id"], want)
