"""Prefix-filtered linkage equals scoring every pair by brute force, with one account standing
for all that have the same tokens."""

import datetime as dt
import math
import random
import re

import pytest

from tidemark import schemas
from tidemark.operators.linkage import learned_identity_linkage


def _tokens(rows):
    out = {}
    for cust, typ, val, _ in rows:
        if val is None:
            continue
        v = re.sub(r"^[ \t\r\n\f\x0b]+|[ \t\r\n\f\x0b]+$", "", val).lower()
        if not v:
            continue
        toks = out.setdefault(cust, set())
        toks.add(f"{typ}={v}")
        for p in re.split(r"[\W_]+", v):
            if p.isdigit():
                p = re.sub(r"^0+(?=[0-9])", "", p)
            if p:
                toks.add(p)
    return out


def _brute_force(rows, threshold):
    toks = _tokens(rows)
    n = len(toks)
    df = {}
    for ts in toks.values():
        for t in ts:
            df[t] = df.get(t, 0) + 1
    w = {t: math.log(n / c) for t, c in df.items() if math.log(n / c) > 0}
    custs = sorted(toks)
    first = {}
    for c in custs:
        first.setdefault(frozenset(toks[c]), c)
    out = {}
    for i, a in enumerate(custs):
        ta = {t for t in toks[a] if t in w}
        for b in custs[i + 1:]:
            tb = {t for t in toks[b] if t in w}
            shared = sum(w[t] for t in ta & tb)
            if not shared or first[frozenset(toks[a])] != a:
                continue
            if first[frozenset(toks[b])] not in (a, b):
                continue
            sim = shared / (sum(w[t] for t in ta) + sum(w[t] for t in tb) - shared)
            if sim >= threshold - 1e-12:
                out[(a, b)] = sim
    return out


def _rows(seed):
    # Made-up identifiers: households sharing values, formatting variants, placeholders.
    rnd = random.Random(seed)
    rows = []
    for i in range(70):
        c = f"C{i:04d}"
        num = rnd.randrange(25)
        rows.append((c, "email", rnd.choice([f"p{num:07d}@mail.example.org", f" P{num:07d}@Mail.Example.org ", "none@example.com"]), dt.date(2024, 1, 1)))
        rows.append((c, "phone", rnd.choice([f"555-{num:04d}-{rnd.randrange(3):04d}", f"555{num:04d}{rnd.randrange(3):04d}", "000-000-0000", ""]), None))
        if rnd.random() < 0.5:
            rows.append((c, "loyalty", f"LC{num:012d}", dt.date(2024, 2, 1)))
    return rows


@pytest.mark.parametrize("threshold", [0.2, 0.5, 0.8])
def test_prefix_filtering_finds_every_pair(spark, threshold):
    rows = _rows(3)
    df = spark.createDataFrame(rows, schemas.CUSTOMER_IDENTIFIER)
    got = {(r.customer_a, r.customer_b): r.similarity for r in learned_identity_linkage(df, threshold).collect()}
    want = _brute_force(rows, threshold)
    assert set(got) == set(want)
    for k, v in want.items():
        assert abs(got[k] - v) < 1e-9


def test_accounts_holding_one_placeholder_are_not_paired_with_each_other(spark):
    # Made-up accounts: 300 that share a placeholder address and one with its own.
    rows = [(f"C{i:04d}", "email", "none@example.com", None) for i in range(300)] + [("D", "email", "d@mail.example.org", None)]
    pairs = learned_identity_linkage(spark.createDataFrame(rows, schemas.CUSTOMER_IDENTIFIER)).collect()
    assert {(r.customer_a, r.customer_b) for r in pairs} == {("C0000", f"C{i:04d}") for i in range(1, 300)}
