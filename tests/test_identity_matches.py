"""Identity resolution against a brute-force union-find, overlapping intervals against all
pairs, and the laws of merging resolved ids into the match table."""

import datetime as dt
import random

from tidemark import schemas
from tidemark.operators import identity, matches
from tidemark.operators.ordering import with_row_numbers
from pyspark.sql import functions as F

D = dt.date
AS_OF = D(2024, 4, 15)


def _union_find_groups(rows, as_of):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    holders = {}
    for cust, typ, val, seen in rows:
        find(cust)
        if seen is None or seen > as_of or val is None or val.strip() == "":
            continue
        holders.setdefault((typ, val.strip().lower()), []).append(cust)
    for custs in holders.values():
        for c in custs[1:]:
            a, b = find(custs[0]), find(c)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for c in list(parent):
        groups.setdefault(find(c), []).append(c)
    return {c: min(g) for g in groups.values() for c in g}


def _identifier_rows(seed, n_customers=60, n_rows=150):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n_rows):
        c = f"C{rnd.randrange(n_customers):04d}"
        typ = rnd.choice(["email", "phone", "loyalty"])
        val = rnd.choice([f"v{rnd.randrange(40)}", f" V{rnd.randrange(40)} ", "", None, "  "])
        seen = rnd.choice([D(2024, 1, 1), D(2024, 4, 15), D(2024, 4, 16), None])
        rows.append((c, typ, val, seen))
    # A long chain alternating emails and phones.
    for i in range(30):
        rows.append((f"L{i:03d}", "email" if i % 2 else "phone", f"chain{i // 2}", D(2024, 1, 1)))
        rows.append((f"L{i:03d}", "phone" if i % 2 else "email", f"chain{(i + 1) // 2}", D(2024, 1, 1)))
    return rows


def test_resolve_matches_union_find(spark):
    for seed in (1, 2, 3):
        rows = _identifier_rows(seed)
        df = spark.createDataFrame(rows, schemas.CUSTOMER_IDENTIFIER)
        got = {r.customer_id: r.og_customer_id for r in identity.resolve_identities(df, AS_OF).collect()}
        assert got == _union_find_groups(rows, AS_OF)


def test_resolve_laws(spark):
    rows = _identifier_rows(7)
    df = spark.createDataFrame(rows, schemas.CUSTOMER_IDENTIFIER)
    early = {r.customer_id: r.og_customer_id for r in identity.resolve_identities(df, D(2024, 1, 1)).collect()}
    late = {r.customer_id: r.og_customer_id for r in identity.resolve_identities(df, AS_OF).collect()}
    for c, og in late.items():
        assert late[og] == og
    # Moving as_of later only merges groups.
    for a in early:
        for b in early:
            if early[a] == early[b]:
                assert late[a] == late[b]


def test_iteration_limit_raises(spark):
    rows = _identifier_rows(1)
    df = spark.createDataFrame(rows, schemas.CUSTOMER_IDENTIFIER)
    try:
        identity.resolve_identities(df, AS_OF, max_rounds=1).collect()
    except identity.IterationLimitReached:
        return
    raise AssertionError("expected the round limit to be reached")


def _intervals(seed, n=80):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        s = D(2024, 1, 1) + dt.timedelta(days=rnd.randrange(200))
        e = rnd.choice([None, s + dt.timedelta(days=rnd.randrange(90)), s - dt.timedelta(days=3)])
        if rnd.random() < 0.05:
            s = None
        rows.append((f"k{i:03d}", rnd.choice(["A", "B", "C", ""]), rnd.choice(["A", "Z"]), s, e))
    return rows


def test_overlaps_match_all_pairs(spark):
    for seed in (1, 2):
        rows = _intervals(seed)
        df = spark.createDataFrame(rows, schemas.CUSTOMER_MATCH)
        got = {(r.key_a, r.key_b): (r.overlap_start, r.overlap_end, r.same_og) for r in matches.overlapping_matches(df).collect()}
        end = lambda e: e or D(3000, 1, 1)
        want = {}
        for i, a in enumerate(rows):
            for b in rows[i + 1:]:
                if a[1] != b[1] or a[3] is None or b[3] is None or a[3] > end(a[4]) or b[3] > end(b[4]):
                    continue
                lo, hi = max(a[3], b[3]), min(end(a[4]), end(b[4]))
                if lo <= hi:
                    oe = None if a[4] is None and b[4] is None else hi
                    want[(min(a[0], b[0]), max(a[0], b[0]))] = (lo, oe, a[2] == b[2])
        assert got == want


def test_apply_identities_laws(spark):
    match = spark.createDataFrame(
        [
            ("m1", "A", "A", D(2024, 1, 1), None),          # changes to Z: closed on 04-14
            ("m2", "B", "Q", D(2024, 5, 1), None),          # starts after as_of: removed
            ("m3", "C", "C", D(2024, 1, 1), None),          # unchanged
            ("m4", "A", "A", D(2024, 4, 20), D(2024, 4, 20)),  # repair after as_of: superseded
            ("m5", "A", "A", D(2024, 4, 1), D(2024, 4, 1)),    # earlier repair: kept
            ("m6", "X", "X", D(2024, 1, 1), None),          # not resolved: kept
        ],
        schemas.CUSTOMER_MATCH,
    )
    resolved = spark.createDataFrame([("A", "Z"), ("B", "B"), ("C", "C"), ("N", "N")], "customer_id string, og_customer_id string")
    out = identity.apply_identities(match, resolved, AS_OF).cache()
    rows = {r.unique_customer_key: r for r in out.collect()}
    assert rows["m1"].effective_end_date == D(2024, 4, 14)
    assert "m2" not in rows and "m4" not in rows
    assert rows["m3"].effective_end_date is None and "m5" in rows and "m6" in rows
    for cust, og in [("A", "Z"), ("B", "B"), ("C", "C"), ("N", "N")]:
        opens = [r for r in rows.values() if r.customer_id == cust and r.effective_end_date is None and r.og_customer_id == og]
        assert len(opens) == 1
    again = identity.apply_identities(out, resolved, AS_OF)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.collect()))


def test_row_numbers_are_consecutive_in_order(spark):
    df = spark.range(0, 5000, 1, 7).select(((F.col("id") * 7919) % 5000).alias("v"))
    numbered = with_row_numbers(df, [F.col("v").asc()], "row_no")
    got = sorted((r.row_no, r.v) for r in numbered.collect())
    assert got == [(i + 1, i) for i in range(5000)]


def test_previous_row_across_ranges(spark):
    from tidemark.operators.ordering import with_previous

    rnd = random.Random(5)
    rows = []
    for i in range(4000):
        g = "HOT" if i % 3 else f"g{rnd.randrange(50)}"  # one group holds two thirds of the rows
        rows.append((g, rnd.randrange(100000), i, rnd.choice(["a", "b", None])))
    df = spark.createDataFrame(rows, "grp string, t long, id long, v string")
    got = {r.id: (r._has_previous, r.previous_v) for r in with_previous(df, ["grp"], ["t", "id"], ["v"]).collect()}
    want = {}
    by_group = {}
    for g, t, i, v in rows:
        by_group.setdefault(g, []).append((t, i, v))
    for members in by_group.values():
        members.sort()
        prev = None
        for t, i, v in members:
            want[i] = (prev is not None, prev[2] if prev else None)
            prev = (t, i, v)
    assert got == want


def test_identity_searches_send_no_table_through_the_driver(spark):
    rows = [("a", "email", "x", dt.date(2024, 1, 1)), ("b", "email", "x", dt.date(2024, 1, 1))]
    links = identity.identifier_links(spark.createDataFrame(rows, schemas.CUSTOMER_IDENTIFIER), dt.date(2024, 4, 1))
    for df in (links, identity._large_star(links), identity._small_star(links)):
        assert "Broadcast" not in df._jdf.queryExecution().executedPlan().toString()
