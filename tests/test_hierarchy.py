"""Pointer-jumping ancestry against a brute-force walk on built hierarchies."""

from __future__ import annotations

from ledgerloom.plans.hierarchy import account_hierarchy_paths


def brute_force(rows):
    parent = {a: f for a, _, f in rows}
    name = {a: n for a, n, _ in rows}
    out = {}
    for a, _, _ in rows:
        chain, cur = [a], a
        while True:
            f = parent[cur]
            if f is None:
                out[a] = (cur, len(chain) - 1, " > ".join(name[x] for x in reversed(chain)), False)
                break
            if f not in parent or f in chain:
                out[a] = (None, None, None, True)
                break
            chain.append(f)
            cur = f
    return out


def test_paths_match_brute_force(spark):
    rows = [(1, "Root", None), (2, "Other Root", None)]
    # A chain 40 deep under the first root.
    rows += [(100 + i, f"Level {i}", 1 if i == 0 else 99 + i) for i in range(40)]
    rows += [
        (200, "Self Loop", 200),
        (201, "Cycle A", 202),
        (202, "Cycle B", 201),
        (203, "Into Cycle", 201),
        (204, "Dangling", 999),
        (205, "Under Dangling", 204),
        (206, "Wide 1", 2),
        (207, "Wide 2", 2),
        (208, "Odd  Name ", 206),
    ]
    df = spark.createDataFrame(rows, "account_id bigint, account_name string, father_account_id bigint")
    got = {r.account_id: (r.root_account_id, r.depth, r.path, r.broken) for r in account_hierarchy_paths(df).collect()}
    assert got == brute_force(rows)
