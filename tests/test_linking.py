"""Property linking against a plain union-find on a long chain of made-up
addresses, with odd rows (blank addresses, null serials, repeats)."""

from __future__ import annotations

from deedflow.operators.linking import link_same_property


def union_find(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for serial, city, address in rows:
        if serial is None or address is None or address.strip(" ") == "":
            continue
        find(serial)
        key = (city, address.strip(" "))
        if key in by_key:
            a, b = find(serial), find(by_key[key])
            parent[max(a, b)] = min(a, b)
        else:
            by_key[key] = serial
    groups = {}
    for s in parent:
        groups.setdefault(find(s), []).append(s)
    return {s: (min(g), len(g)) for g in groups.values() for s in g}


def test_links_match_union_find(spark):
    rows = []
    for i in range(40):  # a chain S00 - A00 - S01 - A01 - ... of length 40
        rows.append((f"S{i:02d}", "甲城市", f"路{i}號"))
        rows.append((f"S{i + 1:02d}", "甲城市", f" 路{i}號 "))
    rows += [("T1", "乙城市", "路1號"), ("T2", "乙城市", "路1號"), ("T2", "乙城市", "路1號"),
             ("U1", "甲城市", "   "), ("U2", "甲城市", None), (None, "甲城市", "路5號"), ("V1", "丙城市", "巷9號")]
    df = spark.createDataFrame(rows, "serial_num string, city string, address string")
    got = {r.serial_num: (r.group_id, r.group_size) for r in link_same_property(df).collect()}
    assert got == union_find(rows)
    assert got["S40"] == ("S00", 41)
