"""Cell tables: snapshots, bulk changes and point-in-time gets against a replay."""

from __future__ import annotations

import random

from tagreach.operators import cells as cell_ops

CELL_SCHEMA = "row_key string, family string, qualifier string, value binary, version bigint"
CHANGE_SCHEMA = ("change_id bigint, op string, row_key string, family string, "
                 "qualifier string, value binary, changed_at timestamp")


def _dump(seed):
    rnd = random.Random(seed)
    rows = []
    for r in range(6):
        for q in ("a", "b", "c"):
            if rnd.random() < 0.7:
                for v in range(rnd.randint(1, 3)):
                    rows.append((f"r{r}", "cf", q, f"v{r}{q}{v}".encode(), rnd.randint(1, 3)))
    rows.append(rows[0])  # exact repeat
    return rows


def _changes(seed, n=60):
    rnd = random.Random(seed)
    ops = ["put", "delete", "get", " PUT ", "Delete", "truncate", None]
    out = []
    for i in rnd.sample(range(1, 10 * n), n):       # change ids out of arrival order
        op = rnd.choice(ops)
        fam, qual = ("cf", rnd.choice("abd"))
        if op and op.strip().lower() == "get" and rnd.random() < 0.5:
            fam = qual = None                         # whole-row get
        val = f"x{i}".encode() if rnd.random() < 0.9 else None
        out.append((i, op, f"r{rnd.randint(0, 6)}", fam, qual, val, None))
    return out


def _snapshot(rows):
    snap = {}
    for k, f, q, v, ver in rows:
        cur = snap.get((k, f, q))
        if cur is None or (ver, v) > cur:
            snap[(k, f, q)] = (ver, v)
    return {c: v for c, (_, v) in snap.items()}


def _valid(op, fam, qual, val):
    o = op.strip().lower() if op else None
    if o == "put":
        return o if fam and qual and val is not None else None
    if o == "delete":
        return o if fam and qual else None
    if o == "get":
        return o if (fam is None) == (qual is None) else None
    return None


def _replay(dump, changes):
    table = _snapshot(dump)
    answers = {}
    for cid, op, key, fam, qual, val, _ in sorted(changes, key=lambda c: c[0]):
        o = _valid(op, fam, qual, val)
        if o == "put":
            table[(key, fam, qual)] = val
        elif o == "delete":
            table.pop((key, fam, qual), None)
        elif o == "get":
            for (k, f, q), v in table.items():
                if k == key and (fam is None or (f, q) == (fam, qual)):
                    answers[(cid, k, f, q)] = v
    return table, answers


def test_snapshot_keeps_newest_version(spark):
    dump = _dump(1)
    df = spark.createDataFrame(dump, CELL_SCHEMA)
    got = {(r.row_key, r.family, r.qualifier): bytes(r.value)
           for r in cell_ops.cell_snapshot(df).collect()}
    assert got == _snapshot(dump)


def test_apply_changes_equals_ordered_replay(spark):
    for seed in range(3):
        dump, changes = _dump(seed), _changes(seed)
        cells = spark.createDataFrame(dump, CELL_SCHEMA)
        ch = spark.createDataFrame(changes, CHANGE_SCHEMA)
        got = {(r.row_key, r.family, r.qualifier): bytes(r.value)
               for r in cell_ops.apply_changes(cells, ch).collect()}
        assert got == _replay(dump, changes)[0]
        # Applying the same changes again changes nothing.
        again = cell_ops.apply_changes(cell_ops.apply_changes(cells, ch).withColumn(
            "version", cell_ops.F.lit(0).cast("long")), ch)
        assert {(r.row_key, r.family, r.qualifier): bytes(r.value)
                for r in again.collect()} == got


def test_gets_see_the_row_as_it_stood(spark):
    for seed, width in [(4, 1 << 20), (5, 7), (6, 1)]:   # narrow segments cut timelines
        dump, changes = _dump(seed), _changes(seed, 80)
        cells = spark.createDataFrame(dump, CELL_SCHEMA)
        ch = spark.createDataFrame(changes, CHANGE_SCHEMA)
        got = {(r.change_id, r.row_key, r.family, r.qualifier): bytes(r.value)
               for r in cell_ops.answer_gets(cells, ch, segment_width=width).collect()}
        assert got == _replay(dump, changes)[1]


def test_quarantine_reasons(spark):
    ch = spark.createDataFrame([
        (1, "put", "r", "cf", "a", b"v", None), (2, "put", "r", "cf", "a", None, None),
        (3, " Get ", "r", None, None, None, None), (4, "get", "r", "cf", None, None, None),
        (5, None, "r", "cf", "a", b"v", None), (6, "truncate", "r", None, None, None, None),
        (7, "DELETE", "r", "cf", None, None, None)], CHANGE_SCHEMA)
    got = {r.change_id: r.reason for r in cell_ops.change_quarantine(ch).collect()}
    assert got == {2: "missing_field", 4: "missing_field", 5: "bad_op", 6: "bad_op",
                   7: "missing_field"}


def test_row_project_keeps_rows_without_the_columns(spark):
    df = spark.createDataFrame([
        ("u1", "info", "name", "Ann".encode(), 1), ("u1", "info", "name", "Anne".encode(), 2),
        ("u1", "info", "h1", "x".encode(), 1), ("u2", "info", "note", "n".encode(), 1),
        ("u3+t", "cf", "total", b"3", 1)], CELL_SCHEMA)
    got = sorted(tuple(r) for r in cell_ops.row_project(df, "info", ["h1", "name"]).collect())
    assert got == [("u1", "x", "Anne"), ("u2", None, None), ("u3+t", None, None)]
