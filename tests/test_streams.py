"""Streaming jobs over files that arrive in several parts, with a restart.

Each job runs once over the first files, stops, and runs again with the same
checkpoint after more files arrive.  The folded result must equal the batch
computation over all rows, with nothing lost or counted twice.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from tagreach.operators import cells as cell_ops
from tagreach.operators import counters as counter_ops
from tagreach.sources import file_stream, read_table
from tagreach.streaming import jobs


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _arrive(src: str, dst: str, parts: int, first: int, seed: int = 0) -> None:
    """Write a shuffled table as ``parts`` files; only the first ``first`` now."""
    table = pq.read_table(src)
    order = np.random.default_rng(seed).permutation(table.num_rows)
    table = table.take(order)
    os.makedirs(dst, exist_ok=True)
    bounds = np.linspace(0, table.num_rows, parts + 1).astype(int)
    for i in range(parts):
        path = f"{dst}/part-{i:03d}.parquet"
        if i < first and not os.path.exists(path):
            pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), path)


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def _run_twice(tmp_path, small, table, start):
    src = f"{small}/{table}.parquet"
    inp, out, cp = f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/cp"
    _arrive(src, inp, 4, 2)
    start(inp, out, cp)
    _arrive(src, inp, 4, 4)
    start(inp, out, cp)
    return out


def test_counters_count_each_hit_once(spark, small, tmp_path):
    out = _run_twice(tmp_path, small, "pv_hits", lambda i, o, c: jobs.counter_updates(
        file_stream(spark, i, "pv_hits"), o, c))
    totals = read_table(spark, small, "pv_totals")
    hits = read_table(spark, small, "pv_hits")
    assert _rows(jobs.read_counters(spark, out, totals)) == _rows(
        counter_ops.increment_counters(totals, hits))


def test_cell_changes_in_any_order_reach_the_batch_snapshot(spark, small, tmp_path):
    cells = read_table(spark, small, "user_cells")
    out = _run_twice(tmp_path, small, "cell_changes", lambda i, o, c: jobs.cell_changes_stream(
        file_stream(spark, i, "cell_changes", max_files_per_trigger=1), cells, o, c))
    changes = read_table(spark, small, "cell_changes")
    assert _rows(jobs.read_cell_table(spark, out)) == _rows(
        cell_ops.apply_changes(cells, changes))


def _run_in_three(tmp_path, small, table, start, compact):
    """Run over two of six files, snapshot, run over four, snapshot, run over all."""
    src = f"{small}/{table}.parquet"
    inp, out, cp = f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/cp"
    for first, upto in [(2, 0), (4, 1), (6, None)]:
        _arrive(src, inp, 6, first, seed=3)
        start(inp, out, cp)
        if upto is not None:
            compact(out, upto)
    return out
