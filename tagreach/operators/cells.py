"""Wide-column cell tables: snapshots, scans, projections and bulk changes.

A cell table has the columns (row_key, family, qualifier, value, version).
The dump may hold several versions of a cell; the newest version counts, and
among equal versions the bytewise larger value.  Every operator here is one or
two aggregations; none reads a row through the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagreach.functions import decode_utf8
from tagreach.operators.asof import latest_before
from tagreach.operators.catalog import broadcast_if_small

CELL = ["row_key", "family", "qualifier"]
OPS = ("put", "delete", "get")
# Most distinct row keys sent to every task as a broadcast semi-join filter.
MAX_BROADCAST_KEYS = 2_000_000


def _newest(version: str = "version", value: str = "value"):
    """Aggregate picking (version, value) of the newest version of a cell."""
    return F.max(F.struct(F.col(version).alias("version"), F.col(value).alias("value")))


def cell_snapshot(cells: DataFrame) -> DataFrame:
    """Newest version of each (row_key, family, qualifier) of a cell dump."""
    return (cells.groupBy(*CELL).agg(_newest().alias("_w"))
            .select(*CELL, "_w.value", "_w.version"))


def family_scan(cells: DataFrame, family: str) -> DataFrame:
    """Newest cells of one column family, as a store scan returns them.

    The family filter runs before the aggregation so it reaches the Parquet
    scan as a pushed filter.
    """
    return (cell_snapshot(cells.where(F.col("family") == family))
            .select("row_key", "qualifier", "value", "version"))


def column_scan(cells: DataFrame, family: str, qualifier: str) -> DataFrame:
    """Every row key holding the column, with its newest value."""
    picked = cells.where((F.col("family") == family) & (F.col("qualifier") == qualifier))
    return (picked.groupBy("row_key").agg(_newest().alias("_w"))
            .select("row_key", F.col("_w.value").alias("value")))


def row_project(cells: DataFrame, family: str, qualifiers: list[str]) -> DataFrame:
    """One row per row key with the newest text of each named column.

    Absent cells give null and rows without any of the columns stay; it is a
    single aggregation over the whole table.
    """
    aggs = []
    for q in qualifiers:
        hit = (F.col("family") == family) & (F.col("qualifier") == q)
        aggs.append(F.max(F.when(hit, F.struct("version", "value"))).alias(f"_{q}"))
    out = cells.groupBy("row_key").agg(*aggs)
    return out.select("row_key", *[decode_utf8(F.col(f"_{q}.value")).alias(q) for q in qualifiers])


# ---------------------------------------------------------------- changes

def change_checks(changes: DataFrame) -> DataFrame:
    """Add ``op_norm`` (trimmed, lower-cased op) and ``reason`` (null if valid).

    A put needs family, qualifier and value; a delete family and qualifier; a
    get either both family and qualifier (one cell) or neither (whole row).
    """
    op = F.lower(F.trim("op"))
    fam_null, qual_null = F.col("family").isNull(), F.col("qualifier").isNull()
    reason = (F.when(op.isNull() | ~op.isin(*OPS), F.lit("bad_op"))
              .when((op == "put") & (fam_null | qual_null | F.col("value").isNull()),
                    F.lit("missing_field"))
              .when((op == "delete") & (fam_null | qual_null), F.lit("missing_field"))
              .when((op == "get") & (fam_null != qual_null), F.lit("missing_field")))
    return changes.withColumn("op_norm", op).withColumn("reason", reason)


def change_quarantine(changes: DataFrame) -> DataFrame:
    """Invalid changes with the first reason that applies."""
    return (change_checks(changes).where(F.col("reason").isNotNull())
            .select("change_id", "reason"))


def valid_changes(changes: DataFrame, ops: tuple[str, ...] = OPS) -> DataFrame:
    checked = change_checks(changes)
    return checked.where(F.col("reason").isNull() & F.col("op_norm").isin(*ops))


def dump_events(cells: DataFrame) -> DataFrame:
    """Dump rows as the oldest events: phase 0, ordered by version then value."""
    return cells.select(*CELL, F.struct(
        F.lit(0).alias("phase"), F.col("version").alias("ord"),
        F.col("value"), F.lit(True).alias("alive")).alias("_e"))


def change_events(changes: DataFrame, ops: tuple[str, ...] = ("put", "delete")) -> DataFrame:
    """Valid puts/deletes as events that beat every dump version (phase 1)."""
    valid = valid_changes(changes, ops)
    return valid.select(*CELL, F.struct(
        F.lit(1).alias("phase"), F.col("change_id").alias("ord"),
        F.when(F.col("op_norm") == "put", F.col("value")).alias("value"),
        (F.col("op_norm") == "put").alias("alive")).alias("_e"))


def resolve_events(events: DataFrame) -> DataFrame:
    """Keep the last event of every cell; drop cells whose last event deletes."""
    last = events.groupBy(*CELL).agg(F.max("_e").alias("_e"))
    return last.where("_e.alive").select(*CELL, F.col("_e.value").alias("value"))


def apply_changes(cells: DataFrame, changes: DataFrame,
                  ops: tuple[str, ...] = ("put", "delete")) -> DataFrame:
    """The one-version table after applying valid changes in change_id order.

    Collapsing the dump and applying the changes is one aggregation: every
    dump version and every change becomes an event of its cell, and the
    largest (phase, order, value) event decides the cell.  Applying the same
    changes twice gives the same table.
    """
    return resolve_events(dump_events(cells).unionByName(change_events(changes, ops)))


def upsert_cells(cells: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge valid puts in bulk; other cells of the rows survive."""
    return apply_changes(cells, changes, ("put",))


def delete_cells(cells: DataFrame, changes: DataFrame) -> DataFrame:
    """Remove every cell named by a valid delete; the rest of the row stays."""
    return apply_changes(cells, changes, ("delete",))


def answer_gets(cells: DataFrame, changes: DataFrame,
                segment_width: int = 1 << 20) -> DataFrame:
    """Answer each valid get with its row's cells as they stood just before it.

    The cells a get can see are those of its row that exist in the dump or are
    ever put; each (get, cell) pair then looks up the cell's latest event
    before the get (an as-of lookup split into change-id segments, so a hot
    cell does not land in one task).
    """
    checked = change_checks(changes).where(F.col("reason").isNull())
    gets = checked.where(F.col("op_norm") == "get").select(
        F.col("change_id").alias("get_id"), "row_key",
        F.col("family").alias("g_family"), F.col("qualifier").alias("g_qualifier"))
    # Only rows that are read matter: the dump and the writes are cut to them
    # before any aggregation, so the cost follows the rows read, not the store.
    read_rows = broadcast_if_small(gets.select("row_key").distinct(), MAX_BROADCAST_KEYS)
    snap = cell_snapshot(cells.join(read_rows, "row_key", "left_semi")).select(*CELL, "value")
    puts_dels = (checked.where(F.col("op_norm").isin("put", "delete"))
                 .join(read_rows, "row_key", "left_semi"))

    known = (snap.select(*CELL)
             .unionByName(puts_dels.where(F.col("op_norm") == "put").select(*CELL))
             .distinct())
    match = (F.col("g_family").isNull()
             | ((F.col("g_family") == F.col("family"))
                & (F.col("g_qualifier") == F.col("qualifier"))))
    probes = (gets.join(known, "row_key").where(match)
              .select(*CELL, F.col("get_id").alias("order")))

    # The snapshot is the earliest event of each cell.
    events = (snap.select(*CELL, F.lit(-(1 << 62)).cast("long").alias("order"),
                          F.lit(True).alias("alive"), "value")
              .unionByName(puts_dels.select(
                  *CELL, F.col("change_id").alias("order"),
                  (F.col("op_norm") == "put").alias("alive"),
                  F.when(F.col("op_norm") == "put", F.col("value")).alias("value"))))
    seen = latest_before(events, probes, CELL, "order", ["alive", "value"],
                         segment_width=segment_width)
    return (seen.where("state.alive")
            .select(F.col("order").alias("change_id"), "row_key", "family", "qualifier",
                    F.col("state.value").alias("value")))
