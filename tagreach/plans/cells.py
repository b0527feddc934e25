"""Keyed cell-table jobs: snapshots, scans, bulk changes and point-in-time gets.

Tables written by these jobs go to the path given, or to a fresh folder under
the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagreach.operators import cells as cell_ops
from tagreach.session import work_dir
from tagreach.sources import Tables
from tagreach.streaming.sinks import CommitLog, new_attempt

# The dump collapsed to one version per cell, in SQL.
SNAPSHOT_SQL = r"""
s AS (
  SELECT row_key, family, qualifier, value, version FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier
                                 ORDER BY version DESC, value DESC) AS rn
    FROM user_cells) WHERE rn = 1),
ch AS (
  SELECT *, lower(trim(op)) AS opn,
    CASE WHEN op IS NULL OR lower(trim(op)) NOT IN ('put', 'delete', 'get') THEN 'bad_op'
         WHEN lower(trim(op)) = 'put'
              AND (family IS NULL OR qualifier IS NULL OR value IS NULL) THEN 'missing_field'
         WHEN lower(trim(op)) = 'delete'
              AND (family IS NULL OR qualifier IS NULL) THEN 'missing_field'
         WHEN lower(trim(op)) = 'get'
              AND ((family IS NULL) <> (qualifier IS NULL)) THEN 'missing_field'
    END AS reason
  FROM cell_changes)
"""


def cell_latest_versions(spark: SparkSession, folder: str) -> DataFrame:
    return cell_ops.cell_snapshot(Tables(spark, folder).user_cells)


CELL_LATEST_VERSIONS_SQL = "WITH " + SNAPSHOT_SQL + "SELECT * FROM s"


def cell_family_scan(spark: SparkSession, folder: str, family: str = "cf") -> DataFrame:
    return cell_ops.family_scan(Tables(spark, folder).user_cells, family)


CELL_FAMILY_SCAN_SQL = ("WITH " + SNAPSHOT_SQL
                        + "SELECT row_key, qualifier, value, version FROM s WHERE family = 'cf'")


def cell_column_scan(spark: SparkSession, folder: str, family: str = "info",
                     qualifier: str = "name") -> DataFrame:
    return cell_ops.column_scan(Tables(spark, folder).user_cells, family, qualifier)


CELL_COLUMN_SCAN_SQL = ("WITH " + SNAPSHOT_SQL + "SELECT row_key, value FROM s "
                        "WHERE family = 'info' AND qualifier = 'name'")


def row_project(spark: SparkSession, folder: str) -> DataFrame:
    return cell_ops.row_project(Tables(spark, folder).user_cells, "info", ["h1", "name"])


ROW_PROJECT_SQL = ("WITH " + SNAPSHOT_SQL + r"""
SELECT row_key,
  decode(max(value) FILTER (WHERE family = 'info' AND qualifier = 'h1')) AS h1,
  decode(max(value) FILTER (WHERE family = 'info' AND qualifier = 'name')) AS name
FROM s GROUP BY row_key
""")


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` as a whole with ``df`` and read it back.

    The new contents go to a version folder of their own, and a commit record
    then makes it the current one.  Readers see the old table until then, also
    when writing fails, and ``df`` may read the table that it replaces.  An
    empty ``df`` leaves an existing, empty table with the same columns.
    """
    version = new_attempt()
    df.write.parquet(f"{path}/version={version}")
    log = CommitLog(f"{path}/_versions")
    spark = df.sparkSession
    last = log.read(spark).agg(F.max("batch_id")).first()[0] if log.exists(spark) else -1
    log.commit(spark, last + 1, version)
    return read_replaced(spark, path)


def read_replaced(spark: SparkSession, path: str) -> DataFrame:
    """The current contents of a table written by ``replace_table``."""
    current = CommitLog(f"{path}/_versions").read(spark).orderBy(F.desc("batch_id")).first()
    return spark.read.parquet(f"{path}/version={current['attempt']}")


def table_replace(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Put the newest version of every cell in place of what the table at ``path`` held."""
    snap = cell_ops.cell_snapshot(Tables(spark, folder).user_cells)
    return replace_table(snap, path or f"{work_dir(spark, 'cell_table')}/table")


def cell_upsert(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return cell_ops.upsert_cells(t.user_cells, t.cell_changes)


CELL_UPSERT_SQL = ("WITH " + SNAPSHOT_SQL + r""",
p AS (SELECT row_key, family, qualifier, value FROM (
        SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier
                                     ORDER BY change_id DESC) AS rn
        FROM ch WHERE reason IS NULL AND opn = 'put') WHERE rn = 1)
SELECT row_key, family, qualifier, value FROM p
UNION ALL
SELECT row_key, family, qualifier, value FROM s
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.row_key = s.row_key AND p.family = s.family
                  AND p.qualifier = s.qualifier)
""")


def cell_delete(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return cell_ops.delete_cells(t.user_cells, t.cell_changes)


CELL_DELETE_SQL = ("WITH " + SNAPSHOT_SQL + r"""
SELECT row_key, family, qualifier, value FROM s
WHERE NOT EXISTS (SELECT 1 FROM ch WHERE ch.reason IS NULL AND ch.opn = 'delete'
                  AND ch.row_key = s.row_key AND ch.family = s.family
                  AND ch.qualifier = s.qualifier)
""")


def change_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return cell_ops.change_quarantine(Tables(spark, folder).cell_changes)


CHANGE_QUARANTINE_SQL = ("WITH " + SNAPSHOT_SQL
                         + "SELECT change_id, reason FROM ch WHERE reason IS NOT NULL")


def row_lookup(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return cell_ops.answer_gets(t.user_cells, t.cell_changes)


# For each get and each cell of its row, the latest earlier put/delete decides.
ROW_LOOKUP_SQL = ("WITH " + SNAPSHOT_SQL + r""",
ev AS (SELECT row_key, family, qualifier, change_id AS ord, opn = 'put' AS alive, value
       FROM ch WHERE reason IS NULL AND opn IN ('put', 'delete')
       UNION ALL
       SELECT row_key, family, qualifier, -4611686018427387904, TRUE, value FROM s),
cells AS (SELECT DISTINCT row_key, family, qualifier FROM ev WHERE alive),
g AS (SELECT change_id, row_key, family AS gf, qualifier AS gq
      FROM ch WHERE reason IS NULL AND opn = 'get'),
pr AS (SELECT g.change_id, c.* FROM g JOIN cells c ON c.row_key = g.row_key
       WHERE g.gf IS NULL OR (g.gf = c.family AND g.gq = c.qualifier)),
st AS (SELECT pr.change_id, pr.row_key, pr.family, pr.qualifier,
              arg_max(ev.alive, ev.ord) AS alive, arg_max(ev.value, ev.ord) AS value
       FROM pr JOIN ev ON ev.row_key = pr.row_key AND ev.family = pr.family
                      AND ev.qualifier = pr.qualifier AND ev.ord < pr.change_id
       GROUP BY 1, 2, 3, 4)
SELECT change_id, row_key, family, qualifier, value FROM st WHERE alive
""")


def keyed_table_upkeep(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Apply the change log and replace the stored table with the new snapshot.

    Also writes the quarantined changes and the answers to every get next to
    the table; returns the new table as read back.
    """
    t = Tables(spark, folder)
    base = out or work_dir(spark, "keyed_table_upkeep")
    replace_table(cell_ops.change_quarantine(t.cell_changes), f"{base}/quarantine")
    replace_table(cell_ops.answer_gets(t.user_cells, t.cell_changes), f"{base}/gets")
    return replace_table(cell_ops.apply_changes(t.user_cells, t.cell_changes),
                         f"{base}/table")


KEYED_TABLE_UPKEEP_SQL = ("WITH " + SNAPSHOT_SQL + r""",
ev AS (SELECT row_key, family, qualifier, change_id AS ord, opn = 'put' AS alive, value
       FROM ch WHERE reason IS NULL AND opn IN ('put', 'delete')
       UNION ALL
       SELECT row_key, family, qualifier, -4611686018427387904, TRUE, value FROM s),
last AS (SELECT row_key, family, qualifier, arg_max(alive, ord) AS alive,
                arg_max(value, ord) AS value FROM ev GROUP BY 1, 2, 3)
SELECT row_key, family, qualifier, value FROM last WHERE alive
""")

STREAM_CELL_UPSERT_SQL = KEYED_TABLE_UPKEEP_SQL
