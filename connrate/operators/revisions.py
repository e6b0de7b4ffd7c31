"""Upserts of restated, late and withdrawn reports into the current reports table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connrate.limits import SUMMARY_ROWS
from connrate.operators.clustering import Clustering
from connrate.operators.copies import collapse_duplicates
from connrate.session import configured
from connrate.sources.files import SharedPath
from connrate.sources.schemas import CORE_COLUMNS, REVISIONS
from connrate.sources.scratch import (
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
)
from connrate.sources.tables import PartitionedTable

# Ranges of this many consecutive report ids are assigned round-robin to a fixed number of
# partitions. Ids follow load order, so revisions covering a few days touch few partitions.
_IDS_PER_RANGE = 1 << 18
_NUM_PARTITIONS = 1024
_ID_BLOCK_EXPR = (
    f"int(pmod(report_id div {_IDS_PER_RANGE}, {_NUM_PARTITIONS})) AS id_block"
)

# Lets a task that rewrites existing files keep one writer open per partition instead of sorting
# all its rows. By default, Spark assigns a task at most this many files.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": 32}


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return each report's latest revision (ties broken by highest id) and revision count."""
    latest = F.max(F.struct("revised_at", "revision_id", "withdrawn", *CORE_COLUMNS))
    by_report = revisions.groupBy("report_id")
    latest_df = by_report.agg(latest.alias("latest"), F.expr("count(*) AS revisions"))
    return latest_df.select("report_id", "latest.*", "revisions")


class ReportTable:
    """A table with one row per report id, holding its latest version and revision count.

    Each revision is first appended to a journal, and the report's row is then rebuilt from its
    full history. Merges are therefore idempotent and independent of ordering and batching. A
    withdrawn report is kept as a tombstone with null values.
    """

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        def build_table(name: str, columns_ddl: str) -> PartitionedTable:
            schema = f"{columns_ddl}, id_block int"
            return PartitionedTable(spark, f"{base_path}/{name}", schema, ("id_block",))

        self._table = build_table(
            "current_reports", f"{REVISIONS.ddl}, revisions bigint"
        )
        self._journal = build_table("revision_journal", REVISIONS.ddl)
        # Marker file listing the partitions being rewritten. Created after the initial load.
        self._unfinished = SharedPath(spark, f"{self._table.path}/_UNFINISHED")

    def read(self) -> DataFrame:
        """Return all rows, including tombstones for withdrawn reports."""
        return self._table.read()

    def start_from(self, reports: DataFrame) -> None:
        """Recover from any interrupted merge, then insert the reports missing from the table."""
        source_df = reports.selectExpr("report_id", *CORE_COLUMNS, _ID_BLOCK_EXPR)
        if not self._unfinished.exists():
            self._table.replace(_build_initial_rows(source_df))
            self._unfinished.write_text("")
            return
        if partitions := [
            int(partition) for partition in self._unfinished.read_text().split()
        ]:
            self._table.replace(
                _build_initial_rows(source_df.where(F.col("id_block").isin(partitions)))
            )
            self._rewrite(partitions)
        new_ids = (
            source_df.select("report_id")
            .distinct()
            .join(self.read(), "report_id", "left_anti")
        )
        new_ids, num_new = materialize_with_metrics(new_ids, "count(*)")
        if num_new:
            new_reports = source_df.join(
                broadcast_if_small(new_ids, num_new), "report_id", "left_semi"
            )
            self._table.append(_build_initial_rows(materialize(new_reports)))

    def merge(self, revisions: DataFrame) -> None:
        """Upsert revisions not yet in the journal, rewriting only the affected partitions."""
        entries = revisions.selectExpr(*REVISIONS.required, _ID_BLOCK_EXPR).distinct()
        entries, partitions = materialize_with_metrics(entries, "collect_set(id_block)")
        new_entries, partitions = materialize_with_metrics(
            entries.join(self._journal.read(partitions), "revision_id", "left_anti"),
            "collect_set(id_block)",
        )
        if partitions:
            self._unfinished.write_text(" ".join(map(str, partitions)))
            self._journal.append(new_entries.hint("rebalance", "id_block"))
            self._rewrite(partitions)

    def _rewrite(self, partitions: list[int]) -> None:
        """Rewrite the given partitions with the latest revisions from the journal."""
        null_if_withdrawn = {
            name: F.expr(f"if(withdrawn, NULL, {name})") for name in CORE_COLUMNS
        }
        latest_df = get_latest_revisions(
            self._journal.read(partitions).distinct()
        ).withColumns(null_if_withdrawn)
        changed = materialize(latest_df.selectExpr("*", _ID_BLOCK_EXPR))
        spark = self._table.spark
        num_changed = changed.count()
        changed_ids = broadcast_if_small(changed.select("report_id"), num_changed)
        unchanged = self._table.read(partitions).join(
            changed_ids, "report_id", "left_anti"
        )
        if num_changed <= SUMMARY_ROWS.of(spark):
            # The broadcast join did not shuffle existing rows, so they remain grouped by partition.
            with configured(spark, _CONCURRENT_WRITERS_CONF):
                self._table.replace(
                    unchanged.unionByName(changed.hint("rebalance", "id_block"))
                )
        else:
            self._table.replace(
                unchanged.unionByName(changed).hint("rebalance", "id_block")
            )
        self._unfinished.write_text("")


def _build_initial_rows(source_df: DataFrame) -> DataFrame:
    """Build rows for unrevised reports. One shuffle deduplicates and clusters them for writing."""
    # The date separates different flights even if their ids are null or identical.
    keys = ["id_block", "report_id", "fl_date"]
    clustering = Clustering.of(source_df, keys, identity=["report_id"], in_ranges=True)
    return collapse_duplicates(source_df, clustering).selectExpr(
        *source_df.columns,
        "bigint(NULL) AS revision_id",
        "CAST(NULL AS timestamp_ntz) AS revised_at",
        "false AS withdrawn",
        "0L AS revisions",
    )
