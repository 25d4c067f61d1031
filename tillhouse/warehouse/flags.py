"""The normalized store's sales table, with merge-on-read transfer flags to avoid rewrites."""

from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.sources import files
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.table import TableStore, Table, PendingWrite
from tillhouse.warehouse import schemas

# Up to about this size Spark broadcasts the ledger, so the merge-on-read cost is negligible.
_SMALL_LEDGER_BYTES = 8 * 1024 * 1024
# Up to this size the ledger lists too few sales to justify an extra job to avoid shuffling them.
_SHORT_LEDGER_BYTES = 256 * 1024
_MAX_BROADCAST_IDS = 2_000_000


class FlaggedSales(Table):
    """Sales partitioned by transfer flag, with a `ledger` of those transferred since being written.

    A transfer appends its sale ids to the ledger, so its cost scales with the batch size. Readers
    see those sales as flagged, and compaction merges the ledger in once a rewrite is worthwhile. A
    transfer that flags all remaining sales also marks their folders as covered, for later ones to skip.
    """

    def __init__(self, store: TableStore, ledger: Table):
        super().__init__(
            store, "nds_sales", schemas.TABLE_SCHEMAS["nds_sales"], "is_transferred"
        )
        self.ledger = ledger

    def read(self) -> DataFrame:
        with self.store.pinned():
            stored_df = super().read()
            if not self.ledger.state().folders:
                return stored_df
            return stored_df.filter("is_transferred IS NOT FALSE").union(
                self._with_ledger(stored_df)
            )

    def unflagged(self, subset_df: DataFrame | None = None) -> DataFrame:
        """Return the sales whose transfer flag is false, from the whole table or from `subset_df`."""
        with self.store.pinned():
            sales_df = self._uncovered() if subset_df is None else subset_df
            transferred_ids_df = self.ledger.read().select("sale_id")
        return sales_df.filter("NOT is_transferred").join(
            transferred_ids_df, "sale_id", "left_anti"
        )

    def unflagged_in_place(
        self, scratch: Scratch, subset_df: DataFrame | None = None
    ) -> DataFrame:
        """Return the `unflagged` sales without shuffling the full rows of transferred ones.

        Sales above the ledger's highest id can't be in it. For the rest, only the ids are anti-joined
        with the ledger, and the unmatched ids are usually few enough to broadcast.
        """
        with self.store.pinned():
            if (
                sum(map(files.get_folder_size, self.ledger.locations()))
                <= _SHORT_LEDGER_BYTES
            ):
                return self.unflagged(subset_df)
            sales_df = (self._uncovered() if subset_df is None else subset_df).filter(
                "NOT is_transferred"
            )
            in_ledger_range = F.col("sale_id") <= self.ledger.highest_id("sale_id")
            in_range_df = sales_df.filter(in_ledger_range)
            if in_range_df.isEmpty():
                return sales_df
            pending_ids_df, id_count = scratch.stage_counted(
                self.unflagged(in_range_df).select("sale_id")
            )
        new_df = sales_df.filter(~in_ledger_range | F.isnull("sale_id"))
        if not id_count:
            return new_df
        pending_ids_df = (
            F.broadcast(pending_ids_df)
            if id_count <= _MAX_BROADCAST_IDS
            else pending_ids_df
        )
        return new_df.unionByName(
            in_range_df.join(pending_ids_df, "sale_id", "left_semi")
        )

    def prepare_flags(
        self, unflagged_df: DataFrame, load_id: int, all_transferred: bool = False
    ) -> PendingWrite:
        """Stage ledger entries for a run's sales. Set `all_transferred` if no unflagged sales remain."""
        transferred_df = unflagged_df.selectExpr(
            "sale_id", f"{load_id}L AS transferred_by"
        )
        write = self.ledger.prepare(transferred_df)
        if all_transferred:
            before, after = write.changes[self.ledger.name]
            covered_folders = [
                folder for folder in self.state().folders if folder.endswith("=false")
            ]
            write.changes[self.ledger.name] = before, replace(
                after, covers=covered_folders
            )
        return write

    def prepare_replacement(
        self, df: DataFrame, partitions: Collection[str] | None = None
    ) -> PendingWrite:
        """Stage an overwrite. `df` has its own flags, so replacing unflagged sales clears the ledger."""
        with self.store.pinned():
            write = super().prepare_replacement(df, partitions)
            if partitions is None or "false" in partitions:
                write.changes |= self.ledger.prepare_nothing(
                    self.ledger.state().folders
                ).changes
        return write

    def compact(self, most_small_writes: int) -> bool:
        ledger_merged = self._fold(most_small_writes)
        return super().compact(most_small_writes) or ledger_merged

    def _fold(self, most_small_writes: int) -> bool:
        """Merge a large or fragmented ledger in, if that rewrites at most two sales per flag set."""
        with self.store.pinned():
            ledger_paths = self.ledger.locations()
            is_small = (
                sum(map(files.get_folder_size, ledger_paths)) <= _SMALL_LEDGER_BYTES
            )
            if is_small and len(ledger_paths) <= most_small_writes:
                return False
            stored_df = super().read().filter("NOT is_transferred")
            all_transferred = self._uncovered().filter("NOT is_transferred").isEmpty()
            if (
                not all_transferred
                and stored_df.count() > 2 * self.ledger.read().count()
            ):
                return False
            merged_df = (
                self._all_flagged(stored_df)
                if all_transferred
                else self._with_ledger(stored_df)
            )
            write = self.prepare_replacement(merged_df, ["false"])
            self.store.commit(write, same_rows=True)
        return True

    def _uncovered(self) -> DataFrame:
        """Read the sales as stored, skipping the folders that the ledger fully covers."""
        return self.read_without(self.ledger.state().covers)

    def _all_flagged(self, covered_df: DataFrame) -> DataFrame:
        """Flag the covered sales, skipping the ledger join if a single run transferred them all.

        Ids are only guaranteed unique for sales written by a load; any others require the join.
        """
        ledger_df = self.ledger.read()
        run_id = F.lit(ledger_df.first().transferred_by)
        is_single_run = ledger_df.filter(F.col("transferred_by") != run_id).isEmpty()
        if is_single_run and covered_df.filter("load_id IS NULL").isEmpty():
            return covered_df.withColumns(
                {"is_transferred": F.lit(True), "transferred_by": run_id}
            )
        return self._with_ledger(covered_df)

    def _with_ledger(self, stored_df: DataFrame) -> DataFrame:
        """Join the sales stored as unflagged with the ledger to get their current flags."""
        unflagged_df = stored_df.filter("NOT is_transferred").drop(
            "is_transferred", "transferred_by"
        )
        return (
            unflagged_df.join(self.ledger.read(), "sale_id", "left")
            .selectExpr("*", "transferred_by IS NOT NULL AS is_transferred")
            .select(*self.columns)
        )
