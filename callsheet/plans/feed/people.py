"""Maintain the people table incrementally from the change feed, avoiding full reloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsheet.operators.aggregates import latest_per_key
from callsheet.plans.archive.snapshots import DAY, ENTRY_ORDER
from callsheet.plans.feed.messages import UPDATE_ORDER, is_delete
from callsheet.rules import LABEL_COLUMNS, PERSON_COLUMNS, clean
from callsheet.sources.merged import MergedTable
from callsheet.sources.tables import SCHEMAS, read_table
from callsheet.workspace import work_folder


class PeopleTable:
    """Each person's latest state, bootstrapped from the archive and updated from the change feed.

    Deletes are retained as tombstones so that an older message cannot reinsert a deleted person.
    """

    STATE = ("person_id", "change_type", *UPDATE_ORDER, *PERSON_COLUMNS)

    def __init__(self, spark: SparkSession, root: str):
        cdc_schema = "person_id bigint, change_type string, changed_at timestamp_ntz, update_id bigint"
        self._table = MergedTable(
            spark,
            root,
            f"{cdc_schema}, {SCHEMAS['people']}",
            ["person_id"],
            UPDATE_ORDER,
        )

    def load(self, snapshots: DataFrame) -> None:
        """Bootstrap the table from each person's latest archived entry.

        The entry is treated as an upsert at 00:00 on its snapshot date. Its update id is null, so
        any message with the same timestamp takes precedence.
        """
        cdc_columns = {
            "change_type": F.lit("upsert"),
            "changed_at": F.col(DAY).cast("timestamp_ntz"),
            "update_id": F.lit(None).cast("bigint"),
        }
        latest_entries = latest_per_key(snapshots, ["person_id"], ENTRY_ORDER)
        self._table.replace(latest_entries.withColumns(cdc_columns).select(*self.STATE))

    def merge(self, updates: DataFrame) -> None:
        """Write inserts, updates and deletes as deltas. Stale and duplicate messages have no effect."""
        self._table.merge(updates.select(*self.STATE))

    def cleaned(self) -> DataFrame:
        """Return the cleaned, labelled records with their ``origin`` (snapshot or update)."""
        origin = F.when(F.col("update_id").isNull(), "snapshot").otherwise("update")
        return clean(self._table.read().filter(~is_delete())).select(
            "person_id", *PERSON_COLUMNS, *LABEL_COLUMNS, origin.alias("origin")
        )


def people_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Merge the change feed into the archived person records instead of running a full reload."""
    people = PeopleTable(spark, work_folder(spark, "people"))
    people.load(read_table(spark, tables, "people_daily"))
    people.merge(read_table(spark, tables, "person_updates"))
    return people.cleaned()
