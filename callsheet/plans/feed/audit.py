"""Change feed audits: person version history, reconciliation with the archive and heavy hitters."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callsheet.operators.aggregates import count_by, latest_per_key
from callsheet.operators.ordered import with_previous
from callsheet.plans.archive.snapshots import DAY
from callsheet.plans.feed.messages import UPDATE_ORDER, is_delete
from callsheet.rules import DEPARTMENT, PERSON_COLUMNS
from callsheet.sources.parquet import replace_table
from callsheet.sources.tables import read_table
from callsheet.workspace import work_folder

VERSIONED_COLUMNS = ("name", "gender", DEPARTMENT, "original_name")
HEAVY_HITTER_SHARE = 0.005


def build_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each person's names, gender code and department.

    Of a person's messages with the same timestamp, only the last is kept. A popularity change alone
    does not create a new version.
    """
    version = F.when(~is_delete(), F.struct(*VERSIONED_COLUMNS)).alias("version")
    deduplicated = latest_per_key(
        updates.select("person_id", *UPDATE_ORDER, version),
        ["person_id", "changed_at"],
        ["update_id"],
    ).drop("update_id")
    # Wrap the version in a struct so that a delete's null version is carried forward like any other.
    lagged = with_previous(
        deduplicated, ["person_id"], ["changed_at"], F.struct("version"), "previous"
    )
    changes = lagged.filter(
        ~F.col("version").eqNullSafe(F.col("previous.version"))
    ).drop("previous")

    latest_first = F.expr("TIMESTAMP_NTZ '1970-01-01' - changed_at")
    intervals = with_previous(
        changes, ["person_id"], [latest_first], F.col("changed_at"), "valid_to"
    )
    return intervals.filter(F.col("version").isNotNull()).select(
        "person_id",
        F.col("changed_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        "version.*",
    )


def reconcile(snapshots: DataFrame, updates: DataFrame) -> DataFrame:
    """Compare each archived entry with the person's latest message before the snapshot date.

    The as-of join is implemented as a union and forward fill: each day's last message is sorted
    just before the next day's entries and carried forward.
    """
    values = F.struct(*PERSON_COLUMNS)
    next_day = F.date_add(F.col("changed_at").cast("date"), 1).alias(DAY)
    message = F.struct(
        "update_id", is_delete().alias("deletes"), values.alias("values")
    )
    latest_per_day = latest_per_key(
        updates.select("person_id", next_day, *UPDATE_ORDER, message.alias("message")),
        ["person_id", DAY],
        UPDATE_ORDER,
    )
    timeline = snapshots.select(
        "entry_id", DAY, "person_id", values.alias("values")
    ).unionByName(latest_per_day.drop(*UPDATE_ORDER), allowMissingColumns=True)
    forward_filled = with_previous(
        timeline, ["person_id"], [DAY, "entry_id"], F.col("message"), "last"
    )
    status = (
        F.when(F.col("last").isNull(), "no_update")
        .when(F.col("last.deletes"), "deleted")
        .when(F.col("last.values") == F.col("values"), "match")
        .otherwise("differs")
    )
    return forward_filled.filter(F.col("entry_id").isNotNull()).select(
        "entry_id", DAY, "person_id", "last.update_id", status.alias("status")
    )


def find_heavy_hitters(
    updates: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return the people with at least ``min_share`` of all messages, without keeping a count for everyone.

    A frequent-items sketch with ``2 / min_share`` counters has no false negatives. A second pass
    counts only its candidates to remove the false positives.
    """
    (candidate_ids,) = updates.freqItems(["person_id"], min_share / 2).first()
    person_id = F.col("person_id")
    # Group non-candidates under a null key so that they still contribute to the total.
    group_key = F.when(person_id.isin(candidate_ids), person_id).alias("person_id")
    return (
        count_by(updates, group_key, name="estimated_rows")
        .withColumn("total_rows", F.sum("estimated_rows").over(Window.partitionBy()))
        .filter(
            person_id.isNotNull()
            & (F.col("estimated_rows") / F.col("total_rows") >= min_share)
        )
    )


def person_history(spark: SparkSession, tables: str) -> DataFrame:
    """Write every version of each person with its validity interval."""
    history = build_history(read_table(spark, tables, "person_updates"))
    return replace_table(history, work_folder(spark, "person-history")).read()


def snapshot_feed_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile the archive with the change feed to detect lost messages and stale entries."""
    return reconcile(
        read_table(spark, tables, "people_daily"),
        read_table(spark, tables, "person_updates"),
    )


def approx_busiest_people(spark: SparkSession, tables: str) -> DataFrame:
    """Find the heavy hitters in the change feed, counting duplicate messages and deletes."""
    return find_heavy_hitters(read_table(spark, tables, "person_updates"))
