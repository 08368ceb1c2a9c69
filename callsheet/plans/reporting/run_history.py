"""Run the daily report for successive dates on one output root and record the run history."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from callsheet.operators.aggregates import distinct_dates
from callsheet.operators.checks import CheckFailed
from callsheet.plans.exports.archive import restore_exports
from callsheet.plans.reporting.job import ReportSettings, run_daily_report
from callsheet.plans.reporting.text import REPORT_FILE, read_creation_time
from callsheet.sources.daily import DailyTable
from callsheet.sources.parquet import open_table
from callsheet.sources.tables import inline_table, read_table
from callsheet.workspace import output_folder, scratch_folder

HISTORY_SCHEMA = (
    "export_date date, status string, raw_rows bigint, column_names string, engine_version string, "
    "created_at string, published_date date, published_rows bigint, published_created_at string"
)


class DailyRuns:
    """Manages daily report outputs under ``root`` and a ``history`` table with one row per export date."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        settings: ReportSettings = ReportSettings(),
    ):
        self.spark = spark
        self.root = root
        self.settings = settings
        self.history = DailyTable(
            spark, f"{root}/history", "export_date", HISTORY_SCHEMA
        )

    def run(self, export_date: datetime.date, csv_path: str) -> str:
        """Run the report for one export date, record the resulting published state, and return the status.

        A rejected export leaves the outputs unchanged. Rerunning the latest date overwrites its history row.

        Raises:
            CheckFailed: with status ``late_day`` if a later date has already run, to protect its outputs.
        """
        if export_date < (latest_date := max(self.history.days(), default=export_date)):
            raise CheckFailed(
                "late_day",
                {"export_date": str(export_date), "latest": str(latest_date)},
            )
        status, metadata = self._attempt(csv_path)
        published_date = export_date if status == "ok" else self._last_published_date()
        row = (
            export_date,
            status,
            *metadata,
            published_date,
            *(self._published() if published_date else (None, None)),
        )
        self.history.replace_days(inline_table(self.spark, [row], HISTORY_SCHEMA))
        return status

    def _attempt(self, csv_path: str) -> tuple[str, tuple]:
        try:
            profile, published = run_daily_report(
                self.spark, csv_path, self.root, self.settings
            )
        except FileNotFoundError:
            return "missing_file", (None,) * 4
        except CheckFailed as exc:
            return exc.status, (None,) * 4
        column_names = ", ".join(profile.column_names)
        return "ok", (
            profile.row_count,
            column_names,
            profile.engine_version,
            published.text.created_at,
        )

    def _last_published_date(self) -> datetime.date | None:
        """Return the last published date. It is forward-filled, so only the latest row is read."""
        latest_dates = self.history.days()[-1:]
        rows = (
            self.history.read(latest_dates).select("published_date").collect()
            if latest_dates
            else []
        )
        return rows[0]["published_date"] if rows else None

    def _published(self) -> tuple[int, str | None]:
        created_at = read_creation_time(
            self.spark, f"{self.root}/{REPORT_FILE}", self.settings.wording
        )
        return open_table(self.spark, f"{self.root}/cleaned").row_count, created_at


def daily_run_history(spark: SparkSession, tables: str) -> DataFrame:
    """Process the scheduled exports sequentially into one output root and return the run history."""
    runs = DailyRuns(spark, output_folder(spark, "daily-runs"))
    with scratch_folder(spark, "exports") as exports_dir:
        restore_exports(read_table(spark, tables, "export_lines"), exports_dir)
        for export_date in distinct_dates(
            read_table(spark, tables, "export_schedule"), "export_date"
        ):
            runs.run(export_date, f"{exports_dir}/export_date={export_date}")
    return runs.history.read()
