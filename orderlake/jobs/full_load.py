"""Resumable full load from raw files to a validated warehouse."""

import logging
from dataclasses import dataclass
from datetime import datetime

from orderlake.concurrency import run_for_each
from orderlake.functions.dates import to_utc
from orderlake.jobs.publish import publish
from orderlake.jobs.transform import write_analytics, write_clean_table
from orderlake.jobs.validate import validate
from orderlake.operators.reshape import union_all
from orderlake.plans import quality
from orderlake.plans.sales import Sales
from orderlake.schemas import SOURCE_TABLES, WAREHOUSE_TABLES
from orderlake.session import tune_shuffle_partitions
from orderlake.sources.catalog import Warehouse
from orderlake.sources.raw_zone import RawZone
from orderlake.sources.zones import AnalyticsZone, CleanZone

log = logging.getLogger(__name__)

STAGES = ("clean", "analytics", "publish", "validate")


@dataclass(frozen=True)
class FullLoad:
    """A full load of the files in the raw zone, as of a given time.

    A table gets a completion marker with the load id only after it is fully written, and marked
    tables are not rebuilt. The load id is derived from `as_of` and every raw file, so rerunning with
    the same inputs resumes the load, while a new file or a different `as_of` starts a new one.
    """

    raw: RawZone
    clean: CleanZone
    analytics: AnalyticsZone
    warehouse: Warehouse
    as_of: datetime

    def run(self, stop_after: str = STAGES[-1]) -> None:
        """Run the stages in order, up to and including `stop_after`."""
        tune_shuffle_partitions(self.raw.spark, self.raw.size())
        load_id = f"load-{to_utc(self.as_of):%Y%m%dT%H%M%S%f}-{self.raw.fingerprint()}"
        stages = {
            "clean": lambda: self._clean(load_id),
            "analytics": lambda: self._build_analytics(load_id),
            "publish": lambda: publish(self.analytics, self.warehouse),
            "validate": self._validate,
        }
        for stage in STAGES[: STAGES.index(stop_after) + 1]:
            log.info("%s: stage %s", load_id, stage)
            stages[stage]()

    def _clean(self, load_id: str) -> None:
        def load_table(name: str) -> None:
            table = self.clean.table(name)
            if not table.is_marked(load_id):
                raw_rows = write_clean_table(
                    name, self.raw.read(name), self.clean, self.as_of
                )
                self.clean.audit(name).overwrite(
                    quality.build_table_audit(name, raw_rows, table.read())
                )
                table.mark(load_id)

        run_for_each(self.clean.spark, load_table, SOURCE_TABLES)

    def _build_analytics(self, load_id: str) -> None:
        tables = [self.analytics.table(name) for name in WAREHOUSE_TABLES]
        if not all(table.is_marked(load_id) for table in tables):
            summary = write_analytics(
                Sales.from_tables(self.clean.read), self.analytics
            )
            log.info("sales summary: %s", summary.first().asDict())
            for table in tables:
                table.mark(load_id)

    def _validate(self) -> None:
        """Run validation and write the validation report and the load audit."""
        validate(self.raw.read_all(), self.warehouse, self.analytics, self.as_of)
        table_audits = union_all(
            self.clean.audit(name).read() for name in SOURCE_TABLES
        )
        audit = quality.load_audit(
            table_audits,
            self.analytics.read("fact_sales"),
            self.analytics.repeated_pairs().read(),
        )
        for metric in (
            self.analytics.load_audit()
            .overwrite(audit)
            .read()
            .filter("order_id IS NULL")
            .collect()
        ):
            log.info("%s: %s %d", metric.table_name, metric.measure, metric.observed)
