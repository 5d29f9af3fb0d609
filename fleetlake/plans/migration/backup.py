"""Timestamped, checksummed full-table backups."""

import json
import logging
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetlake.catalog import job
from fleetlake.functions.times import DAY, utc_now
from fleetlake.operators.reconcile import fingerprint
from fleetlake.sources.files import SharedPath
from fleetlake.sources.stored import StoredTable
from fleetlake.sources.tables import literal_table, read_table
from fleetlake.sources.workspace import output_folder

log = logging.getLogger(__name__)

FOLDER_NAME_FORMAT = "%Y%m%d_%H%M%S_%f"
REPORT_SCHEMA = """
    table_name string, row_count bigint, checksum string, restored_rows bigint, restored_checksum string,
    result string"""


def _compute_fingerprint(df: DataFrame) -> tuple[int, str]:
    return tuple(df.agg(*fingerprint(df.columns)).first())


class BackupSet:
    """The backups under a root folder. A backup is complete only once its manifest, which is written last, exists."""

    def __init__(self, root: SharedPath) -> None:
        self.root = root

    def backups(self) -> list[SharedPath]:
        """List the complete backups that have not been dropped, oldest first."""
        folders = (self.root / name for name in self.root.children())
        return [
            folder
            for folder in folders
            if (folder / "manifest.json").exists() and not (folder / "DROPPED").exists()
        ]

    def take(self, tables: Mapping[str, DataFrame], taken_at: datetime) -> SharedPath:
        """Write a compressed copy of each table, then a manifest of source row counts, checksums and schemas."""
        folder = self.root / taken_at.strftime(FOLDER_NAME_FORMAT)
        manifest = {}
        for name, df in tables.items():
            df.write.option("compression", "zstd").parquet(str(folder / name))
            row_count, checksum = _compute_fingerprint(df)
            manifest[name] = {
                "row_count": row_count,
                "checksum": checksum,
                "schema": df.schema.jsonValue(),
            }
        (folder / "manifest.json").publish_text(json.dumps(manifest))
        return folder

    def verify_newest(self) -> list[tuple]:
        """Verify each table in the latest backup against the manifest, reading only the backup's files."""
        backups = self.backups()
        if not backups:
            raise FileNotFoundError(f"no complete backup under {self.root}")
        results = []
        for name, entry in json.loads(
            (backups[-1] / "manifest.json").read_text()
        ).items():
            expected = (entry["row_count"], entry["checksum"])
            restored = self._read_back(
                backups[-1] / name, StructType.fromJson(entry["schema"])
            )
            results.append(
                (name, *expected, *restored, "PASS" if restored == expected else "FAIL")
            )
        return results

    def _read_back(
        self, table_path: SharedPath, schema: StructType
    ) -> tuple[int | None, str | None]:
        try:
            return _compute_fingerprint(
                self.root.spark.read.schema(schema).parquet(str(table_path))
            )
        except (PySparkException, Py4JJavaError):
            log.exception("the backup in %s cannot be read", table_path)
            return None, None

    def expired(self, retention: timedelta, now: datetime) -> list[SharedPath]:
        return [
            folder
            for folder in self.backups()
            if folder.name < (now - retention).strftime(FOLDER_NAME_FORMAT)
        ]

    def drop(self, backup: SharedPath) -> None:
        """Permanently mark a backup as dropped and record its folder in the `_dropped` table for storage cleanup."""
        entry = literal_table(
            self.root.spark,
            [(str(backup), utc_now())],
            "folder string, dropped_at timestamp_ntz",
        )
        StoredTable(self.root / "_dropped").append_new(entry, ["folder"])
        (backup / "DROPPED").publish_text(utc_now().isoformat())


@job
def snapshot_backup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tables: Sequence[str] = ("shop_orders", "order_changes", "app_logs"),
    retention_days: int = 7,
    dry_run: bool = False,
    verify_only: bool = False,
) -> DataFrame:
    """Back up full tables, verify that the backup can be restored, and drop expired backups.

    Expired backups are dropped only if every table in the new backup passes verification. A dry run reports source row
    counts and checksums, logs what it would drop, and writes nothing. `verify_only` just re-verifies the latest backup
    in `out_dir`.
    """
    backup_set = BackupSet(output_folder(spark, out_dir, "backups"))
    now = utc_now()
    if verify_only:
        return literal_table(spark, backup_set.verify_newest(), REPORT_SCHEMA)

    sources = {name: read_table(spark, data_dir, name) for name in tables}
    expired = backup_set.expired(retention_days * DAY, now)
    log.info("backups past retention: %s", ", ".join(map(str, expired)) or "none")
    if dry_run:
        report_rows = [
            (name, *_compute_fingerprint(df), None, None, "DRY RUN")
            for name, df in sources.items()
        ]
        return literal_table(spark, report_rows, REPORT_SCHEMA)

    backup_set.take(sources, now)
    results = backup_set.verify_newest()
    if all(status == "PASS" for *_, status in results):
        for backup in expired:
            backup_set.drop(backup)
    return literal_table(spark, results, REPORT_SCHEMA)
