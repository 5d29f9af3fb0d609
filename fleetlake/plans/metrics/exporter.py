"""Export metric samples from instance catalogs. Session metrics are streamed by `fleetlake.streaming.metrics`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.catalog import job
from fleetlake.functions.columns import fill_null, percent
from fleetlake.functions.text import log_position
from fleetlake.functions.times import seconds_between
from fleetlake.plans.maintenance.storage import read_relations
from fleetlake.plans.metrics.samples import as_samples, format_labels
from fleetlake.sources.tables import read_table


@job
def catalog_metrics_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each instance's table, replica and slot statistics as labelled metric samples, skipping null values."""
    catalogs = read_table(spark, data_dir, "instance_catalogs")

    def explode_catalog_array(column: str) -> DataFrame:
        return catalogs.select("instance", "captured_at", "wal_lsn", F.inline(column))

    tables = as_samples(
        read_relations(spark, data_dir, "live_rows", "dead_rows", "last_autovacuum"),
        format_labels(
            schemaname=F.col("schema_name"), tablename=F.col("relation_name")
        ),
        pg_autovacuum_activity_n_live_tup="live_rows",
        pg_autovacuum_activity_n_dead_tup="dead_rows",
        pg_autovacuum_activity_dead_tup_ratio=fill_null(
            percent("dead_rows", F.expr("live_rows + dead_rows")), 0.0
        ),
        pg_autovacuum_activity_seconds_since_autovacuum=seconds_between(
            "last_autovacuum", "captured_at"
        ),
    )
    replicas = as_samples(
        explode_catalog_array("replica_list"),
        format_labels(replica=F.col("replica_name"), state=fill_null("state", "")),
        pg_replication_lag_replay_lag_bytes=log_position("flush_lsn")
        - log_position("replay_lsn"),
        pg_replication_lag_replay_lag_seconds="replay_lag_s",
    )
    slots = as_samples(
        explode_catalog_array("slot_list"),
        format_labels(slot_name=F.col("slot_name"), active=F.col("is_active")),
        pg_replication_slots_detail_retained_bytes=log_position("wal_lsn")
        - log_position("restart_lsn"),
    )
    return tables.union(replicas).union(slots)
