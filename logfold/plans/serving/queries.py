"""Query that runs the serving job on a dataset's `market_updates` and `bank_transactions` tables."""

from pyspark.sql import DataFrame, SparkSession

from logfold.plans.dataset import read_log
from logfold.plans.serving.streams import start_named_tables
from logfold.sources.logs import open_output
from logfold.sources.workspace import allocate_locations
from logfold.streaming.replay import replay

_SCANS_SCHEMA = (
    "week_start date, table_name string, entry_key string, market_value string, txn_count bigint,"
    " balance bigint, latest_time timestamp_ltz"
)


def named_running_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay weekly batches and return the table snapshots another session reads after each one."""
    *locations, output = allocate_locations(
        spark, "markets", "bank", "quarantine", "state", "scans"
    )
    markets, transactions, _, _ = locations
    reader_session = spark.newSession()
    snapshot_log = open_output(spark, output, _SCANS_SCHEMA)

    def snapshot_tables(week_start: str) -> None:
        def scan_table(table_name: str, key_column: str) -> DataFrame:
            metadata_exprs = (
                f"DATE '{week_start}' AS week_start",
                f"'{table_name}' AS table_name",
            )
            return reader_session.table(table_name).selectExpr(
                *metadata_exprs, f"{key_column} AS entry_key", "*"
            )

        entries = scan_table("market", "market_key")
        balances = scan_table("balances", "account")
        snapshot_log.append(
            entries.unionByName(balances, allowMissingColumns=True), week_start
        )

    inputs = {
        markets: read_log(spark, data_dir, "market_updates"),
        transactions: read_log(spark, data_dir, "bank_transactions"),
    }
    replay(
        inputs,
        lambda pace: start_named_tables(spark, *locations, pace),
        after=snapshot_tables,
    )
    return snapshot_log.read(spread=False)
