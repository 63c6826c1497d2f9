"""Streaming job that maintains the market and balance tables and registers them in the catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logfold.plans.markets.records import decode_markets
from logfold.plans.markets.streams import MARKET_TABLE
from logfold.plans.transactions.records import (
    BALANCES,
    balance_measures,
    decode_transactions,
)
from logfold.sources.logs import open_log, open_quarantine
from logfold.sources.pace import CATCH_UP, Pace
from logfold.streaming.screening import start_validated_stream
from logfold.streaming.state import merge_latest, merge_totals


def start_named_tables(
    spark: SparkSession,
    markets: str,
    transactions: str,
    quarantine: str,
    state: str,
    pace: Pace = CATCH_UP,
    market_name: str = "market",
    balance_name: str = "balances",
) -> StreamingQuery:
    """Serve the active market entries and the balances to every session that shares the catalog.

    Readers see each table as of its last committed batch. Records may arrive out of order.
    """
    market_table = MARKET_TABLE.at(spark, f"{state}/markets").served_as(market_name)
    balance_table = BALANCES.at(spark, f"{state}/balances").served_as(balance_name)

    def upsert_batch(
        updates: DataFrame, batch_transactions: DataFrame, batch_label: str
    ) -> None:
        merge_latest(market_table, updates, batch_label)
        merge_totals(balance_table, batch_transactions, balance_measures(), batch_label)

    inputs = [
        decode_markets(open_log(spark, markets).stream(pace), keep_value=True),
        decode_transactions(open_log(spark, transactions).stream(pace)),
    ]
    return start_validated_stream(
        inputs, open_quarantine(spark, quarantine), state, pace, upsert_batch
    )
