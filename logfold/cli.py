"""Command-line interface: one subcommand per job, with options derived from the job's signature."""

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import fields
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from logfold import plans
from logfold.plans.amounts.bands import start_balance_bands
from logfold.plans.amounts.batch import run_amount_totals
from logfold.plans.amounts.streams import (
    run_sum_restore,
    start_overdraft_declines,
    start_running_sum,
)
from logfold.plans.colours.batch import run_user_colour_table
from logfold.plans.colours.streams import start_clean_choices, start_favourite_colours
from logfold.plans.customers.batch import run_address_history, run_address_table
from logfold.plans.customers.streams import (
    start_arrival_enrichment,
    start_customer_address,
    start_customer_view,
    start_new_addresses,
)
from logfold.plans.events.batch import run_event_encoding
from logfold.plans.markets.streams import (
    start_market_table,
    start_order_market,
    start_order_market_refresh,
    start_orders_per_model,
)
from logfold.plans.serving.streams import start_named_tables
from logfold.plans.transactions.batch import (
    run_balance_backfill,
    run_transaction_ingest,
    run_transaction_validation,
)
from logfold.plans.transactions.repair import run_transaction_repair
from logfold.plans.transactions.streams import (
    start_balance_table,
    start_bank_balance,
    start_hot_accounts,
    start_hourly_totals,
)
from logfold.plans.upkeep.archive import run_archive_decoding
from logfold.plans.upkeep.compaction import run_compaction, run_incremental_compaction
from logfold.plans.upkeep.rewriting import (
    run_projection,
    run_rekey,
    start_drop_redeliveries,
)
from logfold.plans.users.batch import run_user_merge
from logfold.plans.users.sessions import start_purchase_sessions
from logfold.plans.users.streams import (
    start_purchase_user,
    start_purchase_user_refresh,
    start_users_per_city,
)
from logfold.plans.words.batch import run_document_word_count
from logfold.plans.words.streams import start_top_words, start_word_count
from logfold.session import build_session
from logfold.sources.pace import Pace


def dataset_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each `plans` subpackage's `queries` module, keyed by name."""
    subpackages = (
        package.name
        for package in pkgutil.iter_modules(plans.__path__)
        if package.ispkg
    )
    modules = (
        import_module(f"{plans.__name__}.{subpackage}.queries")
        for subpackage in subpackages
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def run_query(
    spark: SparkSession, name: str, dataset: str, target: str | None = None
) -> None:
    """Run a query on a dataset directory and show the first rows or write the result as Parquet."""
    queries = dataset_queries()
    if name not in queries:
        raise SystemExit(
            f"No query is named {name}. Choose from: {', '.join(sorted(queries))}"
        )
    result = queries[name](spark, dataset)
    if target:
        result.write.parquet(target)
    else:
        result.show()


JOBS = (
    start_word_count,
    start_top_words,
    run_document_word_count,
    start_favourite_colours,
    start_clean_choices,
    run_user_colour_table,
    start_bank_balance,
    start_balance_table,
    start_hourly_totals,
    start_hot_accounts,
    run_balance_backfill,
    run_transaction_ingest,
    run_transaction_validation,
    run_transaction_repair,
    start_running_sum,
    run_sum_restore,
    start_overdraft_declines,
    start_balance_bands,
    run_amount_totals,
    start_customer_address,
    start_arrival_enrichment,
    start_customer_view,
    start_new_addresses,
    run_address_table,
    run_address_history,
    start_market_table,
    start_order_market,
    start_order_market_refresh,
    start_orders_per_model,
    start_named_tables,
    start_purchase_user,
    start_purchase_user_refresh,
    start_purchase_sessions,
    start_users_per_city,
    run_user_merge,
    run_compaction,
    run_incremental_compaction,
    run_projection,
    run_rekey,
    start_drop_redeliveries,
    run_archive_decoding,
    run_event_encoding,
    run_query,
)

# argparse settings per parameter type. Parameters of other types, e.g. rules, keep their defaults.
_ARGPARSE_KWARGS_BY_TYPE = {
    str: {},
    str | None: {},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    bool: {"action": "store_true"},
    Sequence[str]: {"nargs": "+"},
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="logfold", description="Jobs over keyed record logs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        _, _, name = job.__name__.partition("_")
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            _to_kebab_case(name),
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. Streaming jobs block until caught up, or until stopped if `--every` is set."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    spark = SparkSession.getActiveSession() or build_session(f"logfold {job.__name__}")
    if "pace" not in inspect.signature(job).parameters:
        job(spark, **options)
        return

    pace = Pace(
        **{f.name: options.pop(f.name) for f in fields(Pace) if f.name in options}
    )
    job(spark, pace=pace, **options).awaitTermination()


def _add_options(parser: argparse.ArgumentParser, target: Callable) -> None:
    for name, parameter in inspect.signature(target).parameters.items():
        if parameter.annotation is Pace:
            _add_options(parser, Pace)
        elif parameter.annotation in _ARGPARSE_KWARGS_BY_TYPE:
            required = parameter.default is parameter.empty
            parser.add_argument(
                f"--{_to_kebab_case(name)}",
                required=required,
                default=None if required else parameter.default,
                **_ARGPARSE_KWARGS_BY_TYPE[parameter.annotation],
            )


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
