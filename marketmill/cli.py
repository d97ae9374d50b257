"""Command-line interface with one subcommand per scheduled or ad hoc job."""

from __future__ import annotations

import inspect
import json
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from datetime import date, datetime, timezone
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from marketmill.history import queries as history
from marketmill.history.snapshots import RawSnapshot
from marketmill.history.upserts import ARTICLES_UPSERT, BARS_UPSERT, TRANSACTIONS_UPSERT
from marketmill.learning import queries as learning
from marketmill.marts import queries as marts
from marketmill.operators.unions import union_by_source, union_all
from marketmill.plans import daily
from marketmill.plans import queries as plans
from marketmill.plans.backfill import backfill, summarize_loads_by_date
from marketmill.plans.documentation import document
from marketmill.plans.erasure import erase_payers
from marketmill.plans.extraction import extract
from marketmill.plans.marts import build_marts
from marketmill.plans.restatement import restate
from marketmill.plans.retention import run_maintenance
from marketmill.plans.settings import Settings
from marketmill.plans.warehouse import Warehouse
from marketmill.providers import NEWS, PROVIDERS, QUOTES, Provider
from marketmill.quality import queries as quality
from marketmill.session import (
    build_session,
    run_concurrently,
    remove_materialized_steps,
)
from marketmill.sources.csv_copy import read_csv, read_parquet_dump
from marketmill.sources.http import Endpoint
from marketmill.sources.inputs import read_parquet
from marketmill.sources.landing import logical_dates
from marketmill.sources.tables import store
from marketmill.staging import MODELS
from marketmill.staging import queries as staging
from marketmill.streaming import queries as streaming
from marketmill.streaming.job import watch_raw
from marketmill.streaming.loading import LoadRuns, load_landing
from marketmill.streaming.news import CoverageWindows
from marketmill.streaming.payments import RefundPairs, RunningTotals
from marketmill.streaming.quotes import BarStaging, PriceBoard

Command = Callable[[SparkSession, Namespace], DataFrame | None]

PROVIDERS_BY_NAME = {provider.name: provider for provider in PROVIDERS}

QUERIES = {
    name: function
    for module in (staging, plans, quality, history, marts, streaming, learning)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

STREAMS = {
    "bars": BarStaging,
    "prices": PriceBoard,
    "totals": RunningTotals,
    "refunds": RefundPairs,
    "coverage": CoverageWindows,
    "loads": LoadRuns,
}

_MODEL_OPTION = {
    "choices": [model.name for model in MODELS],
    "action": "append",
    "metavar": "MODEL",
}

_OPTIONS = {
    "warehouse": {"help": "the warehouse's root folder"},
    "landing": {"help": "the landing folder"},
    "data": {"help": "a folder with one NAME.parquet per input table"},
    "input": {"help": "the table to load"},
    "output": {"help": "where to store the result"},
    "watchlist": {"help": "Parquet files of ticker and company"},
    "endpoints": {"type": Path, "help": "a JSON file of each provider's endpoint"},
    "name": {"choices": QUERIES, "metavar": "NAME", "help": "one of: %(choices)s"},
    "job": {"choices": STREAMS, "help": "which table to keep up to date"},
    "provider": {"choices": PROVIDERS_BY_NAME, "help": "only this provider"},
    "date": {
        "type": date.fromisoformat,
        "action": "append",
        "help": "only this logical date",
    },
    "start": {"type": date.fromisoformat, "help": "the first logical date"},
    "end": {"type": date.fromisoformat, "help": "the logical date after the last"},
    "table": _MODEL_OPTION | {"help": "from now on, publish this model as a table"},
    "view": _MODEL_OPTION | {"help": "from now on, publish this model as a view"},
    "namespace": {
        "nargs": 2,
        "action": "append",
        "metavar": ("PROVIDER", "NAME"),
        "help": "publish the provider's tables there; an empty name stands for the default",
    },
    "warn-after": {
        "nargs": 2,
        "action": "append",
        "metavar": ("PROVIDER", "SECONDS"),
        "help": "how long the provider's raw table may go without a load",
    },
    "cut-off": {
        "type": datetime.fromisoformat,
        "help": "expire versions closed by this time",
    },
    "payer": {"action": "append", "help": "a payer to erase"},
    "header": {
        "action": "store_true",
        "help": "each CSV file starts with its column names",
    },
    "every": {"help": "keep running at an interval such as '5 minutes'"},
    "strict": {
        "action": "store_true",
        "help": "fail on input that a model cannot read",
    },
    "csv": {"action": "store_true", "help": "the input is bulk-copy CSV, not Parquet"},
    "run-time": {
        "type": datetime.fromisoformat,
        "help": "the time of the run; default: now",
    },
}


def _extract(spark: SparkSession, given: Namespace) -> DataFrame:
    """Fetch the watchlist's news and quotes, and the payment reports, for a range of dates."""
    endpoints = {}
    for name, settings in json.loads(given.endpoints.read_text()).items():
        headers = settings.pop("headers", {})
        expanded_headers = {
            header: os.path.expandvars(value) for header, value in headers.items()
        }
        endpoints[PROVIDERS_BY_NAME[name]] = Endpoint(
            headers=expanded_headers, **settings
        )
    watchlist = read_parquet(spark, given.watchlist, "watchlist")
    dates = logical_dates(given.start, given.end)
    return extract(watchlist, dates, endpoints, given.output, given.run_time)


def _news(spark: SparkSession, given: Namespace) -> DataFrame:
    """Load landed news searches, refresh their models and test them."""
    return _run_provider_job(spark, given, NEWS)


def _quotes(spark: SparkSession, given: Namespace) -> DataFrame:
    """Load landed quotes, or land and load downloaded bars; refresh their model and test it."""
    if not given.input:
        return _run_provider_job(spark, given, QUOTES)
    warehouse = _open_warehouse(spark, given)
    bars = read_parquet(spark, given.input, "fetched_bars")
    return daily.run_quotes_job(
        warehouse, bars, given.landing, given.run_time, given.strict
    )


def _payments(spark: SparkSession, given: Namespace) -> DataFrame:
    """Load payment report responses, refresh their models and test them."""
    responses = read_parquet(spark, given.input, "payment_responses")
    return daily.run_payments_job(
        _open_warehouse(spark, given), responses, given.run_time, given.strict
    )


def _backfill(spark: SparkSession, given: Namespace) -> DataFrame:
    """Load landed files for a range of dates, then refresh the models once."""
    warehouse = _open_warehouse(spark, given)
    backfill(
        warehouse, given.landing, logical_dates(given.start, given.end), given.run_time
    )
    return summarize_loads_by_date(warehouse)


def _watch(spark: SparkSession, given: Namespace) -> None:
    """Load files into the raw tables as they appear in the landing folder."""
    load_landing(_open_warehouse(spark, given), given.landing, given.every)


def _adopt(spark: SparkSession, given: Namespace) -> None:
    """Append an external dump of a raw table, unless it has already been imported."""
    provider = PROVIDERS_BY_NAME[given.provider]
    if given.csv:
        dump_df = read_csv(spark, provider, given.input, given.header)
    else:
        dump_df = read_parquet_dump(spark, provider, given.input)
    _open_warehouse(spark, given).append(provider, dump_df)


def _settings(spark: SparkSession, given: Namespace) -> None:
    """Save any changes to the warehouse settings and print the current values."""
    print(json.dumps(asdict(_open_warehouse(spark, given).settings), indent=2))


def _build(spark: SparkSession, given: Namespace) -> DataFrame:
    """Refresh and publish the staging models."""
    warehouse = _open_warehouse(spark, given)
    providers = _select_providers(given)
    run_concurrently(
        spark,
        lambda provider: warehouse.refresh(provider, given.run_time, given.strict),
        providers,
    )
    return warehouse.describe(model for model in MODELS if model.provider in providers)


def _test(spark: SparkSession, given: Namespace) -> DataFrame:
    """Run the declared data tests on the raw tables and the latest build of the models."""
    return union_all(
        run_concurrently(
            spark, _open_warehouse(spark, given).test, _select_providers(given)
        )
    )


def _freshness(spark: SparkSession, given: Namespace) -> DataFrame:
    """Warn about raw tables whose latest load is older than their freshness threshold."""
    return _open_warehouse(spark, given).freshness(given.run_time)


def _docs(spark: SparkSession, given: Namespace) -> DataFrame:
    """Publish the raw tables and models, and store their column documentation."""
    warehouse = _open_warehouse(spark, given)
    run_concurrently(
        spark, lambda provider: warehouse.refresh(provider, given.run_time), PROVIDERS
    )
    return document(warehouse)


def _restate(spark: SparkSession, given: Namespace) -> DataFrame:
    """Replace the loads for a range of dates with the providers' corrections."""
    corrections = read_parquet(spark, given.input, "corrections")
    return restate(
        _open_warehouse(spark, given),
        corrections,
        given.start,
        given.end,
        given.run_time,
    )


def _erase(spark: SparkSession, given: Namespace) -> DataFrame:
    """Delete transactions for the named payers, or for those in a table of erasure requests."""
    if bool(given.payer) == bool(given.input):
        raise SystemExit("marketmill erase: give either --payer or --input")
    if given.input:
        payers = spark.read.parquet(given.input)
    else:
        payers = spark.createDataFrame(zip(given.payer), "payer string")
    return erase_payers(_open_warehouse(spark, given), payers).report


def _maintain(spark: SparkSession, given: Namespace) -> DataFrame:
    """Compact small batches, expire old snapshot versions, and list what can be deleted."""
    return run_maintenance(_open_warehouse(spark, given), given.cut_off)


def _snapshot(spark: SparkSession, given: Namespace) -> None:
    """Add the raw rows loaded since the last snapshot to the change history."""
    warehouse = _open_warehouse(spark, given)
    for provider in _select_providers(given):
        snapshot = RawSnapshot(spark, warehouse.root, provider)
        snapshot.catch_up(warehouse.raw(provider), given.run_time)


def _upsert(spark: SparkSession, given: Namespace) -> None:
    """Upsert new loads into the current bars, transactions and articles tables."""
    warehouse = _open_warehouse(spark, given)
    for upsert in (BARS_UPSERT, TRANSACTIONS_UPSERT, ARTICLES_UPSERT):
        if upsert.provider in _select_providers(given):
            upsert.catch_up(
                warehouse.raw(upsert.provider).stored, upsert.path_in(warehouse.root)
            )


def _stream(spark: SparkSession, given: Namespace) -> DataFrame:
    """Run one of the streaming jobs over the raw tables."""
    warehouse = _open_warehouse(spark, given)
    job_class = STREAMS[given.job]
    tables = [warehouse.raw(provider) for provider in job_class.providers]
    for raw in tables:
        raw.publish()
    # Key the job state by generation so that a rewritten raw table is reprocessed from the start.
    generations = "-".join(str(raw.stored.generation) for raw in tables)
    job = job_class(spark, f"{warehouse.root}/streams/{given.job}/{generations}")
    streams = {
        raw.provider: watch_raw(spark, raw.stored.location, raw.provider)
        for raw in tables
    }
    job.start(union_by_source(streams), given.every).awaitTermination()
    return job.result()


def _marts(spark: SparkSession, given: Namespace) -> DataFrame:
    """Rebuild and publish the daily marts."""
    return build_marts(
        _open_warehouse(spark, given), read_parquet(spark, given.watchlist, "watchlist")
    )


def _query(spark: SparkSession, given: Namespace) -> DataFrame:
    """Run a built-in query over a data folder or over a warehouse's raw tables."""
    if bool(given.data) == bool(given.warehouse):
        raise SystemExit("marketmill query: give either --data or --warehouse")
    data = given.data
    if given.warehouse:
        data = _open_warehouse(spark, given).raw_tables()
        if given.watchlist:
            data["watchlist"] = read_parquet(spark, given.watchlist, "watchlist")
    query = QUERIES[given.name]
    accepts_run_time = "run_time" in inspect.signature(query).parameters
    result = query(
        spark, data, **({"run_time": given.run_time} if accepts_run_time else {})
    )
    return store(result, given.output) if given.output else result


# Command name -> (handler, required options, optional options).
_COMMANDS: dict[str, tuple[Command, str, str]] = {
    "extract": (_extract, "endpoints watchlist start end output", ""),
    "news": (_news, "warehouse landing", "date table strict"),
    "quotes": (_quotes, "warehouse landing", "input date table strict"),
    "payments": (_payments, "warehouse input", "table strict"),
    "backfill": (_backfill, "warehouse landing start end", "table"),
    "watch": (_watch, "warehouse landing", "every"),
    "adopt": (_adopt, "warehouse provider input", "csv header"),
    "settings": (_settings, "warehouse", "namespace table view warn-after"),
    "build": (_build, "warehouse", "provider table strict"),
    "test": (_test, "warehouse", "provider"),
    "freshness": (_freshness, "warehouse", ""),
    "snapshot": (_snapshot, "warehouse", "provider"),
    "upsert": (_upsert, "warehouse", "provider"),
    "stream": (_stream, "warehouse job", "every"),
    "marts": (_marts, "warehouse watchlist", ""),
    "docs": (_docs, "warehouse", ""),
    "restate": (_restate, "warehouse input start end", ""),
    "erase": (_erase, "warehouse", "payer input"),
    "maintain": (_maintain, "warehouse", "cut-off"),
    "query": (_query, "name", "data warehouse watchlist output"),
}


def parse(argv: Sequence[str] | None = None) -> Namespace:
    """Parse command-line arguments into the selected ``command`` handler and its options."""
    parser = ArgumentParser(
        "marketmill", description="All times are UTC unless they name a zone."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (command, required, optional) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for option in [*required.split(), *optional.split(), "run-time"]:
            subparser.add_argument(
                f"--{option}", required=option in required.split(), **_OPTIONS[option]
            )
        subparser.set_defaults(command=command, run_time=datetime.now(timezone.utc))
        subparser.set_defaults(table=[], view=[], namespace=[], warn_after=[])
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in its own Spark session and show the first rows of its report."""
    args = parse(argv)
    with build_session() as spark:
        try:
            report = args.command(spark, args)
            if report is not None:
                report.show(60, truncate=60)
        finally:
            remove_materialized_steps(spark)


def _open_warehouse(spark: SparkSession, given: Namespace) -> Warehouse:
    """Save any settings passed on the command line, then open the warehouse."""
    if given.table or given.view or given.namespace or given.warn_after:
        settings = Settings.load(spark, given.warehouse)
        freshness_thresholds = {
            name: int(seconds) for name, seconds in given.warn_after
        }
        replace(
            settings,
            namespaces=settings.namespaces | dict(given.namespace),
            tables=sorted({*settings.tables, *given.table} - {*given.view}),
            warn_after_seconds=settings.warn_after_seconds | freshness_thresholds,
        ).save(spark, given.warehouse)
    return Warehouse(spark, given.warehouse)


def _select_providers(given: Namespace) -> Sequence[Provider]:
    return [PROVIDERS_BY_NAME[given.provider]] if given.provider else PROVIDERS


def _run_provider_job(
    spark: SparkSession, given: Namespace, provider: Provider
) -> DataFrame:
    return daily.run_landed_job(
        _open_warehouse(spark, given),
        provider,
        given.landing,
        given.run_time,
        given.date,
        given.strict,
    )
