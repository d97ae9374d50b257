"""End-to-end CLI tests against a new warehouse. All documents are synthetic."""

import json

import pytest

from marketmill import cli
from marketmill.history.upserts import BARS_UPSERT
from marketmill.providers import NEWS
from marketmill.sources.csv_copy import write_csv
from marketmill.sources.inputs import SCHEMAS
from tests.support.compare import collect_sorted_rows
from tests.support.documents import (
    LOADED_AT,
    bar,
    make_news_entry,
    write_landing_files,
    page,
    quotes,
    make_search_response,
    make_transaction,
)


@pytest.fixture
def command(spark, tmp_path):
    """Return a CLI runner that expands ~ to the test's temporary directory."""

    def run(line):
        args = cli.parse(
            f"{line} --run-time 2024-02-07".replace("~", str(tmp_path)).split()
        )
        return args.command(spark, args)

    return run


def test_pipeline_from_extraction_to_marts(spark, table, raw, command, tmp_path):
    table(SCHEMAS["watchlist"], [("acme", "acme")]).write.parquet(
        f"{tmp_path}/watchlist"
    )
    write_csv(
        raw(NEWS, (make_search_response("acme", make_news_entry("old")), LOADED_AT)),
        NEWS,
        f"{tmp_path}/dump",
    )
    endpoints = {"payments": {"template": f"{tmp_path.as_uri()}/report-{{page}}"}}
    files = {
        "endpoints.json": json.dumps(endpoints),
        "report-1": page(make_transaction("T")),
        "landing/news/acme/2024-02-05.json": make_search_response(
            "acme", make_news_entry("new")
        ),
        "landing/quotes/acme/2024-02-05.json": quotes(bar()),
        "landing/quotes/acme/2024-02-06.json": quotes(bar("2024-02-06T14:30:00")),
    }
    write_landing_files(tmp_path, files)

    date_args = "--start 2024-02-05 --end 2024-02-06"
    command(
        f"extract --endpoints ~/endpoints.json --watchlist ~/watchlist {date_args} --output ~"
    )
    command("adopt --warehouse ~/w --provider news --input ~/dump --csv")
    assert command("news --warehouse ~/w --landing ~/landing").count() == 19
    assert (
        command("quotes --warehouse ~/w --landing ~/landing --date 2024-02-05").count()
        == 7
    )
    assert command("payments --warehouse ~/w --input ~/payment_responses").count() == 30

    build_report = command(
        "build --warehouse ~/w --provider quotes --table stg_quote_bars"
    )
    assert collect_sorted_rows(build_report) == [
        ("stg_quote_bars", "quotes", "table", 1, 1)
    ]
    for check in ("test --provider quotes", "freshness"):
        assert {
            row.status for row in command(f"{check} --warehouse ~/w").collect()
        } == {"pass"}

    command("snapshot --warehouse ~/w --provider news")
    assert spark.table("snapshots.raw_news_history").count() == 2
    command("marts --warehouse ~/w --watchlist ~/watchlist")
    mart = spark.sql("SELECT ticker, close, articles FROM marts.company_daily")
    assert collect_sorted_rows(mart) == [("acme", 10.0, 2)]
    tickers = command(
        "query --name ticker_freshness --warehouse ~/w --watchlist ~/watchlist"
    )
    assert collect_sorted_rows(tickers.select("ticker", "status")) == [("acme", "pass")]


def test_commands_resume_from_previous_run(spark, command, tmp_path):
    def upsert_and_stream_prices():
        command("upsert --warehouse ~/w --provider quotes")
        return collect_sorted_rows(
            command("stream --warehouse ~/w --job prices").select("change")
        )

    write_landing_files(
        tmp_path / "landing", {"quotes/acme/2024-02-05.json": quotes(bar())}
    )
    command("watch --warehouse ~/w --landing ~/landing")
    assert upsert_and_stream_prices() == [(None,)]

    next_day_quotes = quotes(bar("2024-02-06T14:30:00", 15.0))
    write_landing_files(
        tmp_path / "landing", {"quotes/acme/2024-02-06.json": next_day_quotes}
    )
    date_args = "--start 2024-02-01 --end 2024-03-01"
    backfill_report = command(
        f"backfill --warehouse ~/w --landing ~/landing {date_args}"
    )
    assert [row.documents for row in backfill_report.collect()] == [1, 1]
    assert upsert_and_stream_prices() == [(0.5,)]
    assert BARS_UPSERT.read(spark, tmp_path / "w/current/quotes").count() == 2


def test_settings_persist_and_unloaded_providers_are_tolerated(
    spark, table, command, tmp_path
):
    table(SCHEMAS["watchlist"], []).write.parquet(f"{tmp_path}/watchlist")
    dump = table(
        "_loaded_at string, VALUE string", [(LOADED_AT, page(make_transaction("T")))]
    )
    dump.write.parquet(f"{tmp_path}/dump")
    overrides = (
        "--namespace payments books --warn-after payments 60 --table stg_payment_pages"
    )
    command(f"settings --warehouse ~/w {overrides}")
    command("adopt --warehouse ~/w --provider payments --input ~/dump")
    build_report = collect_sorted_rows(command("build --warehouse ~/w"))
    assert ("stg_payment_pages", "books", "table", 1, 1) in build_report and len(
        build_report
    ) == 7
    assert {row.status for row in command("freshness --warehouse ~/w").collect()} == {
        "warn"
    }
    assert command("marts --warehouse ~/w --watchlist ~/watchlist").count() == 7

    assert all(
        row.passed for row in command("erase --warehouse ~/w --payer PAYER").collect()
    )
    assert (
        command("maintain --warehouse ~/w").filter("size(left_to_delete) > 0").isEmpty()
    )
    assert spark.table("books.stg_payment_pages").first().transaction_details == "[]"


@pytest.mark.parametrize(
    "line", ["news", "query --name unknown", "query --name news_topics"]
)
def test_rejects_missing_or_invalid_arguments(command, line):
    with pytest.raises(SystemExit):
        command(line)
