"""Edge-case input rows that the jobs must handle.

All of the data is synthetic, and much of it is intentionally malformed.
"""

from __future__ import annotations

import json
import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.documents import (
    ABSENT,
    LOADED_AT,
    make_article_url,
    bar,
    raw_json_literal,
    dumps,
    make_news_entry,
    make_money,
    page,
    quotes,
    related,
    make_search_response,
    make_transaction,
)

INVALID_JSON = [
    *(
        "",
        " ",
        "\ufeff[]",
        "[] junk",
        "[],[]",
        "{}{}",
        "[1,]",
        "[01]",
        "[+1]",
        "[1.]",
        "[NaN]",
    ),
    *(
        "{'a':1}",
        "{a:1}",
        '{"a":1',
        "[] // note",
        '["\t"]',
        r'["\x41"]',
        "[]]",
        "1,2",
        "nul",
    ),
    *(
        '<html>\r\n"Bad, gateway" \\N \\" é😀\r</html> ',
        '"',
        "\n",
        "#note",
        "\\.",
        '""x',
    ),
]
UNEXPECTED_JSON = ["null", "17", '"text"', '""', "true", "[]", " [ ]\r\n", "{}"]
UNEXPECTED_JSON += ['{"error":{"code":429}}']
LOAD_TIMESTAMPS = [
    *(
        None,
        "",
        "NaT",
        "2024-02-06",
        "2024-02-06T00:10:00",
        "2024-02-30 00:00:00",
        f" {LOADED_AT}",
    ),
    *(
        f"{LOADED_AT}\n",
        f"{LOADED_AT}.1234567",
        "2024-02-06 24:00:00",
        "2024-02-06 23:59:60",
    ),
    *(
        LOADED_AT,
        f"{LOADED_AT}.0",
        f"{LOADED_AT}.5",
        "2024-02-29 23:59:59.999999",
        "2024-03-01 00:00:00",
    ),
    *("2024-04-15 00:00:00", "2024-04-15 00:30:00", "2024-04-15 01:00:00.000001"),
]
LATER_LOAD_TIMESTAMPS = ["2024-03-10 08:00:00", "2024-04-20 08:00:00"]

BAR_TIMES = [
    *(
        "2024-02-05T15:30:00Z",
        "2024-02-05T16:30:00-05:00",
        "2024-02-05T17:30:00.25+05:30",
    ),
    *(
        "2024-02-05T18:30:00.123456",
        "2024-02-05T19:30:00.1234567",
        "2024-02-05 20:30:00",
    ),
    *(
        "2024-02-29T14:30:00",
        "2023-02-29T14:30:00",
        "2024-02-05T24:00:00",
        "2024-02-05T23:59:60",
    ),
    *(
        "2024-02-05T21:30:00+0100",
        "2024-02-05",
        "2024-02-05T22:30:00\n",
        "2024-03-10T02:30:00",
    ),
    *(
        None,
        ABSENT,
        1707143400000,
        "1707143400001",
        -1,
        0,
        253402300799999,
        253402300800000,
    ),
    *(
        raw_json_literal("1707143400002.0"),
        raw_json_literal("17e11"),
        True,
        ["2024-02-05T14:30:00"],
    ),
]
NUMBERS = [
    *(
        "12.5",
        "1e1",
        raw_json_literal("1.25E+1"),
        raw_json_literal("-0.0"),
        0,
        -3,
        "NaN",
        "Infinity",
        "nan",
        "n/a",
        "",
    ),
    *(
        " 12.5",
        "+12.5",
        "012",
        "12.",
        ".5",
        "12d",
        "0x10",
        "١٢",
        True,
        [],
        {"value": 1},
        None,
    ),
    *(
        ABSENT,
        raw_json_literal("1e400"),
        raw_json_literal("1.0000000005"),
        "2.0000000004999",
        raw_json_literal("1e-400"),
    ),
    raw_json_literal("12.3456789012345678901234567890123456789012345"),
]
VOLUMES = [
    raw_json_literal("1e29"),
    raw_json_literal("-" + "9" * 25),
    "9" * 30,
    raw_json_literal("12345678901234567890.1234567895"),
]

DATES = [
    *(
        "2024-01-31T23:30:00-0800",
        "2024-03-01T00:30:00+0530",
        "2024-02-05T10:00:00-0030",
    ),
    *("2024-02-05T10:00:00Z", "2024-02-05T10:00:00+00:00", "2024-02-30T10:00:00+0000"),
    *(
        "31/02/2024",
        "2024-02-05T24:00:00+0000",
        "2024-02-05",
        20240205,
        "",
        None,
        ABSENT,
    ),
]
COUNTS = [
    2,
    "3",
    0,
    -1,
    12.5,
    "12.5",
    raw_json_literal("1.0"),
    raw_json_literal("1e0"),
    " 1",
    2**31,
    True,
    "",
    None,
]
AMOUNTS = [
    "7",
    "-7.5",
    7.25,
    raw_json_literal("7.250"),
    "7.255",
    "12,50",
    "1e2",
    raw_json_literal("1e2"),
    "+7",
    "",
    None,
]
AMOUNTS += ["9999999999999999.99", "10000000000000000.00", ABSENT]

PUBLISHED_DATES = [
    *(
        "Xyz, 29 Feb 2024 00:00:00 GMT",
        "Sun, 11 Feb 2024 23:59:59 GMT",
        "2 hours ago",
        None,
        5,
    ),
    *("Mon, 30 Feb 2024 09:00:00 GMT", "Mon, 5 Feb 2024 09:00:00 GMT", ABSENT),
    *("Mon, 05 FEB 2024 09:00:00 GMT", "Mon, 05 Feb 2024 09:00:00 +0000"),
    *("Fri, 01 Dec 2023 06:00:00 GMT", "Sun, 10 Mar 2024 02:30:00 GMT"),
    *("Mon, 05 Feb 2024 15:29:59 GMT", "Sat, 01 Jun 2024 00:00:00 GMT"),
]


def reformat_json(document: str) -> str:
    return json.dumps(
        json.loads(document), sort_keys=True, indent=2, ensure_ascii=False
    )


def _make_common_edge_cases(document: str) -> list[tuple]:
    """Return (raw_value, _loaded_at) edge cases that apply to every provider's table."""
    return [
        *[
            (text, LOADED_AT)
            for text in (
                None,
                None,
                *INVALID_JSON,
                *UNEXPECTED_JSON,
                reformat_json(document),
            )
        ],
        *[(document, loaded_at) for loaded_at in LOAD_TIMESTAMPS],
        (None, LATER_LOAD_TIMESTAMPS[0]),
        ("", LATER_LOAD_TIMESTAMPS[1]),
    ]


def _make_quote_series(closes, start_time=datetime(2024, 1, 2, 15, 30)) -> str:
    days = (start_time + timedelta(offset) for offset in range(len(closes)))
    return quotes(*(bar(day.isoformat(), close) for day, close in zip(days, closes)))


def raw_quotes() -> list[tuple]:
    def vary_field(field, values, day):
        times = (f"2024-02-{day:02}T14:{minute:02}:00" for minute in range(60))
        return quotes(
            *(bar(time, **{field: value}) for time, value in zip(times, values))
        )

    def make_unpriced_bar(time, **fields):
        return bar(time, None, Volume=None, **fields)

    valid_document = quotes(bar(), bar("2024-02-05T15:30:00", 11.0))
    oscillating_closes = [10 + math.sin(day * day) for day in range(30)]
    documents = {
        "times": [
            quotes(*map(bar, BAR_TIMES)),
            *(quotes(bar(time, 9.0)) for time in BAR_TIMES),
        ],
        "numbers": [
            *(
                vary_field("Close", NUMBERS, 5),
                vary_field("Open", NUMBERS, 6),
                vary_field("High", NUMBERS, 7),
            ),
            *(
                vary_field("Volume", NUMBERS + VOLUMES, 8),
                vary_field("Dividends", NUMBERS, 9),
            ),
            *(vary_field("Stock_Splits", NUMBERS, 12), vary_field("Low", NUMBERS, 13)),
        ],
        "shapes": [
            quotes(
                bar(),
                None,
                5,
                "text",
                [bar()],
                {},
                bar(),
                bar(close="NaN"),
                bar(close="NaN"),
            ),
            quotes(
                bar("2024-02-06T14:30:00", Extra={"deep": [[1, None]]}, CLOSE="x"), None
            ),
            quotes(bar("2024-02-07T14:30:00")).replace("}", ',"Close":12}'),
            quotes(bar("2024-02-08T14:30:00", Close="x")).replace(
                "}", r',"\u0043lose":13}'
            ),
            quotes(bar("2024-02-09T14:30:00")).replace("}", ',"Close":null}'),
            quotes(bar("2024-02-12T14:30:00", Close=ABSENT, close=14)).replace(
                "Open", "open"
            ),
            quotes(bar("2024-02-13T14:30:00")).replace("}", ',"close":15}'),
            dumps(bar()),
        ],
        "actions": [
            quotes(
                make_unpriced_bar("2024-02-01T14:30:00", Dividends=1.0),
                bar("2024-02-02T14:30:00"),
            ),
            quotes(
                bar("2024-02-03T14:30:00", 12.0),
                make_unpriced_bar("2024-02-06T14:30:00", Dividends=3),
            ),
            quotes(bar("2024-02-07T14:30:00", 5.0, Stock_Splits=2, Dividends=12.0)),
            quotes(
                make_unpriced_bar(
                    "2024-02-20T14:30:00", Stock_Splits="0.5", Dividends="NaN"
                )
            ),
            quotes(bar("2024-02-21T14:30:00", 12.0), bar("2024-02-21T15:30:00", 5.0)),
            quotes(bar("2024-02-24T14:30:00", 13.0, Volume=0)),
        ],
        "flat": [_make_quote_series([10.0] * 30)],
        "doubling": [_make_quote_series([2.0**day / 2**20 for day in range(25)])],
        "twin-\uffff": [_make_quote_series(oscillating_closes)],
        "twin-😀": [_make_quote_series([2 * close for close in oscillating_closes])],
        "broken": ["[", None],
        **{ticker: [valid_document] for ticker in (None, "", "ODD", " odd ")},
    }
    revisions = zip(
        [10.0, 10.5, "10.50", None, "NaN", "NaN", 10.0], LOAD_TIMESTAMPS[-7:]
    )
    return [
        *[
            (text, "odd", loaded_at)
            for text, loaded_at in _make_common_edge_cases(valid_document)
        ],
        *[
            (text, ticker, LOADED_AT)
            for ticker, texts in documents.items()
            for text in texts
        ],
        *[
            (quotes(bar(Close=close)), "revised", loaded_at)
            for close, loaded_at in revisions
        ],
        (valid_document, "unstamped", None),
        (valid_document, "just-fresh", "2024-04-30 12:00:00"),
    ]


def raw_payments() -> list[tuple]:
    def make_refund(
        refund_id, payment_id, amount="-10.00", at="2024-02-05T11:00:00+0000", **fields
    ):
        return make_transaction(
            refund_id, amount, at, "T1107", refers_to=payment_id, **fields
        )

    def make_update(day, **fields):
        return make_transaction(
            "T", transaction_updated_date=f"2024-02-{day}T10:00:00+0000", **fields
        )

    def make_window_page(*days):
        start, end = (f"2024-02-{day:02}T00:00:00+0000" for day in days)
        return page(account="windows", start_date=start, end_date=end)

    windows = [
        (1, 9),
        (2, 3),
        (5, 6),
        (9, 10),
        (12, 14),
        (13, 15),
        (16, 16),
        (19, 17),
        (20, 21),
    ]
    chain = [
        make_transaction(f"L{n}", refers_to=f"L{n - 1}" if n else "gone")
        for n in range(70)
    ]
    cyclic_references = {
        "self": "self",
        "a": "b",
        "b": "c",
        "c": "a",
        "tail": "a",
        "d": "e",
        "e": "d",
    }
    same_invoice = {"invoice_id": "SAME", "paypal_account_id": ""}
    documents = [
        *[make_window_page(*days) for days in windows],
        *[
            page(make_transaction(f"S{n}"), account="dates", start_date=v)
            for n, v in enumerate(DATES)
        ],
        page(
            *(
                make_transaction(f"I{n}", at=timestamp)
                for n, timestamp in enumerate(DATES)
            ),
            account="dates",
        ),
        page(
            *(
                make_transaction(f"P{n}", at=timestamp, status="P")
                for n, timestamp in enumerate(DATES)
            ),
            account="",
        ),
        *[
            page(account="counts", page=v, total_pages=4, links=[n])
            for n, v in enumerate(COUNTS)
        ],
        *[page(account=f"total {count!r}", total_pages=count) for count in COUNTS],
        page(
            *(make_transaction(f"A{n}", value) for n, value in enumerate(AMOUNTS)),
            account="amounts",
        ),
        page(
            None,
            5,
            [],
            {},
            {"transaction_info": None},
            {"transaction_info": "x"},
            account=17,
        ),
        page(
            make_transaction(5),
            make_transaction(None),
            make_transaction(""),
            make_transaction(True),
            account=17,
        ),
        page(
            make_transaction(
                "N", status="P", transaction_amount=None, ending_balance="x"
            ),
            account=17,
        ),
        page(
            make_transaction("U", at=None, status="P"),
            make_transaction("V", status=None),
            account=17,
        ),
        *[page(make_transaction("T"), account=account) for account in (None, ABSENT)],
        *[
            page(transaction_details=value, links=value)
            for value in (None, {}, "[]", 5, ABSENT)
        ],
        page(make_transaction("first", "1.00")).replace(
            '"page":1', '"page":"x","page":2'
        ),
        page(
            *chain,
            *(
                make_transaction(txn_id, refers_to=parent_id)
                for txn_id, parent_id in cyclic_references.items()
            ),
            account="chain",
        ),
        page(
            make_transaction("order", refers_to="L1", paypal_reference_id_type="ODR"),
            account="chain",
        ),
        page(
            *(
                make_transaction("full"),
                make_refund("R1", "full", at="2024-02-05T10:00:00+0000"),
            ),
            *(
                make_transaction("part"),
                make_refund("R2", "part", "-1.00", "2024-08-03T10:00:00+0000"),
            ),
            *(
                make_transaction("more"),
                make_refund("R3", "more", at="2024-08-03T10:00:01+0000"),
            ),
            *(
                make_refund("R4", "more", at="2024-02-05T09:59:59+0000"),
                make_refund("R5", "gone"),
            ),
            *(
                make_refund("R6", "full", transaction_amount=make_money("-1", "USD")),
                make_refund("R7", "R7"),
            ),
            *(
                make_refund("R8", "full", status="P"),
                make_transaction("x", "12,50"),
                make_refund("R9", "x"),
            ),
            account="refunds",
        ),
        page(
            *(
                make_transaction(txn_id, "10", **same_invoice)
                for txn_id in ("\uffff", "😀")
            ),
            make_transaction("0", "10.0", "2024-04-05T10:00:00+0100", **same_invoice),
            *(make_transaction(f"O{n}", str(10 + n % 3)) for n in range(16)),
            make_transaction("large", "500"),
            account="charges",
        ),
    ]
    versions = [
        (make_update("05", status="P"), LOADED_AT),
        (make_update("07", status="S"), LOADED_AT),
        (make_update("06", status="P", amount="10"), LATER_LOAD_TIMESTAMPS[1]),
        (make_update("07", status="V"), LATER_LOAD_TIMESTAMPS[0]),
        (make_update("08", status="V", amount="x"), None),
        (make_update("09", status="V", amount=None), LATER_LOAD_TIMESTAMPS[0]),
        (
            make_transaction("T", transaction_updated_date=None, status="D"),
            LATER_LOAD_TIMESTAMPS[1],
        ),
    ]
    return [
        *_make_common_edge_cases(
            page(make_transaction("T1"), make_transaction("T2"), make_transaction("T2"))
        ),
        *[(text, LOADED_AT) for text in documents],
        *[
            (page(version, account="versions"), loaded_at)
            for version, loaded_at in versions
        ],
    ]


def raw_news() -> list[tuple]:
    headlines = {
        "Wire": "Ünïcode\t 世界 ΟΔΟΣ x² 42 İ",
        "Post": " ünïcode 世界\r\nοδος X² 42 İ",
        "Two  Blanks": "Ünïcode 世界 ΟΔΟΣ x² 42 İ",
        "wire": "Rock'n_roll\u00a0😀 e\u0301 ٣",
        "": "",
    }
    chained_entries = [
        make_news_entry(
            f"path-{n * 37 % 50}", sub_articles=[related(n), related(n + 1)]
        )
        for n in range(50)
    ]
    edge_case_items = [
        None,
        5,
        {},
        {"url": ""},
        related("twice"),
        related("twice"),
        related(1, None),
    ]
    documents = [
        make_search_response(
            "oddco",
            *(
                make_news_entry(f"at-{n}", published=timestamp)
                for n, timestamp in enumerate(PUBLISHED_DATES)
            ),
        ),
        make_search_response(
            "oddco",
            *(
                make_news_entry(f"by {publisher}", title, publisher)
                for publisher, title in headlines.items()
            ),
        ),
        make_search_response(
            "oddco",
            None,
            5,
            [],
            {},
            make_news_entry(None),
            make_news_entry(7),
            make_news_entry("7", "Again"),
            make_news_entry(""),
        ),
        make_search_response(
            "oddco",
            make_news_entry(
                "bare", title=None, link=None, source="x", sub_articles=None
            ),
        ),
        make_search_response(
            "oddco",
            make_news_entry("items", link="", sub_articles=edge_case_items),
            make_news_entry("blank", link=""),
        ),
        make_search_response(
            "oddco",
            make_news_entry("object", sub_articles=related("twice")),
            make_news_entry(True, source=None),
        ),
        make_search_response(
            "oddco",
            make_news_entry("\uffff", link=make_article_url("twice")),
            make_news_entry("😀", link=make_article_url("twice")),
        ),
        make_search_response(
            "paths",
            *chained_entries,
            make_news_entry("lone", sub_articles=[related("x", "Dead End")] * 2),
        ),
        make_search_response("wordless", make_news_entry("marks", title="?!")),
        *[
            make_search_response(
                f"crowd-{n}",
                make_news_entry("roundup"),
                make_news_entry(f"third-{n % 3}"),
            )
            for n in range(12)
        ],
        *[
            make_search_response(company, make_news_entry("lost"))
            for company in ("", "a%20b", "x?q=y", "Oddco")
        ],
        *[
            make_search_response("oddco", make_news_entry("lost"), feed=value)
            for value in (None, [], {}, ABSENT)
        ],
        *[
            make_search_response("oddco", entries=value)
            for value in (None, make_news_entry("one"), "[]", ABSENT)
        ],
        make_search_response("oddco", make_news_entry("last")).replace(
            '"entries"', '"entries":5,"a.b":{"":[]},"entries"'
        ),
    ]
    titles = zip(["First", "Second", "First"], [LOADED_AT, *LATER_LOAD_TIMESTAMPS])
    return [
        *_make_common_edge_cases(
            make_search_response(
                "oddco",
                make_news_entry("one", "Prix élevé"),
                make_news_entry("two"),
                make_news_entry("two"),
            )
        ),
        *[(text, LOADED_AT) for text in documents],
        *[
            (
                make_search_response("oddco", make_news_entry("retitled", title)),
                loaded_at,
            )
            for title, loaded_at in titles
        ],
        (
            make_search_response(
                "otherco",
                make_news_entry("retitled", "Elsewhere"),
                make_news_entry("unstamped"),
            ),
            None,
        ),
    ]


def landed_files() -> list[tuple]:
    valid_document = quotes(bar(), bar("2024-02-05T15:30:00", 11.0))
    invalid_paths = [
        "quotes/ODD/2024-02-05.json",
        "quotes/odd/2024-02-30.json",
        "quotes/2024-02-05.json",
    ]
    invalid_paths += [
        "quotes/odd/old/2024-02-05.json",
        "payments/odd/2024-02-05.json",
        "notes.txt",
    ]
    invalid_paths += [
        "quotes/-odd/2024-02-05.json",
        "quotes/a=b/2024-02-05.json",
        "news/x y/[1]{2}.json",
    ]
    invalid_paths += [
        "quotes/odd/2024-02-05.json.gz",
        "quotes/odd/copy of 2024-02-05.json",
    ]
    files = {
        "quotes/odd/2024-02-05.json": valid_document,
        "quotes/0.a-b/2024-02-05.json": valid_document,
        "quotes/key.json/2024-02-05.json": valid_document,
        "quotes/odd/2019-01-01.json": reformat_json(valid_document),
        "quotes/odd/2024-04-30.json": reformat_json(valid_document).replace(
            "\n", "\r\n"
        )
        + "\n",
        "news/oddco/2024-02-05.json": make_search_response(
            "oddco", make_news_entry("landed", "Prix élevé")
        ),
        **{
            f"{provider}/junk/{date(2024, 1, 1) + timedelta(offset)}.json": text
            for provider in ("news", "quotes")
            for offset, text in enumerate(INVALID_JSON + UNEXPECTED_JSON)
        },
        **dict.fromkeys(invalid_paths, valid_document),
    }
    start_time = datetime(2024, 4, 29)
    return [
        (*file, start_time + timedelta(hours=offset))
        for offset, file in enumerate(files.items())
    ]


def fetched_bars() -> list[tuple]:
    def make_row(
        ticker, bar_time, close=10.0, volume=100, attempt=0, run_date=date(2024, 5, 3)
    ):
        fetched_at = datetime(2024, 5, 6, attempt)
        return (ticker, run_date, fetched_at, bar_time, *[close] * 5, volume, 0.0, 0.0)

    friday = datetime(2024, 5, 3)
    monday = datetime(2024, 5, 6)
    closes = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        0.1 + 0.2,
        1e-300,
        1.7e308,
        10.0,
        10.0,
    ]
    return [
        *[make_row("odd", friday, close) for close in closes],
        *[
            make_row("odd", time)
            for time in (None, monday, monday - timedelta(microseconds=1))
        ],
        *[
            make_row("odd", friday, volume=volume)
            for volume in (None, 2**63 - 1, 2**63 - 1)
        ],
        *[make_row(ticker, friday) for ticker in ("ODD", "../odd", "odd\n", "")],
        *(
            make_row("retried", friday, 1.0),
            make_row("retried", friday, 2.0, attempt=1),
        ),
        *(
            make_row("retried", monday, attempt=2),
            make_row("early", friday - timedelta(seconds=1)),
        ),
        *(
            make_row("blank", None, None, None),
            make_row("weekend", monday, run_date=date(2024, 5, 4)),
        ),
        make_row("weekend", datetime(2024, 5, 5, 12), run_date=date(2024, 5, 4)),
    ]


def payment_responses() -> list[tuple]:
    bodies = [
        None,
        "",
        *INVALID_JSON,
        *UNEXPECTED_JSON,
        *[page(make_transaction("T1"))] * 2,
    ]
    return [(date(2024, 5, day), body) for day in (2, 3) for body in bodies]


def watchlist() -> list[tuple]:
    mapped_tickers = ["odd", "actions", "times", "never-loaded"]
    unmapped_tickers = ["unstamped", "just-fresh", "broken", "flat"]
    return [
        *((ticker, "oddco") for ticker in mapped_tickers),
        *((ticker, None) for ticker in unmapped_tickers),
    ]


def corrections():
    day = date(2024, 4, 9)
    earlier = datetime(2024, 5, 1)
    later = datetime(2024, 5, 2)
    valid_doc = quotes(bar("2024-04-09T14:30:00"))
    wrong_date_doc = quotes(bar("2024-04-10T14:30:00"))
    return [
        *[
            ("raw_quotes", "twice", day, earlier, text)
            for text in (valid_doc, valid_doc, None, f" {valid_doc}")
        ],
        *[
            ("raw_quotes", "spoiled", day, *version)
            for version in ((earlier, valid_doc), (later, wrong_date_doc))
        ],
        *[
            ("raw_quotes", "mended", day, *version)
            for version in ((earlier, ""), (later, valid_doc))
        ],
        ("raw_quotes", "never loaded", day, earlier, None),
        ("raw_other", "unknown", day, earlier, None),
        ("raw_news", "no date", day, earlier, make_search_response("no date")),
    ]


def erasure_requests():
    payers = ["PAYER", "PAYER", "payer", "", None, "Bad, gateway"]
    return [
        (-index, payer, datetime(2024, 5, 1)) for index, payer in enumerate(payers, 1)
    ]


def exchange_rates():
    day = date(2024, 2, 4)
    timestamp = datetime(2024, 6, 1)
    rates = [("EUR", "1.0005"), ("EUR", "1"), ("EUR", "-2"), ("USD", "3"), ("eur", "9")]
    return [(currency, day, Decimal(rate), timestamp) for currency, rate in rates]


def copy_with_edge_cases(source, target) -> None:
    """Copy the input tables from directory ``source`` to ``target``, appending edge-case rows."""
    builders = (
        raw_quotes,
        raw_payments,
        raw_news,
        landed_files,
        fetched_bars,
        payment_responses,
    )
    for builder in (
        *builders,
        watchlist,
        corrections,
        erasure_requests,
        exchange_rates,
    ):
        table = pq.read_table(f"{source}/{builder.__name__}.parquet")
        edge_cases = pa.table(
            list(map(list, zip(*builder(), strict=True))), schema=table.schema
        )
        pq.write_table(
            pa.concat_tables([table, edge_cases]),
            f"{target}/{builder.__name__}.parquet",
        )
