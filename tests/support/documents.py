"""Builders for provider test documents. All names, accounts and figures are synthetic."""

from __future__ import annotations

import json
import re

ABSENT = object()
LOADED_AT = "2024-02-06 00:10:00"


def raw_json_literal(literal: str) -> str:
    """Wrap a literal so that ``dumps`` writes it verbatim, without quotes."""
    return f"<<{literal}>>"


def dumps(value, **options) -> str:
    """Serialize a value to JSON, using compact separators unless ``options`` overrides them."""
    text = json.dumps(value, **{"separators": (",", ":"), **options})
    return re.sub('"<<(.*?)>>"', r"\1", text)


def _drop_absent_fields(members: dict) -> dict:
    return {name: value for name, value in members.items() if value is not ABSENT}


def bar(time="2024-02-05T14:30:00", close=10.0, **members) -> dict:
    """Build a quote record, replacing underscores in ``members`` keys with spaces."""
    prices = dict.fromkeys(["Open", "High", "Low", "Close", "Adj Close"], close)
    defaults = {
        "Datetime": time,
        **prices,
        "Volume": 100,
        "Dividends": 0.0,
        "Stock Splits": 0,
    }
    return _drop_absent_fields(
        defaults | {name.replace("_", " "): value for name, value in members.items()}
    )


def quotes(*records) -> str:
    return dumps(list(records))


def make_money(value, currency="EUR") -> dict:
    return _drop_absent_fields({"currency_code": currency, "value": value})


def make_transaction(
    name,
    amount="10.00",
    at="2024-02-05T10:00:00+0000",
    code="T0006",
    status="S",
    refers_to=ABSENT,
    **members,
) -> dict:
    defaults = {
        "paypal_account_id": "PAYER",
        "transaction_id": name,
        "paypal_reference_id": refers_to,
        "paypal_reference_id_type": ABSENT if refers_to is ABSENT else "TXN",
        "transaction_event_code": code,
        "transaction_initiation_date": at,
        "transaction_updated_date": at,
        "transaction_amount": make_money(amount),
        "transaction_status": status,
        "ending_balance": make_money("100.00"),
        "available_balance": make_money("100.00"),
        "invoice_id": f"INVOICE-{name}",
        "protection_eligibility": "01",
    }
    return {"transaction_info": _drop_absent_fields(defaults | members)}


def page(*transactions, account="ACCOUNT", **members) -> str:
    defaults = {
        "transaction_details": list(transactions),
        "account_number": account,
        "start_date": "2024-02-05T00:00:00+0000",
        "end_date": "2024-02-06T00:00:00+0000",
        "last_refreshed_datetime": "2024-02-05T23:30:00-0800",
        "page": 1,
        "total_items": len(transactions),
        "total_pages": 1,
        "links": [],
    }
    return dumps(_drop_absent_fields(defaults | members))


def make_article_url(name) -> str:
    return f"https://wire.example/{name}"


def related(name, publisher="Wire") -> dict:
    return {
        "url": make_article_url(name),
        "title": f"About {name}",
        "publisher": publisher,
    }


def make_news_entry(name, headline="Shares move", publisher="Wire", **members) -> dict:
    defaults = {
        "title": f"{headline} - {publisher}",
        "link": make_article_url(name),
        "id": name,
        "guidislink": False,
        "published": "Mon, 05 Feb 2024 15:30:00 GMT",
        "source": {"href": "https://wire.example", "title": publisher},
        "sub_articles": [],
    }
    return _drop_absent_fields(defaults | members)


def make_search_response(company, *entries, **members) -> str:
    feed = {
        "title": company,
        "link": f"https://feeds.example/search?q={company}+after:2024&hl=en",
    }
    return dumps(
        _drop_absent_fields({"feed": feed, "entries": list(entries)} | members)
    )


def write_landing_files(landing_dir, files: dict[str, str]) -> None:
    """Write each document to its relative path under the landing directory."""
    for relative_path, text in files.items():
        path = landing_dir / relative_path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)
