"""Expected rows of the staging models, computed in plain Python.

Here a row's ``uid`` is based on its document's canonical JSON, which the real key only has to hash.
"""

from __future__ import annotations

from collections import Counter
from datetime import datetime

from tests.support import plain
from tests.support.compare import distinct
from tests.support.plain import canonical, get_array, get, text, parse_local_date

RUN_TIME = datetime(2024, 5, 1, 12)

# Each model's columns, excluding its keys and load timestamp. 'json' denotes a JSON string.
MODEL_SCHEMAS = {
    "stg_news_documents": "feed json, entries json, entry_count int",
    "stg_news_entries": (
        "position int, title string, title_detail json, links json, link string, id string, "
        "guidislink string, published string, published_parsed json, summary string, "
        "summary_detail json, source json, sub_articles json"
    ),
    "stg_news_feeds": (
        "generator_detail json, generator string, title string, title_detail json, links json, "
        "link string, language string, publisher string, publisher_detail json, rights string, "
        "rights_detail json, updated string, updated_parsed json, subtitle string, "
        "subtitle_detail json"
    ),
    "stg_payment_pages": (
        "transaction_details json, account_number string, start_date date, end_date date, "
        "last_refreshed_datetime date, page int, total_items int, total_pages int, links json"
    ),
    "stg_payment_details": "position int, transaction_info json, transaction_id string",
    "stg_payment_transactions": (
        "position int, paypal_account_id string, transaction_id string, "
        "paypal_reference_id string, paypal_reference_id_type string, "
        "transaction_event_code string, transaction_initiation_date date, "
        "transaction_updated_date date, transaction_amount json, transaction_status string, "
        "ending_balance json, available_balance json, invoice_id string, "
        "protection_eligibility string"
    ),
    "stg_quote_bars": (
        "datetime timestamp_ntz, open double, high double, low double, close double, "
        "adj_close double, volume decimal(38,9), dividends double, stock_splits decimal(38,9), "
        "_ticker string"
    ),
}
MODELS_BY_SOURCE = {
    "raw_news": list(MODEL_SCHEMAS)[:3],
    "raw_payments": list(MODEL_SCHEMAS)[3:6],
    "raw_quotes": list(MODEL_SCHEMAS)[6:],
}

REPORT_SCHEMA = (
    "model string, column_name string, test string, model_rows bigint, failures bigint, "
    "status string"
)
NOT_NULL_COLUMNS = {
    "stg_news_documents": "uid feed entries _loaded_at",
    "stg_news_entries": "uid title link published source sub_articles _loaded_at",
    "stg_news_feeds": "uid link _loaded_at",
    "stg_payment_pages": (
        "uid transaction_details account_number start_date end_date last_refreshed_datetime "
        "_loaded_at"
    ),
    "stg_payment_details": "uid transaction_info _loaded_at",
    "stg_payment_transactions": (
        "uid paypal_account_id transaction_id paypal_reference_id paypal_reference_id_type "
        "transaction_event_code transaction_initiation_date transaction_updated_date "
        "transaction_amount transaction_status ending_balance available_balance invoice_id "
        "protection_eligibility _loaded_at"
    ),
    "stg_quote_bars": "uid datetime _ticker",
}


def columns(model: str) -> dict[str, str]:
    """Return a mapping of the model's column names to their types."""
    key_columns = (
        "uid string" if model == "stg_quote_bars" else "uid string, raw_uid string"
    )
    schema = f"{key_columns}, {MODEL_SCHEMAS[model]}, _loaded_at timestamp"
    return dict(column.split() for column in schema.split(", "))


def rows(model: str, raw_rows) -> list[tuple]:
    """Return the model's expected rows for the given raw rows."""
    if model == "stg_quote_bars":
        return distinct(
            (content_key(record.row), *record.values, record.ticker, RUN_TIME)
            for record in plain.quote_records(raw_rows)
            if record.priced
        )
    result = []
    for row, payload, derived in _extract_model_records(model, raw_rows):
        derived |= {"uid": content_key(row), "raw_uid": row.md5, "_loaded_at": RUN_TIME}
        result.append(
            tuple(
                (
                    derived[name]
                    if name in derived
                    else _read_field(payload, name, data_type)
                )
                for name, data_type in columns(model).items()
            )
        )
    return result


def report(source, raw_rows):
    """Return the expected data quality test results for a raw table and its models."""
    raw_columns = {"raw_value": "text", "_loaded_at": "stamp"}
    raw_columns |= {"_ticker": "ticker"} if source == "raw_quotes" else {}
    results = [
        (
            source,
            column,
            "not_null",
            len(raw_rows),
            sum(getattr(row, field) is None for row in raw_rows),
        )
        for column, field in raw_columns.items()
    ]
    for model in MODELS_BY_SOURCE[source]:
        model_rows = [dict(zip(columns(model), row)) for row in rows(model, raw_rows)]
        duplicate_count = sum(
            count > 1 for count in Counter(row["uid"] for row in model_rows).values()
        )
        results.append((model, "uid", "unique", len(model_rows), duplicate_count))
        results += [
            (
                model,
                column,
                "not_null",
                len(model_rows),
                sum(row[column] is None for row in model_rows),
            )
            for column in NOT_NULL_COLUMNS[model].split()
        ]
    return [(*result, "fail" if result[-1] else "pass") for result in results]


def content_key(row) -> str:
    return plain.md5(row.content, row.ticker)


def compute_text_hash(source: str, row) -> str:
    return plain.md5(row.text, row.ticker) if source == "raw_quotes" else row.md5


def get_validation_error(source: str, row) -> str | None:
    """Return the first validation error for a raw row, or None if it is valid."""
    document = row.document
    if not row.valid:
        return "null_value" if row.text is None else "invalid_json"
    if source == "raw_quotes":
        has_valid_shape = isinstance(document, list)
        is_parseable = all(
            item is None or plain.read_quote(item) for item in get_array(document)
        )
    else:
        array_field = "entries" if source == "raw_news" else "transaction_details"
        has_valid_shape = isinstance(document, dict) and isinstance(
            document.get(array_field, []), list
        )
        is_parseable = source == "raw_news" or (
            plain.filter_payment_pages([row])
            and all(item.dates for item in plain.extract_payment_details([row]))
        )
    return (
        "wrong_shape"
        if not has_valid_shape
        else None if is_parseable else "unreadable_field"
    )


def _extract_model_records(model, raw_rows):
    """Yield (raw row, JSON payload, derived columns) for each row of the model."""
    parsed_rows = [row for row in raw_rows if row.valid or row.text is None]
    if model == "stg_news_documents":
        for row in parsed_rows:
            entries = get(row.document, "entries")
            count = len(entries) if isinstance(entries, list) else None
            yield row, row.document, {"entry_count": count}
    elif model == "stg_news_feeds":
        yield from ((row, get(row.document, "feed"), {}) for row in parsed_rows)
    elif model == "stg_news_entries":
        for row in parsed_rows:
            for position, entry in enumerate(get_array(row.document, "entries")):
                yield row, entry, {"position": position}
    elif model == "stg_payment_pages":
        yield from (
            (page.row, page.row.document, {})
            for page in plain.filter_payment_pages(raw_rows)
        )
    else:
        for detail in plain.extract_payment_details(raw_rows):
            derived = {
                "position": detail.position,
                "transaction_id": text(detail.info, "transaction_id"),
            }
            if model == "stg_payment_details":
                yield detail.page.row, detail.element, derived
            elif detail.dates:
                yield detail.page.row, detail.info, derived


def _read_field(payload, name, data_type):
    if data_type == "json":
        return (
            canonical(payload[name])
            if isinstance(payload, dict) and name in payload
            else None
        )
    if data_type == "date":
        return parse_local_date(payload, name)
    return (
        plain.parse_count(get(payload, name))
        if data_type == "int"
        else text(payload, name)
    )
