"""Chained staging models for payment reports: pages, details and typed transactions."""

from __future__ import annotations

from marketmill.functions import documents as doc
from marketmill.functions import forms
from marketmill.functions.documents import JSON, TEXT
from marketmill.providers import PAYMENTS
from marketmill.staging.model import Model
from marketmill.staging.parsing import (
    INVALID_JSON,
    NULL_VALUE,
    Source,
    unreadable_elements,
    unreadable_field,
    wrong_shape,
)

# Page and transaction schemas, using the provider's field names.
PAGE_DATES = ("start_date", "end_date", "last_refreshed_datetime")
PAGE_COUNTS = ("page", "total_items", "total_pages")
HEADER_MEMBERS = {
    "account_number": TEXT,
    **dict.fromkeys(PAGE_DATES, TEXT),
    **dict.fromkeys(PAGE_COUNTS, JSON),
}
TRANSACTION_DATES = ("transaction_initiation_date", "transaction_updated_date")
TRANSACTION_MEMBERS = {
    "paypal_account_id": TEXT,
    "transaction_id": TEXT,
    "paypal_reference_id": TEXT,
    "paypal_reference_id_type": TEXT,
    "transaction_event_code": TEXT,
    "transaction_initiation_date": TEXT,
    "transaction_updated_date": TEXT,
    "transaction_amount": JSON,
    "transaction_status": TEXT,
    "ending_balance": JSON,
    "available_balance": JSON,
    "invoice_id": TEXT,
    "protection_eligibility": TEXT,
}


def page_field_expressions(header: str) -> dict[str, str]:
    """Map each date and count field of a page ``header`` to the SQL expression that parses it."""
    return {
        **{name: forms.parse_local_date(f"{header}.{name}") for name in PAGE_DATES},
        **{name: forms.count(f"{header}.{name}") for name in PAGE_COUNTS},
    }


def is_unreadable_page(header: str) -> str:
    """Return a SQL predicate that is true if any date or count in ``header`` fails to parse."""
    field_exprs = page_field_expressions(header).items()
    return forms.any_parse_failed(
        (f"string({header}.{name})", expr) for name, expr in field_exprs
    )


def has_unreadable_date(transaction: str) -> str:
    """Return a SQL predicate that is true if either date in a transaction struct fails to parse."""
    dates = [f"{transaction}.{name}" for name in TRANSACTION_DATES]
    return forms.any_parse_failed(
        (date, forms.parse_local_timestamp(date)) for date in dates
    )


_HEADER = doc.extract_struct("document", members=HEADER_MEMBERS)
_TRANSACTION_DATES_SCHEMA = {
    "transaction_info": doc.struct_type(dict.fromkeys(TRANSACTION_DATES, TEXT))
}
_PAGE_COLUMNS = ", ".join(
    f"{expr} AS {name}" for name, expr in page_field_expressions("header").items()
)

NOT_AN_OBJECT = wrong_shape(f"NOT {doc.is_object('document')}")
DETAILS_NOT_AN_ARRAY = wrong_shape(doc.is_non_array("document", "transaction_details"))
UNREADABLE_PAGE = unreadable_field(
    doc.bind_value("header", _HEADER, is_unreadable_page("header"))
)
UNREADABLE_TRANSACTIONS = unreadable_elements(
    doc.extract_struct_array(
        "document", "transaction_details", members=_TRANSACTION_DATES_SCHEMA
    ),
    has_unreadable_date("element.transaction_info"),
)

SOURCE = Source(
    PAYMENTS,
    faults=(
        NULL_VALUE,
        INVALID_JSON,
        NOT_AN_OBJECT,
        DETAILS_NOT_AN_ARRAY,
        UNREADABLE_PAGE,
        UNREADABLE_TRANSACTIONS,
    ),
)

PAGES = Model(
    name="stg_payment_pages",
    source=SOURCE,
    steps=f"""
        |> SELECT uid, raw_uid, document, {doc.evaluate_once(_HEADER)} AS header
        |> WHERE NOT {is_unreadable_page("header")}
        |> SELECT uid, raw_uid,
                  {doc.member("document", "transaction_details")} AS transaction_details,
                  header.account_number,
                  {_PAGE_COLUMNS},
                  {doc.member("document", "links")} AS links
    """,
    json_columns=("transaction_details", "links"),
    faults=(INVALID_JSON, UNREADABLE_PAGE),
    not_null=(
        "uid",
        "transaction_details",
        "account_number",
        *PAGE_DATES,
        "_loaded_at",
    ),
)

DETAILS = Model(
    name="stg_payment_details",
    source=SOURCE,
    parent=PAGES,
    steps=f"""
        |> SELECT uid, raw_uid, posexplode(
                      {doc.extract_struct_array("transaction_details", members={"transaction_info": JSON})}
                  ) AS (position, detail)
        |> SELECT uid, raw_uid, position, detail.transaction_info,
                  {doc.extract_text("detail.transaction_info", "transaction_id")} AS transaction_id
    """,
    json_columns=("transaction_info",),
    faults=(INVALID_JSON, DETAILS_NOT_AN_ARRAY, UNREADABLE_PAGE),
    not_null=("uid", "transaction_info", "_loaded_at"),
)

TRANSACTIONS = Model(
    name="stg_payment_transactions",
    source=SOURCE,
    parent=DETAILS,
    steps=f"""
        |> SELECT uid, raw_uid, position,
                  {doc.evaluate_once(doc.extract_struct("transaction_info", members=TRANSACTION_MEMBERS))} AS info
        |> WHERE NOT {has_unreadable_date("info")}
        |> SELECT uid, raw_uid, position, info.*
        |> SET {", ".join(f"{name} = {forms.parse_local_date(name)}" for name in TRANSACTION_DATES)}
    """,
    json_columns=doc.get_variant_field_names(TRANSACTION_MEMBERS),
    faults=(*DETAILS.faults, UNREADABLE_TRANSACTIONS),
    not_null=("uid", *TRANSACTION_MEMBERS, "_loaded_at"),
)
