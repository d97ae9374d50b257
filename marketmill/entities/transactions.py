"""Parse payment report pages into transaction versions and select the current version of each."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmill.entities.loads import LOAD_ORDER, with_parsed_fields
from marketmill.functions import documents as doc
from marketmill.functions import forms
from marketmill.operators.ranking import get_latest_per_key
from marketmill.staging import payments

TRANSACTION_KEY = ("account_number", "transaction_id")

# Order by the provider's update time first so a late-arriving page never overwrites a newer status.
VERSION_ORDER = ("updated_at", *LOAD_ORDER)

# Provider codes for statuses, events and references to other transactions.
STATUS_SETTLED = "S"
STATUS_PENDING = "P"
STATUS_REVERSED = "V"
PAYMENT_CODE_PREFIX = "T00"
REFUND_EVENT_CODE = "T1107"
HOLD_EVENT_CODE = "T1110"
TRANSACTION_REFERENCE_TYPE = "TXN"

_MONEY_SCHEMA = doc.struct_type({"currency_code": doc.TEXT, "value": doc.JSON})
_TRANSACTION_FIELDS = {
    **{
        name: dtype
        for name, dtype in payments.TRANSACTION_MEMBERS.items()
        if dtype == doc.TEXT
    },
    "transaction_amount": _MONEY_SCHEMA,
    "ending_balance": _MONEY_SCHEMA,
}


def parse_account_pages(
    raw: DataFrame, transaction_fields: Mapping[str, str] | None = None
) -> DataFrame:
    """Return every well-formed ``page`` with an account number across all loads.

    Only ``transaction_fields`` are parsed from each element of ``transaction_details``.
    """
    detail_fields = {"transaction_info": doc.struct_type(transaction_fields or {})}
    page_fields = payments.HEADER_MEMBERS | {
        "transaction_details": doc.struct_array_type(detail_fields)
    }
    return (
        with_parsed_fields(raw, page_fields, "page")
        .filter(
            f"page.account_number IS NOT NULL AND NOT {payments.is_unreadable_page('page')}"
        )
        .select("page.account_number", "page", "loaded_at", "raw_uid")
    )


def transaction_records(raw: DataFrame) -> DataFrame:
    """Return well-formed account transactions across all loads, including those without an id.

    ``initiated_at`` and ``updated_at`` are in UTC; ``initiated_on`` is the source's local date.
    """
    initiated, updated = (f"info.{name}" for name in payments.TRANSACTION_DATES)
    local_times = f"{forms.parse_local_timestamp(initiated)} AS began, {forms.parse_local_timestamp(updated)} AS updated"
    parse_failed = forms.any_parse_failed(
        [(initiated, "written.began"), (updated, "written.updated")]
    )
    transactions = "page.transaction_details.transaction_info"
    return (
        parse_account_pages(raw, _TRANSACTION_FIELDS)
        .selectExpr("*", f"posexplode({transactions}) AS (position, info)")
        .selectExpr("*", f"{doc.evaluate_once(f'struct({local_times})')} AS written")
        .filter(f"NOT {parse_failed}")
        .selectExpr(
            "account_number",
            "info.transaction_id",
            "info.paypal_account_id AS payer",
            "info.paypal_reference_id AS reference_id",
            "info.paypal_reference_id_type AS reference_type",
            "info.transaction_event_code AS event_code",
            "info.transaction_status AS status",
            "info.invoice_id",
            "info.protection_eligibility AS protection",
            "date(written.began) AS initiated_on",
            f"written.began - {forms.parse_utc_offset(initiated)} AS initiated_at",
            f"written.updated - {forms.parse_utc_offset(updated)} AS updated_at",
            "info.transaction_amount.currency_code AS currency",
            f"{forms.parse_money('info.transaction_amount.value')} AS amount",
            "info.ending_balance.currency_code AS balance_currency",
            f"{forms.parse_money('info.ending_balance.value')} AS ending_balance",
            *LOAD_ORDER,
        )
    )


def get_transaction_versions(raw: DataFrame) -> DataFrame:
    """Return transaction records with a non-null id."""
    return transaction_records(raw).filter("transaction_id IS NOT NULL")


def current_transactions(records: DataFrame) -> DataFrame:
    """Return the provider's latest version for each account and transaction id."""
    return get_latest_per_key(
        records.filter("transaction_id IS NOT NULL"), TRANSACTION_KEY, VERSION_ORDER
    )


def is_payment() -> Column:
    """Check whether a transaction is a payment of any type."""
    return F.col("event_code").startswith(PAYMENT_CODE_PREFIX)


def is_settled() -> Column:
    """Check whether a transaction is settled and has not since been reversed."""
    return F.col("status") == STATUS_SETTLED


def referenced_transaction_id() -> Column:
    """Return the id of the referenced transaction in the same account; null if there is none."""
    return F.when(
        F.col("reference_type") == TRANSACTION_REFERENCE_TYPE, F.col("reference_id")
    )


def local_transaction_month() -> Column:
    """Truncate a transaction's local initiation date to the first day of the month."""
    return F.trunc("initiated_on", "month")
