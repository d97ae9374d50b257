"""SCD Type 2 transaction history, based on the provider's event time rather than load time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmill.entities.loads import LOAD_ORDER
from marketmill.entities.transactions import TRANSACTION_KEY
from marketmill.operators.ranking import get_latest_per_key
from marketmill.operators.sequences import with_previous, with_row_number_and_next_time

TRACKED_COLUMNS = ("status", "currency", "amount")


def build_status_history(versions: DataFrame) -> DataFrame:
    """Return one row per status, currency or amount change, with its validity interval."""
    timestamped = versions.filter("updated_at IS NOT NULL")
    deduplicated = get_latest_per_key(
        timestamped, [*TRANSACTION_KEY, "updated_at"], LOAD_ORDER
    )
    changes = (
        with_previous(deduplicated, TRANSACTION_KEY, "updated_at", TRACKED_COLUMNS)
        .filter(~F.struct(*TRACKED_COLUMNS).eqNullSafe(F.col("previous")))
        .select(*TRANSACTION_KEY, *TRACKED_COLUMNS, "updated_at")
    )
    return with_row_number_and_next_time(
        changes, TRANSACTION_KEY, "updated_at"
    ).selectExpr(
        *TRANSACTION_KEY,
        "int(number) AS version",
        *TRACKED_COLUMNS,
        "updated_at AS valid_from",
        "next_time AS valid_to",
    )
