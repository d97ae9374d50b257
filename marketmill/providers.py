"""The data providers that the warehouse ingests from: news, payments and quotes."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Provider:
    """A source of JSON documents, with its own append-only raw table of string columns.

    ``key_columns`` are the raw columns that, together with the payload, identify a document.
    For example, a quote payload does not include its ticker, so that is a separate column.
    """

    name: str
    key_columns: tuple[str, ...] = ()

    @property
    def raw_table(self) -> str:
        return f"raw_{self.name}"

    @property
    def raw_columns(self) -> tuple[str, ...]:
        return ("raw_value", *self.key_columns, "_loaded_at")

    @property
    def raw_schema(self) -> str:
        return ", ".join(f"{column} string" for column in self.raw_columns)


NEWS = Provider("news")
PAYMENTS = Provider("payments")
QUOTES = Provider("quotes", key_columns=("_ticker",))

PROVIDERS = (NEWS, PAYMENTS, QUOTES)

# Payment reports are loaded directly; news and quotes go through the landing folder.
LANDED_PROVIDERS = (NEWS, QUOTES)
