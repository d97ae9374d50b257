"""The seven staging models, which turn raw JSON documents into typed rows."""

from __future__ import annotations

from marketmill.providers import Provider
from marketmill.staging import news, payments, quotes
from marketmill.staging.model import Model

# In dependency order: every model comes after its parent.
MODELS = (
    news.DOCUMENTS,
    news.ENTRIES,
    news.FEEDS,
    payments.PAGES,
    payments.DETAILS,
    payments.TRANSACTIONS,
    quotes.BARS,
)

SOURCES = {model.provider: model.source for model in MODELS}


def get_provider_models(provider: Provider) -> list[Model]:
    """Return a provider's models in dependency order."""
    return [model for model in MODELS if model.provider == provider]
