"""Test error handling in the staging models using deliberately malformed input."""

import pytest

from marketmill.sources.tables import StoredTable
from marketmill.staging import news, payments
from marketmill.staging.quotes import BARS
from tests.support.compare import collect_sorted_rows
from tests.support.documents import (
    LOADED_AT,
    bar,
    make_news_entry,
    page,
    quotes,
    make_search_response,
    make_transaction,
)

VALID_DOCUMENTS = {
    "news": make_search_response("acme", make_news_entry("a")),
    "payments": page(make_transaction("T")),
    "quotes": quotes(bar()),
}

# (model, malformed document, quarantine reason, invalid record positions, valid row count)
CASES = [
    (news.DOCUMENTS, '{"feed": {}} junk', "invalid_json", None, 0),
    (news.FEEDS, "", "invalid_json", None, 0),
    (news.FEEDS, "[" * 1100, "invalid_json", None, 0),
    (news.FEEDS, "[" * 1100 + "]" * 1100, "parser_limit", None, 0),
    (news.DOCUMENTS, f'["{"x" * 21_000_000}"]', "parser_limit", None, 0),
    (news.ENTRIES, make_search_response("acme", entries=None), "wrong_shape", None, 0),
    (payments.PAGES, page(total_items="12.5"), "unreadable_field", None, 0),
    (payments.DETAILS, page(transaction_details={}), "wrong_shape", None, 0),
    (
        payments.TRANSACTIONS,
        page({}, make_transaction("U", at="31/02")),
        "unreadable_field",
        [1],
        1,
    ),
    (BARS, '{"error": 429}', "wrong_shape", None, 0),
    (BARS, quotes(bar(Volume="n/a"), None, bar(), 5), "unreadable_field", [0, 3], 1),
]


@pytest.fixture
def loaded(raw):
    def make_raw_df(provider, *texts):
        keys = ["acme"] * len(provider.key_columns)
        return raw(
            provider,
            *[
                (text, *keys, LOADED_AT)
                for text in (VALID_DOCUMENTS[provider.name], *texts)
            ],
        )

    return make_raw_df


@pytest.mark.parametrize("case", CASES, ids=lambda case: f"{case[0].name}-{case[2]}")
def test_malformed_input_is_quarantined_or_raises_in_strict_mode(
    spark, loaded, tmp_path, case
):
    model, text, reason, positions, valid_count = case
    assert (
        model.build(loaded(model.provider, text), quarantine=tmp_path).count()
        == 1 + valid_count
    )
    quarantined = (
        StoredTable(spark, tmp_path).read().select("raw_value", "reason", "positions")
    )
    assert collect_sorted_rows(quarantined) == [(text, reason, positions)]

    assert model.build(loaded(model.provider), strict=True).count() == 1
    with pytest.raises(Exception, match=f"{reason} in {model.provider.raw_table}"):
        model.build(loaded(model.provider, text), strict=True).count()
