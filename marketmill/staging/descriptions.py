"""Table and column descriptions for the staging models, shown as comments in the catalog."""

from __future__ import annotations

from marketmill.sources.catalog import TableDescription

_UID_DESCRIPTION = {
    "uid": "The hash of the document's content, the same however its JSON is spelled."
}
_KEY_DESCRIPTIONS = _UID_DESCRIPTION | {
    "raw_uid": "The MD5 of the document's exact text, as the snapshots key it."
}
_LOADED_AT_DESCRIPTION = {
    "_loaded_at": "When the model was built; not when its document was loaded."
}

DESCRIPTIONS = {
    "stg_news_documents": TableDescription(
        "One row per loaded news search, with its header and its results still as JSON.",
        {
            **_KEY_DESCRIPTIONS,
            "feed": "The search's header, as JSON.",
            "entries": "The articles found, as a JSON array.",
            "entry_count": "How many articles were found; null if entries is no array.",
            **_LOADED_AT_DESCRIPTION,
        },
    ),
    "stg_news_entries": TableDescription(
        "One row per article in each loaded news search.",
        {
            **_KEY_DESCRIPTIONS,
            "position": "The article's place in the search results, from 0.",
            "title": "The headline, followed by a dash and the publisher.",
            "title_detail": "The title with its media type and language, as JSON.",
            "links": "All addresses of the article, as a JSON array.",
            "link": "The address at which the article can be read.",
            "id": "The provider's identity of the article, the same in every search.",
            "guidislink": "'true' if the identity is itself an address, else 'false'.",
            "published": "When the article appeared, as the provider wrote it.",
            "published_parsed": "That time's calendar fields, as a JSON array.",
            "summary": "A teaser, in HTML.",
            "summary_detail": "The teaser with its media type and language, as JSON.",
            "source": "The publisher's name and address, as JSON.",
            "sub_articles": "Other coverage of the same story, as a JSON array.",
            **_LOADED_AT_DESCRIPTION,
        },
    ),
    "stg_news_feeds": TableDescription(
        "One row per loaded news search, with the members of its header as columns.",
        {
            **_KEY_DESCRIPTIONS,
            "generator_detail": "The software that made the feed, as JSON.",
            "generator": "The name of that software.",
            "title": "The feed's title, which repeats the search terms.",
            "title_detail": "The title with its media type and language, as JSON.",
            "links": "All addresses of the feed, as a JSON array.",
            "link": "The address of the search, which names its company and its day.",
            "language": "The language tag of the results.",
            "publisher": "The contact of whoever runs the feed.",
            "publisher_detail": "That contact, as JSON.",
            "rights": "The feed's copyright notice.",
            "rights_detail": "The notice with its media type and language, as JSON.",
            "updated": "When the feed was made, as the provider wrote it.",
            "updated_parsed": "That time's calendar fields, as a JSON array.",
            "subtitle": "The feed's description of itself.",
            "subtitle_detail": "The subtitle with its media type and language, as JSON.",
            **_LOADED_AT_DESCRIPTION,
        },
    ),
    "stg_payment_pages": TableDescription(
        "One row per loaded, readable page of an account's payment report.",
        {
            **_KEY_DESCRIPTIONS,
            "transaction_details": "The page's transactions, as a JSON array.",
            "account_number": "The account that the report is about.",
            "start_date": "The day on which the reported window starts, as written.",
            "end_date": "The day on which it ends, as written.",
            "last_refreshed_datetime": "The day up to which the provider's data was complete.",
            "page": "The page's number in its report, from 1.",
            "total_items": "How many transactions the whole report has.",
            "total_pages": "How many pages the whole report has.",
            "links": "The addresses of this page and its neighbours, as a JSON array.",
            **_LOADED_AT_DESCRIPTION,
        },
    ),
    "stg_payment_details": TableDescription(
        "One row per element of each loaded report page, with its transaction still as JSON.",
        {
            **_KEY_DESCRIPTIONS,
            "position": "The element's place on its page, from 0.",
            "transaction_info": "The transaction, as JSON.",
            "transaction_id": "The transaction's identity within its account.",
            **_LOADED_AT_DESCRIPTION,
        },
    ),
    "stg_payment_transactions": TableDescription(
        "One row per readable transaction on each loaded page; a changed one comes again.",
        {
            **_KEY_DESCRIPTIONS,
            "position": "The transaction's place on its page, from 0.",
            "paypal_account_id": "The payer: the other party's account.",
            "transaction_id": "The transaction's identity within its account.",
            "paypal_reference_id": "The transaction or order that this one refers to.",
            "paypal_reference_id_type": "'TXN' if that is a transaction, 'ODR' if an order.",
            "transaction_event_code": "The kind of event, such as a payment, refund or hold.",
            "transaction_initiation_date": "The day on which it began, as written.",
            "transaction_updated_date": "The day on which it last changed, as written.",
            "transaction_amount": "Currency and value, as JSON; negative if money leaves.",
            "transaction_status": "'S' settled, 'P' pending, 'D' denied or 'V' reversed.",
            "ending_balance": "The account's balance afterwards, as JSON.",
            "available_balance": "The part of that balance that can be spent, as JSON.",
            "invoice_id": "The seller's invoice that it belongs to.",
            "protection_eligibility": "The provider's code for how far the seller is protected.",
            **_LOADED_AT_DESCRIPTION,
        },
    ),
    "stg_quote_bars": TableDescription(
        "One row per different price bar of each different quote document.",
        {
            **_UID_DESCRIPTION,
            "datetime": "When the bar starts, by the clock of the document.",
            "open": "The first price of the bar.",
            "high": "The highest price of the bar.",
            "low": "The lowest price of the bar.",
            "close": "The last price of the bar.",
            "adj_close": "The close, adjusted for the actions that the provider then knew.",
            "volume": "The number of shares traded.",
            "dividends": "The dividend per share that falls on the bar; 0 for none.",
            "stock_splits": "New shares per old one if a split falls on the bar; 0 for none.",
            "_ticker": "The ticker that was asked for.",
            **_LOADED_AT_DESCRIPTION,
        },
    ),
}
