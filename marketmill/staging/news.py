"""Staging models for news searches: documents, entries and feed headers."""

from __future__ import annotations

from marketmill.functions import documents as doc
from marketmill.functions.documents import JSON, TEXT
from marketmill.providers import NEWS
from marketmill.staging.model import Model
from marketmill.staging.parsing import INVALID_JSON, NULL_VALUE, Source, wrong_shape

# Entry and feed header schemas, using the provider's field names.
ENTRY_MEMBERS = {
    "title": TEXT,
    "title_detail": JSON,
    "links": JSON,
    "link": TEXT,
    "id": TEXT,
    "guidislink": TEXT,
    "published": TEXT,
    "published_parsed": JSON,
    "summary": TEXT,
    "summary_detail": JSON,
    "source": JSON,
    "sub_articles": JSON,
}
FEED_MEMBERS = {
    "generator_detail": JSON,
    "generator": TEXT,
    "title": TEXT,
    "title_detail": JSON,
    "links": JSON,
    "link": TEXT,
    "language": TEXT,
    "publisher": TEXT,
    "publisher_detail": JSON,
    "rights": TEXT,
    "rights_detail": JSON,
    "updated": TEXT,
    "updated_parsed": JSON,
    "subtitle": TEXT,
    "subtitle_detail": JSON,
}

NOT_AN_OBJECT = wrong_shape(f"NOT {doc.is_object('document')}")
ENTRIES_NOT_AN_ARRAY = wrong_shape(doc.is_non_array("document", "entries"))

SOURCE = Source(
    NEWS, faults=(NULL_VALUE, INVALID_JSON, NOT_AN_OBJECT, ENTRIES_NOT_AN_ARRAY)
)

DOCUMENTS = Model(
    name="stg_news_documents",
    source=SOURCE,
    steps=f"""
        |> SELECT uid, raw_uid,
                  {doc.member("document", "feed")} AS feed,
                  {doc.member("document", "entries")} AS entries,
                  {doc.array_length("document", "entries")} AS entry_count
    """,
    json_columns=("feed", "entries"),
    faults=(INVALID_JSON,),
    not_null=("uid", "feed", "entries", "_loaded_at"),
)

ENTRIES = Model(
    name="stg_news_entries",
    source=SOURCE,
    parent=DOCUMENTS,
    steps=f"""
        |> SELECT uid, raw_uid,
                  posexplode({doc.extract_struct_array("entries", members=ENTRY_MEMBERS)}) AS (position, entry)
        |> SELECT uid, raw_uid, position, entry.*
    """,
    json_columns=doc.get_variant_field_names(ENTRY_MEMBERS),
    faults=(INVALID_JSON, ENTRIES_NOT_AN_ARRAY),
    not_null=(
        "uid",
        "title",
        "link",
        "published",
        "source",
        "sub_articles",
        "_loaded_at",
    ),
)

FEEDS = Model(
    name="stg_news_feeds",
    source=SOURCE,
    parent=DOCUMENTS,
    steps=f"""
        |> SELECT uid, raw_uid, {doc.extract_struct("feed", members=FEED_MEMBERS)} AS header
        |> SELECT uid, raw_uid, header.*
    """,
    json_columns=doc.get_variant_field_names(FEED_MEMBERS),
    faults=(INVALID_JSON,),
    not_null=("uid", "link", "_loaded_at"),
)
