"""Test extraction against endpoints stubbed with local files. All responses are synthetic."""

import json
from datetime import date, datetime
from urllib.error import HTTPError

import pytest
from pyspark.sql import functions as F

from marketmill.entities.articles import article_entries
from marketmill.plans import extraction
from marketmill.providers import NEWS
from marketmill.sources.http import Endpoint
from marketmill.sources.inputs import SCHEMAS
from marketmill.sources.tables import StoredTable
from marketmill.staging import news
from tests.support.compare import collect_sorted_rows
from tests.support.documents import LOADED_AT, bar, write_landing_files, page

FRIDAY = date(2024, 5, 3)
SATURDAY = date(2024, 5, 4)
MARKET_OPEN_EPOCH = 1714743000

RSS = """<?xml version="1.0" encoding="UTF-8"?>
<rss version="2.0"><channel>
  <generator>feeds</generator><title>acme</title><link>https://feeds.example/?q=acme&amp;x</link>
  <language>en</language><webMaster>desk@feeds.example</webMaster><copyright>None</copyright>
  <lastBuildDate>Sat, 04 May 2024 00:00:00 GMT</lastBuildDate><description>News</description>
  <item>
    <title>Acme &amp; Co rise - Wire</title><link>https://wire.example/1</link>
    <guid isPermaLink="false">A1</guid><pubDate>Fri, 03 May 2024 09:00:00 GMT</pubDate>
    <description><![CDATA[<ol><li><a href="https://post.example/2" target="_blank">Up</a>
      &nbsp;<font color="grey">Post</font></li></ol>]]></description>
    <source url="https://wire.example">Wire</source>
  </item>
</channel></rss>"""


def make_chart_response(*timestamps):
    quote = dict.fromkeys(["open", "high", "low", "close"], [10.0] * len(timestamps))
    events = {"splits": {str(MARKET_OPEN_EPOCH): {"numerator": 2, "denominator": 1}}}
    indicators = {"quote": [quote | {"volume": [100] * len(timestamps)}]}
    series = {"timestamp": timestamps, "events": events, "indicators": indicators}
    return json.dumps({"chart": {"result": [series]}})


@pytest.fixture
def watchlist(table):
    keys = ["acme", "quiet", "junk", "absent", "No Key"]
    return table(SCHEMAS["watchlist"], zip(keys, keys))


def outcomes_by_key(log):
    return dict(collect_sorted_rows(log.select("key", "outcome")))


def test_extracted_news_has_all_fields_required_by_models(raw, watchlist, tmp_path):
    write_landing_files(
        tmp_path,
        {"acme-2024-05-03-2024-05-04": RSS, "junk-2024-05-03-2024-05-04": "busy"},
    )
    endpoint = Endpoint(f"{tmp_path.as_uri()}/{{key}}-{{start}}-{{end}}", attempts=1)
    log = extraction.extract_news(watchlist, [FRIDAY], endpoint, tmp_path / "landing")
    assert outcomes_by_key(log) == {
        "acme": "fetched",
        "junk": "unreadable",
        "quiet": "failed",
        "absent": "failed",
        "No Key": "invalid_key",
    }

    (file,) = (tmp_path / "landing").glob("news/*/*")
    document = json.loads(file.read_text())
    assert document["feed"].keys() == news.FEED_MEMBERS.keys()
    assert document["entries"][0].keys() == news.ENTRY_MEMBERS.keys()
    entries = article_entries(raw(NEWS, (file.read_text(), LOADED_AT)))
    sub_articles = [
        {"url": "https://post.example/2", "title": "Up", "publisher": "Post"}
    ]
    assert collect_sorted_rows(
        entries.select("company", "id", "title", "published_at", "sub_articles")
    ) == [
        ("acme", "A1", "Acme & Co rise - Wire", datetime(2024, 5, 3, 9), sub_articles)
    ]


def test_quote_extraction_skips_weekends_and_empty_responses(watchlist, tmp_path):
    write_landing_files(
        tmp_path,
        {
            "acme": make_chart_response(MARKET_OPEN_EPOCH),
            "quiet": make_chart_response(),
            "junk": "busy",
        },
    )
    endpoint = Endpoint(f"{tmp_path.as_uri()}/{{key}}", attempts=1)
    landing = tmp_path / "landing"
    run_time = datetime(2024, 5, 6)
    log = extraction.extract_quotes(
        watchlist, [FRIDAY, SATURDAY], endpoint, landing, run_time
    )
    assert log.count() == 5
    assert outcomes_by_key(log) == {
        "acme": "fetched",
        "quiet": "empty",
        "junk": "unreadable",
        "absent": "failed",
        "No Key": "invalid_key",
    }
    (file,) = landing.glob("quotes/*/*")
    assert file == landing / "quotes/acme/2024-05-03.json"
    assert json.loads(file.read_text()) == [bar("2024-05-03T13:30:00", Stock_Splits=2)]


def test_payment_extraction_fetches_all_pages_and_is_idempotent(spark, tmp_path):
    pages = {f"page-{number}": page(page=number, total_pages=3) for number in (1, 2, 3)}
    write_landing_files(tmp_path, pages)
    endpoint = Endpoint(f"{tmp_path.as_uri()}/page-{{page}}")
    for _ in range(2):
        log = extraction.extract_payments(
            spark, [FRIDAY], endpoint, tmp_path / "responses"
        )
    assert outcomes_by_key(log) == dict.fromkeys(pages, "fetched")
    stored = StoredTable(spark, tmp_path / "responses").read()
    assert collect_sorted_rows(stored) == [(FRIDAY, body) for body in pages.values()]


def test_retries_only_transient_http_errors(table):
    requested_urls = []

    def flaky_get(url, headers, timeout):
        requested_urls.append(url)
        if requested_urls.count(url) < 3:
            raise HTTPError(url, int(url), "made up", None, None)
        return "answer"

    endpoint = Endpoint("{status}", pause=0, get=flaky_get)
    responses = endpoint.fetch(
        table("status int", [(404,), (429,), (503,)]), status=F.col("status")
    )
    assert collect_sorted_rows(
        responses.selectExpr("status", "body", "error IS NULL")
    ) == [
        (404, None, False),
        (429, "answer", True),
        (503, "answer", True),
    ]
