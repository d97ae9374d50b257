"""Compare the news and combined news/price marts with pure-Python reference implementations."""

import math
import re
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import numpy as np
import pytest

from marketmill.marts import queries
from tests.support import plain
from tests.support.compare import assert_rows, collect_sorted_rows
from tests.support.plain import group_by, least, text, words


def group_by_company(mentions):
    return group_by(mentions, lambda mention: mention.company)


def test_daily_coverage(run, data):
    expected = []
    for company, mentions in group_by_company(m for m in data.mentions if m.at).items():
        by_day = group_by(mentions, lambda mention: mention.at.date())
        counts = []
        for day in plain.date_range(min(by_day), max(by_day)):
            day_mentions = by_day.get(day, [])
            publishers = {mention.publisher for mention in day_mentions} - {None}
            prior_week = sum(counts[-7:]) if len(counts) >= 7 else None
            surge = 7 * len(day_mentions) / prior_week if prior_week else None
            expected.append(
                (company, day, len(day_mentions), len(publishers), prior_week, surge)
            )
            counts.append(len(day_mentions))
    assert_rows(
        run(queries.news_daily_coverage),
        "company string, news_date date, articles bigint, publishers bigint, prior_week bigint, "
        "surge double",
        expected,
    )


def test_publisher_share(run, data):
    expected = []
    for company, mentions in group_by_company(
        m for m in data.mentions if m.publisher is not None
    ).items():
        counts = Counter(sorted(mention.publisher for mention in mentions))
        expected += [
            (company, rank, publisher, count, count / len(mentions))
            for rank, (publisher, count) in enumerate(counts.most_common(5), 1)
        ]
    assert_rows(
        run(queries.news_publisher_share),
        "company string, rank int, publisher string, articles bigint, share double",
        expected,
    )


def test_co_mentions(run, data):
    article_ids = {
        company: {m.id for m in group}
        for company, group in group_by_company(data.mentions).items()
    }
    assert_rows(
        run(queries.news_co_mentions),
        "company_a string, company_b string, shared bigint, articles_a bigint, articles_b bigint, "
        "jaccard double",
        [
            (
                a,
                b,
                len(ids_a & ids_b),
                len(ids_a),
                len(ids_b),
                len(ids_a & ids_b) / len(ids_a | ids_b),
            )
            for (a, ids_a), (b, ids_b) in combinations(sorted(article_ids.items()), 2)
            if ids_a & ids_b
        ],
    )


def test_company_keywords(run, data):
    term_freqs = {
        company: Counter(word for mention in mentions for word in words(mention.title))
        for company, mentions in group_by_company(
            m for m in data.mentions if m.title is not None
        ).items()
    }
    doc_freqs = Counter(word for counts in term_freqs.values() for word in counts)
    expected = []
    for company, counts in term_freqs.items():
        tfidf = [
            (word, n, n * math.log(len(term_freqs) / doc_freqs[word]))
            for word, n in counts.items()
        ]
        ranked = sorted(
            (s for s in tfidf if s[2] > 0), key=lambda s: (-round(s[2], 6), s[0])
        )
        expected += [
            (company, rank, *keyword) for rank, keyword in enumerate(ranked[:10], 1)
        ]
    assert_rows(
        run(queries.news_company_keywords),
        "company string, rank int, word string, mentions bigint, score double",
        expected,
    )


def test_frequent_terms(run, data):
    valid_articles = [
        article for article in data.articles if article.at and article.title is not None
    ]
    by_week = group_by(
        valid_articles, lambda a: a.at.date() - timedelta(a.at.weekday())
    )
    assert_rows(
        run(queries.news_frequent_terms),
        "week date, word string, week_articles bigint, count_estimate bigint",
        [
            (week, word, len(articles), count)
            for week, articles in by_week.items()
            for word, count in Counter(
                word for a in articles for word in words(a.title)
            ).items()
            if 50 * count >= len(articles)
        ],
    )


def test_sub_articles(run, data):
    by_link = group_by(
        [a for a in data.articles if a.link is not None], lambda a: a.link
    )
    assert_rows(
        run(queries.news_sub_articles),
        "id string, position int, url string, title string, publisher string, linked_id string",
        [
            (
                article.id,
                position,
                *(text(item, key) for key in ("url", "title", "publisher")),
            )
            + (least(linked.id for linked in by_link.get(text(item, "url"), [])),)
            for article in data.articles
            for position, item in enumerate(article.related)
        ],
    )


def test_syndicated_headlines(run, data):
    def normalize_headline(article):
        title = re.sub("[ \t\r\n]+", " ", article.title).strip(" ")
        return title.removesuffix(f" - {article.publisher}").lower()

    articles = [a for a in data.articles if None not in (a.title, a.publisher)]
    articles.sort(key=lambda article: plain.nulls_last(article.at, article.id))
    assert_rows(
        run(queries.news_syndicated_headlines),
        "headline string, articles bigint, publishers bigint, first_id string, "
        "first_publisher string, first_published timestamp_ntz",
        [
            (
                headline,
                len(group),
                num_publishers,
                group[0].id,
                group[0].publisher,
                group[0].at,
            )
            for headline, group in group_by(articles, normalize_headline).items()
            if headline
            and (num_publishers := len({article.publisher for article in group})) > 1
        ],
    )


def test_story_clusters(run, data):
    def get_urls(article):
        return {article.link, *(text(item, "url") for item in article.related)} - {
            None,
            "",
        }

    articles_by_url = defaultdict(list)
    for article in data.articles:
        for url in get_urls(article):
            articles_by_url[url].append(article)
    expected = []
    unvisited = {article.id: article for article in data.articles}
    while unvisited:
        story = [unvisited.popitem()[1]]
        for article in story:
            neighbours = {
                a.id for url in get_urls(article) for a in articles_by_url.pop(url, [])
            }
            story += [
                unvisited.pop(article_id)
                for article_id in neighbours
                if article_id in unvisited
            ]
        summary = least(a.id for a in story), len(story), least(a.at for a in story)
        expected += [(article.id, *summary) for article in story]
    assert_rows(
        run(queries.news_story_clusters),
        "id string, story_id string, story_size bigint, story_start timestamp_ntz",
        expected,
    )


def test_publisher_rank(run, data):
    edges = Counter(
        (article.publisher, target)
        for article in data.articles
        for target in {text(item, "publisher") for item in article.related}
        if None not in (article.publisher, target) and article.publisher != target
    )
    nodes = sorted({node for edge in edges for node in edge})
    weights = np.array(
        [[edges[source, target] for source in nodes] for target in nodes]
    )
    transition_matrix = np.where(weights.any(axis=0), weights, 1)
    transition_matrix = transition_matrix / transition_matrix.sum(axis=0)
    reset_probs = np.full(len(nodes), 0.15 / len(nodes))
    pagerank = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix, reset_probs
    )

    actual = collect_sorted_rows(run(queries.news_publisher_rank))
    assert [row[:3] for row in actual] == list(
        zip(nodes, weights.sum(axis=1), weights.sum(axis=0))
    )
    assert [row[3] for row in actual] == pytest.approx(pagerank, rel=1e-7)


def test_company_daily_mart(run, data):
    mentions = group_by_company(mention for mention in data.mentions if mention.at)
    expected = []
    for ticker, company in data.watchlist.items():
        article_counts = Counter(
            mention.at.date() for mention in mentions.get(company, [])
        )
        prices = {day.day: (day.close, day.change) for day in data.days.get(ticker, [])}
        expected += [
            (ticker, day, company, *prices.get(day, (None, None)), article_counts[day])
            for day in prices.keys() | article_counts.keys()
        ]
    assert_rows(
        run(queries.company_daily_mart),
        "ticker string, day date, company string, close double, daily_return double, "
        "articles bigint",
        expected,
    )


def test_price_reaction(run, data):
    def compute_reaction(bars, time):
        closes = [(bar.datetime, bar.close) for bar in bars]
        missing = (None, None)
        before = max(
            (c for c in closes if c[0] <= time - timedelta(hours=1)), default=missing
        )
        after = min((c for c in closes if c[0] >= time), default=missing)
        return *before, *after, before[1] and after[1] and after[1] / before[1] - 1

    mentions = group_by_company(mention for mention in data.mentions if mention.at)
    assert_rows(
        run(queries.news_price_reaction),
        "ticker string, id string, company string, published_at timestamp_ntz, "
        "before_at timestamp_ntz, before_close double, after_at timestamp_ntz, "
        "after_close double, reaction double",
        [
            (
                ticker,
                m.id,
                company,
                m.at,
                *compute_reaction(data.bars.get(ticker, []), m.at),
            )
            for ticker, company in data.watchlist.items()
            for m in mentions.get(company, [])
        ],
    )
