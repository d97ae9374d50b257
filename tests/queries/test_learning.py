"""Check ML model inputs against pure-Python references and model accuracy on held-out days."""

import math
import random
import statistics
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest

from marketmill.entities.reading import EntityReader
from marketmill.learning import queries, topics, volume
from marketmill.learning.store import ModelStore
from tests.support.compare import assert_rows, collect_sorted_rows

CUTOFF_DATE = date(2024, 4, 15)


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = (labels == 1).sum()
    negatives = (labels == 0).sum()
    return (scores.rank()[labels == 1].mean() - (positives + 1) / 2) / negatives


def test_volume_forecast(run, data):
    expected = []
    for ticker, days in data.days.items():
        trading_days = [day for day in days if day.volume]
        expected += [
            (ticker, day.day, math.log(day.volume), math.log(prev_day.volume))
            for prev_day, day in pairwise(trading_days[4:])
            if day.day >= CUTOFF_DATE
        ]
    result = run(queries.quotes_volume_forecast)
    schema = "ticker string, trade_date date, actual double, baseline double"
    assert_rows(result.drop("forecast"), schema, expected)

    days = result.toPandas()
    error, baseline_error = (
        math.dist(days.actual, pred) for pred in (days.forecast, days.baseline)
    )
    assert error <= 0.95 * baseline_error


def test_saved_model_reproduces_forecast_without_future_data(
    spark, run, data, tmp_path
):
    cutoff_filter = f"trade_date = '{CUTOFF_DATE}'"
    first_day_df = run(queries.quotes_volume_forecast, output=tmp_path).where(
        cutoff_filter
    )
    bars_df = (
        EntityReader(spark, data.folder)
        .bars("volume")
        .where(f"date(datetime) <= '{CUTOFF_DATE}'")
    )
    rescored_df = volume.score(
        ModelStore(spark, tmp_path).load(), volume.examples(bars_df)
    )
    expected = collect_sorted_rows(first_day_df)
    assert expected
    assert_rows(rescored_df.where(cutoff_filter), first_day_df.schema.toDDL(), expected)


def test_refund_risk(run, data):
    refunds_and_disputes = [
        t for t in data.transactions if t.code in ("T1107", "T1110") and t.refers
    ]
    positive_keys = {(t.account, t.reference) for t in refunds_and_disputes}
    result = run(queries.payments_refund_risk)
    assert_rows(
        result.drop("risk"),
        "account_number string, transaction_id string, label int",
        [
            (t.account, t.id, int((t.account, t.id) in positive_keys))
            for t in data.transactions
            if t.is_payment and (t.amount or 0) > 0
            if t.initiated and t.initiated >= datetime(2024, 4, 1)
        ],
    )
    payments = result.toPandas()
    assert payments.risk.between(0, 1).all()
    assert compute_roc_auc(payments.label, payments.risk) >= 0.65


def test_headline_tone(run, data):
    valid_mentions = [m for m in data.mentions if m.at and m.title is not None]
    headline_counts = Counter(
        (mention.company, mention.at.date()) for mention in valid_mentions
    )
    result = run(queries.news_headline_tone)
    assert_rows(
        result.drop("tone"),
        "ticker string, day date, headlines bigint, label int",
        [
            (
                ticker,
                day.day,
                headline_counts[company, day.day],
                int(day.close > prev_day.close),
            )
            for ticker, company in data.watchlist.items()
            for prev_day, day in pairwise(data.days.get(ticker, []))
            if day.day >= CUTOFF_DATE and headline_counts[company, day.day]
        ],
    )
    days = result.toPandas()
    assert days.tone.between(0, 1).all()
    assert compute_roc_auc(days.label, days.tone) >= 0.6


def test_ticker_clusters(run, data):
    result = run(queries.quotes_ticker_clusters)
    assert_rows(
        result.drop("cluster"),
        "ticker string, move double, log_price double, log_volume double",
        [
            (
                ticker,
                statistics.median(abs(day.change) for day in days[1:]),
                math.log(statistics.median(day.close for day in days)),
                math.log1p(statistics.median(day.volume for day in days)),
            )
            for ticker, days in data.days.items()
            if len(days) > 10
        ],
    )
    tickers = result.toPandas()
    features = tickers[["move", "log_price", "log_volume"]]
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(tickers.cluster).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert np.mean(distances.argmin(axis=1) == tickers.cluster) >= 0.99
    assert distances.min(axis=1).sum() <= 0.5 * (features.to_numpy() ** 2).sum()


def test_topics(run, data):
    topic_shares = run(queries.news_topics).toPandas()
    company_weeks = topic_shares.groupby(["company", "week"])
    mentions = [mention for mention in data.mentions if mention.at]
    mention_counts = Counter(
        (m.company, m.at.date() - timedelta(m.at.weekday())) for m in mentions
    )
    article_counts = company_weeks.articles.max()
    assert all(count <= mention_counts[key] for key, count in article_counts.items())
    assert article_counts.sum() >= 0.95 * len(mentions)
    assert list(company_weeks.share.sum()) == pytest.approx([1] * len(article_counts))
    assert topic_shares.top_words.nunique() == topic_shares.topic.nunique() > 1


def test_recovers_synthetic_topics_in_held_out_titles(table):
    # Synthetic titles: each company samples from a disjoint vocabulary.
    vocabs = {
        "court": "judge ruling appeal lawsuit verdict fine".split(),
        "launch": "product device unveils preview gadget release".split(),
        "results": "profit revenue quarter margin forecast earnings".split(),
    }
    rng = random.Random(0)

    def make_titles(count):
        rows = [
            (name, CUTOFF_DATE, rng.sample(vocabs[name], 4))
            for name in [*vocabs] * count
        ]
        return table("company string, week date, words array<string>", rows)

    topic_shares = topics.score(
        topics.fit(make_titles(200), topics=3), make_titles(20)
    ).toPandas()
    dominant_topics = topic_shares[topic_shares.share > 0.7]
    assert {
        row.company: set(row.top_words.split()) for row in dominant_topics.itertuples()
    } == {name: set(words) for name, words in vocabs.items()}
