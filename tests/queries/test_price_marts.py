"""Test the price marts against pure-Python reference implementations."""

import math
import statistics
from collections import defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pytest

from marketmill.marts import queries
from tests.support import plain
from tests.support.compare import assert_rows, collect_sorted_rows
from tests.support.plain import (
    greatest,
    group_by,
    is_positive,
    get_latest_per_key,
    least,
    drop_missing,
    total,
)


def compute_returns_by_date(data):
    returns = defaultdict(list)
    for ticker, days in data.days.items():
        for day in days[1:]:
            returns[day.day].append((ticker, day.close, day.change))
    return returns


def test_daily_candles(run, data):
    def build_candle(day):
        opens, highs, lows = zip(*((bar.open, bar.high, bar.low) for bar in day.bars))
        prices = (
            next(iter(drop_missing(opens)), None),
            greatest(highs),
            least(lows),
            day.close,
        )
        turnover = sum(
            b.close * float(b.volume) for b in day.bars if is_positive(b.volume)
        )
        vwap = turnover / day.volume if day.volume else None
        return (
            day.day,
            *prices,
            total(bar.volume for bar in day.bars),
            vwap,
            len(day.bars),
        )

    assert_rows(
        run(queries.quotes_daily_candles),
        "ticker string, trade_date date, open double, high double, low double, close double, "
        "volume decimal(38,9), vwap double, bars bigint",
        [
            (ticker, *build_candle(day))
            for ticker, days in data.days.items()
            for day in days
        ],
    )


def test_corporate_actions(run, data):
    latest_quotes = get_latest_per_key(data.quotes, lambda r: (r.ticker, r.datetime))
    actions = {
        (record.ticker, record.datetime.date(), action): (
            float(amount),
            not record.priced,
        )
        for record in sorted(latest_quotes, key=lambda r: r.datetime)
        for action, amount in (
            ("dividend", record.dividends),
            ("split", record.stock_splits),
        )
        if is_positive(amount)
    }
    assert_rows(
        run(queries.quotes_corporate_actions),
        "ticker string, action_date date, action string, amount double, unpriced boolean",
        [key + action for key, action in actions.items()],
    )


def compute_adjusted_closes(data):
    multipliers = defaultdict(list)
    by_date = group_by(data.quotes, lambda r: (r.ticker, r.datetime.date()))
    for (ticker, date), records in by_date.items():
        split = greatest(record.stock_splits for record in records)
        dividend = greatest(record.dividends for record in records)
        prior_closes = [
            day.close for day in data.days.get(ticker, []) if day.day < date
        ]
        if is_positive(split):
            multipliers[ticker].append((date, 1 / float(split)))
        if is_positive(dividend) and prior_closes and dividend < prior_closes[-1]:
            multipliers[ticker].append((date, 1 - dividend / prior_closes[-1]))

    def adjust_close(ticker, day):
        factor = math.prod(
            value for date, value in multipliers[ticker] if date > day.day
        )
        return ticker, day.day, day.close, factor, day.close * factor

    return [
        adjust_close(ticker, day) for ticker, days in data.days.items() for day in days
    ]


def test_adjusted_closes(run, data):
    assert_rows(
        run(queries.quotes_adjusted_closes),
        "ticker string, trade_date date, close double, factor double, adjusted_close double",
        compute_adjusted_closes(data),
    )


def test_unexplained_jumps(run, data):
    expected = []
    for prev, (ticker, day, close, factor, adjusted_close) in pairwise(
        compute_adjusted_closes(data)
    ):
        if prev[0] == ticker and abs(adjusted_close / prev[4] - 1) > 0.25:
            expected.append(
                (ticker, day, prev[2], close, factor / prev[3], prev[2] / close)
            )
    assert_rows(
        run(queries.quotes_unexplained_jumps),
        "ticker string, trade_date date, previous_close double, close double, "
        "announced_ratio double, implied_ratio double",
        expected,
    )


def test_filled_calendar(run, data):
    expected = []
    for ticker, days in data.days.items():
        by_date = {day.day: day for day in days}
        last_known = None
        for date in plain.date_range(days[0].day, days[-1].day):
            last_known = by_date.get(date, last_known)
            if date.weekday() < 5:
                expected.append(
                    (
                        ticker,
                        date,
                        last_known.day,
                        last_known.close,
                        last_known.day < date,
                    )
                )
    assert_rows(
        run(queries.quotes_filled_calendar),
        "ticker string, calendar_date date, close_date date, close double, filled boolean",
        expected,
    )


def test_rolling_indicators(run, data):
    expected = []
    for ticker, days in data.days.items():
        for count, day in enumerate(days, 1):
            window = days[:count][-20:]
            sma = statistics.fmean(d.close for d in window) if count >= 20 else None
            volatility = (
                np.std([d.change for d in window], ddof=1) if count > 20 else None
            )
            expected.append((ticker, day.day, day.close, day.change, sma, volatility))
    assert_rows(
        run(queries.quotes_rolling_indicators),
        "ticker string, trade_date date, close double, daily_return double, sma_20 double, "
        "volatility_20 double",
        expected,
    )


def test_macd(run, data):
    def compute_ema(values, span):
        alpha = 2 / (span + 1)
        return list(
            accumulate(values, lambda ema, value: alpha * value + (1 - alpha) * ema)
        )

    expected = []
    for ticker, bars in data.bars.items():
        closes = [bar.close for bar in bars]
        fast_ema, slow_ema = compute_ema(closes, 12), compute_ema(closes, 26)
        macd = [fast - slow for fast, slow in zip(fast_ema, slow_ema)]
        indicator_rows = zip(
            bars, closes, fast_ema, slow_ema, macd, compute_ema(macd, 9)
        )
        expected += [(ticker, bar.datetime, *values) for bar, *values in indicator_rows]
    assert_rows(
        run(queries.quotes_macd),
        "ticker string, datetime timestamp_ntz, close double, ema_12 double, ema_26 double, "
        "macd double, signal double",
        expected,
    )


def test_max_drawdown(run, data):
    def find_max_drawdown(bars):
        peaks = accumulate(
            bars, lambda peak, bar: bar if bar.close > peak.close else peak
        )
        drawdowns = [
            (1 - bar.close / peak.close, peak, bar) for peak, bar in zip(peaks, bars)
        ]
        depth, peak, trough = max(drawdowns, key=lambda drawdown: drawdown[0])
        recovery_times = (
            b.datetime
            for b in bars
            if b.datetime > trough.datetime and b.close >= peak.close
        )
        return (
            depth,
            peak.datetime,
            peak.close,
            trough.datetime,
            trough.close,
            next(recovery_times, None),
        )

    assert_rows(
        run(queries.quotes_max_drawdown),
        "ticker string, max_drawdown double, peak_at timestamp_ntz, peak_close double, "
        "trough_at timestamp_ntz, trough_close double, recovered_at timestamp_ntz",
        [(ticker, *find_max_drawdown(bars)) for ticker, bars in data.bars.items()],
    )


def test_top_movers(run, data):
    expected = []
    for date, movers in compute_returns_by_date(data).items():
        movers.sort(key=lambda mover: (-abs(mover[2]), mover[0]))
        for side, sign in (("gainer", 1), ("loser", -1)):
            top_movers = [mover for mover in movers if sign * mover[2] > 0][:10]
            expected += [
                (date, side, rank, *mover) for rank, mover in enumerate(top_movers, 1)
            ]
    assert_rows(
        run(queries.quotes_top_movers),
        "trade_date date, side string, rank int, ticker string, close double, daily_return double",
        expected,
    )


def test_market_beta(run, data):
    median_returns = {
        date: statistics.median(row[2] for row in rows)
        for date, rows in compute_returns_by_date(data).items()
    }

    def compute_beta_and_correlation(days):
        returns = [day.change for day in days]
        market_returns = [median_returns[day.day] for day in days]
        if len(set(market_returns)) == 1:
            return None, None
        beta = statistics.covariance(returns, market_returns) / statistics.variance(
            market_returns
        )
        return beta, (
            statistics.correlation(returns, market_returns)
            if len(set(returns)) > 1
            else None
        )

    assert_rows(
        run(queries.quotes_market_beta),
        "ticker string, days bigint, beta double, correlation double",
        [
            (ticker, len(days) - 1, *compute_beta_and_correlation(days[1:]))
            for ticker, days in data.days.items()
            if len(days) > 20
        ],
    )


def test_correlated_pairs(run, data):
    returns = {
        ticker: {day.day: day.change for day in days[1:] if abs(day.change) <= 0.25}
        for ticker, days in sorted(data.days.items())
    }
    dates = list(set().union(*returns.values()))
    series = {
        t: [by_date.get(d, 0) for d in dates]
        for t, by_date in returns.items()
        if len(by_date) >= 20
    }
    tickers = [ticker for ticker, values in series.items() if len(set(values)) > 1]
    corr_matrix = np.corrcoef([series[ticker] for ticker in tickers])
    correlated_pairs = np.argwhere(np.triu(corr_matrix, 1) >= 0.9)
    expected = {
        (tickers[a], tickers[b]): corr_matrix[a, b] for a, b in correlated_pairs
    }

    actual = collect_sorted_rows(run(queries.quotes_correlated_pairs))
    assert (
        len({(a, b) for a, b, _ in actual}) == len(actual) >= 0.95 * len(expected) > 0
    )
    for a, b, correlation in actual:
        assert correlation == pytest.approx(expected[a, b], abs=1e-9)


def test_momentum_backtest(run):
    prices = {
        ticker: {row.trade_date: row.adjusted_close for row in rows}
        for ticker, rows in plain.group_by(
            run(queries.quotes_adjusted_closes).collect(), lambda row: row.ticker
        ).items()
    }
    trade_dates = {day for closes in prices.values() for day in closes}
    rebalance_dates = sorted(
        map(
            max, plain.group_by(trade_dates, lambda day: day.isocalendar()[:2]).values()
        )
    )
    expected, prev_holdings, equity = [], set(), 1.0
    for lookback, start, end in zip(
        rebalance_dates, rebalance_dates[4:], rebalance_dates[5:]
    ):
        candidates = {
            ticker: closes
            for ticker, closes in prices.items()
            if lookback in closes and start in closes
        }
        if not candidates:
            continue
        ranked = sorted(
            (-round(closes[start] / closes[lookback], 6), t)
            for t, closes in candidates.items()
        )
        holdings = {ticker for _, ticker in ranked[: -(-len(ranked) // 10)]}
        growth = {
            ticker: closes[max(day for day in closes if day <= end)] / closes[start]
            for ticker, closes in candidates.items()
        }
        means = [
            sum(growth[ticker] for ticker in tickers) / len(tickers)
            for tickers in (holdings, growth)
        ]
        equity *= means[0]
        expected.append(
            (
                start,
                end,
                len(ranked),
                len(holdings),
                len(holdings - prev_holdings),
                *means,
                equity,
            )
        )
        prev_holdings = holdings
    assert_rows(
        run(queries.quotes_momentum_backtest),
        "period_start date, period_end date, candidates bigint, holdings bigint, entered bigint, "
        "portfolio_growth double, benchmark_growth double, equity double",
        expected,
    )
