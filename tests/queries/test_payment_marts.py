"""Test the payment marts against pure-Python reference implementations."""

import math
from collections import Counter, defaultdict
from datetime import date
from itertools import pairwise

from marketmill.marts import queries
from tests.support import plain
from tests.support.compare import assert_rows, collect_sorted_rows
from tests.support.plain import group_by, is_positive, total


def filter_not_null(transactions, *fields):
    return [
        t
        for t in transactions
        if all(getattr(t, field) is not None for field in fields)
    ]


def sort_transactions(transactions):
    return sorted(transactions, key=lambda t: plain.nulls_last(t.initiated, t.id))


def get_settled_payments(data):
    return [t for t in data.transactions if t.is_payment and t.status == "S"]


def month(transaction):
    return transaction.written.replace(day=1)


def test_cash_flow(run, data):
    amounts = defaultdict(list)
    for t in filter_not_null(data.transactions, "written", "currency", "amount"):
        if t.status in ("S", "V"):
            amounts["account_month", t.currency, t.account, month(t)].append(t.amount)
            amounts["account", t.currency, t.account, None].append(t.amount)
            amounts["currency", t.currency, None, None].append(t.amount)
    assert_rows(
        run(queries.payments_cash_flow),
        "level string, currency string, account_number string, month date, transactions bigint, "
        "inflow decimal(38,2), outflow decimal(38,2), net decimal(38,2)",
        [
            (
                *key,
                len(group),
                sum(max(a, 0) for a in group),
                sum(min(a, 0) for a in group),
                sum(group),
            )
            for key, group in amounts.items()
        ],
    )


def test_daily_balances(run, data):
    expected = []
    with_balance = sort_transactions(
        filter_not_null(data.transactions, "initiated", "balance_currency", "balance")
    )
    for key, group in group_by(
        with_balance, lambda t: (t.account, t.balance_currency)
    ).items():
        by_day = group_by(group, lambda t: t.initiated.date())
        balance = None
        for day in plain.date_range(min(by_day), max(by_day)):
            balance = by_day[day][-1].balance if day in by_day else balance
            expected.append((*key, day, balance, len(by_day.get(day, []))))
    assert_rows(
        run(queries.payments_daily_balances),
        "account_number string, currency string, balance_date date, "
        "closing_balance decimal(18,2), transactions bigint",
        expected,
    )


def test_pending_aging(run, data):
    def compute_aging(pending):
        oldest = pending[0]
        age_days = (
            oldest.initiated and (date(2024, 5, 1) - oldest.initiated.date()).days
        )
        return len(pending), total(t.amount for t in pending), oldest.id, age_days

    pending = sort_transactions(t for t in data.transactions if t.status == "P")
    assert_rows(
        run(queries.payments_pending_aging),
        "account_number string, currency string, pending bigint, pending_amount decimal(38,2), "
        "oldest_id string, oldest_age_days int",
        [
            key + compute_aging(group)
            for key, group in group_by(
                pending, lambda t: (t.account, t.currency)
            ).items()
        ],
    )


def test_settlement_times(run, data):
    durations = defaultdict(list)
    versions = filter_not_null(data.transaction_records, "id", "updated", "status")
    for (account, _), group in group_by(versions, lambda t: (t.account, t.id)).items():
        first, *updates = sorted(
            group, key=lambda t: (t.updated, t.status != "P", t.status)
        )
        resolved = next((t for t in updates if t.status != "P"), None)
        if first.status == "P" and resolved:
            durations[account, resolved.status].append(
                (resolved.updated - first.updated).total_seconds()
            )
    assert_rows(
        run(queries.payments_settlement_times),
        "account_number string, outcome string, transactions bigint, mean_seconds double, "
        "max_seconds bigint",
        [
            (*key, len(group), sum(group) / len(group), max(group))
            for key, group in durations.items()
        ],
    )


def test_amount_quantiles(run, data):
    payments = [t for t in get_settled_payments(data) if is_positive(t.amount)]
    groups = group_by(
        filter_not_null(payments, "currency", "written"),
        lambda t: (t.currency, month(t)),
    )
    actual = collect_sorted_rows(run(queries.payments_amount_quantiles))
    assert [row[:2] for row in actual] == sorted(groups)
    for currency, month_start, count, min_amount, *estimates, max_amount in actual:
        amounts = sorted(t.amount for t in groups[currency, month_start])
        assert (count, min_amount, max_amount) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        assert estimates == sorted(estimates)
        for quantile, estimate in zip([0.5, 0.9, 0.99], estimates):
            min_rank = math.floor((quantile - 0.005) * count)
            max_rank = math.ceil((quantile + 0.005) * count)
            assert estimate in amounts[max(min_rank - 1, 0) : max_rank]


def test_payer_cohorts(run, data):
    payer_counts = Counter()
    payments = filter_not_null(get_settled_payments(data), "payer", "written")
    for (account, _), group in group_by(
        payments, lambda t: (t.account, t.payer)
    ).items():
        active_months = set(map(month, group))
        cohort = min(active_months)
        payer_counts.update(
            (
                account,
                cohort,
                12 * (period.year - cohort.year) + period.month - cohort.month,
            )
            for period in active_months
        )
    cohort_sizes = {
        key[:2]: count for key, count in payer_counts.items() if key[2] == 0
    }
    assert_rows(
        run(queries.payments_payer_cohorts),
        "account_number string, cohort_month date, months_since int, payers bigint, "
        "cohort_size bigint, retention double",
        [
            (*key, count, cohort_sizes[key[:2]], count / cohort_sizes[key[:2]])
            for key, count in payer_counts.items()
        ],
    )


def test_distinct_payers(run, data):
    groups = defaultdict(list)
    for t in filter_not_null(data.transaction_records, "payer", "written"):
        groups["account_month", t.account, month(t)].append(t)
        groups["account", t.account, None].append(t)
        groups["month", None, month(t)].append(t)
        groups["all", None, None].append(t)
    actual = collect_sorted_rows(run(queries.payments_distinct_payers))
    assert Counter(row[:3] for row in actual) == Counter(groups.keys())
    for *key, active_days, estimate in actual:
        group = groups[tuple(key)]
        payer_count = len({t.payer for t in group})
        assert active_days == len({t.written for t in group})
        assert abs(estimate - payer_count) <= max(2, 0.05 * payer_count)


def test_balance_breaks(run, data):
    ledger = filter_not_null(
        data.transactions, "initiated", "amount", "balance", "currency"
    )
    ledger = sort_transactions(t for t in ledger if t.currency == t.balance_currency)
    assert_rows(
        run(queries.payments_balance_breaks),
        "account_number string, transaction_id string, currency string, "
        "initiated_at timestamp_ntz, previous_id string, ending_balance decimal(18,2), "
        "expected_balance decimal(38,2), difference decimal(38,2)",
        [
            (
                t.account,
                t.id,
                t.currency,
                t.initiated,
                prev.id,
                t.balance,
                expected,
                t.balance - expected,
            )
            for group in group_by(ledger, lambda t: (t.account, t.currency)).values()
            for prev, t in pairwise(group)
            if t.balance != (expected := prev.balance + t.amount)
        ],
    )


def test_refund_matching(run, data):
    amounts = {(t.account, t.id, t.currency): t.amount for t in data.transactions}
    refunds = [
        t
        for t in data.transactions
        if (t.code, t.status, t.refers) == ("T1107", "S", True)
    ]
    refunds = filter_not_null(refunds, "reference", "currency", "amount")
    expected = []
    for key, group in group_by(
        refunds, lambda t: (t.account, t.reference, t.currency)
    ).items():
        refunded = -sum(t.amount for t in group)
        paid = amounts.get(key)
        outcomes = {-1: "partial", 0: "full", 1: "excess"}
        outcome = "orphan" if paid is None else outcomes[refunded.compare(paid)]
        expected.append((*key, len(group), refunded, paid, outcome))
    assert_rows(
        run(queries.payments_refund_matching),
        "account_number string, payment_id string, currency string, refunds bigint, "
        "refunded decimal(38,2), paid decimal(18,2), outcome string",
        expected,
    )


def test_duplicate_charges(run, data):
    charges = [t for t in get_settled_payments(data) if is_positive(t.amount)]
    charges = sort_transactions(
        filter_not_null(charges, "currency", "payer", "invoice", "initiated")
    )
    charges_by_key = group_by(
        charges, lambda t: (t.account, t.payer, t.invoice, t.currency, t.amount)
    )
    assert_rows(
        run(queries.payments_duplicate_charges),
        "account_number string, transaction_id string, first_id string, payer string, "
        "invoice_id string, currency string, amount decimal(18,2), seconds_after bigint",
        [
            (
                account,
                t.id,
                first.id,
                *key_values,
                int((t.initiated - first.initiated).total_seconds()),
            )
            for (account, *key_values), (first, *duplicates) in charges_by_key.items()
            for t in duplicates
        ],
    )


def test_amount_outliers(run, data):
    expected = []
    payments = [t for t in data.transactions if t.is_payment and is_positive(t.amount)]
    for group in group_by(
        filter_not_null(payments, "currency"), lambda t: (t.account, t.currency)
    ).values():
        amounts = sorted(t.amount for t in group)
        q1, q3 = (
            amounts[math.ceil(len(group) * quantile) - 1] for quantile in (0.25, 0.75)
        )
        threshold = q3 + 3 * (q3 - q1)
        outliers = [t for t in group if len(group) >= 20 and t.amount > threshold]
        expected += [
            (t.account, t.id, t.currency, t.amount, q1, q3, threshold) for t in outliers
        ]
    assert_rows(
        run(queries.payments_amount_outliers),
        "account_number string, transaction_id string, currency string, amount decimal(18,2), "
        "q1 decimal(18,2), q3 decimal(18,2), threshold decimal(38,2)",
        expected,
    )


def test_reference_chains(run, data):
    parents = {
        (t.account, t.id): t.reference if t.refers else None for t in data.transactions
    }

    def resolve_chain(account, txn_id):
        visited = {txn_id}
        while (account, parents[account, txn_id]) in parents:
            txn_id = parents[account, txn_id]
            if txn_id in visited:
                return None, None, "cyclic"
            visited.add(txn_id)
        return (
            txn_id,
            len(visited) - 1,
            "rooted" if parents[account, txn_id] is None else "dangling",
        )

    chains = {key: resolve_chain(*key) for key in parents}
    chain_sizes = Counter(
        (account, root) for (account, _), (root, *_) in chains.items()
    )
    assert_rows(
        run(queries.payments_reference_chains),
        "account_number string, transaction_id string, root_id string, depth bigint, "
        "chain_size bigint, state string",
        [
            (
                account,
                txn_id,
                root,
                depth,
                None if root is None else chain_sizes[account, root],
                state,
            )
            for (account, txn_id), (root, depth, state) in chains.items()
        ],
    )
