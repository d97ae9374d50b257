"""Detect invalid price bars and bars revised by the provider."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmill.entities.bars import BAR_KEY, quote_records, nan_to_null
from marketmill.operators.ranking import get_latest_per_key
from marketmill.operators.sequences import with_previous

_PRICE_COLUMNS = ("open", "high", "low", "close")


def find_rule_violations(bars_df: DataFrame) -> DataFrame:
    """Return one row per bar and violated rule. Comparisons with null or NaN are not violations."""
    open_price, high, low, close = prices = [
        nan_to_null(column) for column in _PRICE_COLUMNS
    ]
    rules = {
        "missing_value": F.isnull("volume")
        | (F.array_size(F.array_compact(F.array(prices))) < 4),
        "nonpositive_price": F.least(*prices) <= 0,
        "out_of_range": (high < F.greatest(open_price, low, close))
        | (low > F.least(open_price, close)),
        "negative_volume": F.col("volume") < 0,
    }
    violated_rules = F.array(
        [F.when(is_violated, rule) for rule, is_violated in rules.items()]
    )
    violations_df = bars_df.select(
        *BAR_KEY, F.explode(violated_rules).alias("rule"), *_PRICE_COLUMNS, "volume"
    )
    return violations_df.filter("rule IS NOT NULL")


def find_revisions(raw_quotes_df: DataFrame) -> DataFrame:
    """Return each load of a bar whose close or volume differs from the previous load."""
    records_df = quote_records(raw_quotes_df, ["close", "volume"]).filter(
        "loaded_at IS NOT NULL"
    )
    loads_df = get_latest_per_key(
        records_df, [*BAR_KEY, "loaded_at"], ["raw_uid", "position"]
    )
    return (
        with_previous(loads_df, BAR_KEY, "loaded_at", ["loaded_at", "close", "volume"])
        .filter("previous IS NOT NULL")
        .filter("NOT (close <=> previous.close AND volume <=> previous.volume)")
        .selectExpr(
            *BAR_KEY,
            "loaded_at",
            "previous.loaded_at AS previous_loaded_at",
            "previous.close AS old_close",
            "close AS new_close",
            "previous.volume AS old_volume",
            "volume AS new_volume",
        )
    )
