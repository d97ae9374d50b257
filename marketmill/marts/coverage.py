"""News coverage per company: article volume, publishers and keywords."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketmill.functions.text import extract_distinct_words
from marketmill.operators.joins import null_safe_join
from marketmill.operators.pairs import count_overlaps
from marketmill.operators.ranking import top_k
from marketmill.operators.sequences import forward_fill_days
from marketmill.session import materialize


def compute_daily_coverage(mentions: DataFrame) -> DataFrame:
    """Count articles and publishers per company and calendar day.

    ``surge`` is the ratio of the day's article count to the average of the previous seven days.
    """
    active_days = (
        mentions.filter("published_at IS NOT NULL")
        .groupBy("company", F.col("published_at").cast("date").alias("day"))
        .agg(
            F.count("*").alias("articles"),
            F.count_distinct("publisher").alias("publishers"),
        )
    )
    daily_counts = forward_fill_days(
        active_days, ["company"], "day", "news_date"
    ).selectExpr(
        "company",
        "news_date",
        "IF(day = news_date, articles, 0) AS articles",
        "IF(day = news_date, publishers, 0) AS publishers",
    )
    trailing_window = (
        Window.partitionBy("company").orderBy("news_date").rowsBetween(-7, -1)
    )
    prior_week = F.when(
        F.count("*").over(trailing_window) == 7, F.sum("articles").over(trailing_window)
    )
    return daily_counts.withColumn("prior_week", prior_week).withColumn(
        "surge", F.try_divide(7 * F.col("articles"), "prior_week")
    )


def compute_publisher_share(mentions: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each company's ``top_n`` publishers by article count, with their share of its total."""
    counts = materialize(
        mentions.filter("publisher IS NOT NULL")
        .groupBy("company", "publisher")
        .agg(F.count("*").alias("articles"))
    )
    totals = counts.groupBy("company").agg(F.sum("articles").alias("total"))
    top_publishers = top_k(
        counts, ["company"], [F.desc("articles"), "publisher"], top_n
    )
    return top_publishers.join(totals, "company").selectExpr(
        "company", "rank", "publisher", "articles", "articles / total AS share"
    )


def compute_co_mentions(entries: DataFrame) -> DataFrame:
    """Return company pairs whose search results share articles, with their Jaccard similarity."""
    mentions = materialize(
        entries.filter("company IS NOT NULL").select("company", "id").distinct()
    )
    article_counts = mentions.groupBy("company").count()
    pairs = count_overlaps(mentions, item="company", group="id")
    for side in ("a", "b"):
        pairs = null_safe_join(
            pairs, article_counts.toDF(side, f"articles_{side}"), [side]
        )
    return pairs.withColumnsRenamed({"a": "company_a", "b": "company_b"}).withColumn(
        "jaccard", F.expr("shared / (articles_a + articles_b - shared)")
    )


def extract_company_keywords(mentions: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` title words per company by TF-IDF, treating each company as a document."""
    counts = _count_titles_per_word(mentions, "company").withColumnRenamed(
        "titles", "mentions"
    )
    num_companies = counts.filter("word IS NULL").count()
    word_counts = counts.filter("word IS NOT NULL")
    idf = word_counts.groupBy("word").agg(
        F.log(num_companies / F.count("*")).alias("rarity")
    )
    scored = null_safe_join(word_counts, idf.filter("rarity > 0"), ["word"]).withColumn(
        "score", F.col("mentions") * F.col("rarity")
    )
    keywords = top_k(scored, ["company"], [F.round("score", 6).desc(), "word"], top_n)
    return keywords.select("company", "rank", "word", "mentions", "score")


def find_frequent_terms(articles: DataFrame, min_percent: int = 2) -> DataFrame:
    """Return the words that appear in at least ``min_percent`` percent of each week's titles.

    Partial aggregation before the shuffle makes exact counting as cheap as a sketch,
    so ``count_estimate`` is exact despite its name.
    """
    dated_articles = articles.filter("published_at IS NOT NULL")
    week = F.trunc(F.col("published_at").cast("date"), "week")
    counts = _count_titles_per_word(dated_articles.withColumn("week", week), "week")
    # Safe to broadcast: there is only one row per week.
    weekly_totals = counts.filter("word IS NULL").selectExpr(
        "week", "titles AS week_articles"
    )
    return (
        counts.filter("word IS NOT NULL")
        .join(F.broadcast(weekly_totals), "week")
        .filter(100 * F.col("titles") >= min_percent * F.col("week_articles"))
        .selectExpr("week", "word", "week_articles", "titles AS count_estimate")
    )


def _count_titles_per_word(df: DataFrame, key: str) -> DataFrame:
    """Count the ``titles`` containing each ``word`` per key. The null-word row holds the total."""
    words = F.array_append(extract_distinct_words("title"), F.lit(None).cast("string"))
    return materialize(
        df.filter("title IS NOT NULL")
        .select(key, F.explode(words).alias("word"))
        .groupBy(key, "word")
        .agg(F.count("*").alias("titles"))
    )
