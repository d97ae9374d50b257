"""Related coverage, syndication, story clustering and publisher ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmill.functions.text import normalize_headline
from marketmill.operators.graphs import connected_components, page_rank
from marketmill.operators.joins import null_safe_join
from marketmill.session import materialize


def extract_related_coverage(articles: DataFrame) -> DataFrame:
    """Return one row per sub-article, with the ``linked_id`` of any article matching its URL."""
    articles = materialize(articles.select("id", "link", "sub_articles"))
    url_lookup = (
        articles.filter("link IS NOT NULL")
        .groupBy(F.col("link").alias("url"))
        .agg(F.min("id").alias("linked_id"))
    )
    related = articles.select(
        "id", F.posexplode("sub_articles").alias("position", "item")
    )
    return null_safe_join(
        related.select("id", "position", "item.*"), url_lookup, ["url"], "left"
    )


def find_syndicated_headlines(articles: DataFrame) -> DataFrame:
    """Return headlines shared by multiple publishers, with the first publisher of each."""
    sort_key = F.struct(
        F.isnull("published_at").alias("undated"), "published_at", "id", "publisher"
    )
    return (
        articles.dropna(subset=["title", "publisher"])
        .groupBy(
            normalize_headline("title", "publisher").alias("headline"), "publisher"
        )
        .agg(F.count("*").alias("articles"), F.min(sort_key).alias("first"))
        .groupBy("headline")
        .agg(
            F.sum("articles").alias("articles"),
            F.count("*").alias("publishers"),
            F.min("first").alias("first"),
        )
        .filter("publishers >= 2 AND headline <> ''")
        .selectExpr(
            "headline",
            "articles",
            "publishers",
            "first.id AS first_id",
            "first.publisher AS first_publisher",
            "first.published_at AS first_published",
        )
    )


def cluster_stories(articles: DataFrame) -> DataFrame:
    """Cluster articles linked by shared URLs, directly or transitively, into stories."""
    urls = F.concat(F.array("link"), F.coalesce("sub_articles.url", F.array()))
    articles = materialize(
        articles.select("id", "published_at", urls.alias("addresses"))
    )
    article_urls = articles.select(
        "id", F.explode("addresses").alias("address")
    ).filter("address <> ''")

    # Linking to one representative article per URL gives the same components as linking all pairs.
    representatives = article_urls.groupBy("address").agg(F.min("id").alias("b"))
    edges = null_safe_join(
        article_urls.withColumnRenamed("id", "a"), representatives, ["address"]
    )
    components = connected_components(edges).withColumnRenamed("node", "id")

    assignments = articles.join(components, "id", "left").select(
        "id", F.coalesce("component", "id").alias("story_id"), "published_at"
    )
    stories = assignments.groupBy("story_id").agg(
        F.count("*").alias("story_size"), F.min("published_at").alias("story_start")
    )
    return null_safe_join(assignments.drop("published_at"), stories, ["story_id"])


def rank_publishers(articles: DataFrame) -> DataFrame:
    """Compute PageRank over edges from each article's publisher to its sub-articles' publishers."""
    related_publisher = F.explode(F.array_distinct("sub_articles.publisher"))
    edges = (
        articles.select(
            F.col("publisher").alias("source"), related_publisher.alias("target")
        )
        .filter("source <> target")
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )
    return page_rank(edges).withColumnRenamed("node", "publisher")
