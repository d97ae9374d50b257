"""Fit an unsupervised topic model on titles and track each company's topic distribution."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import HashingTF, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketmill.functions.text import extract_distinct_words, normalize_headline
from marketmill.operators.ranking import top_k

# Feature hashing keeps the model size fixed without dropping any words from the vocabulary.
NUM_HASH_BUCKETS = 1 << 14
WORDS_PER_LABEL = 6

# Stop words that are common in headlines but missing from Spark's English list.
EXTRA_STOP_WORDS = ("ahead", "amid", "despite", "says", "toward", "via", "without")

TOPIC_MIX_SCHEMA = (
    "company string, week date, topic int, articles bigint, "
    "share double, change double, top_words string"
)


def examples(mentions: DataFrame) -> DataFrame:
    """Tokenize each dated mention's title, removing stop words, the company and the publisher."""
    stop_words = [*StopWordsRemover.loadDefaultStopWords("english"), *EXTRA_STOP_WORDS]
    excluded_words = F.array_append(F.lit(stop_words), F.lower("company"))
    return (
        mentions.filter("published_at IS NOT NULL")
        .select(
            "company",
            F.trunc(F.col("published_at").cast("date"), "week").alias("week"),
            F.array_except(
                extract_distinct_words(normalize_headline("title", "publisher")),
                excluded_words,
            ).alias("words"),
        )
        .filter(F.array_size("words") > 0)
    )


def fit(titles: DataFrame, topics: int = 8, max_iter: int = 12) -> PipelineModel:
    """Fit a latent Dirichlet allocation (LDA) model, using all titles in every iteration."""
    lda = LDA(
        k=topics,
        maxIter=max_iter,
        subsamplingRate=1.0,
        # Empty buckets need low weights, or a topic could absorb more words at no cost. So the
        # first iteration overwrites the random initialization, and the per-bucket prior is small.
        learningOffset=1e-9,
        topicConcentration=0.01,
        docConcentration=[0.6],
        optimizeDocConcentration=False,
        seed=0,
    )
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=NUM_HASH_BUCKETS
    )
    return Pipeline(stages=[hashing_tf, lda]).fit(titles)


def labels(model: PipelineModel, titles: DataFrame) -> list[str]:
    """Label each topic with the most frequent title word in each of its top-weighted buckets."""
    top_buckets = model.stages[-1].describeTopics(WORDS_PER_LABEL)
    top_buckets = top_buckets.select(
        "topic", F.posexplode("termIndices").alias("place", "bucket")
    )
    word_counts = (
        titles.select(F.explode("words").alias("word")).groupBy("word").count()
    )
    hashed = model.stages[0].transform(word_counts.withColumn("words", F.array("word")))
    bucketed = hashed.withColumn("bucket", F.unwrap_udt("features")["indices"][0])
    frequency_order = [F.desc("count"), "word"]
    top_words = top_k(
        bucketed.join(top_buckets, "bucket"), ["topic", "place"], frequency_order, 1
    )
    word_rows = sorted(top_words.select("topic", "place", "word").collect())
    topics = range(model.stages[-1].getK())
    return [
        " ".join(row.word for row in word_rows if row.topic == topic)
        for topic in topics
    ]


def score(model: PipelineModel, titles: DataFrame) -> DataFrame:
    """Return each company's weekly topic ``share`` and ``change`` since its last week with news."""
    topic_weights = F.posexplode(vector_to_array(F.col("topicDistribution"))).alias(
        "topic", "weight"
    )
    week_window = Window.partitionBy("company", "topic").orderBy("week")
    return (
        model.transform(titles)
        .select("company", "week", topic_weights)
        .groupBy("company", "week", "topic")
        .agg(F.count("*").alias("articles"), F.avg("weight").alias("share"))
        .withColumn("change", F.col("share") - F.lag("share").over(week_window))
        .withColumn("top_words", F.lit(labels(model, titles))[F.col("topic")])
    )
