"""Discover topics in video titles and aggregate their uploads and views by month.

A single title is too short to capture word co-occurrence, but a channel tends to cover one topic.
Titles are therefore pooled by channel, and k-means splits the pools into more clusters than there
are topics. Clusters with similar vocabularies are then merged, which both determines the number of
topics and prevents a poor initialization from combining two of them. Finally, a Naive Bayes model
trained on each topic's pools classifies the individual titles.

The vocabulary size is not capped: k-means uses signed feature hashing, which preserves cosine
similarity, and the Naive Bayes counts stay in a DataFrame with one row per word.
"""

import math

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_repeat,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    explode_outer,
    get,
    isnotnull,
    lit,
    log,
    log1p,
    map_from_arrays,
    map_from_entries,
    map_values,
    map_zip_with,
    monotonically_increasing_id,
    pmod,
    sequence,
    signum,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from viewledger.functions.measures import total
from viewledger.functions.nulls import all_not_null
from viewledger.functions.text import distinct_words
from viewledger.functions.times import start_of_month
from viewledger.operators.joins import lookup_join
from viewledger.operators.selection import top_per_group
from viewledger.session import materialize, materialized, repartition_if_small

TITLES_PER_POOL = 50
# A word found in more than this fraction of the pools is a stopword and belongs to no topic.
_STOPWORD_SHARE = 0.5
# Clusters whose centroids have at least this cosine similarity are merged into one topic.
_TOPIC_MERGE_THRESHOLD = 0.4
# k-means runs until no centroid moves further than this; the pools are unit vectors.
_CONVERGENCE_TOLERANCE = 0.01
_SMOOTHING = 0.01


@materialized
def title_topics(
    videos: DataFrame,
    max_topics: int = 32,
    leading_words: int = 8,
    seed: int = 0,
    dimensions: int = 1024,
) -> DataFrame:
    """Return uploads and views per topic and publish month, with each topic's top words.

    As in the monthly reports, every row with a publish date counts as an upload, including
    duplicates. Titles with no topical words get a null topic, so uploads sum to all dated rows.
    Feature hashing introduces a cosine similarity error of about 1 / sqrt(`dimensions`).
    """
    pool_words = materialize(_count_words_per_pool(videos))
    max_pool_count = max(
        2, int(_STOPWORD_SHARE * pool_words.select("pool").distinct().count())
    )
    vocabulary = (
        pool_words.groupBy("word")
        .count()
        .filter(col("count").between(2, max_pool_count))
    )
    topical_words = materialize(
        lookup_join(pool_words, vocabulary, ["word"], "left_semi")
    )

    labelled_words = topical_words.join(
        _cluster_pools(topical_words, max_topics, seed, dimensions), "pool"
    )
    word_counts = materialize(
        labelled_words.groupBy("topic", "word").agg(F.sum("uses").alias("uses"))
    )
    sizes = dict(sorted(word_counts.groupBy("topic").sum("uses").collect()))

    grouped_titles = videos.filter(all_not_null("publishdate")).groupBy(
        "title", start_of_month("publishdate").alias("month")
    )
    title_totals = grouped_titles.agg(
        count("*").alias("uploads"), total("viewcount").alias("views")
    )
    monthly_totals = (
        _with_topics(title_totals, word_counts, sizes)
        .groupBy("topic", "month")
        .agg(*[F.sum(name).alias(name) for name in ("uploads", "views")])
    )
    with_top_words = monthly_totals.join(
        _top_topic_words(word_counts, sizes, leading_words), "topic", "left"
    )
    return with_top_words.select("topic", "leading_words", "month", "uploads", "views")


def _topical_words() -> Column:
    """Return a title's distinct words, dropping bare numbers as they denote episodes, not topics."""
    return F.filter(distinct_words("title"), lambda word: word.rlike(r"\P{Nd}"))


def _count_words_per_pool(videos: DataFrame) -> DataFrame:
    """Count word occurrences per pool. A pool is about `TITLES_PER_POOL` titles from one channel.

    Large channels are split into many pools, so pool size does not grow with channel size.
    """
    titles = repartition_if_small(
        videos.select("channelid", "title").filter(all_not_null("title")).distinct()
    )
    pool_counts = titles.groupBy("channelid").agg(
        ceil(count("*") / TITLES_PER_POOL).alias("pools")
    )
    with_pool_counts = lookup_join(
        titles, pool_counts, ["channelid"], nulls_match=True, sized_by=videos
    )
    pool_id = xxhash64("channelid", pmod(xxhash64("title"), "pools")).alias("pool")
    words = with_pool_counts.select(pool_id, explode(_topical_words()).alias("word"))
    return words.groupBy("pool", "word").agg(count("*").alias("uses"))


def _cluster_pools(
    pool_words: DataFrame, max_topics: int, seed: int, dimensions: int
) -> DataFrame:
    if pool_words.isEmpty():
        return pool_words.select("pool", lit(0).alias("topic"))
    signed_count = signum(xxhash64("word")) * col("uses")
    zeros = map_from_arrays(
        sequence(lit(0), lit(dimensions - 1)), array_repeat(lit(0.0), dimensions)
    )
    sparse = map_from_entries(collect_list(struct("axis", "value")))
    dense = map_values(
        map_zip_with(zeros, sparse, lambda _, zero, value: coalesce(value, zero))
    )
    hashed = (
        pool_words.groupBy("pool", pmod(F.hash("word"), lit(dimensions)).alias("axis"))
        .agg(F.sum(signed_count).alias("value"), F.sum("uses").alias("uses"))
        .groupBy("pool")
        .agg(array_to_vector(dense).alias("hashed"), F.sum("uses").alias("uses"))
    )
    normalized = Normalizer(inputCol="hashed", outputCol="features").transform(hashed)
    vectors = materialize(normalized.drop("hashed").sortWithinPartitions("pool"))
    # The block solver, which Spark would pick for long vectors, fails on fewer points than k.
    kmeans = KMeans(
        k=max_topics,
        seed=seed,
        tol=_CONVERGENCE_TOLERANCE,
        maxIter=2**31 - 1,
        solver="row",
    )
    model = kmeans.setWeightCol("uses").fit(vectors)
    topic = get(
        lit(_merge_similar_clusters(np.array(model.clusterCenters()))), "prediction"
    )
    return model.transform(vectors).select("pool", topic.alias("topic"))


def _merge_similar_clusters(centroids: np.ndarray) -> list[int]:
    """Repeatedly merge the most similar pair and return each cluster's zero-based topic id."""
    members = [[cluster] for cluster in range(len(centroids))]
    while len(members) > 1:
        sums = np.array([centroids[clusters].sum(axis=0) for clusters in members])
        unit_vectors = sums / np.linalg.norm(sums, axis=1, keepdims=True).clip(
            min=1e-12
        )
        similarities = np.triu(unit_vectors @ unit_vectors.T, 1)
        target, source = np.unravel_index(similarities.argmax(), similarities.shape)
        if similarities[target, source] < _TOPIC_MERGE_THRESHOLD:
            break
        members[target] += members.pop(source)
    topic_by_cluster = {
        cluster: topic for topic, clusters in enumerate(members) for cluster in clusters
    }
    return [topic_by_cluster[cluster] for cluster in range(len(centroids))]


def _with_topics(
    titles: DataFrame, word_counts: DataFrame, sizes: dict[int, int]
) -> DataFrame:
    """Classify each title with Naive Bayes, returning `month`, `uploads`, `views` and `topic`."""
    if not sizes:
        return titles.withColumn("topic", lit(None).cast("int"))
    counts_by_topic = map_from_entries(collect_list(struct("topic", "uses"))).alias(
        "uses"
    )
    word_lookup = materialize(word_counts.groupBy("word").agg(counts_by_topic))
    smoothing_mass = _SMOOTHING * word_lookup.count()

    def score_topic(topic: int) -> Column:
        likelihood = (zeroifnull(col("uses")[topic]) + _SMOOTHING) / (
            sizes[topic] + smoothing_mass
        )
        log_likelihood = F.sum(when(isnotnull("uses"), log(likelihood)))
        return struct(
            (log_likelihood + math.log(sizes[topic])).alias("score"),
            lit(topic).alias("topic"),
        )

    titles_with_ids = materialize(
        titles.withColumn("title_no", monotonically_increasing_id())
    )
    words = (
        repartition_if_small(titles_with_ids)
        .withColumn("word", explode_outer(_topical_words()))
        .drop("title")
    )
    predicted_topic = when(
        count("uses") > 0, array_max(array(*map(score_topic, sizes)))["topic"]
    )
    return (
        lookup_join(words, word_lookup, ["word"], "left")
        .groupBy("title_no", "month", "uploads", "views")
        .agg(predicted_topic.alias("topic"))
    )


def _top_topic_words(
    word_counts: DataFrame, sizes: dict[int, int], k: int
) -> DataFrame:
    """Return each topic's top `k` words, preferring those frequent in it and rare elsewhere."""
    topic_size = get(
        lit([sizes.get(topic, 0) for topic in range(max(sizes, default=0) + 1)]),
        "topic",
    )
    topic_freq = col("uses") / topic_size
    overall_freq = F.sum("uses").over(Window.partitionBy("word")) / sum(sizes.values())
    scored_words = word_counts.withColumn(
        "relevance", topic_freq * log1p(topic_freq / overall_freq)
    )
    top_words = top_per_group(scored_words, ["topic"], [desc("relevance")], "word", k)
    sorted_words = sort_array(collect_list(struct("position", "word")))["word"]
    return top_words.groupBy("topic").agg(
        array_join(sorted_words, " ").alias("leading_words")
    )
