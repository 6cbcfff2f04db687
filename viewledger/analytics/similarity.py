"""Find each channel's nearest neighbors by cosine similarity of TF-IDF vectors of title words.

Comparing all channels that share a word is quadratic, so an approximate search starts narrow and
widens until it meets a quality target:

1. Build an inverted index of each word's channels, sorted by weight. For its top-weighted words,
   a channel is compared with the adjacent channels, which have a similar weight for that word.
2. Run an exact search for a random validation sample, at linear cost. Stop once the sample shows,
   at the given confidence, that the similarities found for *all* channels sum to at least
   `quality` times the optimal sum. If the estimate meets the target but is not statistically
   significant, double the sample. If it misses the target, continue with step 3.
3. Sort channels by their top-weighted words, split the result into fixed-size tiles, and compare
   all pairs within each tile. Each channel is shuffled once per such word; pairs are never
   shuffled. While validation fails, alternately double the number of words and the number of
   adjacent tiles searched. This growth is unbounded, so in the worst case the search becomes
   exact, while the task size stays constant.

Step 1 is evaluated on the sample first, and runs for all channels only if it passes validation.
Every similarity is computed from the two channels' full vectors.
"""

import itertools
import logging
import math
from collections.abc import Callable
from functools import partial
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    col,
    collect_list,
    count_distinct,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    sort_array,
    sqrt,
    struct,
    xxhash64,
    zeroifnull,
)

from viewledger.analytics.cosines import top_k_per_tile
from viewledger.functions.nulls import all_not_null
from viewledger.functions.text import distinct_words
from viewledger.operators.joins import lookup_join
from viewledger.operators.ordered import with_row_numbers, with_running_totals
from viewledger.operators.selection import top_per_group
from viewledger.session import materialize, materialized, release, repartition_if_small

log = logging.getLogger(__name__)

FIRST_PANEL = 128
TILE_WORDS = 1 << 19

# Fixed per-channel overhead in a tile, in words. This also bounds the channels per tile.
_SEAT_WORDS = 64


@materialized
def similar_channels(
    videos: DataFrame,
    k: int = 5,
    quality: float = 0.92,
    reach: int = 6,
    confidence: float = 0.999,
) -> DataFrame:
    """Return up to `k` neighbors per channel as `channelid`, `other_channelid`, `similarity`.

    `reach` sets the initial search width: both the number of top-weighted words per channel, and
    the number of adjacent channels compared on either side for each word.
    """
    if not 0 <= quality <= 1:
        raise ValueError(f"quality must lie between 0 and 1, not {quality}")
    id_lookup, weights = _normalize_weights(_tf_idf(videos))
    vectors = materialize(_assemble_vectors(weights))
    sample = _ValidationSample(vectors, k, quality, confidence)
    graph = _search_adjacent(weights, vectors, sample, reach) or _search_tiles(
        vectors, sample, reach
    )

    neighbors = lookup_join(graph, id_lookup, ["channel"])
    other_id_lookup = id_lookup.toDF("other", "other_channelid")
    return lookup_join(neighbors, other_id_lookup, ["other"], sized_by=graph).select(
        "channelid",
        "other_channelid",
        least("similarity", lit(1.0)).alias("similarity"),
    )


class _ValidationSample:
    """A random channel sample with exact top-k similarity sums; grows if a test is inconclusive."""

    def __init__(
        self, vectors: DataFrame, k: int, quality: float, confidence: float
    ) -> None:
        self.vectors, self.k, self.looks = vectors, k, 0
        self.quality, self.risk = quality, 1 - confidence
        self.population = vectors.count()
        self.size = min(FIRST_PANEL, self.population)
        self.best = _exact_top_k_sums(vectors, self.size, k)

    def confirms(self, find_neighbors: Callable[[DataFrame], DataFrame]) -> bool:
        """Test whether the mean of `found - quality * best` is non-negative with enough confidence.

        `find_neighbors` takes the sampled channels and returns the neighbors found for them.
        The n-th test spends 1 / (n * (n + 1)) of `risk`, so the overall error rate stays within it.
        """
        while self.size:
            self.looks += 1
            graph = find_neighbors(self.best.select("channel"))
            sums = self.best.join(_sum_similarities(graph, "found"), "channel", "left")
            # The tolerance absorbs floating-point error so that an exact search always passes.
            surplus = zeroifnull("found") - (self.quality - 1e-9) * col("best")
            mean, stddev = sums.agg(avg(surplus), zeroifnull(F.stddev(surplus))).first()
            z_critical = -NormalDist().inv_cdf(
                self.risk / (self.looks * (self.looks + 1))
            )
            margin = (
                z_critical * stddev * math.sqrt(1 / self.size - 1 / self.population)
            )
            log.info(
                "%d channels show a surplus of %.4f, give or take %.4f",
                self.size,
                mean,
                margin,
            )
            if mean < 0 or mean >= margin:
                return mean >= 0
            release(self.best)
            self.size = min(2 * self.size, self.population)
            self.best = _exact_top_k_sums(self.vectors, self.size, self.k)
        return True


def _search_adjacent(
    weights: DataFrame, vectors: DataFrame, sample: _ValidationSample, reach: int
) -> DataFrame | None:
    """Find nearest neighbors among adjacent index entries; return None if validation fails."""
    entries = vectors.select("channel", posexplode(arrays_zip("words", "weights")))
    entries = entries.select("channel", "col.*", col("pos") < reach)
    entries = entries.toDF("channel", "word", "weight", "is_strong")
    postings = with_row_numbers(entries, ["word"], ["weight", "channel"], "place")
    postings = materialize(postings.drop("weight"))

    def find_sample_neighbors(channels: DataFrame) -> DataFrame:
        sample_postings = postings.join(channels, "channel", "left_semi")
        pairs = materialize(_adjacent_pairs(sample_postings, postings, reach))
        paired_channels = pairs.select(
            explode(array("channel", "other")).alias("channel")
        )
        paired_weights = materialize(
            weights.join(paired_channels, "channel", "left_semi")
        )
        return _top_k_neighbors(_score(pairs, paired_weights), sample.k)

    if not sample.confirms(find_sample_neighbors):
        return None
    pairs = _adjacent_pairs(postings.filter("is_strong"), postings, reach)
    return materialize(_top_k_neighbors(_score(pairs, weights), sample.k))


def _search_tiles(
    vectors: DataFrame, sample: _ValidationSample, reach: int
) -> DataFrame:
    """Find nearest neighbors by widening the tiled search until it passes validation."""
    span = 0
    for step in itertools.count():
        graph = _search_by_top_words(vectors, reach, span, sample.k)
        if sample.confirms(partial(graph.join, on="channel", how="left_semi")):
            return graph
        release(graph)
        reach, span = (reach, max(1, 2 * span)) if step % 2 else (2 * reach, span)


@materialized
def _search_by_top_words(
    vectors: DataFrame, reach: int, span: int, k: int
) -> DataFrame:
    """Assign channels to tiles by their top `reach` words and search within `span` tiles of each."""
    top_words = inline(F.slice(arrays_zip("words", "weights"), 1, reach))
    postings = vectors.select("channel", "room", top_words)
    postings = with_running_totals(
        postings, [], ["words", "weights", "channel"], ["room"]
    )
    base_tile = floor(col("room_before") / TILE_WORDS)
    last_tile = floor(col("room_total") / TILE_WORDS)
    search_tiles = sequence(
        greatest(base_tile - span, lit(0)), least(base_tile + span, last_tile)
    )
    assignments = postings.withColumn("tile", explode(search_tiles))
    assignments = assignments.withColumns(
        {"asks": lit(True), "hosts": col("tile") == base_tile}
    )
    # Each channel is in few tiles, so its pairs can be ranked in their current partition.
    position = row_number().over(
        Window.partitionBy("channel").orderBy(desc("similarity"), "other")
    )
    ranked = top_k_per_tile(assignments, vectors, k).withColumn("position", position)
    return ranked.filter(col("position") <= k)


def _tf_idf(videos: DataFrame) -> DataFrame:
    """Return positive TF-IDF weights per channel and word, with document frequency in `users`."""
    term_freq = materialize(
        repartition_if_small(videos.filter(all_not_null("channelid")))
        .select("channelid", explode(distinct_words("title")).alias("word"))
        .groupBy("channelid", "word")
        .agg(F.count("*").alias("titles"))
    )
    num_channels = term_freq.agg(count_distinct("channelid")).scalar()
    doc_freq = materialize(term_freq.groupBy("word").agg(F.count("*").alias("users")))
    weight = col("titles") * F.log(num_channels / col("users"))
    weighted = lookup_join(term_freq, doc_freq, ["word"]).withColumn("weight", weight)
    return materialize(weighted.filter(col("weight") > 0))


def _normalize_weights(tf_idf: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return a channel index-to-id lookup and L2-normalized (`channel`, `word`, `weight`) rows.

    Channels are indexed by vocabulary size, so the lower index of a pair is the cheaper to scan.
    Words unique to one channel count toward its norm, but match no other channel and are dropped.
    """
    channel_stats = tf_idf.groupBy("channelid").agg(
        sqrt(F.sum(F.pow("weight", 2))).alias("length"),
        F.count("*").alias("vocabulary"),
    )
    indexed = materialize(
        with_row_numbers(channel_stats, [], ["vocabulary", "channelid"], "channel")
    )
    weights = lookup_join(
        tf_idf.filter(col("users") > 1), indexed, ["channelid"]
    ).select("channel", "word", (col("weight") / col("length")).alias("weight"))
    return indexed.select("channel", "channelid"), materialize(weights)


def _assemble_vectors(weights: DataFrame) -> DataFrame:
    """Build a sparse vector per channel, highest weight first; `room` is its size in a tile."""
    entry = struct((-col("weight")).alias("order"), "word", "weight")
    collected = weights.groupBy("channel").agg(
        sort_array(collect_list(entry)).alias("entries")
    )
    return collected.select(
        "channel",
        col("entries.word").alias("words"),
        col("entries.weight").alias("weights"),
        (F.size("entries") + _SEAT_WORDS).alias("room"),
    )


def _adjacent_pairs(queries: DataFrame, postings: DataFrame, reach: int) -> DataFrame:
    """Pair `queries` with postings within `reach` positions, for top words of either channel."""
    nearby_position = explode(sequence(col("place") - reach, col("place") + reach))
    probes = queries.select(
        "channel", "word", "is_strong", nearby_position.alias("place")
    )
    candidates = postings.withColumnsRenamed(
        {"channel": "other", "is_strong": "other_is_strong"}
    )
    matches = probes.join(candidates.hint("merge"), ["word", "place"])
    return _deduplicate_pairs(matches.filter("is_strong OR other_is_strong"))


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    """Drop self-pairs and deduplicate unordered pairs, putting the smaller vocabulary first."""
    pair_columns = ("channel", "other")
    return (
        pairs.filter(col("channel") != col("other"))
        .select(
            least(*pair_columns).alias("channel"),
            greatest(*pair_columns).alias("other"),
        )
        .distinct()
    )


def _score(pairs: DataFrame, weights: DataFrame) -> DataFrame:
    """Return the exact cosine similarity of each pair that shares a word, in both directions."""
    similarities = (
        lookup_join(weights, pairs, ["channel"])
        .join(_rename_as_other(weights), ["other", "word"])
        .groupBy("channel", "other")
        .agg(_cosine())
    )
    forward = struct("channel", "other")
    backward = struct(col("other").alias("channel"), col("channel").alias("other"))
    return similarities.select(inline(array(forward, backward)), "similarity")


@materialized
def _exact_top_k_sums(vectors: DataFrame, size: int, k: int) -> DataFrame:
    """Sum the exact top `k` cosine similarities for each of `size` hash-sampled channels.

    The sample is split into blocks and all channels into shards, with a tile per block-shard pair.
    """
    channels = vectors.select("channel", "room")
    sample = materialize(channels.orderBy(xxhash64("channel"), "channel").limit(size))
    num_blocks, num_shards = (
        (df.agg(F.sum("room")).first()[0] or 0) // TILE_WORDS + 1
        for df in (sample, channels)
    )

    def assign_tiles(
        df: DataFrame, first_tile: Column, step: int, count: int, is_query: bool
    ) -> DataFrame:
        tiles = sequence(first_tile, first_tile + step * (count - 1), lit(step))
        role_flags = {"asks": lit(is_query), "hosts": lit(not is_query)}
        return df.select("channel", explode(tiles).alias("tile")).withColumns(
            role_flags
        )

    queries = assign_tiles(
        sample, col("channel") % num_blocks * num_shards, 1, num_shards, is_query=True
    )
    candidates = assign_tiles(
        channels, col("channel") % num_shards, num_shards, num_blocks, is_query=False
    )
    return _sum_similarities(
        _top_k_neighbors(
            top_k_per_tile(queries.unionByName(candidates), vectors, k), k
        ),
        "best",
    )


def _rename_as_other(weights: DataFrame) -> DataFrame:
    return weights.withColumnsRenamed({"channel": "other", "weight": "other_weight"})


def _cosine() -> Column:
    return F.sum(col("weight") * col("other_weight")).alias("similarity")


def _top_k_neighbors(similarities: DataFrame, k: int) -> DataFrame:
    return top_per_group(similarities, ["channel"], [desc("similarity")], "other", k)


def _sum_similarities(graph: DataFrame, name: str) -> DataFrame:
    return graph.groupBy("channel").agg(F.sum("similarity").alias(name))
