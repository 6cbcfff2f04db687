"""Near-duplicate detection using the weighted Jaccard similarity of word shingle multisets (bags).

Shingles are weighted by frequency, so a text does not match another that merely repeats it ten
times. Signatures follow Ertl, "BagMinHash - Minwise Hashing Algorithm for Weighted Sets" (2018).
LSH banding generates candidate pairs, which are verified by the exact overlap of their bags.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from viewledger.llm import arrays, linking
from viewledger.llm.identity import (
    DOCUMENT_KEY_COLUMN,
    document_key,
    with_row_keys,
    get_distinct_texts,
)
from viewledger.session import materialize, materialized


@dataclass(frozen=True)
class BagSimilarity:
    """Similarity threshold, shingle size and LSH parameters for near-duplicate detection.

    A pair of similarity s is missed with probability (1 - s ** band_rows) ** bands. By default that
    is 6 in 100,000 at 0.8, and 3 in 10 million at 0.85.
    """

    min_similarity: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 6

    @cached_property
    def threshold(self) -> Fraction:
        return Fraction(self.min_similarity).limit_denominator()

    def may_match(
        self, overlaps: np.ndarray, size: int, sizes: np.ndarray
    ) -> np.ndarray:
        unions = size + sizes - overlaps
        return (
            overlaps * self.threshold.denominator >= unions * self.threshold.numerator
        )

    def confirm(self, tokens: np.ndarray, other_tokens: np.ndarray) -> bool:
        return True


def near_duplicate_classes(
    documents: DataFrame, similarity: BagSimilarity = BagSimilarity()
) -> DataFrame:
    """Return `doc_id`, `class_id` and `kept` for every row.

    A class is a connected component of exact and near duplicates. Its id is the smallest `doc_id`,
    and that document is the one kept. Texts are lowercased and split into words on ASCII
    whitespace; a text shorter than the shingle size produces a single shingle.

    A null or blank text matches nothing and is kept in a singleton class. Each row is assigned by
    its own text, so duplicate rows get the same result; null ids sort last. Other columns are
    ignored, and empty input returns no rows.
    """
    return _assign_representatives(documents, similarity).select(
        "place.doc_id",
        col("keeper.doc_id").alias("class_id"),
        (col("place") == col("keeper")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: BagSimilarity = BagSimilarity()
) -> DataFrame:
    """Return one representative row per class of `near_duplicate_classes`, with all its columns."""
    duplicates = _assign_representatives(documents, similarity).filter(
        col("place") != col("keeper")
    )
    keyed_rows = with_row_keys(documents).dropDuplicates([DOCUMENT_KEY_COLUMN])
    return keyed_rows.join(
        duplicates, col(DOCUMENT_KEY_COLUMN) == col("place"), "left_anti"
    ).select("row.*")


@materialized
def _assign_representatives(
    documents: DataFrame, similarity: BagSimilarity
) -> DataFrame:
    """Return each row's document key as `place` and its class representative's key as `keeper`."""
    spark = documents.sparkSession
    signature_schema = "high bigint, low bigint, size bigint, keys array<bigint>"
    signature_udf = arrays.make_text_udf(
        spark, partial(_compute_signatures, similarity=similarity), signature_schema
    )
    tokenize_udf = arrays.make_text_udf(
        spark, partial(_shingle_tokens, similarity=similarity), "array<bigint>"
    )

    def with_tokens(candidates: DataFrame) -> DataFrame:
        texts = get_distinct_texts(documents).withColumnRenamed(
            DOCUMENT_KEY_COLUMN, "place"
        )
        return candidates.join(texts, "place").withColumn(
            "tokens", tokenize_udf("text")
        )

    nested_signatures = documents.select(
        document_key().alias("place"), signature_udf("text").alias("signature")
    )
    signatures = materialize(nested_signatures.select("place", "signature.*"))
    bags = linking.deduplicate_contents(signatures.filter("size > 0"))
    links = linking.link_contents(bags, with_tokens, similarity)
    first_keys = bags.select(col("id").alias("keeper"), col("place").alias("first"))
    representatives = materialize(
        bags.join(links.join(first_keys, "keeper"), "id", "left").select(
            "high", "low", coalesce("first", "place").alias("keeper")
        )
    )
    assignments = signatures.join(representatives, ["high", "low"], "left")
    return assignments.select("place", coalesce("keeper", "place").alias("keeper"))


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of shingle hashes and each text's offsets into it."""
    data, byte_offsets = arrays.utf8_bytes(pc.utf8_lower(texts))
    spans = arrays.word_spans(data)
    word_counts = np.diff(np.searchsorted(spans.starts, byte_offsets))
    starts = arrays.lengths_to_offsets(word_counts + width)
    padded_hashes = np.zeros(starts[-1] + width, np.uint64)
    padded_hashes[arrays.concat_ranges(starts[:-1], word_counts)] = arrays.hash_spans(
        data, spans
    )
    rolling_hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(width):
        rolling_hashes = (
            rolling_hashes * arrays.GOLDEN
            + padded_hashes[shift : shift + len(rolling_hashes)]
        )
    n_shingles = np.maximum(word_counts - width + 1, word_counts > 0)
    return arrays.mix_hash64(
        rolling_hashes[arrays.concat_ranges(starts[:-1], n_shingles)]
    ), arrays.lengths_to_offsets(n_shingles)


def bag_minhash(
    tokens: np.ndarray, offsets: np.ndarray, n_components: int
) -> np.ndarray:
    """Compute a signature per bag; components match with probability equal to weighted Jaccard.

    Each unit of an element's weight has a Poisson process of rate 1 whose points are assigned to
    random components, and each component stores its earliest arrival time. The unit ranges 1, 2,
    3-4, 5-8 and so on each share a parent process, whose points are assigned to one unit by random
    bisection and accepted if that unit is within the weight. A weight w therefore needs log w
    processes, and each stops once its arrival time exceeds every component of its bag.
    """
    bag_ids, elements, weights = arrays.count_hashes_per_group(tokens, offsets)
    n_levels = np.frexp(weights - 1)[1] + 1
    levels = arrays.concat_ranges(np.zeros_like(weights), n_levels)
    units_below = (1 << levels) >> 1
    units = np.maximum(units_below, 1).astype(np.uint64)
    covered_units = (np.repeat(weights, n_levels) - units_below).astype(np.uint64)
    seeds = arrays.mix_hash64(np.repeat(elements, n_levels) + levels.astype(np.uint64))
    bag_ids = np.repeat(bag_ids, n_levels)
    last_times = np.zeros(len(seeds))

    min_times = np.full((len(offsets) - 1, n_components), np.inf)
    n_drawn = 0
    while len(seeds):
        points = np.arange(n_drawn, n_drawn + max(1, n_drawn // 2), dtype=np.uint64)[
            :, None
        ]
        time_hashes = arrays.mix_hash64(seeds + points * arrays.GOLDEN)
        assignment_hashes = arrays.mix_hash64(time_hashes)
        uniform = ((time_hashes >> np.uint64(11)).view(np.int64) + 0.5) / 2**53
        times = last_times - np.cumsum(np.log(uniform), axis=0) / units
        component_ids = (
            (assignment_hashes >> np.uint64(32)).view(np.int64) * n_components
        ) >> 32
        accepted_times = np.where(
            assignment_hashes & (units - np.uint64(1)) < covered_units, times, np.inf
        )
        np.minimum.at(
            min_times.ravel(),
            (bag_ids * n_components + component_ids).ravel(),
            accepted_times.ravel(),
        )
        n_drawn += len(points)
        active = np.flatnonzero(times[-1] < min_times.max(axis=1)[bag_ids])
        seeds = seeds[active]
        bag_ids = bag_ids[active]
        units = units[active]
        covered_units = covered_units[active]
        last_times = times[-1, active]
    # Casting to float32 drops the low-order bits, where logarithms differ between processors.
    return min_times.astype(np.float32).view(np.uint32)


def _compute_signatures(texts: pa.Array, similarity: BagSimilarity) -> pa.StructArray:
    tokens, offsets = hash_shingles(texts, similarity.shingle_words)
    signatures = bag_minhash(tokens, offsets, similarity.bands * similarity.band_rows)
    band_keys = np.zeros(len(texts) * similarity.bands, np.uint64)
    for row in signatures.reshape(-1, similarity.band_rows).T:
        band_keys = arrays.mix_hash64(band_keys + row)
    return arrays.make_struct_array(
        high=arrays.segment_sums(tokens, offsets).view(np.int64),
        low=arrays.segment_sums(arrays.mix_hash64(tokens), offsets).view(np.int64),
        size=np.diff(offsets),
        keys=arrays.lists(
            band_keys.view(np.int64), np.arange(len(texts) + 1) * similarity.bands
        ),
    )


def _shingle_tokens(texts: pa.Array, similarity: BagSimilarity) -> pa.ListArray:
    tokens, offsets = hash_shingles(texts, similarity.shingle_words)
    return arrays.lists(tokens.view(np.int64), offsets)
