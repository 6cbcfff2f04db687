"""Fuzzy line deduplication: keep one line from each cluster of near-duplicates in the corpus.

Lines are normalized to word tokens: lowercased runs of letters, marks and digits, with every ASCII
digit replaced by 0. Two lines are linked if their word-level edit similarity meets the threshold.
The exhaustive search in `edit_search` finds every such pair.

An approximate search is also available. It only compares lines that share a block of the SimHash
of their distinct words (Charikar, "Similarity Estimation Techniques from Rounding Algorithms",
2002). By the pigeonhole principle, two fingerprints whose Hamming distance is less than the number
of blocks share at least one block, and many more distant pairs do too.

That alone misses short lines, where a single word flips too many bits. Each block therefore masks
out a different segment of the line. A substituted, inserted or deleted word falls in one of these
segments, so the corresponding block is unchanged.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    inline,
    lit,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from viewledger.llm import arrays, edit_search, linking
from viewledger.llm.identity import DOCUMENT_KEY_COLUMN, document_key, with_row_keys
from viewledger.session import default_settings, materialize, materialized

_LOWEST_BIT_OF_EACH_BYTE = np.uint64(0x0101010101010101)
_VOTES_PER_BYTE = 255
_BYTES_PER_BLOCK = 4
_HASH_JOIN_LIMIT = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"
_PARTITION_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@dataclass(frozen=True)
class LineSimilarity:
    """Similarity threshold and search strategy for near-duplicate lines.

    Edit similarity is 1 - (word-level edit distance / word count of the longer line). All similar
    pairs are found unless `exhaustive` is False. In that case, candidates must match in one of the
    `blocks` 32-bit SimHash blocks, which is guaranteed for lines one word apart and probabilistic
    for more distant ones.
    """

    min_similarity: float = 0.8
    blocks: int = 8
    exhaustive: bool = True

    def __post_init__(self) -> None:
        if self.exhaustive and self.threshold <= 0:
            raise ValueError("min_similarity must be above 0")
        if self.blocks < 4 or self.blocks % 2:
            raise ValueError("blocks must be an even number, 4 or more")

    @cached_property
    def threshold(self) -> Fraction:
        return Fraction(self.min_similarity).limit_denominator()

    def may_match(
        self, overlaps: np.ndarray, size: int, sizes: np.ndarray
    ) -> np.ndarray:
        max_sizes = np.maximum(size, sizes)
        return (
            overlaps * self.threshold.denominator
            >= max_sizes * self.threshold.numerator
        )

    def confirm(self, left: np.ndarray, right: np.ndarray) -> bool:
        unchanged = max(len(left), len(right)) - edit_distance(
            left.tolist(), right.tolist()
        )
        return self.may_match(unchanged, len(left), len(right))


def dedup_lines(
    documents: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Return `doc_id`, deduplicated `text`, `n_lines` and `removed_lines` (0-based) for every row.

    Each connected component of exact and near-duplicate lines keeps its first occurrence, ordered
    by id and then position. This also applies within a document. Lines are split on line feeds, and
    those without a letter are always kept. Retained lines keep their content and order.

    Null text stays null and has no lines; text with every line removed becomes empty. Rows with the
    same id and text are treated as one document and get the same result. Null ids sort last. Other
    columns are ignored, and empty input returns no rows.
    """
    return _rewrite_documents(documents, similarity).select(
        "row.doc_id", "text", "n_lines", "removed_lines"
    )


def drop_duplicate_lines(
    documents: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Deduplicate `text` as in `dedup_lines`, preserving all other columns.

    A row is dropped if deduplication removes all of its lines that contain a letter.
    """
    remaining = _rewrite_documents(documents, similarity).filter(
        ~col("emptied").eqNullSafe(True)
    )
    updated_row = col("row").withField("text", col("text"))
    return remaining.select(updated_row.alias("row")).select("row.*")


def edit_distance(left: Sequence, right: Sequence) -> int:
    """Compute the Levenshtein distance with the bit-parallel algorithm of Myers (1999).

    The common prefix and suffix are trimmed first.
    """
    min_len = min(len(left), len(right))
    prefix = next((i for i in range(min_len) if left[i] != right[i]), min_len)
    suffix = next(
        (i for i in range(min_len - prefix) if left[~i] != right[~i]), min_len - prefix
    )
    left, right = left[prefix : len(left) - suffix], right[prefix : len(right) - suffix]

    token_masks: dict[object, int] = defaultdict(int)
    for position, token in enumerate(left):
        token_masks[token] |= 1 << position
    row_mask = (1 << len(left)) - 1
    v_pos, v_neg = row_mask, 0
    for token in right:
        matches = token_masks.get(token, 0) | v_neg
        diag_zero = (((matches & v_pos) + v_pos) ^ v_pos) | matches
        h_pos = (v_neg | ~(diag_zero | v_pos)) << 1 | 1
        h_neg = (v_pos & diag_zero) << 1
        v_pos = (h_neg | ~(diag_zero | h_pos)) & row_mask
        v_neg = h_pos & diag_zero & row_mask
    return len(right) + v_pos.bit_count() - v_neg.bit_count()


def simhash(
    features: np.ndarray, offsets: np.ndarray, feature_masks: np.ndarray
) -> np.ndarray:
    """Compute the SimHash of each non-empty feature group as a row of 32-bit blocks.

    Each bit is the majority vote of the group's features. `feature_masks` has one row per block,
    selecting the features that vote in it; the number of blocks must be even. Votes are summed in
    parallel in the eight bytes of an integer, in chunks small enough to avoid overflow.
    """
    chunk_counts = -(-np.diff(offsets) // _VOTES_PER_BYTE)
    group_ids = arrays.owners(arrays.lengths_to_offsets(chunk_counts))
    chunk_idx = arrays.concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    starts = offsets[group_ids] + chunk_idx * _VOTES_PER_BYTE
    is_extra = chunk_idx > 0

    fingerprints = np.zeros((len(chunk_counts), len(feature_masks) // 2, 8), np.uint8)
    for pair, pair_masks in enumerate(np.split(feature_masks, len(feature_masks) // 2)):
        features = arrays.mix_hash64(features + arrays.GOLDEN)
        masked = features.copy()
        for lane in range(2):
            masked.view(np.uint32)[lane::2] *= pair_masks[lane]
        feature_counts = np.add.reduceat(
            pair_masks, offsets[:-1], axis=1, dtype=np.int32
        )
        thresholds = np.repeat(feature_counts.T // 2, _BYTES_PER_BLOCK, axis=1)
        for bit in range(8):
            counts = np.add.reduceat(
                masked >> np.uint64(bit) & _LOWEST_BIT_OF_EACH_BYTE, starts
            )
            votes = counts[~is_extra].view(np.uint8).reshape(-1, 8).astype(np.int32)
            np.add.at(
                votes,
                group_ids[is_extra],
                counts[is_extra].view(np.uint8).reshape(-1, 8),
            )
            fingerprints[:, pair] |= (votes > thresholds).view(np.uint8) << bit
    return fingerprints.view(np.int32).reshape(len(chunk_counts), len(feature_masks))


def _rewrite_documents(documents: DataFrame, similarity: LineSimilarity) -> DataFrame:
    spark = documents.sparkSession
    # Most joins here have a narrow side. If its partitions are small, AQE can use a shuffled hash
    # join and avoid sorting either side.
    with default_settings(spark, {_HASH_JOIN_LIMIT: spark.conf.get(_PARTITION_SIZE)}):
        removals = _find_lines_to_remove(documents, similarity)
    joined = with_row_keys(documents).join(
        removals.hint("shuffle_hash"), DOCUMENT_KEY_COLUMN, "left"
    )
    split_docs = joined.select(
        "row",
        "emptied",
        split("row.text", "\n").alias("lines"),
        coalesce("removed", array()).alias("removed_lines"),
    )
    kept_indices = array_except(
        sequence(lit(0), array_size("lines") - 1), "removed_lines"
    )
    new_text = array_join(transform(kept_indices, lambda i: col("lines")[i]), "\n")
    return split_docs.select(
        "row",
        "emptied",
        when(F.size("removed_lines") > 0, new_text)
        .otherwise(col("row.text"))
        .alias("text"),
        zeroifnull(array_size("lines")).cast("bigint").alias("n_lines"),
        "removed_lines",
    )


@materialized
def _find_lines_to_remove(
    documents: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return the line numbers to remove and an `emptied` flag for each affected document."""
    spark = documents.sparkSession
    fields = "line int, lettered bigint, high bigint, low bigint, size bigint, keys array<int>"
    schema = f"array<struct<{fields}>>"
    signature_udf = arrays.make_text_udf(
        spark, partial(sign_lines, similarity=similarity), schema
    )
    tokenize_udf = arrays.make_text_udf(spark, _tokenize_lines, "array<bigint>")
    # Compute the key before exploding; in the same select it would rehash the full text per line.
    texts = documents.select(document_key(), "text")

    def with_text(candidates: DataFrame) -> DataFrame:
        line_refs = collect_list(struct("id", "keys", "place.line")).alias("wanted")
        refs_with_text = transform(
            "wanted", lambda ref: ref.withField("text", col("lines")[ref["line"]])
        )
        by_document = candidates.groupBy(
            col("place")[DOCUMENT_KEY_COLUMN].alias(DOCUMENT_KEY_COLUMN)
        ).agg(line_refs)
        # Spark can only split a partition skewed by duplicates if the other side is materialized.
        return (
            texts.join(materialize(by_document), DOCUMENT_KEY_COLUMN)
            .select("wanted", split("text", "\n").alias("lines"))
            .select(inline(refs_with_text))
        )

    def with_tokens(candidates: DataFrame) -> DataFrame:
        return (
            with_text(candidates).distinct().withColumn("tokens", tokenize_udf("text"))
        )

    signatures = materialize(
        texts.select(DOCUMENT_KEY_COLUMN, inline(signature_udf("text")))
    )
    lines = linking.deduplicate_contents(
        signatures.withColumn("place", struct(DOCUMENT_KEY_COLUMN, "line"))
    )
    if similarity.exhaustive:
        eligible = lines.filter(edit_search.allows_an_edit(similarity.threshold))
        duplicates = edit_search.cluster_similar(
            eligible, with_text(eligible), _tokenize_lines, similarity
        )
    else:
        duplicates = linking.link_contents(lines, with_tokens, similarity)
    canonical_lines = lines.join(duplicates, "id", "left_anti")
    return (
        signatures.join(
            canonical_lines.select("place.*"),
            [DOCUMENT_KEY_COLUMN, "line"],
            "left_anti",
        )
        .groupBy(DOCUMENT_KEY_COLUMN)
        .agg(
            sort_array(collect_set("line")).alias("removed"),
            F.max("lettered").alias("had"),
        )
        .select(
            DOCUMENT_KEY_COLUMN,
            "removed",
            (F.size("removed") == col("had")).alias("emptied"),
        )
    )


def sign_lines(texts: pa.Array, similarity: LineSimilarity) -> pa.ListArray:
    """Compute a signature for each line that contains a letter.

    A signature holds the line number, the number of such lines in the text, a digest of the line's
    words, its word count and, unless the search is exhaustive, its SimHash blocks.
    """
    data, offsets, words = _normalize(texts)
    lines = arrays.line_spans(data)
    word_offsets = np.append(
        np.searchsorted(words.starts, lines.starts), len(words.starts)
    )
    sizes = np.diff(word_offsets)
    digit_counts = np.diff(
        np.searchsorted(np.flatnonzero(data == ord("0")), lines.ends), prepend=0
    )
    alpha_idx = np.flatnonzero(
        arrays.segment_sums(words.ends - words.starts, word_offsets) > digit_counts
    )

    tokens = arrays.hash_spans(data, words)
    position = arrays.concat_ranges(np.zeros_like(sizes), sizes).astype(np.uint64)
    positional_hashes = arrays.mix_hash64(tokens + position * arrays.GOLDEN)
    blocks = np.zeros(
        (len(sizes), 0 if similarity.exhaustive else similarity.blocks), np.int32
    )
    if not similarity.exhaustive:
        blocks[sizes > 0] = _compute_fingerprints(tokens, sizes[sizes > 0], similarity)

    # A line too short to meet the threshold after a one-word insertion can only match exactly.
    allows_edit = similarity.may_match(sizes[alpha_idx], 0, sizes[alpha_idx] + 1)
    first_lines = np.searchsorted(lines.starts, offsets)
    line_numbers = np.arange(len(sizes)) - first_lines[arrays.owners(first_lines)]
    text_offsets = np.searchsorted(alpha_idx, first_lines)
    signatures = arrays.make_struct_array(
        line=line_numbers[alpha_idx].astype(np.int32),
        lettered=np.diff(text_offsets)[arrays.owners(text_offsets)],
        high=arrays.segment_sums(positional_hashes, word_offsets)[alpha_idx].view(
            np.int64
        ),
        low=arrays.segment_sums(arrays.mix_hash64(positional_hashes), word_offsets)[
            alpha_idx
        ].view(np.int64),
        size=sizes[alpha_idx],
        keys=arrays.lists(
            blocks[alpha_idx[allows_edit]].ravel(),
            arrays.lengths_to_offsets(allows_edit * blocks.shape[1]),
        ),
    )
    return arrays.lists(signatures, text_offsets)


def _compute_fingerprints(
    tokens: np.ndarray, sizes: np.ndarray, similarity: LineSimilarity
) -> np.ndarray:
    """Compute the SimHash of each consecutive line, masking out one segment per block.

    Each line is segmented twice: for its own length and for that length plus one. Even lengths use
    the even blocks, so lines that differ in length by one word are segmented alike in the same
    blocks. A segment is defined by the number of words before and after it, which an edit inside
    the segment does not change.
    """
    line_ids = arrays.owners(arrays.lengths_to_offsets(sizes))
    words, first_idx, last_idx = _distinct_words(tokens, line_ids)
    offsets = arrays.run_bounds(line_ids[first_idx])
    ends, counts = np.cumsum(sizes), np.diff(offsets)

    num_segments = similarity.blocks // 2
    feature_masks = np.empty((similarity.blocks, len(words)), bool)
    for block in range(similarity.blocks):
        segment, parity = divmod(block, 2)
        length = sizes + (sizes + parity) % 2
        prefix_len = length * segment // num_segments
        suffix_len = length - length * (segment + 1) // num_segments
        suffix_len = np.where(
            similarity.may_match(length - 1, 0, length), suffix_len, length
        )
        feature_masks[block] = first_idx < np.repeat(ends - sizes + prefix_len, counts)
        feature_masks[block] |= last_idx >= np.repeat(ends - suffix_len, counts)
    return simhash(words, offsets, feature_masks)


def _distinct_words(
    tokens: np.ndarray, line_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each line's distinct tokens and the indices of their first and last occurrences."""
    line_bits = np.uint64(int(line_ids.max(initial=1)).bit_length())
    packed = (
        line_ids.astype(np.uint64) << np.uint64(64) - line_bits | tokens >> line_bits
    )
    order = np.argsort(packed)
    starts = arrays.run_bounds(packed[order])[:-1]
    first_idx = np.minimum.reduceat(order, starts)
    last_idx = np.maximum.reduceat(order, starts)
    return tokens[first_idx], first_idx, last_idx


def _tokenize_lines(lines: pa.Array) -> pa.ListArray:
    data, offsets, words = _normalize(lines)
    tokens = arrays.hash_spans(data, words).view(np.int64)
    return arrays.lists(tokens, np.searchsorted(words.starts, offsets))


def _normalize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, arrays.Spans]:
    """Return lowercased UTF-8 bytes with ASCII digits set to 0, text offsets and word spans."""
    data, offsets = arrays.utf8_bytes(pc.utf8_lower(texts))
    is_digit = (data >= ord("0")) & (data <= ord("9"))
    in_word = is_digit | (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))

    lead_idx = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[lead_idx] >= 0xE0).astype(int) + (data[lead_idx] >= 0xF0)
    code_points = data[lead_idx] & (0x7F >> widths)
    for byte_idx in range(1, 4):
        pending = np.flatnonzero(widths > byte_idx)
        code_points[pending] = (
            code_points[pending] << 6 | data[lead_idx[pending] + byte_idx] & 0x3F
        )
    unique_codes = np.flatnonzero(np.bincount(code_points)).tolist()
    separators = [
        code for code in unique_codes if unicodedata.category(chr(code))[0] not in "LMN"
    ]
    is_separator = np.isin(code_points, separators)
    in_word[arrays.concat_ranges(lead_idx[is_separator], widths[is_separator])] = False

    data = data.copy()
    data[is_digit] = ord("0")
    return data, offsets, arrays.runs(in_word)
