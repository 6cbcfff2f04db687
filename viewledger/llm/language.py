"""Language identification by cross-parsing.

Each text is greedily parsed, left to right, into the longest phrases found in a language's sample.
The phrase count times the logarithm of the sample length estimates the bits needed to encode the
text in that language (Ziv and Merhav, "A Measure of Relative Entropy between Individual Sequences",
1993). The language that needs the fewest bits is predicted. A suffix automaton of the sample finds
every longest match with one transition per byte.
"""

from collections.abc import Mapping
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    create_map,
    greatest,
    lit,
    pmod,
    row_number,
    substring,
    xxhash64,
)

from viewledger.llm import arrays

UNDETERMINED = "und"
MAX_LANGUAGES = 256
SEGMENT_BYTES = 256

_PADDING = 0
_HASH_RANGE = 1 << 53


def build_language_samples(
    labelled_df: DataFrame, passages: int = 128, passage_chars: int = 400, seed: int = 0
) -> dict[str, bytes]:
    """Sample text for each value of the `lang` column. The samples make up the entire model.

    Each sample takes one passage of up to `passage_chars` characters from each of up to `passages`
    documents, with documents and offsets determined by `seed`. This bounds the model size regardless
    of corpus size; more than `MAX_LANGUAGES` labels raise `ValueError`. Rows with a null `lang` or no
    letters are ignored, duplicate rows count once, and empty input produces an empty model.
    """
    valid_df = labelled_df.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    sample_hash = pmod(xxhash64("doc_id", "text", lit(seed)), lit(_HASH_RANGE))
    hashed_df = valid_df.select("lang", "text", sample_hash.alias("draw"))
    lang_counts = (
        hashed_df.groupBy("lang")
        .agg(approx_count_distinct("draw"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"the column lang has more than {MAX_LANGUAGES} values")
    if not lang_counts:
        return {}

    # Downsample first so the window ranks only a few times `passages` rows, even for common languages.
    rates = [
        lit(value)
        for lang, count in lang_counts
        for value in (lang, (2 * passages + 30) / count)
    ]
    is_sampled = col("draw") / _HASH_RANGE < create_map(*rates)[col("lang")]
    start = col("draw") % greatest(F.length("text") - passage_chars + 1, lit(1)) + 1
    passage = substring("text", start.cast("int"), passage_chars).alias("passage")
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw", "passage"))
    candidate_df = (
        hashed_df.filter(is_sampled).select("lang", "draw", passage).distinct()
    )
    sampled_df = candidate_df.withColumn("place", rank).filter(col("place") <= passages)

    by_language: dict[str, list[str]] = {}
    for row in sorted(sampled_df.collect()):
        by_language.setdefault(row.lang, []).append(row.passage)
    return {
        lang: _normalize(pa.array(texts))[0].tobytes()
        for lang, texts in by_language.items()
    }


def identify_languages(documents: DataFrame, samples: Mapping[str, bytes]) -> DataFrame:
    """Predict each document's language from its full text alone.

    Returns one row per input row: `doc_id`, `lang_pred`, `score` and `bits_per_byte`, the predicted
    language's cross-entropy. The score, from 0 to 1, is the fraction of bits saved relative to the
    second-best language, or to one phrase per byte for a single-language model. Text in an unknown
    language or an even mix of languages scores near 0. Ties go to the label that sorts first.

    Null text, text with no letters, and any text under an empty model get `und`, score 0 and null
    cross-entropy. Null ids and duplicate rows are preserved; other columns are ignored.
    """
    prediction = _prediction_column(documents.sparkSession, samples).alias("prediction")
    return documents.select("doc_id", prediction).select("doc_id", "prediction.*")


def filter_by_language_score(
    documents: DataFrame, samples: Mapping[str, bytes], min_score: float = 0.05
) -> DataFrame:
    """Keep rows whose predicted language scores above `min_score`, preserving all columns.

    Tied and `und` predictions score 0, so they are always dropped. No shuffle is required.
    """
    return documents.filter(
        _prediction_column(documents.sparkSession, samples)["score"] > min_score
    )


def _prediction_column(spark: SparkSession, samples: Mapping[str, bytes]) -> Column:
    model = tuple(sorted(samples.items()))
    result_type = "lang_pred string, score double, bits_per_byte double"
    return arrays.make_text_udf(
        spark, lambda texts: _predict(texts, model), result_type
    )("text")


def _predict(texts: pa.Array, model: tuple[tuple[str, bytes], ...]) -> pa.StructArray:
    data, bounds = _normalize(texts)
    lengths = np.maximum(np.diff(bounds), 1)
    bits_per_phrase = np.log2([len(sample) + 2 for _, sample in model])
    phrase_counts = count_phrases(data, bounds, tuple(sample for _, sample in model))
    baseline_bits = lengths * bits_per_phrase.max(initial=1)
    bits = np.vstack(
        [phrase_counts * bits_per_phrase[:, None], baseline_bits, baseline_bits]
    )
    best_bits, second_best_bits = np.sort(bits, axis=0)[:2]

    has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
    can_predict = has_letter.to_numpy(zero_copy_only=False) & bool(model)
    labels = pa.array([*(lang for lang, _ in model), UNDETERMINED])
    return arrays.make_struct_array(
        lang_pred=labels.take(np.where(can_predict, bits.argmin(axis=0), len(model))),
        score=np.where(
            can_predict, 1 - best_bits / np.maximum(second_best_bits, 1), 0.0
        ),
        bits_per_byte=pa.array(best_bits / lengths, mask=~can_predict),
    )


def _normalize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased bytes and offsets, collapsing each run of ASCII non-letters to one space."""
    data, bounds = arrays.utf8_bytes(pc.utf8_lower(texts))
    in_word = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
    keep_mask = in_word | np.roll(in_word, 1)
    removed_before = np.searchsorted(np.flatnonzero(~keep_mask), bounds)
    return (
        np.maximum(data * in_word, np.uint8(ord(" ")))[keep_mask],
        bounds - removed_before,
    )


def count_phrases(
    data: np.ndarray, bounds: np.ndarray, samples: tuple[bytes, ...]
) -> np.ndarray:
    """Count the phrases in a greedy longest-match parse of each text against each sample.

    A byte missing from the sample counts as its own phrase. For all samples, phrases also end every
    `SEGMENT_BYTES`, so parsing can be vectorized across all segments regardless of text length.
    """
    lengths = np.diff(bounds)
    segment_bounds = arrays.lengths_to_offsets(-(-lengths // SEGMENT_BYTES))
    padded = np.full(segment_bounds[-1] * SEGMENT_BYTES, _PADDING, np.uint8)
    for start, length, offset in zip(bounds, lengths, segment_bounds * SEGMENT_BYTES):
        padded[offset : offset + length] = data[start : start + length]
    transposed = padded.reshape(-1, SEGMENT_BYTES).T.tobytes()

    phrase_counts = np.zeros((len(samples), len(lengths)), np.int64)
    for sample_idx, parser in enumerate(_get_parsers(samples)):
        transitions = np.zeros(segment_bounds[-1], np.int32)
        phrases_per_segment = np.zeros_like(transitions)
        symbols = np.frombuffer(transposed.translate(parser.symbols), np.uint8)
        for current_symbols in symbols.reshape(SEGMENT_BYTES, -1):
            transitions = parser.moves.take((transitions >> 1) + current_symbols)
            phrases_per_segment += transitions & 1
        phrase_counts[sample_idx] = arrays.segment_sums(
            phrases_per_segment.astype(np.int64), segment_bounds
        )
    return phrase_counts


class _Parser(NamedTuple):
    """A suffix automaton stored as a dense transition table, indexed by state and symbol.

    Each entry in `moves` holds the next state's row offset, with the lowest bit marking a new phrase.
    """

    symbols: bytes
    moves: np.ndarray


@lru_cache(maxsize=1)
def _get_parsers(samples: tuple[bytes, ...]) -> list[_Parser]:
    return [_build_parser(sample) for sample in samples]


def _build_parser(sample: bytes) -> _Parser:
    alphabet = {byte: symbol for symbol, byte in enumerate(sorted({_PADDING, *sample}))}
    width = len(alphabet) + 1
    symbols = bytes(alphabet.get(byte, len(alphabet)) for byte in range(256))
    states = _build_suffix_automaton(sample.translate(symbols))

    targets = np.zeros((len(states), width), np.int32)
    for state, edges in enumerate(states):
        for symbol, target in edges.items():
            targets[state, symbol] = target
    targets *= 2 * width
    restart_transitions = targets[0] + 1
    transitions = np.where(targets > 0, targets, restart_transitions)
    transitions[0] = restart_transitions
    transitions[:, alphabet[_PADDING]] = 0
    return _Parser(symbols, transitions.ravel())


def _build_suffix_automaton(sample: bytes) -> list[dict[int, int]]:
    """Return each state's outgoing edges. Paths from state 0 match exactly the sample's substrings."""
    edges: list[dict[int, int]] = [{}]
    suffix_link, max_length, last = [-1], [0], 0
    for symbol in sample:
        state, last = last, len(edges)
        edges.append({})
        suffix_link.append(0)
        max_length.append(max_length[state] + 1)
        while state >= 0 and symbol not in edges[state]:
            edges[state][symbol] = last
            state = suffix_link[state]
        if state < 0:
            continue
        target = edges[state][symbol]
        if max_length[target] == max_length[state] + 1:
            suffix_link[last] = target
            continue
        clone = len(edges)
        edges.append(edges[target].copy())
        suffix_link.append(suffix_link[target])
        max_length.append(max_length[state] + 1)
        suffix_link[target] = suffix_link[last] = clone
        while state >= 0 and edges[state][symbol] == target:
            edges[state][symbol] = clone
            state = suffix_link[state]
    return edges
