"""Format chat logs as training text, dropping conversations that are a prefix of a longer one.

Services often log the full history on every request, so one chat of n turns produces n
conversations, each a prefix of the next. A rolling hash over each conversation's turns identifies
all its prefixes, and anti-joins keep the conversations that are not a prefix of any other.
Implemented entirely with Spark expressions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    floor,
    isnull,
    length,
    lit,
    replace,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from viewledger.operators.joins import lookup_join
from viewledger.operators.ordered import with_row_numbers, with_running_totals
from viewledger.session import materialize, materialized

UNKNOWN_ROLE = "unknown"

_HASH_LANES = ("high", "low")
_TURN_ORDER = ("unnumbered", "turn", "role", *_HASH_LANES)
_TURN_KEY = ["conversation", *_TURN_ORDER]
_PART_KEY = ["conversation", "part"]


@dataclass(frozen=True)
class Template:
    """A chat template that renders a turn as `opening`, role, `separator`, text and `closing`.

    `reserved` is replaced with `escaped` in roles and texts to prevent special token injection.
    Defaults to ChatML.
    """

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    reserved: str = "<|"
    escaped: str = "<\\|"
    trained_role: str = "assistant"


def format_conversations(
    turns: DataFrame, template: Template = Template(), turns_per_part: int = 1000
) -> DataFrame:
    """Deduplicate and render conversations from rows of `conv_id`, `turn`, `role` and `text`.

    A conversation is dropped if its ordered roles and texts are a prefix of a longer one. Among
    identical conversations, the smallest id is kept. Turn numbers are only used for ordering, so
    they may have gaps. Prefixes are compared by 128-bit hash.

    Returns `conv_id`, `part`, `n_turns`, `text` and `trained_spans`: the zero-based, end-exclusive
    code point ranges of the trained role's texts and closing markers. A conversation longer than
    `turns_per_part` turns continues in parts 1, 2 and so on, so no single task holds all of it.

    Null roles become `unknown`, null texts become empty, and null turn numbers sort last. Duplicate
    rows count once. Distinct rows that share a turn number are all kept, ordered by role with a
    deterministic tie-breaker. Rows with a null id form one conversation. Other columns are ignored,
    and empty input returns no rows.
    """
    normalized = _normalize_turns(turns)
    turn_counts = normalized.groupBy("conversation").count()
    oversized = materialize(
        turn_counts.filter(col("count") > turns_per_part).select("conversation")
    )

    def filter_turn_keys(how: str) -> DataFrame:
        return lookup_join(
            normalized.select(_TURN_KEY), oversized, ["conversation"], how
        )

    sliced = _prefix_hashes_sliced(filter_turn_keys("left_semi"), turns_per_part)
    single_part = _prefix_hashes_single_part(filter_turn_keys("left_anti"))
    superseded = _find_superseded_parts(
        single_part.unionByName(sliced.select(single_part.columns))
    )

    # Only oversized conversations have multiple parts, so texts are usually shuffled just once.
    overflow_parts = sliced.filter(col("part") > 0).select(*_TURN_KEY, "part")
    grouped_turns = (
        normalized.join(overflow_parts, _TURN_KEY, "left")
        .groupBy("conversation", zeroifnull("part").alias("part"))
        .agg(collect_set(struct("unnumbered", "turn", "role", "text")).alias("turns"))
        .join(superseded, _PART_KEY, "left_anti")
    )
    return _render(grouped_turns, template)


def _hash_turn(role: Column, text: Column) -> list[Column]:
    return [xxhash64(lit(lane), role, text).alias(lane) for lane in _HASH_LANES]


def _normalize_turns(turns: DataFrame) -> DataFrame:
    role = coalesce("role", lit(UNKNOWN_ROLE))
    text = coalesce("text", lit(""))
    return turns.select(
        struct("conv_id").alias("conversation"),
        isnull("turn").alias("unnumbered"),
        zeroifnull("turn").alias("turn"),
        role.alias("role"),
        text.alias("text"),
        *_hash_turn(role, text),
    )


def _rolling_hash_terms() -> dict[str, Column]:
    """Return a turn's rolling hash terms. The hash is a sum, so it can be computed in slices."""
    position = col("position").cast("bigint")
    return {
        f"{lane}_term": xxhash64(position, lane).cast("decimal(20, 0)")
        for lane in _HASH_LANES
    }


def _prefix_hash(sums: list[Column]) -> Column:
    lane_hashes = [xxhash64(total.cast("decimal(38, 0)")) for total in sums]
    return struct(
        *[value.alias(lane) for lane, value in zip(_HASH_LANES, lane_hashes)]
    ).alias("prefix")


def _prefix_hashes_single_part(turns: DataFrame) -> DataFrame:
    """Return `conversation`, `part`, the cumulative `prefix` hash and `is_last` for each turn."""
    conversation_window = Window.partitionBy("conversation")
    ordered_window = conversation_window.orderBy(*_TURN_ORDER)
    distinct_turns = turns.repartition("conversation").distinct()
    return distinct_turns.withColumn(
        "position", row_number().over(ordered_window)
    ).select(
        "conversation",
        lit(0).cast("bigint").alias("part"),
        _prefix_hash(
            [
                F.sum(term).over(ordered_window)
                for term in _rolling_hash_terms().values()
            ]
        ),
        (col("position") == count("*").over(conversation_window)).alias("is_last"),
    )


@materialized
def _prefix_hashes_sliced(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Return prefix hashes with turn keys, for conversations that may be too long for one task."""
    numbered = with_row_numbers(
        turns.distinct(), ["conversation"], _TURN_ORDER, "position"
    )
    terms = _rolling_hash_terms()
    running_totals = with_running_totals(
        numbered.withColumns({**terms, "turns": lit(1)}),
        ["conversation"],
        ["position"],
        [*terms, "turns"],
    )
    return running_totals.select(
        *_TURN_KEY,
        floor((col("position") - 1) / turns_per_part).alias("part"),
        _prefix_hash([col(f"{term}_before") + col(term) for term in terms]),
        (col("position") == col("turns_total")).alias("is_last"),
    )


@materialized
def _find_superseded_parts(prefixes: DataFrame) -> DataFrame:
    """Find parts of conversations that prefix a longer one or duplicate one with a smaller id."""
    prefixes = materialize(prefixes)
    min_conversation = F.min("conversation").alias("conversation")
    full_hashes = prefixes.filter("is_last").groupBy("prefix").agg(min_conversation)
    proper_prefixes = prefixes.filter(~col("is_last")).select("prefix").distinct()
    maximal = full_hashes.join(proper_prefixes, "prefix", "left_anti")
    return (
        prefixes.select(_PART_KEY).distinct().join(maximal, "conversation", "left_anti")
    )


def _render(grouped_turns: DataFrame, template: Template) -> DataFrame:
    def escape(text: Column) -> Column:
        return replace(text, lit(template.reserved), lit(template.escaped))

    def with_sort_key(turn: Column) -> Column:
        sort_fields = [
            turn[name].alias(name) for name in ("unnumbered", "turn", "role")
        ]
        return struct(
            *sort_fields,
            *_hash_turn(turn["role"], turn["text"]),
            turn["text"].alias("text"),
        )

    def render_turn(turn: Column) -> Column:
        header = concat(
            lit(template.opening), escape(turn["role"]), lit(template.separator)
        )
        return struct(
            concat(header, escape(turn["text"]), lit(template.closing)).alias("text"),
            length(header).alias("head"),
            (turn["role"] == template.trained_role).alias("trained"),
        )

    def accumulate_spans(state: Column, turn: Column) -> Column:
        end = state["reached"] + length(turn["text"])
        span = struct(
            (state["reached"] + turn["head"]).alias("start"), end.alias("end")
        )
        spans = when(turn["trained"], array_append(state["spans"], span))
        return struct(
            end.alias("reached"), spans.otherwise(state["spans"]).alias("spans")
        )

    empty_spans = array().cast("array<struct<start: bigint, end: bigint>>")
    initial_state = struct(
        lit(0).cast("bigint").alias("reached"), empty_spans.alias("spans")
    )
    sorted_turns = sort_array(transform("turns", with_sort_key))
    rendered = grouped_turns.withColumn("turns", transform(sorted_turns, render_turn))
    return rendered.select(
        "conversation.conv_id",
        "part",
        size("turns").cast("bigint").alias("n_turns"),
        array_join("turns.text", "").alias("text"),
        aggregate("turns", initial_state, accumulate_spans)["spans"].alias(
            "trained_spans"
        ),
    )
