"""Test column expressions against hand-computed values and the standard library."""

import html
import random
from datetime import date, datetime, timedelta
from html.entities import html5

import pytest
from pyspark.sql.functions import col

from tests.support import make_df, physical_plan
from viewledger.functions import times
from viewledger.functions.parsing import to_bigint, parse_counter, to_utc
from viewledger.functions.text import decode_entities, words
from viewledger.session import default_settings


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def evaluate(spark, request):
    """Yield a helper that evaluates an expression on column `value` and returns {input: result}."""

    def evaluate_expression(expression, values, data_type="string"):
        df = make_df(
            spark, [(value,) for value in values], f"value {data_type}"
        ).repartition(2)
        return dict(df.select("value", expression).collect())

    with default_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield evaluate_expression


def test_to_bigint_parses_only_plain_64_bit_integers(evaluate):
    valid = {"12": 12, " 12 ": 12, "+7": 7, "-007": -7, str(2**63 - 1): 2**63 - 1}
    invalid = [
        "12.5",
        "12.0",
        "12,345",
        "1.2M",
        "1e3",
        "\t12",
        "12\n",
        "١٢",
        "-",
        "",
        None,
    ]
    invalid.append(str(2**63))
    expected = valid | dict.fromkeys(invalid)
    assert evaluate(to_bigint(col("value")), expected) == expected


def test_parse_counter_returns_zero_for_missing_and_null_for_invalid(evaluate):
    expected = {None: 0, "": None, "n/a": None, "3000000000": 3_000_000_000}
    assert evaluate(parse_counter(col("value")), expected) == expected


def test_to_utc_parses_only_valid_timestamps_with_time_zone(evaluate):
    valid = {
        "2024-01-01T03:00:00+08:00": datetime(2023, 12, 31, 19),
        "2024-02-29T20:30:00.5-03:30": datetime(2024, 3, 1, 0, 0, 0, 500_000),
        "2024-01-01T00:00:00-00:30": datetime(2024, 1, 1, 0, 30),
        "2024-03-10T02:30:00.123456Z": datetime(2024, 3, 10, 2, 30, 0, 123_456),
    }
    invalid = [
        "2023-02-29T00:00:00Z",
        "2024-01-01T24:00:00Z",
        "2024-01-01T00:00:60Z",
        "2024-01-01T00:00:00",
        "2024-01-01 00:00:00Z",
        "2024-01-01T00:00:00.1234567Z",
        "2024-01-01T00:00:00+0800",
        "2024-01-01T00:00:00+08:60",
        "2024-01-01T00:00:00Z\n",
        "0000-01-01T00:00:00Z",
        "",
        None,
    ]
    expected = valid | dict.fromkeys(invalid)
    assert evaluate(to_utc(col("value")), expected) == expected


def test_entities_are_decoded_once(evaluate):
    expected = {
        "a&amp;b &#39; &amp;amp;": "a&b ' &amp;",
        "&apos;&nbsp;&copy 2024 &copyright": "'\xa0© 2024 ©right",
        "&#128293;&#x1F525;&#X1f525 hot": "🔥🔥🔥 hot",
        "&notit; &notin;": "¬it; ∉",
        "&#150;&#129;&#1;": "–\x81\x01",
        "&#0;&#xD800;&#x110000;&#" + "9" * 5000 + ";": "�" * 4,
        "&#" + "0" * 50 + "65;": "A",
        " <b>R&D</b> &unknown; &# &#x; && &": " <b>R&D</b> &unknown; &# &#x; && &",
        "": "",
        None: None,
    }
    assert evaluate(decode_entities(col("value")), expected) == expected


def test_decode_entities_matches_html_unescape(evaluate):
    rng = random.Random(0)
    parts = [
        "&",
        "&",
        ";",
        "amp",
        "lt",
        "not",
        "in",
        "#65 ",
        "#xe9;",
        "#151;",
        "eacute",
        "x",
        "\n",
    ]
    texts = [f"a&{name}b" for name in html5]
    texts += ["".join(rng.choices(parts, k=8)) for _ in range(2000)]
    expected = {text: html.unescape(text) for text in texts}
    assert evaluate(decode_entities(col("value")), expected) == expected


def test_decode_entities_uses_no_python_udf(spark):
    decoded_df = spark.range(1).select(decode_entities(col("id").cast("string")))
    assert "Python" not in physical_plan(decoded_df)


def test_words_returns_lowercase_tokens_of_letters_marks_and_digits(evaluate):
    expected = {
        "It's Ep.40: GO go_go!": ["it", "s", "ep", "40", "go", "go", "go"],
        "ПРИВЕТ🔥வானழே\xa0é ½": ["привет", "வானழே", "é"],
        "?!": [],
        None: [],
    }
    assert evaluate(words("value"), expected) == expected


def test_within_days_includes_full_start_and_end_days(evaluate):
    epsilon = timedelta(microseconds=1)
    start = datetime(2024, 3, 9)
    end = datetime(2024, 3, 11)
    expected = {start - epsilon: False, start: True, end - epsilon: True, end: False}
    in_range = times.within_days("value", date(2024, 3, 9), date(2024, 3, 10))
    assert evaluate(in_range, expected, "timestamp_ntz") == expected


def test_time_buckets_are_aligned_before_and_after_epoch(evaluate):
    epoch = datetime(1970, 1, 1)
    epsilon = timedelta(microseconds=1)
    width = timedelta(minutes=10)
    expected = {
        epoch - epsilon: -1,
        epoch: 0,
        epoch + width - epsilon: 0,
        epoch + width: 1,
    }
    assert (
        evaluate(times.time_bucket_index("value", width), expected, "timestamp_ntz")
        == expected
    )


def test_within_days_rejects_reversed_range():
    with pytest.raises(ValueError, match="before the start"):
        times.within_days("value", date(2024, 1, 2), date(2024, 1, 1))


def test_month_arithmetic_crosses_year_boundaries():
    assert times.shift_month(date(2024, 1, 31), -2) == date(2023, 11, 1)
    months = times.months_spanned(date(2023, 12, 31), date(2024, 1, 1))
    assert months == [date(2023, 12, 1), date(2024, 1, 1)]
