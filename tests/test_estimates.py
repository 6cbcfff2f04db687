"""Test sketches, searches and fits against brute force, and evaluate models on held-out data."""

import math
import random
from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
import regex
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tests.support import assert_same_rows, make_df, collect_tuples
from viewledger.analytics import outliers, similarity, sketches
from viewledger.functions.times import start_of_day
from viewledger.models import effects, segments, topics, uploads, views
from viewledger.queries import estimates
from viewledger.schemas import VIDEOS
from viewledger.sources.exports import Export

CUTOFF = date(2024, 6, 1)


@pytest.fixture(params=["odd_export", "medium_export"])
def export(request):
    return request.getfixturevalue(request.param)


def table(export, name="video_details"):
    pdf = pd.read_parquet(f"{export}/{name}.parquet")
    return pdf.assign(month=pdf.publishdate.dt.to_period("M").dt.start_time.dt.date)


def title_words(title):
    return [word.lower() for word in regex.findall(r"[\p{L}\p{M}\p{Nd}]+", title or "")]


def rmse(errors):
    return math.sqrt(np.mean(np.square(errors)))


def test_approx_quantiles_are_observed_values_within_rank_error(spark, export):
    videos = table(export).dropna(subset=["channelid", "viewcount"])
    groups = {None: videos, **dict(list(videos.groupby("channelid")))}
    result = collect_tuples(estimates.approx_view_quantiles(spark, export))
    assert len(result) == len(groups)
    for channel, size, *quantiles in result:
        counts = sorted(groups[channel].viewcount)
        assert size == len(counts)
        for prob, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = math.floor((prob - 0.002) * size)
            max_rank = math.ceil((prob + 0.002) * size)
            assert value in counts[max(min_rank - 1, 0) : max_rank]


def test_approx_distinct_counts_are_within_tolerance_per_period(spark, export):
    videos = table(export, "staged_videos").dropna(subset="publishdate")
    groups = {
        period: rows
        for pattern in ("%Y-%m", "%Y", "all")
        for period, rows in videos.groupby(videos.publishdate.dt.strftime(pattern))
    }
    result = estimates.approx_monthly_distinct(spark, export).collect()
    assert sorted(row.period for row in result) == sorted(groups)
    for row in result:
        rows = groups[row.period]
        assert row.row_count == len(rows)
        assert row.videos == pytest.approx(rows.videoid.nunique(), rel=0.03)
        assert row.channels == pytest.approx(rows.channelid.nunique(), rel=0.03)


def test_frequent_words_stay_within_error_bounds_on_sketch_overflow(spark):
    rng = random.Random(0)
    vocabulary = [f"W{rank}" for rank in range(60_000)]
    tokens = rng.choices(
        vocabulary, [1 / (rank + 5) for rank in range(60_000)], k=200_000
    )
    titles = [" ".join(tokens[i : i + 50]) for i in range(0, len(tokens), 50)] + [
        None,
        "?",
    ]
    rows = [("c", "v", title, datetime(2024, 1, 31), 1) for title in titles]
    undated = ("c", "v", "never " * 5000, None, 1)
    result = sketches.frequent_words(
        make_df(spark, [*rows, undated], VIDEOS.schema)
    ).collect()

    exact = Counter(word.lower() for word in tokens)
    total = len(tokens)
    assert {word for word in exact if exact[word] >= 0.005 * total} <= {
        row.word for row in result
    }
    for row in result:
        assert (row.month, row.month_words) == (date(2024, 1, 1), total)
        assert exact[row.word] >= 0.004 * total
        assert abs(row.occurrences - exact[row.word]) <= 0.001 * total


def test_approx_unseen_videos_has_no_false_positives_and_high_recall(spark, export):
    staged_ids = table(export, "staged_videos").videoid
    expected = set(
        staged_ids[~staged_ids.isin(table(export).videoid)].value_counts().items()
    )
    actual = set(collect_tuples(estimates.approx_unseen_videos(spark, export)))
    assert actual <= expected
    assert len(actual) >= 0.99 * len(expected) > 0


@pytest.mark.parametrize(
    ("name", "options", "share"),
    [
        ("medium_export", {}, 0.9),
        ("medium_export", {"reach": 1, "quality": 0.99}, 0.98),
        ("odd_export", {"reach": 1, "quality": 1.0}, 1.0),
    ],
)
def test_neighbours_have_exact_cosines_and_near_optimal_sum(
    spark, request, name, options, share
):
    export = request.getfixturevalue(name)
    videos = table(export).dropna(subset="channelid")
    tokenized = videos.assign(
        word=[list(set(title_words(title))) for title in videos.title]
    )
    counts = (
        tokenized.explode("word")
        .groupby(["channelid", "word"])
        .size()
        .unstack(fill_value=0)
    )
    tfidf = counts * np.log(len(counts) / (counts > 0).sum())
    normalized = tfidf.div(np.linalg.norm(tfidf, axis=1), axis=0).fillna(0)
    cosines = (normalized @ normalized.T) * (1 - np.eye(len(normalized)))

    videos_df = Export(spark, export).read("video_details")
    result = collect_tuples(similarity.similar_channels(videos_df, **options))
    for channel, neighbour, score in result:
        assert 0 < score == pytest.approx(cosines.at[channel, neighbour])
    assert len({row[:2] for row in result}) == len(result)
    assert max(Counter(row[0] for row in result).values()) <= 5
    assert (
        sum(row[2] for row in result) >= share * np.sort(cosines)[:, -5:].sum() - 1e-9
    )


def make_synthetic_channels(spark, count):
    """Return videos with synthetic titles and the exact channel cosine similarity matrix."""
    rng = np.random.default_rng(count)
    counts = rng.integers(1, 4, (count, 120)) * (
        rng.random((count, 120)) < 2 / np.arange(4, 124)
    )
    rows = [
        (
            str(channel),
            " ".join(f"w{word}" for word in np.flatnonzero(word_counts > title_index)),
        )
        for channel, word_counts in enumerate(counts)
        for title_index in range(3)
    ]
    tfidf = counts * np.log(
        counts.any(axis=1).sum() / (counts > 0).sum(axis=0).clip(min=1)
    )
    normalized = tfidf / np.linalg.norm(tfidf, axis=1, keepdims=True).clip(min=1e-9)
    return make_df(
        spark, rows, "channelid string, title string"
    ), normalized @ normalized.T * (1 - np.eye(count))


@pytest.mark.parametrize("tile_words, quality", [(1 << 19, 1.0), (8000, 0.92)])
def test_expanded_search_does_not_materialize_pairs(
    spark, monkeypatch, tile_words, quality
):
    pair_counts = []
    original_score = similarity._score

    def score_spy(pairs, weights):
        pair_counts.append(pairs.count())
        assert sum(pair_counts) <= 400
        return original_score(pairs, weights)

    monkeypatch.setattr(similarity, "_score", score_spy)
    monkeypatch.setattr(similarity, "TILE_WORDS", tile_words, raising=False)
    videos, cosines = make_synthetic_channels(spark, 400)
    result = collect_tuples(
        similarity.similar_channels(videos, quality=quality, reach=1)
    )
    for channel, neighbour, score in result:
        assert 0 < score == pytest.approx(cosines[int(channel), int(neighbour)])
    assert len({row[:2] for row in result}) == len(result)
    assert max(Counter(row[0] for row in result).values()) <= 5
    assert (
        sum(row[2] for row in result) >= quality * np.sort(cosines)[:, -5:].sum() - 1e-9
    )


def test_effects_match_direct_least_squares_fit(spark, export):
    videos = (
        table(export)
        .dropna(subset=["channelid", "publishdate"])
        .query("viewcount >= 0")
    )
    design = pd.get_dummies(videos[["channelid", "month"]]).to_numpy(float)
    fitted = design @ np.linalg.lstsq(design, np.log1p(videos.viewcount), rcond=1e-9)[0]
    cells = videos.assign(views=np.exp(fitted)).groupby(["channelid", "month"]).views
    expected = [(*cell, len(values), float(values.iloc[0])) for cell, values in cells]

    result = estimates.channel_month_effects(spark, export)
    assert_same_rows(result.drop("channel_effect", "month_effect"), expected)
    assert abs(result.agg(F.sum(col("videos") * col("month_effect"))).first()[0]) < 1e-6


def test_effects_fit_exactly_when_channels_share_no_months(spark):
    cells = [
        ("a", 1, 9),
        ("a", 2, 99),
        ("b", 3, 0),
        ("c", 4, 4),
        ("c", 5, 49),
        ("d", 5, 999),
    ]
    rows = [
        (name, "v", None, datetime(2024, month, 1), count)
        for name, month, count in cells
    ]
    result = effects.channel_month_effects(make_df(spark, rows, VIDEOS.schema))
    assert_same_rows(
        result.select("typical_views"), [(count + 1.0,) for *_, count in cells]
    )


def test_sigma_clipping_converges_immediately_on_constant_counts(spark):
    constant_df = make_df(
        spark, [("c", "v", None, None, 123_456_789)] * 7, VIDEOS.schema
    )
    assert_same_rows(
        outliers.sigma_clipped_threshold(constant_df), [(1, 7, 123_456_789.0, 0)]
    )
    assert collect_tuples(outliers.sigma_clipped_threshold(constant_df.limit(1))) == []


def test_view_predictions_beat_global_and_channel_mean_baselines(spark, large_export):
    videos = (
        table(large_export)
        .dropna(subset=["channelid", "videoid"])
        .query("viewcount >= 0")
    )
    training = videos[videos.publishdate < str(CUTOFF)]
    global_mean = np.log1p(training.viewcount).mean()
    channel_means = np.log1p(training.viewcount).groupby(training.channelid).mean()

    scored = (
        estimates.predict_video_views(spark, large_export)
        .toPandas()
        .query("viewcount >= 0")
    )
    actual = np.log1p(scored.viewcount)
    error = rmse(actual - scored.predicted_log_views)
    assert error <= 0.75 * rmse(actual - global_mean)
    assert error <= 0.95 * rmse(
        actual - scored.channelid.map(channel_means).fillna(global_mean)
    )


def test_outlier_predictions_meet_auc_threshold(spark, large_export):
    scored = estimates.predict_outlier_videos(spark, large_export).toPandas()
    positives = scored.is_outlier.sum()
    u_stat = (
        scored.probability.rank()[scored.is_outlier].sum()
        - positives * (positives + 1) / 2
    )
    assert positives >= 50 and scored.probability.between(0, 1).all()
    assert u_stat / (positives * (len(scored) - positives)) >= 0.85


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("predict", [views.predict_views, views.predict_outliers])
def test_holdout_view_counts_do_not_leak_into_predictions(spark, odd_export, predict):
    videos = Export(spark, odd_export).read("video_details").dropna(subset="viewcount")
    is_holdout = col("publishdate") >= start_of_day(CUTOFF)
    modified = videos.withColumn(
        "viewcount", when(is_holdout, 42).otherwise(col("viewcount"))
    )
    original_preds, modified_preds = (
        collect_tuples(predict(df, CUTOFF).drop("viewcount", "is_outlier"))
        for df in (videos, modified)
    )
    assert (
        len(original_preds)
        == videos.where(is_holdout).dropna(subset=["channelid", "videoid"]).count()
    )
    assert all(math.isfinite(row[-1]) for row in original_preds)
    assert_same_rows(original_preds, modified_preds)


def test_predictions_with_zero_or_one_training_row(spark):
    holdout_row = ("new", "v", None, datetime(2024, 6, 1), 3)
    train_row = ("c", "v", "t", datetime(2024, 1, 1), 9)
    holdout_df, combined_df = (
        make_df(spark, rows, VIDEOS.schema)
        for rows in ([holdout_row], [holdout_row, train_row])
    )
    assert collect_tuples(views.predict_views(holdout_df, CUTOFF)) == [
        ("new", "v", 3, 0.0)
    ]
    assert_same_rows(
        views.predict_views(combined_df, CUTOFF), [("new", "v", 3, math.log(10))]
    )
    assert collect_tuples(views.predict_outliers(combined_df, CUTOFF)) == []


def test_forecast_beats_historical_mean_baseline(spark, medium_export):
    counts = (
        table(medium_export)
        .groupby(["channelid", "month"])
        .size()
        .unstack(fill_value=0)
    )
    historical_mean = counts.loc[:, date(2023, 8, 1) : date(2024, 4, 1)].mean(axis=1)
    result = estimates.forecast_channel_uploads(spark, medium_export).toPandas()
    assert len(result) == 3 * (historical_mean > 0).sum()
    assert list(result.actual) == [
        counts.at[cell] for cell in zip(result.channelid, result.month)
    ]
    baseline = rmse(result.actual - result.channelid.map(historical_mean))
    assert rmse(result.actual - result.forecast) <= 0.9 * baseline


def test_future_uploads_do_not_leak_into_forecast(spark, odd_export):
    videos = Export(spark, odd_export).read("video_details")
    cutoff = date(2024, 5, 1)
    history = videos.where(col("publishdate") < start_of_day(cutoff))
    forecasts = [
        uploads.forecast_uploads(df, cutoff).drop("actual") for df in (videos, history)
    ]
    assert_same_rows(*forecasts)


def test_segments_have_low_inertia_and_match_nearest_centroid(spark, medium_export):
    result = estimates.segment_channels(spark, medium_export).toPandas()
    features = result[list(segments.FEATURES)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(result.segment).mean()
    distances = np.square(scaled.to_numpy()[:, None] - centroids.to_numpy()).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    inertia = distances[result.index, result.segment].sum()
    assert inertia <= 0.35 * np.square(scaled.to_numpy()).sum()
    assert (distances.argmin(axis=1) == result.segment).mean() >= 0.97


def test_identical_channels_get_same_segment(spark):
    rows = [(channel, None, None, datetime(2024, 1, 1), 6) for channel in "abc"]
    invalid_rows = [("a", "v", "t", None, 1), ("a", "v", "t", datetime(2024, 2, 1), -1)]
    result = segments.segment_channels(
        make_df(spark, rows * 2 + invalid_rows, VIDEOS.schema)
    )
    assert_same_rows(
        result, [(channel, math.log(3), math.log(7), 1, 0) for channel in "abc"]
    )


@pytest.mark.parametrize("seed", [0, 1])
def test_recovers_synthetic_topics(spark, seed):
    rng = random.Random(0)
    topic_words = {name: [f"{name}{index}" for index in range(12)] for name in "abcde"}
    rows = [
        (
            f"{name}-channel-{index % 12}",
            "v",
            f"The {' '.join(rng.sample(vocabulary, 3))} {index}",
            datetime(2024, 1, 1) + timedelta(days=index % 60),
            2,
        )
        for name, vocabulary in topic_words.items()
        for index in range(200)
    ]
    untitled = (None, None, None, datetime(2024, 1, 1), None)
    undated = ("c", "v", "a1", None, 5)
    result = topics.title_topics(
        make_df(spark, [*rows, untitled, undated], VIDEOS.schema), seed=seed
    )

    totals = collect_tuples(
        result.groupBy("leading_words").agg(F.sum("uploads"), F.sum("views"))
    )
    actual = [
        (label and "".join({word[0] for word in label.split()}), *rest)
        for label, *rest in totals
    ]
    assert_same_rows(
        actual, [(None, 1, 0), *[(name, 200, 400) for name in topic_words]]
    )


def test_finds_rare_word_topic_among_25000_more_frequent_words(spark):
    words = [f"common{index}" for index in range(25_000)]
    common_docs = [
        (f"c{offset}-{copy}", words[offset : offset + 5000])
        for offset in range(0, 25_000, 5000)
        for copy in range(4)
    ]
    rare_docs = [
        (f"rare{copy}", [f"rare{index}" for index in range(300)]) for copy in range(3)
    ]
    rows = [
        (channel, "v", " ".join(tokens), datetime(2024, 1, 1), 1)
        for channel, tokens in common_docs + rare_docs
    ]
    result = topics.title_topics(make_df(spark, rows, VIDEOS.schema)).collect()
    assert sorted((row.leading_words[:4], row.uploads) for row in result) == [
        ("comm", 4)
    ] * 5 + [("rare", 3)]


def test_more_hash_buckets_reduce_model_error(spark):
    rng = random.Random(0)
    start = datetime(2024, 1, 1)
    samples = [
        (rng.randrange(50), rng.randrange(40), rng.randrange(2000)) for _ in range(4000)
    ]
    rows = [
        (
            f"c{channel}",
            "v",
            f"w{word}",
            start + timedelta(hours=hours),
            channel + 9000 * (word % 2),
        )
        for channel, word, hours in samples
    ]
    videos = make_df(spark, rows, VIDEOS.schema)
    small_model, large_model = (
        views.ViewModel.fit(videos, buckets) for buckets in (4, 1 << 14)
    )
    assert large_model.typical_error < small_model.typical_error / 3
