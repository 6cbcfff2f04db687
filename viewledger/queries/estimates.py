"""Sketches, statistical fits and ML models, tested against error bounds rather than SQL."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from viewledger.analytics import similarity, sketches
from viewledger.models import effects, segments, topics, uploads, views
from viewledger.plans import summaries
from viewledger.queries.workspace import Workspace
from viewledger.sources.exports import Export

_SCORED_FROM = date(2024, 6, 1)
_FORECAST_FROM = date(2024, 5, 1)


def approx_view_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of view counts per channel.

    All sketches are built in one pass; the row with a null id aggregates all channels.
    """
    return sketches.view_quantiles(_read_videos(spark, data_dir))


def approx_monthly_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly sketches and use them to estimate distinct video and channel counts."""
    workspace = Workspace(spark, data_dir)
    summaries.store_monthly_summaries(
        workspace.export.read("staged_videos"), workspace.path("months")
    )
    return summaries.estimate_distinct(spark, workspace.path("months"))


def approx_frequent_title_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the words that make up at least 0.5% of each month's title words.

    A fixed-size sketch avoids counting the whole vocabulary.
    """
    return sketches.frequent_words(_read_videos(spark, data_dir))


def approx_unseen_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a Bloom filter of collected video ids and use it to find new staged videos."""
    workspace = Workspace(spark, data_dir)
    summaries.store_collected_ids(
        workspace.export.read("video_details"), workspace.path("collected")
    )
    batch_df = workspace.export.read("staged_videos")
    return summaries.screen_for_new_videos(batch_df, workspace.path("collected"))


def similar_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each channel, find up to five channels with the most similar video titles.

    The cosine similarities are exact, but the nearest-neighbor search is approximate.
    """
    return similarity.similar_channels(_read_videos(spark, data_dir))


def channel_month_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separate channel effects from publish-month effects, so channels can be compared fairly."""
    return effects.channel_month_effects(_read_videos(spark, data_dir))


def predict_video_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict views for videos published from June 2024 onward, training on earlier videos."""
    return views.predict_views(_read_videos(spark, data_dir), _SCORED_FROM)


def predict_outlier_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the upload-time outlier probability of videos published from June 2024 onward."""
    return views.predict_outliers(_read_videos(spark, data_dir), _SCORED_FROM)


def forecast_channel_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each channel's uploads for May to July 2024, alongside the actual counts."""
    return uploads.forecast_uploads(_read_videos(spark, data_dir), _FORECAST_FROM)


def segment_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster channels into five segments for peer comparison.

    Uses k-means on upload volume, typical views and active months.
    """
    return segments.segment_channels(_read_videos(spark, data_dir))


def title_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify video topics and report each topic's monthly performance.

    Topics are learned from the titles and labeled with their most distinctive terms.
    """
    return topics.title_topics(_read_videos(spark, data_dir))


def _read_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    return Export(spark, data_dir).read("video_details")
