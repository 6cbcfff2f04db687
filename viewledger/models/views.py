"""Predict a video's views and outlier probability from features available at upload time."""

import logging
import math
from dataclasses import dataclass
from datetime import date

from pyspark.ml.feature import HashingTF, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    col,
    concat,
    exp,
    greatest,
    hour,
    least,
    lit,
    log1p,
    months_between,
    weekday,
    zeroifnull,
)

from viewledger.analytics.reports import outlier_threshold
from viewledger.functions.nulls import all_not_null
from viewledger.functions.text import distinct_words
from viewledger.functions.times import start_of_day, start_of_month
from viewledger.operators.joins import lookup_join
from viewledger.session import materialize, release, repartition_if_small

log = logging.getLogger(__name__)

# Default number of sparse hashed word features. A few buckets per distinct word is enough.
WORD_BUCKETS = 1 << 16
_RECENT_MONTHS = 12
# Prior strengths: channel and feature effects shrink toward zero as if by this many average videos.
_CHANNEL_PRIOR = 1.0
_FEATURE_PRIOR = 20.0
# Training stops when the relative change in loss is below this tolerance, after about 30
# iterations. If the solver stalls on degenerate data, it stops at the limit with a warning.
_TOLERANCE = 1e-3
_MAX_ITERATIONS = 100
# With this scale factor the logistic function is within 0.01 of the normal CDF.
_PROBIT_TO_LOGIT_SCALE = 1.702


@dataclass(frozen=True)
class ViewModel:
    """A ridge regression of ln(1 + views) on channel history, title words and publish time.

    `typical_error` is the root mean squared error on the training rows.
    """

    channel_records: DataFrame
    last_month: date
    word_buckets: int
    regression: LinearRegressionModel
    typical_error: float

    @classmethod
    def fit(
        cls, videos: DataFrame, word_buckets: int = WORD_BUCKETS
    ) -> "ViewModel | None":
        """Train on videos with a publish date and `viewcount >= 0`; return None if none qualify."""
        valid_df = videos.filter(all_not_null("publishdate")).filter(
            col("viewcount") >= 0
        )
        labeled_df = valid_df.withColumn("label", log1p("viewcount"))
        count, mean, last_month = labeled_df.agg(
            F.count("*"), avg("label"), F.max(start_of_month("publishdate"))
        ).first()
        if not count:
            return None
        residual = col("label") - mean
        stats_df = materialize(
            labeled_df.groupBy("channelid").agg(
                F.count("*").alias("record_videos"),
                F.sum(residual).alias("record_excess"),
            )
        )
        # Use leave-one-out channel statistics to avoid target leakage.
        features_df = _with_features(
            labeled_df, stats_df, last_month, word_buckets, 1, residual
        )
        train_df = materialize(features_df.select("features", "label"))
        estimator = LinearRegression(
            regParam=_FEATURE_PRIOR / count,
            standardization=False,
            solver="l-bfgs",
            tol=_TOLERANCE,
            maxIter=_MAX_ITERATIONS,
        )
        regression = estimator.fit(train_df)
        if regression.summary.totalIterations >= _MAX_ITERATIONS:
            log.warning("the view model has not converged in %d steps", _MAX_ITERATIONS)
        rmse = regression.summary.rootMeanSquaredError
        release(train_df)
        return cls(stats_df, last_month, word_buckets, regression, rmse)

    def predict(self, videos: DataFrame) -> DataFrame:
        """Add a `prediction` column using only `channelid`, `title` and `publishdate`."""
        features_df = _with_features(
            videos, self.channel_records, self.last_month, self.word_buckets
        )
        return self.regression.transform(features_df).select(
            *videos.columns, "prediction"
        )


def predict_views(
    videos: DataFrame, cutoff: date, word_buckets: int = WORD_BUCKETS
) -> DataFrame:
    """Train on videos published before `cutoff` and predict ln(1 + views) for the rest."""
    train_df, test_df = _split_at_cutoff(videos, cutoff)
    predictions_df = _predict(ViewModel.fit(train_df, word_buckets), test_df)
    return predictions_df.select(
        "channelid",
        "videoid",
        "viewcount",
        col("prediction").alias("predicted_log_views"),
    )


def predict_outliers(
    videos: DataFrame,
    cutoff: date,
    sigmas: float = 2.0,
    word_buckets: int = WORD_BUCKETS,
) -> DataFrame:
    """Estimate the outlier probability of each video published on or after `cutoff`.

    The outlier threshold is computed from the earlier videos. Outliers are too rare to train on
    directly, so the probability of exceeding it is derived from the view model, assuming normally
    distributed residuals. `is_outlier` holds the actual outcome.
    """
    train_df, test_df = _split_at_cutoff(
        videos.filter(all_not_null("viewcount")), cutoff
    )
    threshold = train_df.agg(outlier_threshold(sigmas)).first()[0]
    if threshold is None:
        test_df, threshold = test_df.limit(0), 0.0
    model = ViewModel.fit(train_df, word_buckets)
    rmse = (model and model.typical_error) or 1.0
    z_score = (col("prediction") - math.log1p(max(threshold, 0.0))) / rmse
    return _predict(model, test_df).select(
        "channelid",
        "videoid",
        (col("viewcount") > threshold).alias("is_outlier"),
        (1 / (1 + exp(-_PROBIT_TO_LOGIT_SCALE * z_score))).alias("probability"),
    )


def _split_at_cutoff(videos: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    valid_df = videos.filter(all_not_null("channelid", "videoid", "publishdate"))
    is_before_cutoff = col("publishdate") < start_of_day(cutoff)
    return valid_df.filter(is_before_cutoff), valid_df.filter(~is_before_cutoff)


def _predict(model: ViewModel | None, videos: DataFrame) -> DataFrame:
    return model.predict(videos) if model else videos.withColumn("prediction", lit(0.0))


def _with_features(
    videos: DataFrame,
    stats_df: DataFrame,
    last_month: date,
    word_buckets: int,
    held_out_count: int = 0,
    held_out_residual: Column | float = 0.0,
) -> DataFrame:
    """Add the `features` vector. Months after the training period are clamped to `last_month`."""
    age = greatest(
        months_between(lit(last_month), start_of_month("publishdate")), lit(0)
    )
    video_count = col("record_videos") - held_out_count
    channel_effect = (col("record_excess") - held_out_residual) / (
        video_count + _CHANNEL_PRIOR
    )
    time_features = [
        (hour("publishdate"), 24),
        (weekday("publishdate"), 7),
        (least(age.cast("int"), lit(_RECENT_MONTHS)), _RECENT_MONTHS + 1),
    ]
    context = concat(
        array(zeroifnull(channel_effect)), *[_one_hot(*spec) for spec in time_features]
    )
    input_df = lookup_join(
        repartition_if_small(videos), stats_df, ["channelid"], "left"
    ).select(
        *videos.columns,
        array_to_vector(context).alias("context"),
        distinct_words("title").alias("words"),
    )
    hashing_tf = HashingTF(
        inputCol="words", outputCol="hashed", numFeatures=word_buckets
    )
    assembler = VectorAssembler(inputCols=["context", "hashed"], outputCol="features")
    size_hint = VectorSizeHint(
        inputCol="context", size=1 + sum(size for _, size in time_features)
    )
    return assembler.transform(hashing_tf.transform(size_hint.transform(input_df)))


def _one_hot(index: Column, size: int) -> Column:
    zeros_before, zeros_after = (
        array_repeat(lit(0.0), n) for n in (index, size - 1 - index)
    )
    return concat(zeros_before, array(lit(1.0)), zeros_after)
