"""Partition landed responses by kind in one pass, so each step reads only the kinds it needs."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from viewledger.crawl.health import PROBED, is_in_probe_sample
from viewledger.crawl.responses import KINDS
from viewledger.schemas import RESPONSES
from viewledger.session import default_settings, get_shared_folder, repartition_if_small
from viewledger.sources.folders import ScratchFolder
from viewledger.sources.landing import Landing

_REQUIRED_COLUMNS = ("seq", "kind", "request_key", "parent_seq", "http_status", "body")
# One concurrent writer per output partition avoids sorting response bodies before the write.
_WRITE_UNSORTED = {
    "spark.sql.maxConcurrentOutputFileWriters": str(2 * (len(KINDS) + 1))
}
# On JSON, zstd level 1 is nearly as fast as Snappy and produces much smaller files.
_COMPRESSION = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}


@contextmanager
def split_by_kind(spark: SparkSession, responses: Landing) -> Iterator[Landing]:
    """Yield the responses partitioned by kind in a scratch folder that is removed on exit.

    Partition pruning lets each extraction read only its own kinds, and the health check only the
    files it probes. Columns that no step needs are read as null. Responses that are already
    partitioned by kind are used in place.
    """
    responses_df = responses.read(spark, RESPONSES)
    if _is_partitioned_by_kind(responses_df):
        yield responses
        return

    # Each file holds part of one input split. By default Spark would pack several into one task,
    # which would then have more rows to sort than it would when scanning the original files.
    split_size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    one_file_per_task = {"spark.sql.files.openCostInBytes": split_size}
    scratch_folder = ScratchFolder(spark, get_shared_folder(spark))
    partitioned = Landing(f"{scratch_folder.path}/responses")
    try:
        _write_by_kind(responses_df, partitioned.path)
        with default_settings(spark, one_file_per_task):
            yield partitioned
    finally:
        scratch_folder.remove()


def _is_partitioned_by_kind(df: DataFrame) -> bool:
    files = df._jdf.inputFiles()
    return len(files) > 0 and "/kind=" in files[0]


def _write_by_kind(df: DataFrame, path: str) -> None:
    """Write responses as Parquet, partitioned by kind and the probe sample flag.

    Rows of unknown kind are dropped, except for malformed records, which go to the null-kind
    partition so the health check can count them.
    """
    is_known_kind = col("kind").isin(*KINDS)
    filtered_df = repartition_if_small(df.filter(is_known_kind | isnull("seq"))).select(
        *_REQUIRED_COLUMNS
    )
    output_df = filtered_df.withColumns(
        {"kind": when(is_known_kind, col("kind")), PROBED: is_in_probe_sample()}
    )
    with default_settings(df.sparkSession, _WRITE_UNSORTED):
        output_df.write.options(**_COMPRESSION).parquet(
            path, partitionBy=["kind", PROBED]
        )
