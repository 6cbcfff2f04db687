"""Schemas for all landing, staging and warehouse datasets.

All columns are nullable and all timestamps are timezone-naive UTC. Keys are documented, not
enforced: every table allows duplicate IDs and videos that reference unknown channels.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_INT = IntegerType()
_BIGINT = LongType()
_TIME = TimestampNTZType()


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


HANDLES = _build_schema(handle=_TEXT)

RESPONSES = _build_schema(
    seq=_BIGINT,
    kind=_TEXT,
    request_key=_TEXT,
    parent_seq=_BIGINT,
    page_token=_TEXT,
    http_status=_INT,
    body=_TEXT,
    fetched_at=_TIME,
    key_slot=_INT,
    crawl_channel=_TEXT,
)

STAGED_CHANNEL_IDS = _build_schema(handle=_TEXT, channelid=_TEXT)

STAGED_CHANNELS = _build_schema(
    line_no=_BIGINT,
    channelid=_TEXT,
    channelname=_TEXT,
    subscribercount=_TEXT,
    videocount=_TEXT,
)

STAGED_POPULAR_VIDEOS = _build_schema(
    channelid=_TEXT, videoid=_TEXT, title=_TEXT, viewcount=_TEXT, publishdate=_TEXT
)

CHANNEL_HISTORY = _build_schema(
    channelid=_TEXT,
    first_snapshot=_INT,
    last_snapshot=_INT,
    channelname=_TEXT,
    subscribercount=_BIGINT,
    videocount=_BIGINT,
    is_current=BooleanType(),
)

# Map column names to header names for the staged CSV files, in file order.
CHANNEL_ID_HEADER = {"handle": "Handle", "channelid": "Channel ID"}
CHANNEL_HEADER = {
    "channelid": "Channel ID",
    "channelname": "Channel Name",
    "subscribercount": "Subscriber Count",
    "videocount": "Video Count",
}
POPULAR_HEADER = {
    "channelid": "ChannelID",
    "videoid": "VideoID",
    "title": "Title",
    "viewcount": "ViewCount",
    "publishdate": "PublishDate",
}


@dataclass(frozen=True)
class Table:
    """A warehouse table definition.

    `widths` maps each string column to its maximum length in characters, `key` is the documented
    primary key, and `counter` is the column summed for a load's control total.
    """

    name: str
    schema: StructType
    widths: Mapping[str, int]
    key: str
    counter: str

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


CHANNELS = Table(
    name="channel_details",
    schema=_build_schema(
        channelid=_TEXT, channelname=_TEXT, subscribercount=_BIGINT, videocount=_BIGINT
    ),
    widths={"channelid": 50, "channelname": 255},
    key="channelid",
    counter="subscribercount",
)

VIDEOS = Table(
    name="video_details",
    schema=_build_schema(
        channelid=_TEXT,
        videoid=_TEXT,
        title=_TEXT,
        publishdate=_TIME,
        viewcount=_BIGINT,
    ),
    widths={"channelid": 50, "videoid": 50, "title": 1000},
    key="videoid",
    counter="viewcount",
)

POPULAR_VIDEOS = Table(
    name="popular_video_details",
    schema=_build_schema(
        channelid=_TEXT,
        videoid=_TEXT,
        title=_TEXT,
        viewcount=_BIGINT,
        publishdate=_TIME,
    ),
    widths=VIDEOS.widths,
    key="videoid",
    counter="viewcount",
)

WAREHOUSE_TABLES = (CHANNELS, VIDEOS, POPULAR_VIDEOS)
