"""Generate a small export of edge-case rows. All data, including malformed bodies, is synthetic.

Values are sampled from small pools, so IDs, counts and timestamps collide frequently. The data is
skewed: one channel and one video each account for about a third of the rows.
"""

import json
import random
from datetime import datetime, timedelta

from tests.support import api_error

CHANNELS = ["c1"] * 4 + ["c2", "C2", "c3", "c4", "c5", "c6", "c" * 51]
VIDEOS = ["v0"] * 20 + [f"v{number}" for number in range(1, 40)] + ["V1", "", "v" * 51]
HANDLES = ["a", "a", "A", "@a", "a ", "b", "c", "d", "e", "Alpha", ""]
NAMES = [
    "Alpha",
    "alpha",
    "Alpha ",
    'Beta, "B"',
    "Ωmega",
    "Ａ",
    "\U0001f3ac",
    "",
    "n" * 256,
]
TITLES = [
    "Plain words 12",
    "plain WORDS words",
    "Tom &amp; Jo&#39;s &amp;amp; &copy &unknown; &",
    ' spaced, "quoted" \\ ',
    "two\nlines\tand a tab",
    "Привет мир ñandú",
    "Ａ wide",
    "\U0001f525" * 1000,
    "t" * 1001,
    "",
]
COUNTS = [0, 0, 0, 1, 7, 7, 100, 2500, 90_001, 5_000_000_000, -3]
COUNT_TEXTS = [
    "0",
    "7",
    "7",
    " 12 ",
    "+5",
    "-3",
    "5000000000",
    "12.5",
    "1,200",
    "",
    "9" * 20,
]
TIMES = [
    *[datetime(2023 + month // 12, month % 12 + 1, 15, 12) for month in range(6, 20)],
    datetime(2023, 8, 10, 23, 59, 59),
    datetime(2023, 8, 11),
    datetime(2024, 2, 29, 23, 59, 59, 999_999),
    datetime(2024, 3, 1),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 8, 10),
    datetime(2024, 8, 10, 0, 0, 1),
    datetime(2024, 8, 11),
]
TIME_TEXTS = [
    *[f"2024-0{month}-15T12:00:00Z" for month in range(1, 7)],
    "2023-08-11T00:00:00Z",
    "2023-08-11T03:00:00+08:00",
    "2024-01-01T03:00:00+08:00",
    "2023-12-31T19:00:00.000Z",
    "2024-03-10T02:30:00Z",
    "2024-08-10T23:59:59.999999Z",
    "2024-08-10T20:30:00-03:30",
    "2024-02-30T00:00:00Z",
    "2024-01-01T00:00:00",
    "",
]
TOKENS = [None, None, "", "t1", "t1", "t2"]
FAILURES = [
    *[(403, json.dumps(api_error("quotaExceeded")))] * 4,
    (200, json.dumps(api_error("backendError"))),
    (400, '{"error": {"errors": []}}'),
    (500, '{"items": []}'),
    (502, "<html>Bad gateway</html>"),
    (200, '{"items": [{"id": '),
    (200, "{} trailing"),
    (200, "[]"),
    (200, ""),
    (None, None),
]


def generate_edge_case_tables(seed):
    """Return generated rows for every dataset, keyed by dataset name."""
    sampler = _RandomSampler(seed)
    return {
        "channel_handles": sampler.rows(30, HANDLES),
        "api_responses": _CrawlGenerator(sampler).responses(),
        "staged_channel_ids": sampler.rows(16, HANDLES, CHANNELS),
        "staged_channels": [
            (3 * index, *row)
            for index, row in enumerate(
                sampler.rows(20, CHANNELS, NAMES, COUNT_TEXTS, COUNT_TEXTS)
            )
        ],
        "staged_videos": sampler.rows(
            120, CHANNELS, VIDEOS + ["s1", "s2"], TITLES, TIMES, COUNTS
        ),
        "staged_popular_videos": sampler.rows(
            120, CHANNELS, VIDEOS, TITLES, COUNT_TEXTS, TIME_TEXTS
        ),
        "channel_details": sampler.rows(10, CHANNELS, NAMES, COUNTS, COUNTS),
        "video_details": sampler.rows(
            300, CHANNELS, VIDEOS[:45], TITLES, TIMES, COUNTS
        ),
        "popular_video_details": sampler.rows(
            60, CHANNELS, VIDEOS, TITLES, COUNTS, TIMES
        ),
    }


class _RandomSampler(random.Random):
    def or_null(self, pool):
        return None if self.random() < 0.1 else self.choice(pool)

    def rows(self, count, *pools):
        """Return `count` random rows plus `count // 4` exact duplicates."""
        rows = [tuple(self.or_null(pool) for pool in pools) for _ in range(count)]
        return rows + self.choices(rows[:3], k=count // 4)

    def items(self, max_items, factory):
        return (
            None
            if self.random() < 0.1
            else [factory() for _ in range(self.randint(0, max_items))]
        )


class _CrawlGenerator:
    def __init__(self, sampler):
        self.draw = sampler
        self.rows = []

    def responses(self):
        sampler = self.draw
        for handle in sampler.choices(HANDLES, k=25):
            hits = sampler.items(
                4, lambda: {"id": {"channelId": sampler.or_null(CHANNELS)}}
            )
            self._send("channel_search", handle, {"items": hits})
        for channel_id in sampler.choices(CHANNELS, k=25):
            self._send(
                "channel_stats",
                channel_id,
                {"items": sampler.items(6, self._channel)},
                channel_id,
            )
        for channel_id in sampler.choices(CHANNELS, k=120):
            self._video_page(channel_id)
        for channel_id in sampler.choices(CHANNELS, k=8):
            self._popular_page(channel_id, may_fail=True)
        for channel_id in sorted(set(CHANNELS)):
            self._popular_page(channel_id, may_fail=False)
        sampler.shuffle(self.rows)
        return self.rows

    def _video_page(self, channel_id):
        hits = self.draw.items(5, self._hit)
        body = {"items": hits, "nextPageToken": self.draw.choice(TOKENS)}
        page_seq = self._send(
            "video_search", channel_id, body, channel_id, token=self.draw.choice(TOKENS)
        )
        for video_id in [hit["id"]["videoId"] for hit in hits or []]:
            for _ in range(
                0 if video_id is None else self.draw.choice([0, 1, 1, 1, 2])
            ):
                stats_body = {"items": self.draw.items(3, self._statistics)}
                self._send(
                    "video_stats", video_id, stats_body, channel_id, parent=page_seq
                )

    def _popular_page(self, channel_id, may_fail):
        hits, stats = (
            self.draw.items(25, factory) for factory in (self._hit, self._statistics)
        )
        page_seq = self._send(
            "popular_search", channel_id, {"items": hits}, channel_id, may_fail=may_fail
        )
        self._send(
            "popular_stats",
            channel_id,
            {"items": stats},
            channel_id,
            page_seq,
            may_fail=may_fail,
        )

    def _send(
        self, kind, key, body, channel_id=None, parent=None, token=None, may_fail=True
    ):
        sampler = self.draw
        failed = may_fail and sampler.random() < 0.3
        status, text = sampler.choice(FAILURES) if failed else (200, json.dumps(body))
        seq = 2 * len(self.rows) + 1
        fetched_at = datetime(2024, 3, 9, 23) + timedelta(
            seconds=150 * sampler.randrange(50)
        )
        self.rows.append(
            (
                seq,
                kind,
                key,
                parent,
                token,
                status,
                text,
                fetched_at,
                sampler.randrange(2),
                channel_id,
            )
        )
        return seq

    def _channel(self):
        stats = {name: self._counter() for name in ("subscriberCount", "videoCount")}
        return {"snippet": {"title": self.draw.or_null(NAMES)}, "statistics": stats}

    def _hit(self):
        snippet = {
            "title": self.draw.or_null(TITLES),
            "publishedAt": self.draw.or_null(TIME_TEXTS),
        }
        return {"id": {"videoId": self.draw.or_null(VIDEOS)}, "snippet": snippet}

    def _statistics(self):
        return {
            "id": self.draw.or_null(VIDEOS),
            "snippet": {"publishedAt": self.draw.or_null(TIME_TEXTS)},
            "statistics": {"viewCount": self._counter()},
        }

    def _counter(self):
        return self.draw.or_null([*COUNT_TEXTS, 42, 12.5])
