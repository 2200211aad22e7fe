"""Small edge-case feeds for testing. All names, addresses and corrupt lines are synthetic.

Each feed is skewed, with one hot key in about a third of its rows. Timestamps often tie and arrive
out of order, and every column includes nulls and the boundary values of its type.
"""

import random
from collections.abc import Iterator
from datetime import datetime, timedelta, timezone
from pathlib import Path

from eventweir.sources import feeds
from tests.support import write_feed

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

# Shortly before midnight in the shop's time zone, so that the rows span two local dates.
START_S = 1_741_017_540

LONG_MAX = 2**63 - 1
EDGE_CASE_SECONDS = [
    None,
    -1,
    0,
    0,
    1,
    10**10 - 1,
    10**10,
    START_S * 1000,
    LONG_MAX,
    -LONG_MAX,
]
EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    " ",
    "hot ",
    "HOT",
    'a"b',
    "a,b",
    "a\nb",
    "a\r\nb",
    "é",
    "e\u0301",
]
EDGE_CASE_TEXTS += [
    "🌡",
    "\uffff",
    "#1",
    "\\N",
    "_a__7_",
    "__",
    "x" * 20,
    "x" * 21,
    "🌡" * 20,
]
EDGE_CASE_DOUBLES = [
    None,
    float("nan"),
    float("inf"),
    float("-inf"),
    0.0,
    -0.0,
    1e-7,
    1e30,
    1000.0,
]
EDGE_CASE_DOUBLES += [999.994, 999.995, -999.995, 1.005, 2.675, 30.0]
EDGE_CASE_IDS = [None, 0, -1, LONG_MAX, -LONG_MAX - 1]
EDGE_CASE_TIME_STRINGS = [None, "", "n/a", "2025-02-30 10:00:00", "2025-03-03 24:00:00"]
EDGE_CASE_TIME_STRINGS += [
    "2025-03-03 10:00:60",
    "2025-3-3 10:00:00",
    "2025-03-03T10:00:00",
]
EDGE_CASE_TIME_STRINGS += [
    "2025-03-03 10:00:00\n",
    "2025-03-03 10:00:00.",
    "2025-03-03 10:00:00.1234567",
]
EDGE_CASE_TIME_STRINGS += [
    "1969-12-31 23:59:59",
    "1970-01-01 00:00:00",
    "2285-12-31 23:59:59.999999",
]
EDGE_CASE_TIME_STRINGS += ["2286-01-01 00:00:00", "2025-03-09 02:30:00"]


class FeedRowGenerator(random.Random):
    """Generates random rows for each feed, excluding the sequence number column."""

    def either(self, default, edge_cases, probability=0.06):
        return self.choice(edge_cases) if self.random() < probability else default

    def name(self, num_other_keys=12):
        key = "hot" if self.random() < 0.38 else f"k{self.randrange(num_other_keys)}"
        return self.either(key, EDGE_CASE_TEXTS, 0.15)

    def number(self, num_other_keys=12):
        return self.either(
            7 if self.random() < 0.38 else 10 + self.randrange(num_other_keys),
            EDGE_CASE_IDS,
        )

    def clock(self, num_rows: int, span_s: int) -> Iterator[int]:
        for index in range(num_rows):
            delay_s = self.choice(
                [0, 0, 0, 0, 0, 1, 2, 4, 12, span_s // 20, span_s // 3]
            )
            yield START_S + index * span_s // num_rows - delay_s

    def seconds(self, num_rows: int, span_s: int) -> Iterator[int | None]:
        return (
            self.either(epoch_s, EDGE_CASE_SECONDS)
            for epoch_s in self.clock(num_rows, span_s)
        )

    def time_text(self, epoch_s: int) -> str | None:
        fraction = self.choice(["", "", "", ".0", ".5", ".000001"])
        return self.either(
            f"{from_epoch_seconds(epoch_s):%Y-%m-%d %H:%M:%S}{fraction}",
            EDGE_CASE_TIME_STRINGS,
            0.1,
        )

    def arrival(self, epoch_s: int) -> datetime:
        return self.either(
            from_epoch_seconds(epoch_s + self.random()),
            [EPOCH, from_epoch_seconds(-7.5)],
            0.02,
        )

    def user_behavior(self):
        for ts_s in self.seconds(900, 4 * 3600):
            action = self.either(
                self.choice(["pv"] * 5 + ["cart", "buy"]), [None, "PV", "pv ", ""]
            )
            yield self.number(3), self.number(), self.number(2), action, ts_s

    def access_log(self):
        edge_case_urls = ["/a.js", "/a.JS", "/a.js?v=1", "/a.js\n", "/a.html", "/js"]
        edge_case_urls += ["/é", "/🌡", "/\uffff", ""]
        edge_case_times = [
            "30/02/2025:10:00:00",
            "4/03/2025:10:00:00",
            "04/03/2025:10:00:60",
            "",
        ]
        edge_case_times += [
            "01/01/1970:00:00:00",
            "31/12/1969:23:59:59",
            "01/01/2286:00:00:00",
        ]
        for epoch_s in self.clock(600, 2400):
            timestamp = self.either(
                f"{from_epoch_seconds(epoch_s):%d/%m/%Y:%H:%M:%S}", edge_case_times
            )
            method = self.either("GET", ["POST", "get", ""], 0.15)
            url = self.either(f"/{self.number(5)}", edge_case_urls, 0.2)
            line = f"{self.number()} {self.choice(['-', '', 'u1'])} - {timestamp} +0100 {method} {url}"
            malformed_lines = [
                None,
                "",
                line[:30],
                f" {line}",
                f"{line} 200 ",
                line.replace(" ", "\t"),
            ]
            yield (self.either(line, malformed_lines),)

    def topic_messages(self):
        edge_case_fields = [
            "",
            " 1",
            "+5",
            "-0",
            "1.5",
            "١",
            "9" * 19,
            "NaN",
            "1e999",
            "2.5E-1",
            "1.",
            "3\n",
        ]
        for epoch_s in self.clock(700, 2 * 3600):
            ts_s = self.either(epoch_s, EDGE_CASE_SECONDS)
            topic, record = self.choice(
                [
                    (
                        "hotitems",
                        [
                            self.number(),
                            self.number(),
                            3,
                            self.either("pv", [""]),
                            ts_s,
                        ],
                    ),
                    ("sensor", [self.name(), ts_s, self.randrange(-50, 400) / 10]),
                ]
            )
            payload = ",".join(
                str(self.either(value, edge_case_fields, 0.04)) for value in record
            )
            payload = self.either(payload, [None, "", f"{payload},more", payload[:5]])
            yield self.either(topic, ["heartbeat"]), payload, self.arrival(epoch_s)

    def ad_clicks(self):
        for ts_s in self.seconds(700, 30 * 3600):
            yield self.name(3), self.name(1), self.name(3), self.name(), ts_s

    def market_actions(self):
        for epoch_s in self.clock(500, 2 * 3600):
            action = self.choice(["view", "view", "uninstall", "UNINSTALL", None])
            edge_case_millis = [None, -1, 0, 10**13 - 1, 10**13, LONG_MAX]
            ts_ms = self.either(
                epoch_s * 1000 + self.choice([0, 1, 999]), edge_case_millis
            )
            yield "device", action, self.choice(["store", "store", None]), ts_ms

    def login_log(self):
        for ts_s in self.seconds(700, 150):
            outcome = self.either(
                self.choice(["fail"] * 3 + ["success"]), [None, "locked", "FAIL"]
            )
            yield self.name(40), self.either(
                f"k{self.randrange(2500)}", EDGE_CASE_TEXTS
            ), outcome, ts_s

    def order_log(self):
        for span_s in (60, 9000):
            for ts_s in self.seconds(350, span_s):
                event_type = self.either(
                    self.choice(["create", "pay"]), [None, "modify", "PAY"]
                )
                yield self.number(40), event_type, self.name(), ts_s

    def receipt_log(self):
        for span_s in (60, 9000):
            for ts_s in self.seconds(175, span_s):
                yield self.name(), self.name(2), ts_s

    def user_clicks(self):
        for epoch_s in self.clock(500, 5000):
            yield self.name(4), self.name(), self.time_text(
                epoch_s // 10 * 10
            ), self.arrival(epoch_s)

    def shop_listings(self):
        for epoch_s in self.clock(500, 5000):
            price = self.either(float(self.randrange(500)), EDGE_CASE_DOUBLES[:6], 0.25)
            yield self.name(), self.name(4), self.time_text(epoch_s // 40 * 40), price

    def sensor_readings(self):
        for index, ts_s in enumerate(self.seconds(900, 500)):
            sensor = self.either(self.name(5), ["sensor_1"])
            rising_temperature = index % 120 // 2 + self.choice([0] * 12 + [-10, -1])
            temperature = self.either(float(rising_temperature), EDGE_CASE_DOUBLES)
            yield sensor, ts_s, temperature, self.arrival(START_S + index // 2)

    def residents(self):
        for index in range(600):
            age = self.either(
                90 - index // 5 + self.randrange(9), [None, -1, 2**31 - 1], 0.02
            )
            yield self.name(4), age, self.name(100)

    def documents(self):
        for _ in range(500):
            words = [self.name() or "" for _ in range(self.randrange(30))]
            text = "".join(
                word + self.either(" ", ["\n", "\r", "\t", "  "]) for word in words
            )
            yield (self.either(text, [None, ""]),)


def from_epoch_seconds(epoch_s: float) -> datetime:
    return EPOCH + timedelta(seconds=epoch_s)


def write_edge_case_feeds(output_dir: Path, seed: int = 1) -> None:
    """Write all feeds to ``output_dir``, shuffled so that row order differs from arrival order."""
    for feed in feeds.ALL_FEEDS:
        generator = FeedRowGenerator(f"{feed.name} {seed}")
        records = getattr(generator, feed.name)()
        rows = [(3 * index - 100, *record) for index, record in enumerate(records)]
        if feed == feeds.TOPIC_MESSAGES:
            rows += generator.sample(rows, 60)
        generator.shuffle(rows)
        write_feed(feed, output_dir / f"{feed.name}.parquet", rows)
