"""A small synthetic dataset of edge cases: ties, boundary values, nulls, duplicates and malformed payloads."""

from __future__ import annotations

import random
from datetime import timedelta

from pyspark.sql import SparkSession

from tests.support import at, make_message, sample_dir
from weirhouse.frames import create_small_df
from weirhouse.weather.dataset import SCHEMAS, load

PLACES = ["Varnowick"] * 5 + [
    " varnowick",
    "port+ÄLBY",
    "Port Älby",
    "sur-vik",
    "",
    " + ",
    None,
]
NUMBERS = [
    "9",
    "15",
    "16",
    "24",
    "25",
    "100",
    "-5.5",
    " 7 ",
    "N/A",
    "",
    "12345678901",
    None,
]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"{}",
    b'{"data": "7"}',
    b'{"data": {"location": "cut',
    b"plain text",
    b"bin\xff\x02",
]
TOPICS = [
    "sky_north_test_v2",
    "sky_north_test_v2",
    "sky_south_test_v2",
    "sky_coast_test_v2",
]
HEADERS = [
    None,
    [],
    [None],
    [
        {"key": "content-type", "value": b"application/json"},
        {"key": "x", "value": b"\xff"},
    ],
]


def write_tables(spark: SparkSession, output_dir: str, size: int, seed: int = 5) -> str:
    """Write all synthetic tables, scaled to about ``size`` messages, and copy the sample control tables."""
    for table, rows in _EdgeCaseRowGenerator(seed).tables(size).items():
        create_small_df(spark, rows, SCHEMAS[table]).coalesce(2).write.parquet(
            f"{output_dir}/{table}.parquet"
        )
    for table in ("bronze_control", "silver_control", "config_files"):
        load(spark, sample_dir("sf0.001"), table).write.parquet(
            f"{output_dir}/{table}.parquet"
        )
    return output_dir


class _EdgeCaseRowGenerator(random.Random):
    def tables(self, size: int) -> dict[str, list[tuple]]:
        return {
            "weather_messages": self.with_copies(
                [self.envelope(n, TOPICS, self.reading()) for n in range(size)]
            ),
            "forecast_messages": self.with_copies(
                [
                    self.envelope(n, ["outlook_test_v1"], self.forecast())
                    for n in range(size // 3)
                ]
            ),
            "weather_history": self.with_copies(
                [self.history_row(n) for n in range(2 * size)]
            ),
            "stations": [(n, *self.station()) for n in range(size // 20)],
            "station_changes": self.with_copies(
                [self.change(n) for n in range(size // 3)]
            ),
            "weather_pages": [
                (n, self.choice(PLACES), self.instant(), self.page())
                for n in range(size // 20)
            ],
            "offset_commits": self.with_copies(
                [self.commit(size) for _ in range(size // 20)]
            ),
        }

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        return rows + self.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 2)

    def instant(self):
        """Sample a timestamp on a coarse grid to produce ties and hit window boundaries. Week two is left empty."""
        day = self.choice([0, 1, 3, 6, 14, 15, 17, 27])
        half_hour = self.choice([*range(8), 20, 47])
        return at(
            days=day,
            minutes=30 * half_hour,
            microseconds=self.choice([0, 0, 0, 1, 1500]),
        )

    def offset(self, index: int) -> int:
        """Map indices to runs of consecutive offsets that start at 0, span large powers of two and exceed 32 bits."""
        run, position = divmod(index, 40)
        return run * (2**30) + position - (20 if run else 0)

    def envelope(self, index: int, topics: list[str], payload: dict) -> tuple:
        arrived_at = self.instant()
        key = self.choice(PLACES)
        return make_message(
            self.offset(index),
            self.choice(MALFORMED_PAYLOADS) if self.random() < 0.15 else payload,
            key=None if key is None else key.encode(),
            topic=self.choice(topics),
            partition=self.choice([0, 0, 1]),
            timestamp=arrived_at
            - timedelta(
                minutes=self.choice([0, 0, -30, 10, 60, 3 * 1440, 11 * 1440, 20 * 1440])
            ),
            arrived_at=arrived_at,
            headers=self.choice(HEADERS),
        )

    def measure(self, unit: str = "") -> str | None:
        number = self.choice(NUMBERS)
        return number and number + unit

    def reading(self) -> dict:
        return {
            "location": self.choice(PLACES),
            "time": self.choice(['say "8"\\\n', None]),
            "info": self.choice(
                ["Rain", " rain ", "Rain", "Light SNOW", "Clear", " ", None]
            ),
            "temperature": self.measure(),
            "precipitation": self.measure("%"),
            "humidiy": self.measure("%"),
            "wind": self.measure(self.choice([" mph", " mph", " km/h"])),
        }

    def some(self, factory) -> list | None:
        return self.choice(
            [
                None,
                [],
                [None, factory()],
                [factory()] * 2,
                [factory(), factory(), factory()],
            ]
        )

    def forecast(self) -> dict:
        def make_hour():
            return {
                "hour": self.choice([0, 30, None]),
                "temperature": self.choice([32, 33, -4]),
                "wind": 10,
            }

        def make_day():
            date = self.choice([self.instant().date().isoformat(), None])
            return {
                "date": date,
                "high": self.choice([40, 50, None]),
                "rain": 0.25,
                "hours": self.some(make_hour),
            }

        return {
            "location": self.choice(PLACES),
            "issued_at": self.choice(
                ["2025-03-03T23:30:00-02:00", "2025-03-03T00:00:00Z", None]
            ),
            "model": self.choice(["a", "b", None]),
            "confidence": self.choice([0.5, "n/a"]),
            "tags": self.choice(
                [None, {}, {"desk": None}, {"desk": "day", "grid": "fine"}]
            ),
            "days": self.some(make_day),
            "alerts": self.some(
                lambda: {
                    "kind": self.choice(["wind", "Wind", None]),
                    "level": self.choice([1, 2]),
                }
            ),
        }

    def history_row(self, index: int) -> tuple:
        event_time = self.instant() - timedelta(days=14)
        loaded_at = event_time + timedelta(
            microseconds=self.choice(
                [-1, 0, 600_000_999, 600_001_000, index * 7_000_000]
            )
        )
        lineage = self.choice(TOPICS), self.choice([0, 2]), self.offset(index // 3)
        return (
            *self.reading().values(),
            *lineage,
            event_time,
            event_time.date(),
            loaded_at,
        )

    def station(self) -> tuple:
        status = self.choice(["active", "active", "Active", None])
        relay = self.choice([None, *range(22)])
        changed_at = self.choice([None, at(), self.instant(), self.instant()])
        return (
            self.choice(PLACES),
            "area",
            status,
            self.random(),
            relay,
            self.choice([None, 1, 2, 3]),
            changed_at,
        )

    def change(self, index: int) -> tuple:
        op = self.choice(["upsert", "upsert", "delete", "DELETE", None])
        return (
            index,
            op,
            self.choice([None, *range(24)]),
            *self.station(),
            self.instant(),
        )

    def page(self) -> str | None:
        html = "".join(
            f"<b id=wob_{name}>{name}</b>"
            for name in ("dts", "dc", "tm", "pp", "hm", "ws")
        )
        return self.choice(
            [None, "", html, html * 2, html.replace(">tm<", ">&nbsp;<"), html[20:]]
        )

    def commit(self, size: int) -> tuple:
        topic_partition = self.choice([*TOPICS, "silent"]), self.choice([0, 0, 3])
        next_offset = self.offset(self.randrange(size + 50))
        return (
            self.choice(["g1", "g2"]),
            *topic_partition,
            next_offset,
            self.choice([at(), at(days=1)]),
        )
