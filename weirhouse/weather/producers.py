"""Topic producers that publish readings scraped from fetched pages or replayed from history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.functions.clock import utc_day
from weirhouse.functions.pages import elements_by_id
from weirhouse.functions.payloads import with_pushdown_barrier
from weirhouse.functions.text import title_case
from weirhouse.sources.envelope import encode_messages
from weirhouse.sources.files import FileBroker
from weirhouse.storage import ScratchDir
from weirhouse.weather import dataset
from weirhouse.weather.fields import WIRE_NAMES, with_data_struct

# Maps each reading field to the ID of the HTML element that contains it.
ELEMENT_IDS = {
    "time": "wob_dts",
    "info": "wob_dc",
    "temperature": "wob_tm",
    "precipitation": "wob_pp",
    "humidity": "wob_hm",
    "wind": "wob_ws",
}


def scrape_readings(pages: DataFrame) -> DataFrame:
    """Extract one reading, with ``fetched_at``, from each page that has a city and all required elements."""
    valid_pages = pages.dropna(subset=["city", "html"])
    scraped = with_pushdown_barrier(
        valid_pages,
        "elements",
        elements_by_id(F.col("html"), list(ELEMENT_IDS.values())),
    )
    return scraped.where("array_min(elements.matches) > 0").select(
        "fetched_at",
        title_case(F.translate("city", " ", "+")).alias("location"),
        *(
            F.col("elements")[index]["text"].alias(name)
            for index, name in enumerate(ELEMENT_IDS)
        ),
    )


def pages_to_topic(
    spark: SparkSession, data_dir: str, topic: str = "sky_scraped_v1"
) -> DataFrame:
    """Publish a reading for each complete page and return the decoded readings from the topic."""
    readings = scrape_readings(dataset.load(spark, data_dir, "weather_pages"))
    return _publish(readings, topic, "fetched_at").select(
        "topic", "timestamp", "data.*"
    )


def readings_to_topic(
    spark: SparkSession, data_dir: str, topic: str = "sky_replay_v1"
) -> DataFrame:
    """Publish historical readings in the wire format, keyed by location, and return the consumed messages."""
    messages = _publish(
        dataset.load(spark, data_dir, "weather_history"),
        topic,
        "kafka_timestamp",
        key="location",
    )
    return messages.selectExpr(
        "topic",
        "timestamp",
        "string(key) AS key_text",
        "string(value) AS payload",
        "data.*",
    )


def page_selector_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pages per day where each element is found, repeated or blank. A coverage drop signals a layout change."""
    elements = elements_by_id(F.col("html"), list(ELEMENT_IDS.values()))
    element_matches = dataset.load(spark, data_dir, "weather_pages").select(
        "fetched_at", F.inline(elements)
    )
    return element_matches.groupBy(
        utc_day("fetched_at").alias("fetch_date"), F.col("id").alias("element_id")
    ).agg(
        F.expr("count(*) AS pages"),
        F.expr("count_if(matches > 0) AS found"),
        F.expr("count_if(matches > 1) AS repeated"),
        F.expr("count_if(text = '') AS blank"),
    )


def _publish(
    readings: DataFrame, topic: str, time: str, key: str | None = None
) -> DataFrame:
    """Publish readings to a new topic directory and read the messages back with a decoded ``data`` column."""
    spark = readings.sparkSession
    broker = FileBroker(spark, ScratchDir(spark, "topics").path)
    payload = F.struct(
        *(F.col(name).alias(wire_name) for name, wire_name in WIRE_NAMES.items())
    )
    broker.publish(
        encode_messages(
            readings, topic, F.col(time), payload, F.col(key) if key else None
        )
    )
    return with_data_struct(
        broker.read(),
        ", ".join(f"{wire_name}: string" for wire_name in WIRE_NAMES.values()),
    )
