"""Test each weather job against its equivalent SQL, or against invariants where SQL cannot express the result."""

from __future__ import annotations

import html
import json
import math
import re
from collections import Counter
from functools import cache

import numpy as np
import pytest

from tests.odd_tables import write_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    run_sql,
    sample_dir,
)
from weirhouse.weather import dataset
from weirhouse.weather.cli import jobs, main
from weirhouse.weather.equivalents import (
    SQL_DIR,
    load_equivalent_sql,
    prepend_view_definitions,
)
from weirhouse.weather.producers import ELEMENT_IDS

JOBS = jobs()
JOBS_WITH_SQL = sorted(path.stem for path in SQL_DIR.glob("*.sql"))


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("odd")), size=400)


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("empty")), size=0)


@pytest.fixture(scope="module")
def sample():
    return sample_dir("sf0.01")


@pytest.fixture(scope="module")
def result_of(spark):
    return cache(lambda job, data_dir: JOBS[job](spark, data_dir).toArrow())


def query(data_dir, sql, **results):
    return collect_rows(run_sql(data_dir, prepend_view_definitions(sql), **results))


@pytest.mark.exhaustive
@pytest.mark.parametrize("job", JOBS_WITH_SQL)
@pytest.mark.parametrize("tables", ["sample", "empty_dir"])
def test_job_matches_equivalent_sql(request, result_of, tables, job):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(result_of(job, data_dir), data_dir, load_equivalent_sql(job))


@pytest.mark.parametrize(
    "job", ["insert_only_merge", "payload_quarantine", "stream_station_enrich"]
)
def test_job_matches_sql_with_duplicates_across_batches(
    spark, odd_dir, tmp_path, monkeypatch, job
):
    for table in (
        "weather_messages",
        "weather_messages",
        "weather_history",
        "stations",
    ):
        dataset.load(spark, odd_dir, table).coalesce(1).write.mode("append").parquet(
            f"{tmp_path}/{table}.parquet"
        )
    monkeypatch.setattr(dataset, "catch_up_batch_bytes", lambda _: 1)
    assert_matches_sql(
        JOBS[job](spark, str(tmp_path)).toArrow(),
        str(tmp_path),
        load_equivalent_sql(job),
    )


def test_job_runs_from_cli(spark, odd_dir, tmp_path):
    main(["offset_gaps", odd_dir, "--output", str(tmp_path / "gaps")], spark)
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "gaps")).toArrow(),
        odd_dir,
        load_equivalent_sql("offset_gaps"),
    )


def test_missing_source_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        JOBS["topic_to_bronze"](spark, str(tmp_path))


def test_silver_group_counts(result_of, odd_dir):
    sky_source = (
        "parsed_readings WHERE topic IN ('sky_north_test_v2', 'sky_south_test_v2')"
    )
    count_queries = {
        "readings": f"SELECT count(*) FROM {sky_source}",
        "conditions": f"SELECT count(DISTINCT location) FROM {sky_source}",
        "coast_rain": """SELECT count(*) FROM parsed_readings WHERE topic = 'sky_coast_test_v2' AND key IS NOT NULL
                         AND kafka_date >= '2025-03-03' AND payload ILIKE '%rain%'""",
        "outlook_days": """SELECT count(DISTINCT (location, day.date)) FROM forecast_days
                           WHERE location IS NOT NULL AND day.date IS NOT NULL AND issued_at IS NOT NULL""",
        "outlook_alerts": "SELECT count(*) FROM (SELECT unnest(alerts) AS a FROM parsed_forecasts) WHERE a.level >= 2",
        "sky_once": f'SELECT count(DISTINCT (topic, partition, "offset")) FROM {sky_source}',
        "sky_keyed": f'SELECT count(DISTINCT (topic, partition, "offset")) FROM {sky_source} AND key IS NOT NULL',
        "first_seen": f"SELECT count(DISTINCT [location]) FROM {sky_source} AND key IS NOT NULL",
    }
    rows = [
        row
        for job in ("run_silver_group", "run_silver_chain")
        for row in result_of(job, odd_dir).to_pylist()
    ]
    streams = {
        row["target"].removeprefix("silver.").removesuffix("_test"): row for row in rows
    }
    assert {name: row["row_count"] for name, row in streams.items()} == {
        name: query(odd_dir, sql)[0][0] for name, sql in count_queries.items()
    }
    upserts = {name for name, row in streams.items() if row["write_mode"] == "upsert"}
    assert upserts == {"conditions", "outlook_days", "first_seen"}
    assert (
        streams["outlook_days"]["column_names"]
        == "location,issued_at,forecast_date,high,low"
    )


def test_rate_limited_batches(result_of, sample):
    ingested = sorted(collect_rows(result_of("rate_limited_ingest", sample)))
    batch_sizes = Counter(batch for *_, batch in ingested)
    max_size = max(1000, math.ceil(len(ingested) / 8))
    assert (
        sorted(batch_sizes) == list(range(len(batch_sizes)))
        and max(batch_sizes.values()) <= max_size
    )
    assert len(batch_sizes) <= 2 * math.ceil(len(ingested) / max_size)
    assert ingested == sorted(ingested, key=lambda row: (row[0], row[1], row[3]))


def test_expiring_deduplication_emits_message_at_most_once_every_three_days(
    result_of, sample
):
    sql = """
        SELECT count(*), bool_and(kept BETWEEN 1 AND allowed) FROM result JOIN (
            SELECT (topic, hex(key), timestamp, md5(value)) AS content,
                   1 + (epoch(max(arrived_at)) - epoch(min(arrived_at))) / (3 * 86400) AS allowed
            FROM weather_messages GROUP BY ALL
        ) ON content IS NOT DISTINCT FROM (topic, key_hex, timestamp, value_md5)
    """
    result = result_of("stream_dedup_expiring", sample)
    assert query(sample, sql, result=result) == [(result.num_rows, True)]


def test_preview_returns_subset_of_table_rows(result_of, odd_dir):
    preview_rows = Counter(collect_rows(result_of("preview_rows", odd_dir)))
    table_rows = Counter(
        query(
            odd_dir,
            'SELECT topic, partition, "offset", timestamp, payload FROM decoded_messages',
        )
    )
    assert preview_rows.total() == 10 and preview_rows <= table_rows


def test_published_readings_match_wire_format(result_of, odd_dir):
    for row in result_of("readings_to_topic", odd_dir).to_pylist():
        assert json.loads(row["payload"], object_pairs_hook=list) == [
            ("data", list(row.items())[4:])
        ]


def reference_element_texts(page, element_id):
    """Extract element texts using regexes and tag depth, as a reference implementation for the test pages only."""
    page = re.sub(r"(?is)<!--.*?-->|<script.*?</script>", "", page or "")
    texts = []
    for start_tag in re.finditer(
        rf"""<(\w+)[^>]*\s(?i:id)=(["']?){element_id}\2(\s[^>]*)?>""", page
    ):
        depth, rest = 1, page[start_tag.end() :]
        for tag in re.finditer(rf"(?i)<(/?){start_tag[1]}\b[^>]*>", rest):
            depth += -1 if tag[1] else 1
            if not depth:
                texts.append(
                    html.unescape(re.sub("<[^>]*>", "", rest[: tag.start()])).strip()
                )
                break
    return texts


@pytest.mark.parametrize("tables", ["sample", "odd_dir"])
def test_scraping(request, result_of, tables):
    data_dir = request.getfixturevalue(tables)
    published = []
    coverage = {}
    for city, fetched_at, page in query(
        data_dir, "SELECT city, fetched_at, html FROM weather_pages"
    ):
        texts_by_id = {
            name: reference_element_texts(page, name) for name in ELEMENT_IDS.values()
        }
        if city is not None and all(texts_by_id.values()):
            fields = [texts[0] for texts in texts_by_id.values()]
            published.append(
                ("sky_scraped_v1", fetched_at, city.replace(" ", "+").title(), *fields)
            )
        for name, texts in texts_by_id.items():
            counts = coverage.setdefault((fetched_at.date(), name), np.zeros(4, int))
            counts += [1, len(texts) > 0, len(texts) > 1, texts[:1] == [""]]
    assert_same_rows(result_of("pages_to_topic", data_dir), published)
    assert_same_rows(
        result_of("page_selector_coverage", data_dir),
        [(*key, *row) for key, row in coverage.items()],
    )


def test_approx_distinct_counts_are_within_five_percent(result_of):
    sql = """
        SELECT bool_and(abs(distinct_keys - keys) <= 0.05 * keys AND abs(distinct_values - payloads) <= 0.05 * payloads)
        FROM result JOIN (
            SELECT topic, kafka_date, count(DISTINCT key) AS keys, count(DISTINCT value) AS payloads
            FROM decoded_messages GROUP BY topic, ROLLUP (kafka_date)
        ) AS exact ON exact.topic = result.topic AND exact.kafka_date IS NOT DISTINCT FROM result.kafka_date
    """
    largest_sample = sample_dir("sf0.1")
    assert query(
        largest_sample, sql, result=result_of("approx_distinct_keys", largest_sample)
    ) == [(True,)]


def test_approx_quantiles_are_observed_values_within_rank_tolerance(result_of, sample):
    measures = {
        "delay_ms": "floor((epoch_us(arrived_at) - epoch_us(timestamp)) / 1000)",
        "value_bytes": "coalesce(octet_length(value), 0)",
    }
    for topic, measure, percentile, count, estimate in collect_rows(
        result_of("approx_message_quantiles", sample)
    ):
        values = np.array(
            query(
                sample,
                f"SELECT {measures[measure]} FROM every_message WHERE topic = '{topic}'",
            )
        )
        assert estimate in values
        assert (values < estimate).sum() <= (percentile / 100 + 0.002) * count + 1
        assert (values <= estimate).sum() >= (percentile / 100 - 0.002) * count - 1


def test_approx_hot_keys_includes_frequent_keys_and_excludes_rare_keys(
    result_of, sample
):
    topic_keys = query(
        sample, "SELECT topic, hex(key) FROM weather_messages WHERE key IS NOT NULL"
    )
    totals = Counter(topic for topic, _ in topic_keys)
    reported = {
        (topic, key): counts
        for topic, key, *counts in collect_rows(result_of("approx_hot_keys", sample))
    }
    for (topic, key), count in Counter(topic_keys).items():
        if (topic, key) in reported:
            estimate, total = reported[topic, key]
            assert total == totals[topic] and count >= 0.005 * total >= abs(
                estimate - count
            )
        else:
            assert count < 0.01 * totals[topic]


def test_climate_clusters_converge_and_beat_temperature_quartile_baseline(
    result_of, sample
):
    rows = sorted(
        collect_rows(result_of("location_climate_clusters", sample)),
        key=lambda row: (row[1], row[0]),
    )
    means = np.array([row[1:4] for row in rows])
    labels = np.array([row[4] for row in rows])
    points = (means - means.mean(axis=0)) / means.std(axis=0)
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.98
    baseline_sse = sum(
        ((quartile - quartile.mean(axis=0)) ** 2).sum()
        for quartile in np.array_split(points, 4)
    )
    assert ((points - centroids[labels]) ** 2).sum() <= baseline_sse


def test_forecast_beats_hour_of_day_baseline_on_holdout_set(result_of, sample):
    sql = """
        SELECT avg((predicted - actual) ** 2), avg((earlier_mean + coalesce(change, 0) - actual) ** 2)
        FROM result LEFT JOIN (
            SELECT hour(a.hour_start) AS hour_of_day, avg(a.temperature - b.temperature) AS change
            FROM hourly_means AS a JOIN hourly_means AS b USING (location)
            WHERE a.hour_start = b.hour_start + INTERVAL 3 HOUR AND a.hour_start < '2025-02-24' GROUP BY ALL
        ) ON hour_of_day = hour(target_hour)
    """
    [(model_mse, baseline_mse)] = query(
        sample, sql, result=result_of("temperature_forecast_model", sample)
    )
    assert model_mse < baseline_mse


def test_classifier_beats_naive_baselines_on_holdout_set(result_of, sample):
    sql = """
        WITH labelled AS (
            SELECT precipitation, regexp_matches(lower(info), 'rain|snow')::INT AS wet,
                   kafka_timestamp >= '2025-02-24' AS held_out, avg(if(held_out, NULL, wet)) OVER () AS wet_share
            FROM numeric_history WHERE list_count([temperature, precipitation, humidity, wind]) = 4
        )
        SELECT (SELECT avg((wet_probability - is_wet::INT) ** 2) FROM result),
               least(avg((precipitation / 100 - wet) ** 2), avg((wet_share - wet) ** 2))
        FROM labelled WHERE held_out
    """
    [(model_brier_score, baseline_brier_score)] = query(
        sample, sql, result=result_of("wet_weather_classifier", sample)
    )
    assert model_brier_score < baseline_brier_score
