"""Tests for the output schemas and row invariants of the jobs and the pipeline, using the sample tables."""

from __future__ import annotations

import html
import re
from collections import Counter
from functools import cache
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

import corpus_pipeline
from tests.llm.support import documents, edge_case_rows, with_colliding_columns
from tests.support import assert_matches_sql, sample_dir
from weirhouse.llm import jobs
from weirhouse.llm.simhash import fingerprint

LEADING_COLUMNS = {
    jobs.packed_pieces: (
        "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    ),
    jobs.near_duplicates: "doc_id long, fingerprint string, component_id long",
    jobs.quality_scores: "doc_id long, held_out boolean, score double, predicted int",
    jobs.exact_neighbours: "query_id long, rank int, vec_id long, score long",
    jobs.url_verdicts: "page_id long, host string, path string, rule string, verdict string",
    jobs.license_report: (
        "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
        "score double"
    ),
    jobs.language_model_scores: (
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    ),
    jobs.approximate_neighbours: "query_id long, rank int, vec_id long, score double",
    jobs.page_texts: "page_id long, url string, text string, n_chars long",
    jobs.source_mix: "doc_id long, size long, source_size long, target double, taken long",
}


def sample(table_name):
    return pq.read_table(f"{sample_dir('sf0.01')}/{table_name}.parquet").to_pandas()


@pytest.fixture(scope="module")
def result_of(spark):
    @cache
    def run_job(job):
        result_df = job(spark, sample_dir("sf0.01"))
        leading_schema = StructType.fromDDL(LEADING_COLUMNS[job])
        assert (
            result_df.schema[: len(leading_schema)].simpleString()
            == leading_schema.simpleString()
        )
        return result_df.toArrow()

    return run_job


@pytest.mark.parametrize(
    "job, query",
    [
        (jobs.exact_neighbours, "exact_neighbours"),
        (jobs.url_verdicts, "url_rulings"),
        (jobs.license_report, "named_licenses"),
    ],
)
def test_job_matches_reference_sql(result_of, job, query):
    assert_matches_sql(
        result_of(job),
        sample_dir("sf0.01"),
        (jobs.SQL_FOLDER / f"{query}.sql").read_text(),
    )


def test_packing_wastes_less_than_one_percent(result_of):
    sequence_lengths = (
        result_of(jobs.packed_pieces).to_pandas().groupby("sequence_id")["length"].sum()
    )
    assert (
        0.99 * jobs.SEQUENCE_TOKENS < sequence_lengths.mean()
        and sequence_lengths.max() == jobs.SEQUENCE_TOKENS
    )


def test_fingerprints_are_unsigned_and_duplicates_share_a_component(result_of):
    results = result_of(jobs.near_duplicates).to_pandas().merge(sample("documents"))
    assert list(results["fingerprint"]) == [
        f"{fingerprint(text.encode()) % 2**64:016x}" for text in results["text"]
    ]
    assert results.groupby("text")["component_id"].nunique().max() == 1


def test_quality_predictions_are_accurate_on_held_out_documents(result_of):
    scored = result_of(jobs.quality_scores).to_pandas()
    assert list(scored["held_out"]) == [
        crc32(b"%d" % doc_id) % 5 == 0 for doc_id in scored["doc_id"]
    ]
    held_out = scored[scored["held_out"]].merge(sample("labels"))
    assert (held_out["predicted"] == held_out["quality"]).mean() > 0.97


def test_language_model_beats_baseline_on_held_out_documents(result_of):
    scored = result_of(jobs.language_model_scores).to_pandas()
    assert list(scored["held_out"]) == [
        crc32(b"%d" % doc_id) % 5 == 1 for doc_id in scored["doc_id"]
    ]
    held_out = scored[scored["held_out"]]
    train = scored[~scored["held_out"]]
    assert (
        set(scored["train_tokens"])
        == {train["n_tokens"].sum()}
        == {train["n_known"].sum()}
    )
    assert held_out["base_score"].sum() < held_out["score"].sum() < 0


def test_approximate_neighbours_reach_90_percent_recall(result_of):
    vectors = np.stack(sample("embeddings").sort_values("vec_id")["embedding"]).astype(
        float
    )
    scores = vectors @ vectors.T - 9 * np.eye(len(vectors))
    neighbours = result_of(jobs.approximate_neighbours).to_pandas()
    exact_scores = scores[neighbours["query_id"], neighbours["vec_id"]]
    assert len(neighbours) == 20 * len(vectors[::20]) and list(
        neighbours["score"]
    ) == pytest.approx(exact_scores, abs=1e-12)
    assert (exact_scores >= np.sort(scores)[neighbours["query_id"], -20]).mean() >= 0.9


def test_page_texts_match_article_content(result_of):
    for page in (
        result_of(jobs.page_texts).to_pandas().merge(sample("pages")).itertuples()
    ):
        article = re.sub(
            "<b>|<br>", "", re.search("(?s)<article>(.*)</article>", page.html)[1]
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<.*?>", article)
        )
        assert page.text == "\n\n".join(filter(None, blocks)) and page.n_chars == len(
            page.text
        )


def test_source_weights_are_assigned_round_robin(result_of):
    by_source = result_of(jobs.source_mix).to_pandas().groupby("source")
    targets = by_source["target"].first()
    caps = 2 * by_source["size"].sum()
    scales = targets / np.resize(jobs.SOURCE_WEIGHTS, len(targets))
    assert targets.sum() == pytest.approx(0.75 * caps.sum()) and (targets <= caps).all()
    assert list(scales[targets < caps]) == pytest.approx(
        [scales.max()] * (targets < caps).sum()
    )
    assert (
        abs(by_source["taken"].sum() - targets) <= by_source["size"].max() / 2
    ).all()


def test_each_pipeline_stage_transforms_its_input(spark, tmp_path):
    df = with_colliding_columns(jobs.read(spark, sample_dir("sf0.01"), "documents"))
    df = df.unionByName(documents(spark, edge_case_rows()), allowMissingColumns=True)
    results = [df.toArrow().to_pandas()]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, df, sample_dir("sf0.01")).write.parquet(str(tmp_path / name))
        df = spark.read.parquet(str(tmp_path / name))
        results.append(df.toArrow().to_pandas())
    raw, filtered, deduplicated, mixed, packed = results
    assert list(raw) == list(filtered) == list(deduplicated) == list(mixed)

    labels = sample("labels")
    assert (
        labels["doc_id"].isin(filtered["doc_id"]) == labels["quality"]
    ).mean() > 0.98
    assert (
        deduplicated["text"].is_unique
        and 0.8 * len(filtered) < len(deduplicated) < filtered["text"].nunique()
    )
    assert set(mixed["text"]) <= set(deduplicated["text"]) and set(
        mixed["text"].value_counts()
    ) == {1, 2}
    assert Counter(packed[packed["piece"] == 0]["doc_id"].fillna(-1)) == Counter(
        mixed["doc_id"].fillna(-1)
    )
    first_doc_id = pq.read_table(tmp_path / "mix")["doc_id"].fill_null(-1)[0].as_py()
    assert first_doc_id in set(packed[packed["sequence_id"] == 0]["doc_id"].fillna(-1))


def test_pipeline_runs_on_empty_tables(spark, tmp_path):
    for table_name in ("documents", "labels"):
        jobs.read(spark, sample_dir("sf0.001"), table_name).limit(0).write.parquet(
            f"{tmp_path}/{table_name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
