"""Build packed training sequences from raw documents: quality filtering, near-deduplication, source mixing, packing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weirhouse.llm import jobs
from weirhouse.operators.lookup import write_snapshot

STAGES = [
    ("quality", jobs.keep_good_quality),
    ("near_dedup", jobs.keep_one_per_group),
    ("mix", jobs.mix_sources),
    ("pack", jobs.pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing intermediate results to the shared scratch directory."""
    *intermediate_stages, (_, final_stage) = STAGES
    documents_df = jobs.read(spark, sf_dir, "documents")
    for name, stage in intermediate_stages:
        documents_df = write_snapshot(stage(spark, documents_df, sf_dir), name).rows
    return final_stage(spark, documents_df, sf_dir)
