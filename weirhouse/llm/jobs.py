"""Jobs that run the operators with production settings: one report per operator, plus four pipeline stages.

The data directory contains ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality), ``pages`` (page_id,
url, html) and ``embeddings`` (vec_id, embedding), each as ``<name>.parquet``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weirhouse.llm import curriculum, simhash
from weirhouse.llm.cover_tree import exact_top_k
from weirhouse.llm.katz.corpus import Corpus
from weirhouse.llm.katz.fitting import fit
from weirhouse.llm.licenses import Template, scan_licenses, load_standard_templates
from weirhouse.llm.main_text import extract_main_text
from weirhouse.llm.packing import pack, pack_in_order, reading_order
from weirhouse.llm.projected import ProjectedSearch, nearest_neighbours
from weirhouse.llm.quality import QualityModel
from weirhouse.llm.tokens import tokenize_into_pieces
from weirhouse.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from weirhouse.operators.lookup import write_snapshot

# Equivalent DuckDB queries for the results, or parts of results, that can be expressed in SQL.
SQL_FOLDER = Path(__file__).parent / "sql"

SEQUENCE_TOKENS = 4096
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1

MIN_QUALITY = 0.3

SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)

LICENSE_NAMES = (
    Template("mit", "mit license", "name"),
    Template("apache", "apache license", "name"),
    Template("gpl", "general public license", "name"),
)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed sequences, with a checksum instead of its token ids."""
    return pack(
        _pieces(read(spark, data_dir, "documents")).drop("ids"), SEQUENCE_TOKENS
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction, from a model trained without the held-out fold's labels."""
    documents = read(spark, data_dir, "documents")
    score = _fit_quality_model(spark, documents, data_dir).score(spark, F.col("text"))
    scored = documents.select(
        "doc_id", _in_fold(0).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 5 inner-product neighbours of every 50th vector, quantizing components in steps of 1/256."""
    embeddings = read(spark, data_dir, "embeddings")
    return exact_top_k(
        embeddings.where(F.col("vec_id") % 50 == 0), embeddings, k=5, scale=256
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its matching URL rule, falling back to a classifier learned from the rules."""
    return classify_urls(read(spark, data_dir, "pages"), URL_RULES)


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses detected in each document. The base columns cover only matches on a license name."""
    scanned = scan_licenses(
        read(spark, data_dir, "documents"), [*LICENSE_NAMES, *load_standard_templates()]
    )
    name_matches = F.filter("matches", lambda match: match["kind"] == "name")
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(name_matches).cast("long").alias("n_base"),
        F.array_min(name_matches["start"]).alias("first_word"),
        F.array_max(name_matches["start"]).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(name_matches["label"])), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model and a unigram baseline.

    One of the five folds is held out from training.
    """
    corpus = Corpus.of(read(spark, data_dir, "documents"), is_training=~_in_fold(1))
    scores = fit(corpus, order=3).score(corpus)
    return scores.select(
        "doc_id",
        (~F.col("is_training")).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(corpus.frequencies.tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 inner-product neighbours of every 20th vector, using projected search."""
    embeddings = read(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings.where(F.col("vec_id") % 20 == 0), embeddings, ProjectedSearch(k=20)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text and add its character count."""
    return extract_main_text(read(spark, data_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and training positions, ordered by first position."""
    word_count = curriculum.word_count(F.col("text")).alias("size")
    sizes = write_snapshot(
        read(spark, data_dir, "documents").select("doc_id", "source", word_count),
        "sizes",
    ).rows
    allocated = curriculum.allocate_documents(
        sizes, source_schedules(sizes), F.col("size"), MIX_BUDGET, MAX_EPOCHS
    )
    ordered = allocated.orderBy(F.get("positions", 0).asc_nulls_last(), "doc_id")
    return ordered.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "positions"
    )


def keep_good_quality(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Pipeline stage: filter documents with a quality classifier trained on the labels in ``data_dir``."""
    return _fit_quality_model(spark, documents, data_dir).keep(documents, MIN_QUALITY)


def keep_one_per_group(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Pipeline stage: deduplicate documents, keeping one per near-duplicate group."""
    return simhash.drop_near_duplicates(documents)


def mix_sources(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Pipeline stage: return the documents in training order, each repeated as often as it is sampled."""
    word_count = curriculum.word_count(F.col("text"))
    return curriculum.mix(
        documents, source_schedules(documents), word_count, MIX_BUDGET, MAX_EPOCHS
    )


def pack_documents(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Pipeline stage: pack documents into sequences in input order, returning each piece's position and token ids."""
    packed = pack_in_order(_pieces(documents, *reading_order()), SEQUENCE_TOKENS)
    return packed.select(*packed.drop("ids").columns, "ids")


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def source_schedules(documents: DataFrame) -> DataFrame:
    """Build a linear schedule per source that starts at a common weight and averages the source's assigned weight.

    ``SOURCE_WEIGHTS`` are assigned round-robin to the sources in code point order, with null last.
    """
    index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    mean = F.lit(list(SOURCE_WEIGHTS))[index % len(SOURCE_WEIGHTS)]
    initial = F.lit(min(SOURCE_WEIGHTS))
    return (
        documents.select("source")
        .distinct()
        .withColumn("weights", F.array(initial, 2 * mean - initial))
    )


def _in_fold(fold: int) -> Column:
    """Check whether the document hashes to ``fold``, one of five. A document with a null id is in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(fold)


def _fit_quality_model(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> QualityModel:
    labels = read(spark, data_dir, "labels").where(~_in_fold(0))
    return QualityModel.fit(
        documents, labels.select("doc_id", F.col("quality").alias("label"))
    )


def _pieces(documents: DataFrame, *passthrough_cols: Column) -> DataFrame:
    tokenizer = f"file:{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{TOKENIZER_FILE}"
    pieces = tokenize_into_pieces(
        documents,
        tokenizer,
        SEQUENCE_TOKENS,
        END_ID,
        by_word=True,
        carry=passthrough_cols,
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))
