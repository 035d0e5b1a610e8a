"""Predefined queries that run each corpus operator on a directory of Parquet tables with production parameters."""

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from barloom.functions.expressions import derive, project
from barloom.llm import recipe
from barloom.llm.exact_dedup import find_exact_duplicates
from barloom.llm.language_id import fit_language_model, identify_languages
from barloom.llm.licenses import scan_licenses
from barloom.llm.line_dedup import remove_boilerplate
from barloom.llm.mixing import mix_sources
from barloom.llm.neighbours import find_nearest_neighbours
from barloom.llm.packing import pack_documents
from barloom.llm.recipe import read_table
from barloom.llm.sharding import RECORD_BYTES, TEXT_KEY, assign_shards
from barloom.llm.simhash import find_near_duplicates
from barloom.llm.url_filter import filter_urls, create_rule_table


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with its source's boilerplate lines removed."""
    cleaned = remove_boilerplate(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "source", "text", "lines_removed")


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide whether each page is allowed using the URL rules, falling back to its host's link graph reputation."""
    return filter_urls(
        read_table(spark, data_dir, "pages"), create_rule_table(spark, recipe.URL_RULES)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and output shards for a mix the same size as the corpus."""
    return mix_sources(
        read_table(spark, data_dir, "documents"), recipe.SOURCE_WEIGHTS
    ).usage()


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document, with the matching sentences as evidence."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each one whose ID is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings.filter("vec_id % 50 = 0"), embeddings, k=5
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among those with identical text."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a manifest of shards balanced by byte size, with each document's size, checksum, shard and slot."""
    docs = read_table(spark, data_dir, "documents")
    records = project(
        docs,
        "doc_id",
        key=TEXT_KEY,
        size=RECORD_BYTES,
        text_crc32="crc32(coalesce(text, ''))",
    )
    manifest = derive(
        assign_shards(records, recipe.NUM_SHARDS, "key", "size"),
        law="'bytes'",
        grown_shard="int(NULL)",
    )
    return manifest.select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training to measure accuracy."""
    docs = derive(
        read_table(spark, data_dir, "documents"),
        held_out="crc32(cast(doc_id AS string)) % 5 = 0",
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"),
        recipe.SHINGLE_WORDS,
        recipe.MAX_BIT_DISTANCE,
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the training sequences, with a checksum of its token IDs."""
    chunks = pack_documents(
        read_table(spark, data_dir, "documents"), recipe.get_tokenizer_path()
    )
    with_checksums = derive(chunks, ids_crc32="crc32(ids)")
    return with_checksums.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def read_reference_sql(name: str) -> str:
    """Read the DuckDB SQL in ``sql/`` that defines the named query's expected output. It is not designed to scale."""
    return (files("barloom.llm") / "sql" / f"{name}.sql").read_text(encoding="utf-8")
