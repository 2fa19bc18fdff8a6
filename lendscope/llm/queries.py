"""Predefined corpus queries. Each takes a session and a folder of Parquet tables, and processes its entire table.

They return digests and counts, which are cheap to compare between runs. For texts, spans and files, call the operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.decontamination import find_contamination
from lendscope.llm.jaccard import JaccardJoin
from lendscope.llm.licenses import scan_licenses
from lendscope.llm.neighbours import NeighbourIndex
from lendscope.llm.packing import tokenize_and_split, pack_best_fit
from lendscope.llm.substrings import remove_duplicate_substrings
from lendscope.llm.token_shards import write_token_shards
from lendscope.llm.tokens import get_vocabulary_path
from lendscope.llm.toxicity import train_toxicity
from lendscope.llm.urls import ALLOW, BLOCK, apply_url_rules, create_rules_df
from lendscope.sources.scratch import Scratch

# URL filtering rules for the crawl, as (verdict, host, path).
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)
# End-of-document token ids for token shards and packed sequences.
SHARD_END_ID, PACKING_END_ID = 1, 0
# Hold out 20% of the labels from training to evaluate the toxicity scores.
HOLDOUT_PREDICATE = "crc32(string(doc_id)) % 5 = 0"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def find_license_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licences each document grants or mentions, with the coverage and spans of each match."""
    return scan_licenses(read_table(spark, folder, "documents"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in 10-grams shared with a benchmark item, and hash the matching item ids."""
    contamination = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in duplicate 35-word windows, and hash the whitespace-normalized remaining text."""
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]{2,}|[\t-\r]", " ")
    )
    cleaned = remove_duplicate_substrings(read_table(spark, folder, "documents"))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's host, path, longest matching rule and verdict. Pages that match no rule are allowed."""
    return apply_url_rules(
        read_table(spark, folder, "pages"), create_rules_df(spark, URL_RULES)
    ).drop("url")


def compute_toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and flagged sentences, from a model trained without the holdout labels."""
    documents = read_table(spark, folder, "documents")
    model = train_toxicity(
        documents,
        read_table(spark, folder, "labels").filter(f"NOT {HOLDOUT_PREDICATE}"),
    )
    return model.score(documents).selectExpr(
        "doc_id", f"{HOLDOUT_PREDICATE} AS held_out", "score", "predicted", "sentences"
    )


def round_trip_token_shards(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write the corpus as token shards, then read back each document's offset, length and checksum."""
    output = output or f"{Scratch(spark).folder}/shards"
    documents = read_table(spark, folder, "documents")
    shards = write_token_shards(
        documents, output, tokenizer_file or get_vocabulary_path(), SHARD_END_ID
    )
    return shards.documents().selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's 5-word shingle count and the smallest id in its connected component (Jaccard >= 0.8)."""
    return JaccardJoin(read_table(spark, folder, "documents")).components()


def find_nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 approximate nearest neighbours by inner product for every 20th embedding, excluding itself."""
    embeddings = read_table(spark, folder, "embeddings")
    return NeighbourIndex(embeddings).search(embeddings.filter("vec_id % 20 = 0"), k=20)


def pack_documents(
    spark: SparkSession, folder: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document piece's checksum and its position in a packed sequence of at most 2,048 tokens."""
    pieces = tokenize_and_split(
        read_table(spark, folder, "documents"),
        tokenizer_file or get_vocabulary_path(),
        PACKING_END_ID,
    )
    return pack_best_fit(
        pieces.selectExpr(
            "doc_id", "piece", "start", "length", "crc32(ids) AS ids_crc32"
        )
    )
