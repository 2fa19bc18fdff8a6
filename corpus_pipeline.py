"""Clean raw documents and pack them into training sequences.

Each stage takes a Spark session, the previous stage's output, and the input table directory. All but the last
preserve their input columns. Run with ``python corpus_pipeline.py <table directory> <new output directory>``.
"""

from __future__ import annotations

import argparse
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.decontamination import find_contamination
from lendscope.llm.jaccard import JaccardJoin
from lendscope.llm.packing import assemble_sequences, tokenize_and_split, pack_best_fit
from lendscope.llm.queries import PACKING_END_ID, read_table
from lendscope.llm.runtime import IdSet, StepMaterializer, prepare_documents, quoted
from lendscope.llm.substrings import remove_duplicate_substrings
from lendscope.llm.tokens import get_vocabulary_path
from lendscope.llm.toxicity import train_toxicity
from lendscope.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop documents predicted to be toxic."""
    model = train_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return _unpack_columns(
        model.score(_pack_columns(docs), carry=["text", "others"]).filter(
            "predicted = 0"
        ),
        docs,
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest ID in each cluster."""
    with StepMaterializer(spark) as materializer:
        components = JaccardJoin(docs, work=materializer).components()
        duplicate_ids = IdSet(
            components.filter("doc_id <> component_id"), StepMaterializer(spark)
        )
    return _unpack_columns(
        duplicate_ids.without(prepare_documents(_pack_columns(docs), ["others"])), docs
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings of 35 or more words. Drop a document only if this removes all of its words."""
    cleaned = remove_duplicate_substrings(_pack_columns(docs), carry=["others"]).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    if "n_chars" in docs.columns:
        new_length = F.when(
            F.col("n_removed") > 0,
            F.length("text").cast(docs.schema["n_chars"].dataType),
        )
        metadata = F.col("others").withField(
            "n_chars", new_length.otherwise(F.col("others.n_chars"))
        )
        cleaned = cleaned.withColumn("others", metadata)
    return _unpack_columns(cleaned, docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with any benchmark item."""
    flagged = find_contamination(
        _pack_columns(docs),
        read_table(spark, sf_dir, "benchmark"),
        carry=["text", "others"],
    )
    return _unpack_columns(flagged.filter("NOT contaminated"), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and position in a sequence of at most 2,048 tokens."""
    return pack_best_fit(
        tokenize_and_split(docs, get_vocabulary_path(), PACKING_END_ID)
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each output stays in shared storage until the next one is materialized."""
    docs = read_table(spark, sf_dir, "documents")
    with ExitStack() as cleanup_stack:
        for _, stage in STAGES:
            materializer = StepMaterializer(spark)
            docs = materializer.keep(stage(spark, docs, sf_dir))
            cleanup_stack.close()
            cleanup_stack.push(materializer)
        cleanup_stack.pop_all()
    return docs


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Nest all columns except ``text`` in a struct to avoid name collisions with operator columns."""
    metadata = F.struct(*(quoted(name) for name in docs.columns if name != "text"))
    return docs.select("doc_id", "text", metadata.alias("others"))


def _unpack_columns(df: DataFrame, like: DataFrame) -> DataFrame:
    return df.select(
        *(
            "text" if name == "text" else F.col("others")[name].alias(name)
            for name in like.columns
        )
    )


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "tables",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.tables)).write.parquet(args.output)


if __name__ == "__main__":
    main()
