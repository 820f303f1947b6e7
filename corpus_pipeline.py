"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the corpus directory. Its result
is materialized as Parquet in the shared scratch directory, so losing an executor recomputes at most
part of one stage. Every stage except the last preserves its input columns.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.decontamination import (
    ITEMS_AND_EXCERPTS,
    drop_contaminated,
    find_leaks,
)
from tillhouse.llm.language import fit_language_model, filter_known_languages
from tillhouse.llm.near_duplicates import drop_near_duplicates
from tillhouse.llm.packing import pack_documents, build_training_sequences
from tillhouse.llm.surrogates import replace_personal_data, get_session_secret
from tillhouse.llm.tables import read_table
from tillhouse.llm.tokens import vocabulary_path
from tillhouse.session import build_session
from tillhouse.sources.scratch import materialize, short_lived


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters or written mostly in languages not labelled in ``lang``."""
    return filter_known_languages(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate group (5-word shingle similarity >= 80%)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item or an excerpt of one."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, find_leaks(docs, benchmark, ITEMS_AND_EXCERPTS))


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values and recompute ``n_chars`` for modified documents."""
    nested_df = docs.select("text", F.struct("*").dropFields("text").alias("others"))
    n_chars = F.when(F.size("replaced") > 0, F.length("text")).otherwise(
        F.col("others.n_chars")
    )
    updated_columns = {"text": F.col("text"), "n_chars": n_chars}
    return replace_personal_data(nested_df, get_session_secret(spark)).select(
        *(
            updated_columns.get(name, F.col("others")[name]).alias(name)
            for name in docs.columns
        )
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a packed sequence."""
    return pack_documents(docs, vocabulary_path())


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("pii", pseudonymise),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus in ``sf_dir``. Only the final result stays in scratch storage."""
    *cleaning_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with short_lived(spark) as materialize_temp:
        for _, stage in cleaning_stages:
            docs = materialize_temp(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Turn a folder's documents into training sequences."
    )
    parser.add_argument("corpus", help="the folder that holds documents and benchmark")
    parser.add_argument("output", help="a new folder for the sequences as Parquet")
    options = parser.parse_args()
    build_training_sequences(run(build_session(), options.corpus)).write.parquet(
        options.output
    )
