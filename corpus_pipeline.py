"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. The first four preserve the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from connrate.llm.decontamination import drop_leaks
from connrate.llm.inputs import (
    BENCHMARK,
    DOCUMENTS,
    TOXICITY_THRESHOLD,
    get_pseudonym_key,
    load_tokenizer_json,
    load_training_labels,
)
from connrate.llm.packing import pack_documents
from connrate.llm.pseudonyms import pseudonymize
from connrate.llm.simhash import SimHashSettings, drop_near_duplicates
from connrate.llm.toxicity import drop_toxic, fit_toxicity
from connrate.sources.files import TemporaryFolder
from connrate.sources.readers import read_table
from connrate.sources.scratch import get_checkpoint_dir


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic based on their nearest labelled neighbours."""
    return drop_toxic(
        docs,
        fit_toxicity(docs, load_training_labels(spark, sf_dir)),
        TOXICITY_THRESHOLD,
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each group of near duplicates."""
    return drop_near_duplicates(docs, SimHashSettings(shingle_words=4, max_distance=4))


def without_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_leaks(docs, read_table(spark, sf_dir, BENCHMARK))


def with_pseudonyms(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms of the same length, so ``n_chars`` remains valid."""
    return pseudonymize(docs, get_pseudonym_key(spark))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return pack_documents(docs, load_tokenizer_json())


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_items),
    ("pii", with_pseudonyms),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed sequences.

    Each stage's output is written as Parquet to shared storage and read back, so losing an executor
    only reruns tasks from one stage. Each intermediate output is deleted once the next one is
    written.
    """
    df = read_table(spark, sf_dir, DOCUMENTS)
    previous_dir = None
    for name, stage in STAGES:
        result_df = stage(spark, df, sf_dir)
        stage_dir = TemporaryFolder(spark, get_checkpoint_dir(spark), name)
        result_df.write.mode("append").parquet(str(stage_dir))
        if previous_dir:
            previous_dir.remove()
        df = spark.read.schema(result_df.schema).parquet(str(stage_dir))
        previous_dir = stage_dir
    return df
