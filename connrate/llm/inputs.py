"""Corpus table schemas, loaders and settings shared by the jobs and the pipeline."""

from __future__ import annotations

import logging
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from connrate.sources.readers import read_table
from connrate.sources.schemas import TableSchema

DOCUMENTS = TableSchema("documents", {"doc_id": "bigint", "text": "string"})
LABELS = TableSchema("labels", {"doc_id": "bigint", "toxic": "int"})
BENCHMARK = TableSchema("benchmark", {"item_id": "bigint", "text": "string"})
PAGES = TableSchema("pages", {"page_id": "bigint", "url": "string"})

# Documents scoring at or above this threshold are classified as toxic.
TOXICITY_THRESHOLD = 0.3

# Spark redacts config values from its logs when the key contains 'secret'.
PSEUDONYM_SECRET_CONF = "spark.connrate.pseudonymSecret"
_INSECURE_DEFAULT_SECRET = "connrate trial run"


def is_held_out() -> Column:
    """Flag the 25% of documents held out for evaluating the toxicity model."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the toxicity model's training labels, excluding the holdout set."""
    return read_table(spark, data_dir, LABELS).where(~is_held_out())


def load_tokenizer_json(path: str | None = None) -> str:
    """Read a tokenizer file, defaulting to ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``."""
    tokenizer_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    return tokenizer_path.read_text(encoding="utf-8")


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the session's pseudonymization key, or an insecure, publicly known default."""
    secret = spark.conf.get(PSEUDONYM_SECRET_CONF, None)
    if not secret:
        message = "%s is not set, so anyone can undo the pseudonyms of this trial run"
        logging.getLogger(__name__).warning(message, PSEUDONYM_SECRET_CONF)
    return (secret or _INSECURE_DEFAULT_SECRET).encode()
