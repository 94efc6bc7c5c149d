"""Inputs for the corpus jobs: named Parquet tables in a data directory, and public tokenizer files.

Each table has at least the following columns::

    documents      doc_id bigint, text string, lang string, source string
    benchmark      item_id bigint, text string
    labels         doc_id bigint, quality int
    embeddings     vec_id bigint, embedding array<float>, label int
    pages          page_id bigint, url string, html string
    conversations  conv_id bigint, turn bigint, role string, text string
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymap import storage


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(storage.uri(data_dir, f"{name}.parquet"))


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir`` (default ``$TOKENIZER_DIR``). Only the driver needs the file."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def fold(n_folds: int) -> Column:
    """Assign each document a fold from the CRC-32 of its id as a string, so other tools can reproduce the split."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
