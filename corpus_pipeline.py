"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it left, and its result is
written before the next one starts.  All but the last return the columns of the
``documents`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitegraph.llm.common import read, saved
from sitegraph.llm.decontamination import without_benchmark_text
from sitegraph.llm.language import in_known_language
from sitegraph.llm.packing import pack_documents
from sitegraph.llm.secrets import without_secrets
from sitegraph.llm.simhash import keep_one_of_each_group
from sitegraph.llm.tokens import RANKS, TOKENIZER, read_file


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no known language and correct the others' ``lang``."""
    return in_known_language(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints differ by two bits or fewer."""
    return keep_one_of_each_group(docs, shingle=3, max_bits=2)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    return without_benchmark_text(docs, read(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace keys, tokens and passwords; every document stays."""
    return without_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack into sequences of 1024 tokens."""
    return pack_documents(docs, read_file(spark, RANKS), read_file(spark, TOKENIZER))


STAGES = [
    ("language identification", identify_language),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of all documents in ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
