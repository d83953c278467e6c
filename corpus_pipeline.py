"""From crawled documents to token ids, in five stages.

Each stage reads what the one before has written, so a lost executor costs no
more than part of a stage, and a stopped run can go on from the last table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpulse.llm import queries
from clickpulse.session import new_run_dir
from clickpulse.sources.tables import read_table

STAGES = [
    ("language identification", queries.prepare_corpus_language),
    ("quality classifier", queries.prepare_corpus_quality),
    ("near-duplicate removal", queries.prepare_corpus_copies),
    ("benchmark decontamination", queries.prepare_corpus_leaks),
    ("subword encoding", queries.prepare_corpus_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir`` and return the encoded documents."""
    docs, path = read_table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
