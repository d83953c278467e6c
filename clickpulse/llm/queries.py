"""Corpus preparation over the tables of a data folder, one function per job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm import (
    decontamination, embeddings, infill, language, language_model, pieces, quality, secret_scan, sharding, simhash, texts, toxicity, url_filter,
)
from clickpulse.session import new_run_dir
from clickpulse.sources.tables import read_table

URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
SHARDS = 40


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every crawled page by address rules and aliases."""
    return url_filter.judge_pages(read_table(spark, tables_dir, "pages"), URL_RULES)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the group of near copies it belongs to."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its shard, of near-equal bytes, and its position there."""
    placed = sharding.shard_documents(read_table(spark, tables_dir, "documents"), SHARDS, new_run_dir(spark, "slot-map") + "/map")
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("position").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", "map_version",
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain at least 80% of a benchmark item's five-word shingles."""
    return decontamination.find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def _vocabulary() -> bytes:
    """The SentencePiece model named by the environment: PIECE_MODEL, or piece_bpe_32k.model in TOKENIZER_DIR."""
    path = os.environ.get("PIECE_MODEL") or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        return file.read()


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as SentencePiece ids, and the text that these decode to."""
    model = _vocabulary()
    return pieces.decode_texts(pieces.encode_texts(read_table(spark, tables_dir, "documents"), model), model)


def fit_quality(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """A quality model from the labelled documents outside the held-out third."""
    training = labels.where(texts.fold(F.col("doc_id"), 3) != 1)
    return quality.train_quality_model(texts.labelled_sample(docs, training, "quality", quality.SAMPLE_TEXTS))


def _with_fold(scored: DataFrame, folds: int, held_out: int, *columns: str) -> DataFrame:
    return scored.select("doc_id", (texts.fold(F.col("doc_id"), folds) == held_out).alias("held_out"), *columns)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of good quality for every document; a third of the documents is never trained on."""
    docs = read_table(spark, tables_dir, "documents")
    scored = quality.score_quality(docs, fit_quality(docs, read_table(spark, tables_dir, "labels")))
    return _with_fold(scored, 3, 1, "score").withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """A toxicity model from a sample of the labelled documents that has enough of both labels."""
    sample = texts.labelled_sample(docs, labels, "toxic", toxicity.SAMPLE_TEXTS, toxicity.LEAST_TEXTS)
    return toxicity.fit_to_texts(sample, labels.agg(F.avg(F.col("toxic").cast("int"))).first()[0])


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity and offending spans of every document; a fifth of the documents is never trained on."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    scored = toxicity.tag_toxic(docs, fit_toxicity(docs, labels.where(texts.fold(F.col("doc_id"), 5) != 0)))
    return _with_fold(scored, 5, 0, "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding with its number of near copies (cosine 0.95 or more) and their group."""
    return embeddings.near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"), threshold=0.95)


def text_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document, learned from nine tenths of them."""
    held_out = texts.fold(F.col("doc_id"), 10) == 0
    return language_model.score_probability(read_table(spark, tables_dir, "documents"), held_out, _vocabulary(), F.col("lang"))


def fit_languages(docs: DataFrame) -> language.LanguageModel:
    """A language model of the documents outside the held-out quarter."""
    return language.train_language_model(language.sample_windows(docs.where(texts.fold(F.col("doc_id"), 4) != 2)))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a quarter of the documents is never trained on."""
    docs = read_table(spark, tables_dir, "documents")
    return _with_fold(language.identify_languages(docs, fit_languages(docs)), 4, 2, "lang_pred", "score")


def infill_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document rearranged for learning to fill in its middle, and of the text restored from that."""
    rows = infill.fill_in_middle(read_table(spark, tables_dir, "documents"))
    prefix, middle = infill.part_lengths(F.col("output"), F.col("form"))
    return rows.select(
        "doc_id", "n", "form", prefix.alias("prefix_chars"), middle.alias("middle_chars"), F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infill.restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the number and the places of the credentials in it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = secret_scan.scan_versions(docs, new_run_dir(spark, "secret-scan") + "/ledger")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    places = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *map(count, ("assign", "access", "hex")), F.sha2(places, 256).alias("base_sha256"), places.alias("spans"))


def prepare_corpus_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents in a language that the labelled documents have."""
    return language.keep_identified(docs, fit_languages(read_table(spark, tables_dir, "documents")))


def prepare_corpus_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents of good quality."""
    return quality.keep_good(docs, fit_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")))


def prepare_corpus_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near copies."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def prepare_corpus_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.drop_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def prepare_corpus_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the documents that are left."""
    return pieces.encode_texts(docs, _vocabulary())
