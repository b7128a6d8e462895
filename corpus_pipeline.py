"""A training corpus from raw documents, in stages that each write Parquet.

Toxic documents go, one of each group of near copies stays, benchmark passages are
cut out, personal data is generalised, and the rest becomes token ids, with a digest
of what they decode to.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.context import run_dir
from starmart.llm import byte_bpe, decontamination, near_duplicates, personal_data, toxicity
from starmart.sources.tables import read_table


def _counted(docs: DataFrame) -> DataFrame:
    """The documents with n_chars, if they have it, following their changed texts."""
    return docs.withColumns({"n_chars": F.length("text").cast("long")} if "n_chars" in docs.columns else {})


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the limit."""
    terms = toxicity.lexicon_from_labels(docs, read_table(spark, sf_dir, "labels"))
    scored = toxicity.score_toxicity(docs, terms, score_column="_toxicity")
    return scored.where(F.col("_toxicity") < toxicity.TOXIC).drop("_toxicity")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.one_of_each(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return _counted(decontamination.remove_passages(docs, read_table(spark, sf_dir, "benchmark")))


def generalise_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return _counted(personal_data.sanitise(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the documents, by the vocabulary in $TOKENIZER_DIR.

    ``decoded_sha256`` is the digest of the bytes decoded from the ids, to compare with the text's.
    """
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))
    decoded = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, ranks), ranks, bytes_column="_decoded")
    return decoded.withColumn("decoded_sha256", F.sha2("_decoded", 256)).drop("_decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("decontamination", cut_benchmark_passages),
    ("personal_data", generalise_personal_data),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; the last one's output."""
    docs = read_table(spark, sf_dir, "documents")
    folder = run_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
