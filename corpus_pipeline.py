"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Every
stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.line_dedup import LineIndex
from rowtide.llm.mixing import mix_documents
from rowtide.llm.packing import pack_documents
from rowtide.llm.queries import TRAINING_MIX, fit_toxicity, read, training_encoding
from rowtide.llm.runtime import write_work_table
from rowtide.llm.simhash import drop_near_duplicates


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the ``labels`` table."""
    return fit_toxicity(spark, docs, sf_dir).drop_toxic(docs)


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines from each document and recompute ``n_chars`` if present."""
    cleaned = LineIndex.of(docs).clean(docs)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicate documents, keeping the smallest id in each group."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source's documents to match the target token mix."""
    return mix_documents(docs, training_encoding(), TRAINING_MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, returning one row per chunk with its token ids and position.

    Each copy of a repeated document is packed separately.
    """
    return pack_documents(docs, training_encoding()).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_common_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as a Parquet table."""
    docs = read(spark, sf_dir)
    for name, stage in STAGES:
        docs = write_work_table(stage(spark, docs, sf_dir), name)
    return docs
