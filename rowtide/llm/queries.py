"""Queries that run each operator with production settings on the tables in a data directory.

``documents`` has ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``; ``labels`` has
``doc_id`` and ``toxic``; ``embeddings`` has ``vec_id`` and ``embedding``. Texts and token ids are
reported as checksums.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.exact_dedup import find_exact_duplicates
from rowtide.llm.kneser_ney import KneserNeyModel
from rowtide.llm.line_dedup import LineIndex
from rowtide.llm.mixing import MixConfig, count_tokens, plan_mix
from rowtide.llm.packing import split_documents, assign_pieces_to_sequences
from rowtide.llm.repeated_spans import remove_repeated_spans
from rowtide.llm.simhash import find_near_duplicates
from rowtide.llm.token_store import TokenStore
from rowtide.llm.tokens import Encoding, token_count
from rowtide.llm.toxicity import THRESHOLD, ToxicityModel
from rowtide.llm.voronoi_search import quantize, top_inner_products
from rowtide.sources.tables import table_path
from rowtide.storage import new_work_folder

TRAINING_MIX = MixConfig(
    domains={
        "web": [f"src{i}" for i in range(0, 10)],
        "books": [f"src{i}" for i in range(10, 14)],
        "science": [f"src{i}" for i in range(14, 17)],
        "forums": [f"src{i}" for i in range(17, 20)],
    },
    domain_weights={"web": 9, "books": 5, "science": 4, "forums": 2},
    lang_weights={"en": 5, "de": 2, "fr": 2, "es": 2},
    max_epochs=2,
    seed=2024,
)


def read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def training_encoding() -> Encoding:
    return Encoding.named("byte_bpe_50k.json", end_id=2)


def _in_fold(num_folds: int, fold: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def fit_toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model, holding out one fifth of the labels for evaluation."""
    return ToxicityModel.fit(
        docs, read(spark, data_dir, "labels").filter(~_in_fold(5, 0))
    )


def wavelet_token_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token ids in wavelet matrices, then read each document back."""
    encoding = Encoding.named("word_bpe_49k.json", end_id=1)
    store = TokenStore.write(
        read(spark, data_dir), encoding, new_work_folder(spark, "tokens")
    )
    return store.documents().select(
        "doc_id",
        "start",
        token_count("ids").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def pattern_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into 1,024-token sequences and return each piece's sequence and offset."""
    pieces = split_documents(read(spark, data_dir), training_encoding())
    return assign_pieces_to_sequences(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def voronoi_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th embedding, return the top five other embeddings by quantized inner product."""
    vectors = read(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding", 256).alias("vector")
    )
    return top_inner_products(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def kneser_ney_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on six sevenths of the corpus."""
    docs = read(spark, data_dir)
    is_held_out = _in_fold(7, 2)
    model = KneserNeyModel.train(
        docs.filter(~is_held_out), new_work_folder(spark, "language-model")
    )
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 400-byte substrings and return removal statistics per document."""
    return remove_repeated_spans(read(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity."""
    docs = read(spark, data_dir)
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    scores = fit_toxicity(spark, docs, data_dir).score(docs)
    return scores.select("doc_id", _in_fold(5, 0).alias("held_out"), "score", predicted)


def content_sort_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates and mark the document with the largest id as the one to keep."""
    return find_exact_duplicates(read(spark, data_dir), keep="largest")


def cuckoo_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines of 40+ characters found in 5+ documents; report removals per document."""
    docs = read(spark, data_dir)
    report = LineIndex.of(docs).report(docs)
    return report.withColumn("kept_sha256", F.sha2("text", 256)).drop("text")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by SimHash of three-word shingles, linking within Hamming distance 2."""
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return find_near_duplicates(read(spark, data_dir)).withColumn(
        "fingerprint", fingerprint_hex
    )


def hierarchical_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a mix weighted by ``TRAINING_MIX``, with the corpus's token count as the budget."""
    return plan_mix(
        count_tokens(read(spark, data_dir), training_encoding()), TRAINING_MIX
    )
