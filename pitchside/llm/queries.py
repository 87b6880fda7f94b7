"""The corpus operators applied to whole tables, with their production parameters.

Each query takes ``(spark, folder)``, where ``folder`` holds the tables as ``{name}.parquet``.
"""

from __future__ import annotations

import secrets
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm.centroids import centroid_digest, cluster_vectors
from pitchside.llm.contamination import contaminated_spans
from pitchside.llm.divergence import source_divergence
from pitchside.llm.mixing import mix
from pitchside.llm.near_documents import near_documents
from pitchside.llm.ngram_scores import ngram_scores
from pitchside.llm.packing import in_order, pack_documents
from pitchside.llm.private_details import replace_details
from pitchside.llm.token_files import read_token_files, write_token_files
from pitchside.llm.token_ids import tokenizer_json
from pitchside.llm.top_scores import top_scores
from pitchside.llm.toxicity import with_toxicity
from pitchside.llm.vector_links import vector_links
from pitchside.sources.tables import read_table
from pitchside.workspace import staged, store_path

#: Letters from which a text counts as long.
LONG = 4000
#: Weights of a balanced corpus: forms of text, then languages; sources of a language count alike.
WEIGHTS = {"long": 0.6, "short": 0.4, "en": 0.55, "de": 0.15, "es": 0.15, "fr": 0.15}


def linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors of one label with a cosine of 0.98 or more, and which one of each class to keep."""
    return vector_links(read_table(spark, folder, "embeddings"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches among all vectors for every twentieth vector."""
    vectors = read_table(spark, folder, "embeddings")
    return top_scores(vectors, vectors.where("vec_id % 20 = 0"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 ids, with a checksum for each piece."""
    pieces = pack_documents(read_table(spark, folder, "documents"), tokenizer_json())
    return in_order(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as token files and read back: place, length and checksum of each."""
    path = store_path(spark, f"token-files-{uuid.uuid4().hex}")
    write_token_files(read_table(spark, folder, "documents"), path, tokenizer_json())
    return read_token_files(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How well the rest of the corpus predicts each document, word by word, from the two words before."""
    return ngram_scores(read_table(spark, folder, "documents"), order=3)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents that share at least 80% of their four-word shingles, and which one of each to keep."""
    return near_documents(read_table(spark, folder, "documents"), size=4)


def balanced(docs: DataFrame, epoch_col: str | None = None) -> DataFrame:
    """As many words as ``docs`` hold, shared out over long and short texts, their languages and their sources."""
    form = F.when(F.length("text") >= LONG, "long").otherwise("short")
    return mix(docs, {"form": form, "lang": F.col("lang"), "source": F.col("source")}, WEIGHTS, epoch_col=epoch_col)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents chosen to the target weights, once for each epoch that takes them."""
    return balanced(read_table(spark, folder, "documents"), "epoch").select("doc_id", "epoch", "lang", "source", "n_chars")


def private_details_replaced(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal details replaced by surrogates, and how many each had."""
    return replace_details(read_table(spark, folder, "documents"), surrogate_key(spark), count_col="n_details")


def surrogate_key(spark: SparkSession) -> str:
    """The secret behind surrogates: ``spark.pitchside.surrogate.key``, or a new random one, so nobody can test guesses."""
    return spark.conf.get("spark.pitchside.surrogate.key", None) or secrets.token_hex(32)


def clustered_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's cluster after three rounds with 16 centroids, and how tight the clusters are."""
    found, centroids = cluster_vectors(read_table(spark, folder, "embeddings"))
    found = staged(found)
    digests = spark.createDataFrame([(i, centroid_digest(c)) for i, c in enumerate(centroids)], "cluster int, centroid_sha256 string")
    # One row per centroid.
    inertia = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).join(digests, "cluster")
    inertia = inertia.crossJoin(F.broadcast(inertia.agg(F.sum("cluster_inertia").alias("inertia"))))
    return found.join(F.broadcast(inertia), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def diverging_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their terms, and the ten terms that each favours most."""
    return source_divergence(read_table(spark, folder, "documents"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats ten or more words of a benchmark item, and of which items."""
    found = contaminated_spans(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return found.select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is toxic, and whether to reject it."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    return with_toxicity(docs, labels).select("doc_id", "quality_probability", "toxic_probability", "rejected")
