"""Text jobs over a folder of tables: documents, pages, benchmark and labels.

Each is a function of (session, folder) and covers its whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import quality, toxicity
from larder.llm.collocations import collocations
from larder.llm.decontaminate import find_passages
from larder.llm.exact_dedup import copy_groups
from larder.llm.near_dedup import near_duplicate_groups
from larder.llm.repeated_passages import kept_text_digests
from larder.llm.similarity_join import similar_document_groups
from larder.llm.source_mix import mixed_sizes
from larder.llm.url_filter import judge_urls
from larder.sources.tables import read_table

#: From this score on, a document is predicted to have a label.
THRESHOLD = 0.7


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that stand in documents, whole or with a few edits."""
    return find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, and by which rule."""
    return judge_urls(read_table(spark, folder, "pages"))


def _scored(docs: DataFrame, held_out: Column, score: Column) -> DataFrame:
    rows = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return rows.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def _fold(folds: int) -> Column:
    """A document's fold; one fold's labels are kept from learning, so that scores can be checked on it."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability of being toxic, learned from two thirds of the labels."""
    docs, labels = (read_table(spark, folder, t) for t in ("documents", "labels"))
    model = toxicity.fit(docs, labels.where(_fold(3) != 1))
    return _scored(docs, _fold(3) == 1, toxicity.score(model)(F.col("text")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability of being of good quality, learned from three quarters of the labels."""
    docs, labels = (read_table(spark, folder, t) for t in ("documents", "labels"))
    network = quality.fit(docs, labels.where(_fold(4) != 2))
    return _scored(docs, _fold(4) == 2, quality.score(network)(F.col("text")))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near-duplicates, by pairs of words."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), shingle=2, percent=80)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources takes of each document."""
    return mixed_sizes(read_table(spark, folder, "documents"))


def unrepeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document without passages that occurred earlier."""
    return kept_text_digests(read_table(spark, folder, "documents"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of equal texts and which of them stays."""
    return copy_groups(read_table(spark, folder, "documents")).select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of similar documents, by four words in a row."""
    return similar_document_groups(read_table(spark, folder, "documents"), shingle=4, percent=85)


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each lang whose words attract each other most."""
    return collocations(read_table(spark, folder, "documents"))
