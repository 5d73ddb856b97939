"""Each operator applied to a whole table of a folder, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import (
    byte_pairs,
    decontaminate,
    entropy,
    jaccard,
    licence_scan,
    mixing,
    quality_net,
    quality_rules,
    ranked_search,
    repeats,
    target_resampling,
    token_shards,
    warc,
)
from ledgerflow.sources.tables import read_table


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failure bits and the current policy's verdict for every document."""
    found = quality_rules.ledger(read_table(spark, folder, "documents"))
    return found.withColumns({
        "base_failed": quality_rules.rejected(F.col("failed"), "base"),
        "kept": ~quality_rules.rejected(F.col("failed")),
    })


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85% of their runs of four words."""
    return jaccard.similar_groups(read_table(spark, folder, "documents"), size=4, percent=85)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to shard files and describe each document from them."""
    return token_shards.tokenized(read_table(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How often a mixture with weights 5, 2, 1 over the sources takes each document."""
    return mixing.mixture(read_table(spark, folder, "documents"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document contains, with its edits and place."""
    return decontaminate.contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as web archives and describe each record read back."""
    return warc.archived(read_table(spark, folder, "pages"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The learned quality of every document; a quarter of the labels is held out and never learned from."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    net = quality_net.train(docs, read_table(spark, folder, "labels").filter(~held_out))
    return quality_net.scored(docs, net).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents, with its coverage and place."""
    return licence_scan.licences(read_table(spark, folder, "documents"))


def target_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-entropy difference of every document, with the documents labelled good as the target."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    good = read_table(spark, folder, "labels").filter("quality = 1").select("doc_id").distinct().withColumn("target", F.lit(True))
    return entropy.entropy_difference(docs, entropy.fit(docs.join(good, "doc_id", "left")))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without its 200-byte strings that occur more than once."""
    return repeats.without_repeats(read_table(spark, folder, "documents")).drop("kept")


def byte_pair_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document by byte pairs, decode the ids again, and give the digests of both."""
    definition = byte_pairs.rank_file()
    tokens = byte_pairs.encoded(read_table(spark, folder, "documents"), definition)
    return byte_pairs.decoded(tokens, definition).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("content", 256).alias("decoded_sha256"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents with 20 words or more, drawn by their likeness to the benchmark texts."""
    found = target_resampling.resampled(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.best_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
