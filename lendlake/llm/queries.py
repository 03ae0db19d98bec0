"""The corpus jobs: each applies one operator to a whole table.

Every job takes a session and the folder of the corpus tables, and keeps its
intermediate tables under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.config import new_run_folder
from lendlake.llm import (alignment, byte_cnn, exact_dedup, jaccard_join, licences, nearest, packing, phrases, ppm_language,
                          sharding, simhash, token_store, trie_bpe)
from lendlake.llm.tables import read
from lendlake.llm.words import vocabulary


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another's text, and which one stays."""
    return exact_dedup.exact_duplicates(read(spark, folder, "documents"), new_run_folder(spark, "exact-duplicates"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of all documents, written as byte planes and read back."""
    run = new_run_folder(spark, "stored-tokens")
    chunks = token_store.write_tokens(read(spark, folder, "documents"), f"{run}/chunks",
                                      vocabulary("word_bpe_49k.json"))
    return token_store.checksums(token_store.read_tokens(chunks))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    return packing.packed(read(spark, folder, "documents"), new_run_folder(spark, "packed-sequences"),
                          vocabulary("byte_bpe_50k.json"))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter of the rows is held out."""
    docs = read(spark, folder, "documents")
    held_out = F.coalesce(crc_part(4) == 2, F.lit(False))
    found = ppm_language.predicted(docs, ppm_language.fit(docs, ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document; a fifth of the labels is held out."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(crc_part(5) == 0, F.lit(False))
    net = byte_cnn.fit(docs, read(spark, folder, "labels").filter(~held_out))
    return byte_cnn.scored(docs, net).select("doc_id", held_out.alias("held_out"), "score",
                                             (F.col("score") >= byte_cnn.PREDICTED_GOOD).cast("int").alias("predicted"))


def encoded_texts(spark: SparkSession, folder: str) -> DataFrame:
    """All documents encoded and decoded again, as digests."""
    return trie_bpe.round_trip_digests(read(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest.nearest(read(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0,
                           new_run_folder(spark, "nearest-vectors"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 even shards, copies together."""
    return sharding.balanced_shards(read(spark, folder, "documents"), new_run_folder(spark, "document-shards"))


def crc_part(parts: int) -> Column:
    """A fixed part, from 0, for each doc_id: its checksum modulo ``parts``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents, with its place in the text."""
    return licences.licence_notices(read(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that are nearly the same."""
    return jaccard_join.near_duplicates(read(spark, folder, "documents"), new_run_folder(spark, "near-duplicates"))


def word_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest word pairs and triples of each language."""
    return phrases.collocations(read(spark, folder, "documents"), new_run_folder(spark, "collocations"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary match in every document."""
    return alignment.token_alignment(read(spark, folder, "documents"), new_run_folder(spark, "aligned-tokens"),
                                     vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))


def edit_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of edited ones.  Every twentieth document
    also asks for all documents near it."""
    return simhash.edit_fingerprints(read(spark, folder, "documents"), new_run_folder(spark, "edit-fingerprints"),
                                     F.col("doc_id") % 20 == 0)
