"""Corpus jobs by name: each takes a session and a folder of Parquet tables.

They apply the operators to whole tables and add digests of what these return.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.exact_dedup import exact_duplicates
from tallyline.llm.fingerprints import document_fingerprints
from tallyline.llm.jaccard_join import linked_documents
from tallyline.llm.language_id import fit_languages, held_out, predict_languages
from tallyline.llm.mixing import mixed_documents
from tallyline.llm.packing import pack_documents
from tallyline.llm.passages import repeated_passages
from tallyline.llm.personal_data import KINDS, personal_data
from tallyline.llm.token_store import locate, read_documents, write_token_store
from tallyline.llm.warc import read_archives, write_archives
from tallyline.llm.word_bpe import encode_documents

END_ID = 2
PACKED_END_ID = 1


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def corpus_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """How alike every document's fingerprint is to its edited form's and to the next document's."""
    return document_fingerprints(table(spark, folder, "documents"))


def corpus_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    found = personal_data(table(spark, folder, "documents"))
    names = F.array(*map(F.lit, KINDS))
    listed = lambda spans: F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")
    kinds = F.col("rule_spans")["kind"]
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{kind}")
              for k, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("rule_spans")), 256).alias("base_sha256"),
                        listed(F.concat("rule_spans", "added_spans")).alias("spans"),
                        F.size("added_spans").cast("long").alias("n_added"))


def corpus_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix takes of every document, when in the training, and at which place in its order."""
    return mixed_documents(table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "position", "places")


def corpus_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of all documents, written to a store and read back by key."""
    docs = table(spark, folder, "documents")
    store = write_token_store(docs, tokenizer_file("byte_bpe_50k.json"), END_ID)
    return read_documents(store, locate(store, docs)).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def corpus_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most of their five-word shingles."""
    return linked_documents(table(spark, folder, "documents"))


def corpus_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; one in five was held out of the training."""
    docs = table(spark, folder, "documents")
    return predict_languages(docs, fit_languages(docs)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def corpus_word_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    done = encode_documents(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return done.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def corpus_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that a document shares with an earlier one, exactly or nearly."""
    return repeated_passages(table(spark, folder, "documents"))


def corpus_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the copy of its text that stays."""
    return exact_duplicates(table(spark, folder, "documents")).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to compressed web archives and read back, without their payloads."""
    return read_archives(write_archives(table(spark, folder, "pages"))).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def corpus_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of a document that is a training sequence, with a checksum of its token ids."""
    packed = pack_documents(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), PACKED_END_ID,
                            ranks_file=tokenizer_file("byte_bpe_50k.tiktoken"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
