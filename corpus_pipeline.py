"""The corpus pipeline: from raw documents to token ids in training order.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written and
read again as the next stage's documents. All but the last keep the columns; the mix adds
each document's training position, which the last one hands on.

Every stage keeps repeated rows and rows without a doc_id together with those that share
it, treats a null text as an empty one, and gives an empty table for an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.exact_dedup import exact_duplicates
from tallyline.llm.jaccard_join import linked_documents
from tallyline.llm.jobs import table, tokenizer_file
from tallyline.llm.language_id import UNKNOWN, fit_languages, label_rows
from tallyline.llm.mixing import curriculum, mixed_documents
from tallyline.llm.storage import staged
from tallyline.llm.word_bpe import encode_rows


def only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``kept``. Rows that share an id, or have none, stay or go together."""
    ids = kept.select(F.col("doc_id").alias("kept_id"))
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["kept_id"]), "left_semi")


def with_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a recognisable language, and name the language of the unlabelled."""
    found = label_rows(docs.select(F.struct("*").alias("row"), "text"), fit_languages(docs))
    named = F.col("row").withField("lang", F.coalesce("row.lang", "lang_pred"))
    return found.filter(F.col("lang_pred") != UNKNOWN).select(named.alias("row")).select("row.*")


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return only(docs, exact_duplicates(docs).filter("doc_id <=> keep_id"))


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group that near-duplicate links connect."""
    return only(docs, linked_documents(docs).filter("doc_id <=> component_id"))


def in_training_order(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents by their source's target weight, in the curriculum's order."""
    return curriculum(docs, mixed_documents(docs))


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with its training position where it has one."""
    kept = F.struct(*[c for c in ("doc_id", "position") if c in docs.columns])
    done = encode_rows(docs.select(kept.alias("row"), "text"), tokenizer_file("word_bpe_49k.json"))
    return done.select("row.*", "token_ids", "decoded")


STAGES = [("language", with_language), ("exact copies", without_copies), ("near copies", without_near_copies),
          ("mix", in_training_order), ("encode", encoded)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the stages to the documents table, each to what the one before it wrote."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
