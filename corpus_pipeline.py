"""From raw documents to packed training sequences.

Noise in no language goes, one document of each group of near duplicates
stays, personal data is replaced, sources are mixed to target weights, and the
documents are packed in that order.  Every stage works on all rows the stage
before it kept; its result is written as Parquet and read again by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.common import read_table, saved
from reelstats.llm.language_id import document_records, fit_on_labelled, identify_languages
from reelstats.llm.mixing import by_place, mix_sources, source_weights
from reelstats.llm.near_duplicates import near_duplicates
from reelstats.llm.packing import pack_documents, piece_digests
from reelstats.llm.personal_data import redact
from reelstats.llm.tokenizing import tokenizer_file


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text and those whose text is noise; texts in unlabelled languages stay.

    If no document names its language, nothing tells text from noise, and all text stays.
    """
    model = fit_on_labelled(docs)
    if not model.languages:
        return docs.where(F.length(F.trim("text")) > 0)
    found = identify_languages(document_records(docs), model)
    return docs.join(found.where("language is null").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    copies = near_duplicates(docs, percent=80).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts; ``n_chars`` follows the new text."""
    return redact(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each row's ``slot`` and ``position`` in a mixture that lifts small sources.

    Files are not read back in the order in which they were written, so the place
    has to be in the rows.
    """
    return mix_sources(docs, source_weights(docs)).select("doc.*", "slot", "position")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of 2048, numbered along the mixture."""
    return piece_digests(pack_documents(by_place(docs), tokenizer_file("word_bpe_49k.json")))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_copy),
    ("personal_data", replace_personal_data),
    ("mixture", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
