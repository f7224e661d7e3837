"""Build training sequences from raw documents: quality filtering, near-deduplication, span deduplication and packing.

Every stage is a function of ``(spark, docs, sf_dir)``. Its output is written to Parquet and read back as the next
stage's ``docs``, so losing an executor only requires recomputing part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from barloom.llm.near_duplicates import drop_near_duplicates
from barloom.llm.packing import pack_texts
from barloom.llm.piece_model import PieceModel
from barloom.llm.quality import drop_low_quality
from barloom.llm.queries import PIECE_MODEL
from barloom.llm.repeated_spans import drop_repeated_spans
from barloom.llm.tables import read_corpus_table, tokenizer_file
from barloom.session import new_work_folder
from barloom.sources.folders import write_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the rows that pass all quality rules, preserving all columns regardless of name.

    Texts are evaluated without truncation, and null or empty texts fail. Duplicate rows are evaluated independently.
    """
    return drop_low_quality(docs)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the rows with the lowest ``doc_id`` in each cluster.

    Texts are compared without truncation, and null and empty texts form one cluster. Identical rows are kept or dropped
    together. Rows with a null id belong to no cluster and are kept. All columns are preserved regardless of name.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of 100 bytes or more that duplicate earlier text, and recompute ``n_chars``.

    Texts are searched without truncation. Rows that lose all their text or have a null id are dropped. Identical rows
    are deduplicated, and null text is treated as empty. Other columns are preserved regardless of name.
    """
    return drop_repeated_spans(docs).withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' SentencePiece ids into padded sequences of 512 to 8,192 tokens, recording each chunk's source.

    Null or empty text yields only the EOS token, and very long texts are split into chunks. Each document id is packed
    once, and rows with a null id are skipped. Other columns are ignored regardless of name.
    """
    return pack_texts(docs, PieceModel.load(tokenizer_file(PIECE_MODEL)))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_dedup", keep_one_of_each_class),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Every stage accepts an empty table."""
    work_folder = new_work_folder(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{work_folder}/{name}")
    return docs
