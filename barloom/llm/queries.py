"""Predefined queries that run the operators on a data directory. Each takes ``(spark, data_dir)``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    crc32,
    greatest,
    length,
    lit,
    sha2,
    size,
    struct,
    translate,
)

from barloom.llm.chat import format_conversations
from barloom.llm.fill_in_middle import fill_in_middle, restore_text
from barloom.llm.jaccard_join import jaccard_components, jaccard_link_counts
from barloom.llm.near_duplicates import cluster_near_duplicates
from barloom.llm.neighbours import build_index, search_index
from barloom.llm.packing import pack_texts
from barloom.llm.piece_model import PieceModel
from barloom.llm.quality import BASE_RULES, evaluate_quality
from barloom.llm.repeated_spans import remove_repeated_spans
from barloom.llm.scans import with_group_aggregates
from barloom.llm.sentence_pieces import round_trip_pieces
from barloom.llm.sharding import assign_shards, link_exact_duplicates
from barloom.llm.tables import read_corpus_table, coalesce_text, tokenizer_file
from barloom.llm.token_files import read_token_files, write_token_files
from barloom.llm.url_filter import filter_urls, find_mirror_links, build_rule_table
from barloom.llm.vector_codes import (
    encode_vectors,
    filter_finite_vectors,
    train_codebooks,
)
from barloom.session import new_work_folder
from barloom.sources.folders import write_table

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
URL_RULES = {
    "block": ("net/", "example.com/de/"),
    "allow": ("example.net/en/", "org/fr/"),
}
QUALITY_MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents and flag the one to keep in each cluster."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each one whose id is divisible by 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return search_index(build_index(vectors), vectors.filter("vec_id % 50 = 0"), k=5)


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the token ids and the decoded text."""
    model = PieceModel.load(tokenizer_file(PIECE_MODEL))
    decoded_df = round_trip_pieces(
        read_corpus_table(spark, data_dir, "documents"), model
    )
    return decoded_df.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the SentencePiece ids of all documents into padded training sequences of 512 to 8,192 tokens."""
    return pack_texts(
        read_corpus_table(spark, data_dir, "documents"),
        PieceModel.load(tokenizer_file(PIECE_MODEL)),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard assignment and checksum.

    The eight shards are balanced by row count and keep exact duplicates together. Rows are deduplicated by id,
    keeping the longest text.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    text = coalesce_text().cast("binary")
    text_stats = struct(
        (length(text).cast("long") + 1).alias("size"), crc32(text).alias("text_crc32")
    )
    stats_df = (
        docs.select("doc_id", text_stats.alias("own"))
        .groupBy("doc_id")
        .agg(F.max("own").alias("own"))
    )
    stats_df = stats_df.select("doc_id", "own.*")
    assignments_df = assign_shards(
        docs, link_exact_duplicates(docs), shards=8
    ).withColumn("grown_shard", lit(None).cast("int"))
    return stats_df.withColumn("law", lit("rows")).join(assignments_df, "doc_id")


def rendered_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations as ChatML with loss spans, dropping any that are a duplicate or prefix of another."""
    return format_conversations(read_corpus_table(spark, data_dir, "conversations"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each page's URL is allowed, based on the URL rules and the aliases declared by the pages."""
    return filter_urls(
        read_corpus_table(spark, data_dir, "pages"),
        build_rule_table(spark, **URL_RULES),
    )


def mirrored_page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag URLs as in ``page_verdicts``, also propagating blocks to mirror pages with an identical article."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return filter_urls(
        pages, build_rule_table(spark, **URL_RULES), find_mirror_links(pages)
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's measures, whether it fails the length or repetition rule, and whether it is kept."""
    evaluated_df = evaluate_quality(
        read_corpus_table(spark, data_dir, "documents"), report=QUALITY_MEASURES
    )
    measures = {name: col(name) for name in QUALITY_MEASURES}
    base_failed = greatest(*(rule.rejects(measures) for rule in BASE_RULES))
    return evaluated_df.select(
        "doc_id", *QUALITY_MEASURES, base_failed.alias("base_failed"), "kept"
    )


def repeated_span_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document repeats 100 or more bytes of earlier text, with a digest of the remainder."""
    n_removed = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeated_spans(
        read_corpus_table(spark, data_dir, "documents"), min_bytes=100
    ).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to range-coded token files, then read back each document's offset, length and checksum."""
    output_dir = new_work_folder(spark, "token-files")
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"),
        output_dir,
        tokenizer_file(BYTE_TOKENIZER),
        end_id=0,
    )
    tokens_df = read_token_files(spark, output_dir, as_bytes=True)
    return tokens_df.selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def similarity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's four-word shingle count and its connected component at 85% Jaccard similarity."""
    return jaccard_components(read_corpus_table(spark, data_dir, "documents"))


def similarity_link_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``similarity_components`` with each document's number of directly linked documents."""
    return jaccard_link_counts(read_corpus_table(spark, data_dir, "documents"))


def infilling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's fill-in-the-middle split, with digests of the transformed and restored text."""
    return fill_in_middle(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        col("n_units").alias("n"),
        "form",
        col("prefix_units").alias("prefix_chars"),
        col("middle_units").alias("middle_chars"),
        sha2("text", 256).alias("output_sha256"),
        sha2(restore_text(), 256).alias("restored_sha256"),
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantise each finite embedding to 16 bytes, with its error, its label's total error and the codebook digest."""
    vectors = filter_finite_vectors(read_corpus_table(spark, data_dir, "embeddings"))
    codebooks = train_codebooks(vectors)
    encoded_df = encode_vectors(vectors, codebooks).select(
        "vec_id", "label", "code", "error"
    )
    codes_df = write_table(encoded_df, new_work_folder(spark, "codes"))
    return with_group_aggregates(
        codes_df, "label", "vec_id", label_error=(F.sum, col("error"))
    ).select(
        "vec_id",
        translate(F.hex("code"), "ABCDEF", "abcdef").alias("code"),
        "error",
        "label_error",
        lit(codebooks.digest()).alias("codebooks_sha256"),
    )
