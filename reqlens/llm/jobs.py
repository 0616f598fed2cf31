"""Jobs over the tables of a folder: each takes ``(spark, tables_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reqlens.llm import bpe, rank_bpe
from reqlens.llm.collocations import collocations
from reqlens.llm.common import checkpointed, read_table
from reqlens.llm.encoding import tokenizer_file
from reqlens.llm.html_text import extract_main_text
from reqlens.llm.language_id import fit_languages, identify_language
from reqlens.llm.near_duplicates import near_duplicates
from reqlens.llm.packing import pack, token_pieces
from reqlens.llm.quality import fit_quality, judge_quality
from reqlens.llm.span_dedup import remove_repeated_spans
from reqlens.llm.suffix_tree import score_texts
from reqlens.llm.token_counts import token_count
from reqlens.llm.vector_codes import codebooks_digest, encode_vectors, fit_codebooks

BYTE_TOKENIZER = "byte_bpe_50k.json"
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
MAX_TOKENS = 512
SEQUENCE_TOKENS = 2048


def fold(folds: int) -> Column:
    """A document's fold, from its id alone, so that training and test rows stay apart."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's class of near duplicates (its first document) and number of links."""
    return near_duplicates(read_table(spark, tables_dir, "documents")).select(
        F.col("id").alias("doc_id"), "class_id", "n_links"
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a network trained on two thirds of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = fold(3) == 1
    network = fit_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), identify_language("text", network).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")


def byte_pair_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    path = tokenizer_file(BYTE_TOKENIZER)
    docs = read_table(spark, tables_dir, "documents")
    tokens = docs.select("doc_id", bpe.encode_and_decode("text", path).alias("t"))
    return tokens.select(
        "doc_id",
        (F.length("t.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("t.ids", 256).alias("ids_sha256"),
        F.sha2("t.decoded", 256).alias("decoded_sha256"),
    )


def byte_rank_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's tokens in a vocabulary for many languages, and of the decoded bytes."""
    path = tokenizer_file(RANK_FILE)
    docs = read_table(spark, tables_dir, "documents")
    tokens = docs.select("doc_id", rank_bpe.encode_and_decode("text", path).alias("t"))
    return tokens.select(
        "doc_id",
        F.size("t.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("t.ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("t.decoded", 256).alias("decoded_sha256"),
    )


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probabilities of every document by a model of six sevenths of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", (fold(7) == 2).alias("held_out"))
    return score_texts(docs, docs.where("not held_out"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule measures and quality verdict of every document, trained on ``labels``."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_quality(docs, read_table(spark, tables_dir, "labels"))
    return docs.select("doc_id", judge_quality("text", model).alias("q")).select("doc_id", "q.*")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", extract_main_text("html").alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a 512-token context."""
    counted = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count("text", tokenizer_file(BYTE_TOKENIZER)).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A place for every document in training sequences of 2048 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pieces of ``docs`` with their sequence, offset and a checksum of their token ids."""
    pieces = token_pieces(docs, tokenizer_file(WORD_TOKENIZER), SEQUENCE_TOKENS)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without passages that occur earlier in the corpus."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    cleaned = remove_repeated_spans(docs, removed="n_removed")
    return cleaned.withColumn("n_chars", F.coalesce(F.char_length("text"), F.lit(0)).cast("long"))


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable embedding as sixteen bytes, with its error and that of its label."""
    vectors = read_table(spark, tables_dir, "embeddings")
    codebooks = fit_codebooks(vectors, "vec_id", "embedding")
    coded = checkpointed(
        vectors.select("vec_id", "label", encode_vectors("embedding", codebooks).alias("c"))
        .where("c.code is not null").select("vec_id", "label", "c.*")
    )
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256"),
    )


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest collocations of each language of the documents."""
    return collocations(read_table(spark, tables_dir, "documents")).withColumnRenamed("language", "lang")
