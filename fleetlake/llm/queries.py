"""Queries that run each operator on a full table in a corpus directory, using production settings.

When an operator's output is as large as the corpus, the query returns digests instead, which can be compared across
runs or systems.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm import warc
from fleetlake.llm.corpus import read_corpus_table, tokenizer_file, split_words
from fleetlake.llm.embedding_dedup import deduplicate_embeddings
from fleetlake.llm.html_extraction import extract_main_text
from fleetlake.llm.jaccard_join import jaccard_components
from fleetlake.llm.license_scan import scan_licenses
from fleetlake.llm.packing import pack_along_curve
from fleetlake.llm.quality_classifier import classify_quality
from fleetlake.llm.quality_rules import apply_quality_rules
from fleetlake.llm.sentence_pieces import encode_pieces
from fleetlake.llm.substring_dedup import remove_repeated_passages
from fleetlake.llm.token_files import read_token_files, write_token_files
from fleetlake.operators.joins import join_salted
from fleetlake.sources.workspace import materialize, output_folder

PIECE_MODEL = "piece_bpe_32k.model"
TOKEN_FILE_TOKENIZER = "byte_bpe_50k.json"
TOKEN_FILE_END_ID = 0
PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 2


def sentencepiece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    model_file = tokenizer_file(PIECE_MODEL, tokenizer_dir)
    return encode_pieces(
        read_corpus_table(spark, data_dir, "documents"), model_file, round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(
            F.substring_index(F.substr(F.to_json("ids"), F.lit(2)), "]", 1), 256
        ).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a rule ensemble trained on the labelled documents."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return classify_quality(docs, labels)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the near-duplicate links and cluster of each embedding."""
    return deduplicate_embeddings(read_corpus_table(spark, data_dir, "embeddings"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents, returning removed word counts and digests of the remaining words."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    )
    digest = F.sha2(F.concat_ws(" ", split_words("text")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def shingle_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the near-duplicate cluster of each document."""
    return jaccard_components(read_corpus_table(spark, data_dir, "documents"))


def warc_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC and read them back, returning each page's payload size, digest and revisit target."""
    folder = str(output_folder(spark, out_dir, "warc"))
    warc.write_warc(read_corpus_table(spark, data_dir, "pages"), folder)
    captures = warc.assemble_captures(
        warc.read_warc_records(spark, folder, keep_bodies=False)
    ).captures
    fields = ["payload_bytes", "payload_digest", "record_type"]
    pages = materialize(
        captures.select(
            "capture_id",
            warc.metadata_field(warc.PAGE_ID_FIELD).cast("bigint").alias("page_id"),
            F.col("response.refers_to").alias("revisited"),
            *[f"response.{name}" for name in fields],
        )
    )
    originals = pages.selectExpr("capture_id AS revisited", "page_id AS refers_to")
    return join_salted(pages, originals, ["revisited"], "page_id", "left").select(
        "page_id", *fields, "refers_to"
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses quoted in each document."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def token_file_round_trip(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files and read them back, returning each one's start offset, length and checksum."""
    folder = str(output_folder(spark, out_dir, "tokens"))
    tokenizer = tokenizer_file(TOKEN_FILE_TOKENIZER, tokenizer_dir)
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"),
        folder,
        tokenizer,
        TOKEN_FILE_END_ID,
    )
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 4096-token sequences, returning each document chunk with its token ids and their checksum."""
    chunks = pack_along_curve(
        docs, tokenizer_file(PACKING_TOKENIZER, tokenizer_dir), PACKING_END_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's checksum and position in the training sequences."""
    return pack_documents(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and quality rule results, using `source` as the host."""
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    results = apply_quality_rules(
        read_corpus_table(spark, data_dir, "documents"), "source"
    )
    return results.select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        "host_failure_rate",
        "host_rejected",
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))
