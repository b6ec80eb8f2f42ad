"""The corpus operators over the tables of a warehouse folder, with production settings.

Each function takes a session and the folder, works on the whole table, and describes every row
of its result by digests, so that two runs can be compared without moving texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivelake.llm import (alignment, byte_pairs, exact_dedup, minhash, mixing, packing, passages, pii, quality,
                           simhash, token_files, warc)
from drivelake.llm.common import read_table, staged
from drivelake.session import scratch_path

VOCABULARY = "word_bpe_49k.json"
#: Byte-level merge ranks, for many languages and for English, and a model of word pieces.
MANY_LANGUAGES, ENGLISH, WORD_PIECES = "byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"


def vocabulary(folder: str | None = None, name: str = VOCABULARY) -> str:
    """The vocabulary file ``name`` in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def usable(labels: DataFrame) -> DataFrame:
    """Labelled documents, ``good`` if they are of high quality and not toxic."""
    return labels.select("doc_id", (
        (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).alias("good"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by its text and its site."""
    return quality.judged(read_table(spark, folder, "documents"), usable(read_table(spark, folder, "labels")))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens."""
    return packing.pack(read_table(spark, folder, "documents"), vocabulary(), 2048, end_id=0)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and its edited text, and search near ones for each twentieth.

    For ids divisible by 20, ``n_near`` is the number of other documents as near as near copies
    are. Documents that such a search links share their ``near_group``; others have their own
    fingerprint there.
    """
    prints = staged(simhash.edit_stability(read_table(spark, folder, "documents"), staged), "fingerprints")
    queried = F.pmod("doc_id", F.lit(20)) == 0
    near = simhash.near_groups(prints.select("fingerprint", queried.alias("queried")), simhash.NEAR_COPY)
    return prints.join(near, "fingerprint", "left").select(
        *prints.columns, F.when(queried, F.col("n_near")).alias("n_near"),
        F.coalesce("near_group", "fingerprint").alias("near_group"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives, read these back and describe each capture.

    ``n_request`` and ``n_metadata`` count the records that belong to the capture, and
    ``request_sha256`` and ``metadata_sha256`` are digests of these in order, written as JSON.
    """
    archives = scratch_path(spark, "warc")
    files = warc.write_archives(read_table(spark, folder, "pages"), archives)
    page = r"^urn:page:(-?\d+):"
    return warc.captures(warc.read_records(files, archives)).select(
        F.regexp_extract("capture_id", page, 1).cast("long").alias("page_id"), "payload_bytes", "payload_digest",
        "record_type", F.regexp_extract("refers_to", page, 1).cast("long").alias("refers_to"),
        *[F.size(t).alias(f"n_{t}") for t in ("request", "metadata")],
        *[F.sha2(F.to_json(F.sort_array(t)), 256).alias(f"{t}_sha256") for t in ("request", "metadata")])


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Find all documents whose texts are equal but for white space."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents at source weights of 5, 2 and 1 in turn."""
    mixed = mixing.mix(read_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"), "copies")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share four fifths of their four-word shingles."""
    return minhash.near_duplicates(read_table(spark, folder, "documents"), size=4, percent=80)


def token_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token ids, read the files back and describe each document."""
    return token_files.token_file_digest(spark, read_table(spark, folder, "documents"), vocabulary(), end_id=1)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Find personal data in every document."""
    docs = read_table(spark, folder, "documents")
    return pii.personal_data(docs, pii.train(docs))


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 50 words and more that an earlier document has too."""
    return passages.repeated_passages(read_table(spark, folder, "documents"), window=50).drop("kept_text")


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with byte-level merges and decode it again."""
    ranks = vocabulary(name=MANY_LANGUAGES)
    tokens = byte_pairs.encoded(read_table(spark, folder, "documents"), ranks)
    return byte_pairs.decoded(tokens, ranks).select(
        "doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("data", 256).alias("decoded_sha256"))


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Compare two tokenizers over all documents: where their tokens end together, and how usual each link is."""
    groups = alignment.aligned(read_table(spark, folder, "documents"), vocabulary(name=ENGLISH), vocabulary(name=WORD_PIECES))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    links = staged(groups.select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"),
                                 digest.alias("groups_sha256"), "links"), "token-links")
    return alignment.with_support(links)
