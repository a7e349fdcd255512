"""Jobs that run each text operator on the tables in a data directory and return an easily verified result.

The directory holds ``documents``, ``pages``, ``benchmark`` and ``labels`` as Parquet. Where an operator
returns long texts or lists, the job reports their SHA-256.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    inline,
    lit,
    sha2,
    size,
    substring,
    transform,
)

from fairfunnel.llm.backoff import score_documents
from fairfunnel.llm.bpe import encode_documents
from fairfunnel.llm.collocations import mine_collocations
from fairfunnel.llm.decontamination import find_contamination
from fairfunnel.llm.html_extraction import extract_main_text
from fairfunnel.llm.jaccard_join import similarity_classes
from fairfunnel.llm.line_dedup import dedup_lines
from fairfunnel.llm.packing import ID_TYPE, pack_documents
from fairfunnel.llm.quality import score_quality
from fairfunnel.llm.sharding import assign_shards
from fairfunnel.llm.source_divergence import audit_sources
from fairfunnel.llm.toxicity import DEFAULT_THRESHOLD, score_toxicity

TOKENIZER_FILE = "byte_bpe_50k.json"
N_FOLDS = 5

# The tokenizer used for sequence packing, and its end-of-document token id.
PACKING_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_tokenizer_path(file_name: str = TOKENIZER_FILE) -> Path:
    """Return the path of a tokenizer file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return Path(os.environ["TOKENIZER_DIR"]) / file_name


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with a Jaccard similarity of at least 0.85 on four-word shingles."""
    return similarity_classes(
        read_table(spark, data_dir, "documents"),
        width=4,
        similarity=0.85,
        count_links=False,
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of duplicate lines dropped from each document and a digest of the remaining text."""
    deduplicated = dedup_lines(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", sha2("kept_text", 256).alias("kept_sha256")
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matched item ids."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    n_items = size("item_ids").cast("long")
    items_digest = _list_digest("item_ids")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        n_items.alias("n_items"),
        items_digest.alias("items_sha256"),
        "contaminated",
    )


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by byte size, keeping identical texts in the same shard.

    The assignment is recomputed whenever the shard count changes, so ``grown_shard`` cannot be predicted and is null.
    """
    sharded = assign_shards(read_table(spark, data_dir, "documents"), n_shards=16)
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality rule statistics and whether it passes the filter."""
    scored = score_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    stat_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored.select(
        "doc_id", *stat_columns, "base_failed", "kept", "anomaly_score"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    encoded = encode_documents(
        read_table(spark, data_dir, "documents"),
        tokenizer_path or default_tokenizer_path(),
    )
    ids_digest = _list_digest("token_ids").alias("ids_sha256")
    decoded_digest = sha2("decoded", 256).alias("decoded_sha256")
    return encoded.select("doc_id", "n_tokens", ids_digest, decoded_digest)


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. One fifth are ``held_out`` from training so that accuracy can be measured."""
    held_out = crc32(col("doc_id").cast("string")) % N_FOLDS == 0
    scored = score_toxicity(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "labels").filter(~held_out),
    )
    predicted = (col("score") >= DEFAULT_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "threshold",
        "flagged",
    )


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's score and perplexity under a leave-one-out trigram model."""
    return score_documents(read_table(spark, data_dir, "documents"))


def packing(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences that each match the corpus's source mix, and return chunk positions.

    Each chunk's checksum is computed from the packed sequence.
    """
    tokenizer = tokenizer_path or default_tokenizer_path(PACKING_TOKENIZER_FILE)
    sequences = pack_documents(
        read_table(spark, data_dir, "documents"), tokenizer, END_OF_DOCUMENT
    )

    def with_checksum(chunk: Column) -> Column:
        ids = substring(
            "tokens",
            chunk["offset"] * ID_TYPE.itemsize + 1,
            chunk["length"] * ID_TYPE.itemsize,
        )
        return chunk.withField("ids_crc32", crc32(ids))

    chunks = sequences.select("sequence_id", inline(transform("pieces", with_checksum)))
    return chunks.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 two- or three-word collocations in each language.

    ``a`` is the phrase count, ``l`` and ``r`` are the counts of its two parts, and ``n`` is the language's word count.
    """
    phrases = mine_collocations(read_table(spark, data_dir, "documents"))
    counts = ("count AS a", "left_count AS l", "right_count AS r", "n_words AS n")
    extensions = ("n_left_extensions", "n_right_extensions")
    return phrases.selectExpr(
        "lang", "bigint(rank) AS rank", "phrase", *counts, "score", *extensions
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise source divergences within each language, and each source's 200 most distinctive terms."""
    pairs, terms = audit_sources(read_table(spark, data_dir, "documents"))
    return pairs.selectExpr(
        "lang",
        "source",
        "'pair' AS part",
        "other AS item",
        "divergence AS value",
        "rank",
    ).union(terms.selectExpr("lang", "source", "'term'", "term", "excess", "rank"))


def _list_digest(column: str) -> Column:
    return sha2(array_join(col(column).cast("array<string>"), ","), 256)
