"""Preprocess a training corpus: filter, deduplicate, decontaminate and tokenise raw documents.

Each stage consumes the full output of the previous stage. All but the last return the ``documents`` columns and pass
extra columns through unchanged, whatever their names. No stage truncates long texts, and all accept empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2

from fairfunnel.llm.bpe import encode_documents
from fairfunnel.llm.decontamination import decontaminate
from fairfunnel.llm.execution import checkpoint
from fairfunnel.llm.jaccard_join import drop_former_duplicates, drop_near_duplicates
from fairfunnel.llm.jobs import default_tokenizer_path, read_table
from fairfunnel.llm.line_dedup import drop_common_lines
from fairfunnel.llm.quality import drop_low_quality
from fairfunnel.sources.scratch import scratch_folder


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or do not resemble those labelled good.

    Null and empty texts are dropped. Rows are evaluated on their own text, so null and duplicate ids have no effect.
    """
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines found in three or more documents, keeping each in the document with the highest id.

    Documents left below the base rules' ten-word minimum are dropped, as are null and empty texts. Duplicate rows
    are preserved.
    """
    return drop_common_lines(docs).filter(col("text").rlike(r"\A(?:\s*+\S++){10}"))


def jaccard_join(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster.

    The first pass clusters the original texts, before line deduplication, and keeps the most complete document.
    The second pass clusters the current texts. Ties are broken by lowest id, and duplicate rows are reduced to one.
    Rows with a null id or no words are always kept.
    """
    deduplicated_df = drop_former_duplicates(
        docs, read_table(spark, sf_dir, "documents"), width=5, similarity=0.8
    )
    return drop_near_duplicates(deduplicated_df, width=5, similarity=0.8)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark.

    Null and empty texts are kept. Rows are evaluated on their own text, so null and duplicate ids have no effect.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as BPE token ids, with a SHA-256 digest of the decoded text.

    Null and empty texts produce no tokens. Each input row produces one output row, regardless of its id.
    """
    encoded_df = encode_documents(docs, default_tokenizer_path())
    return encoded_df.select(
        "doc_id", "n_tokens", "token_ids", sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("jaccard_join", jaccard_join),
    ("decontamination", decontamination),
    ("bpe_encoding", bpe_encoding),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, last_stage) = STAGES
    with scratch_folder(spark) as checkpoint_dir:
        for _, stage in cleaning_stages:
            docs = checkpoint(stage(spark, docs, sf_dir), checkpoint_dir)
        return checkpoint(last_stage(spark, docs, sf_dir))
