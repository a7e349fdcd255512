"""Score documents with a stupid-backoff n-gram model (Brants et al., 2007).

A word's score is the relative frequency of the longest known n-gram ending in it, multiplied by ``backoff``
for each context word dropped. An out-of-vocabulary word backs off once more and uses a count of one.
The model consists only of count tables, which ``gram_counts`` builds and joins, so no task loads it in full.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide

from fairfunnel.llm.arrays import changes, argsort_hashes, parent_indices
from fairfunnel.llm.execution import checkpoint
from fairfunnel.llm.gram_counts import Block, join_counts, store_corpus
from fairfunnel.llm.words import iter_ngram_hashes, count_remaining_words
from fairfunnel.sources.scratch import scratch_folder

_SCORES_SCHEMA = (
    "doc_id long, n_words long, n_unknown long, n_backed_off long, log10_score double"
)


def score_documents(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
) -> DataFrame:
    """Compute ``log10_score`` (summed over words) and ``perplexity`` for each row of ``docs``.

    Text is split on ASCII whitespace and A-Z is lowercased. Counts come from ``corpus`` if given, otherwise
    from all *other* rows of ``docs`` (leave-one-out), so duplicates of a document still contribute to its score.
    ``n_unknown`` counts out-of-vocabulary words. ``n_backed_off`` counts words not seen with their full
    context, including unknown words. A text with no words has a score of 0 and a null perplexity.
    ``doc_id`` is passed through and may be null.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError("order must be at least 1, and backoff above 0 and at most 1")
    with scratch_folder(docs.sparkSession) as scratch_dir:
        stored_docs = store_corpus(docs, scratch_dir)
        stored_corpus = (
            stored_docs if corpus is None else store_corpus(corpus, scratch_dir)
        )
        score_fn = partial(
            _score_block,
            order=order,
            backoff=backoff,
            total=stored_corpus.n_words,
            leave_out=corpus is None,
        )
        ngram_fn = partial(_extract_ngrams, order=order)
        scores = checkpoint(
            join_counts(
                stored_docs,
                stored_corpus,
                ngram_fn,
                score_fn,
                _SCORES_SCHEMA,
                grams_per_word=order,
                folder=scratch_dir,
            )
        )
    return scores.withColumn(
        "perplexity", F.pow(10.0, try_divide(-col("log10_score"), "n_words"))
    )


def _extract_ngrams(block: Block, order: int) -> np.ndarray:
    """Return the hashes of all n-grams in the block, ordered by length and then by position."""
    remaining_words = count_remaining_words(block.bounds)
    return np.concatenate(
        [
            ngrams[remaining_words >= n]
            for n, ngrams in enumerate(iter_ngram_hashes(block.words, order), 1)
        ]
    )


def _counts_by_start(
    block: Block, counts: np.ndarray, order: int, leave_out: bool
) -> np.ndarray:
    """Return n-gram counts indexed by ``[n - 1, start position]``, with 0 where the n-gram overruns its document."""
    in_bounds = count_remaining_words(block.bounds) > np.arange(order)[:, None]
    ngrams = _extract_ngrams(block, order)
    sort_indices = argsort_hashes(ngrams)
    is_new_ngram = changes(ngrams[sort_indices])
    ngram_counts = counts[np.cumsum(is_new_ngram) - 1]
    if leave_out:
        doc_indices = np.broadcast_to(parent_indices(block.bounds), in_bounds.shape)[
            in_bounds
        ][sort_indices]
        in_doc_counts = np.diff(
            np.flatnonzero(is_new_ngram | changes(doc_indices)), append=len(ngrams)
        )
        ngram_counts -= np.repeat(in_doc_counts, in_doc_counts)
    count_matrix = np.zeros(in_bounds.shape, np.int64)
    count_matrix.ravel()[np.flatnonzero(in_bounds)[sort_indices]] = ngram_counts
    return count_matrix


def _score_block(
    block: Block,
    counts: np.ndarray,
    order: int,
    backoff: float,
    total: int,
    leave_out: bool,
) -> pa.Table:
    count_matrix = _counts_by_start(block, counts, order, leave_out)
    doc_indices = parent_indices(block.bounds)
    n_words = np.diff(block.bounds)
    corpus_size = np.maximum(total - n_words * leave_out, 1)[doc_indices]
    frequency = np.maximum(count_matrix[0], 1) / corpus_size
    matched_order = np.minimum(count_matrix[0], 1)
    for context_len in range(1, order):
        starts = np.flatnonzero(count_matrix[context_len])
        frequency[starts + context_len] = count_matrix[
            context_len, starts
        ] / np.maximum(count_matrix[context_len - 1, starts], 1)
        matched_order[starts + context_len] = context_len + 1
    backoff_steps = (
        np.minimum(np.arange(len(doc_indices)) - block.bounds[doc_indices] + 1, order)
        - matched_order
    )

    def sum_per_doc(values: np.ndarray, dtype: type) -> np.ndarray:
        return np.bincount(doc_indices, values, len(n_words)).astype(dtype)

    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_words": n_words,
            "n_unknown": sum_per_doc(matched_order == 0, np.int64),
            "n_backed_off": sum_per_doc(backoff_steps > 0, np.int64),
            "log10_score": sum_per_doc(
                np.log10(frequency) + backoff_steps * math.log10(backoff), np.float64
            ),
        }
    )
