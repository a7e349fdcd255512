"""Tests that perfect hashes are minimal and reject unknown keys, and that the audit matches a Python reference."""

import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fairfunnel.llm.perfect_hash import PerfectHash
from fairfunnel.llm.source_divergence import audit_sources, compute_smoothed_shares
from fairfunnel.llm.term_counts import MemoryLimits
from fairfunnel.llm.words import hash_bytes
from tests.llm.corpus import ascii_lower, random_words, make_sourced_documents
from tests.tables import collect_sorted_tuples


def reference_audit(rows, top_terms):
    docs_by_lang = {}
    for _, text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5b-\x60\x7b-\x7f]+", ascii_lower(text))
        docs_by_lang.setdefault(lang or "", {}).setdefault(source or "", []).append(
            terms
        )
    pairs, overused_terms = [], []
    for lang, docs_by_source in docs_by_lang.items():
        doc_freq = Counter(
            term
            for docs in docs_by_source.values()
            for terms in docs
            for term in set(terms)
        )
        vocabulary = [term for term, n in doc_freq.items() if n >= 3]
        counts = {
            source: Counter(term for terms in docs for term in terms)
            for source, docs in docs_by_source.items()
        }
        shares = {
            source: reference_shares(source_counts, vocabulary)
            for source, source_counts in counts.items()
        }
        lang_shares = reference_shares(sum(counts.values(), Counter()), vocabulary)
        for source, p in shares.items():
            divergences = {
                other: sum((p[t] - q[t]) ** 2 // q[t] for t in vocabulary)
                for other, q in shares.items()
            }
            del divergences[source]
            term_scores = {
                t: (p[t] - lang_shares[t]) ** 2 // lang_shares[t]
                for t in vocabulary
                if counts[source][t] and p[t] > lang_shares[t]
            }
            pairs += [(lang, source, *entry) for entry in rank_values(divergences)]
            overused_terms += [
                (lang, source, *entry) for entry in rank_values(term_scores)[:top_terms]
            ]
    return sorted(pairs), sorted(overused_terms)


def reference_shares(counts, vocabulary):
    smoothed_total = sum(counts[term] + 1 for term in vocabulary)
    return {
        term: 1 + 10**9 * (counts[term] + 1) // smoothed_total for term in vocabulary
    }


def rank_values(values):
    sorted_entries = sorted(
        values.items(), key=lambda entry: (-entry[1], entry[0].encode())
    )
    return [(*entry, rank) for rank, entry in enumerate(sorted_entries, start=1)]


def make_edge_case_corpus():
    rng = Random(13)
    vocabulary = [
        *random_words(rng, 150),
        "Émile",
        "émile",
        "THE",
        "the",
        "😀",
        "￿",
        "x9y",
        "it's",
        "z" * 70,
    ]
    sources = ["hot"] * 4 + ["a", "b", "é", "", None]

    def make_text(n_words):
        return " ".join(
            rng.choices(
                vocabulary,
                [1 / rank for rank in range(len(vocabulary), 0, -1)],
                k=n_words,
            )
        )

    languages = ["en", "en", "de", "", None]
    rows = [
        (n, make_text(rng.randrange(60)), rng.choice(languages), rng.choice(sources))
        for n in range(200)
    ]
    edge_cases = [
        (None, None, "en", "silent"),
        (1, "12 34", "xx", "a"),
        (2, "rare", "xx", "b"),
        (3, make_text(50_000), "en", "b"),
    ]
    return [*rows, *rows[:10], *edge_cases, *[(4, "alone here", "yy", "only")] * 3]


@given(
    st.sets(st.binary(max_size=70)),
    st.sets(st.binary(max_size=70)),
    st.sampled_from([64, 2]),
)
def test_perfect_hash_assigns_contiguous_slots_and_rejects_unknown_keys(
    keys, unknown_keys, hash_bits
):
    def truncated_hash(strings):
        return hash_bytes(strings) >> np.uint64(64 - hash_bits)

    keys, unknown_keys = (
        pa.array(sorted(strings), pa.binary())
        for strings in (keys, unknown_keys - keys)
    )
    table = PerfectHash.from_row(PerfectHash.build(keys, truncated_hash(keys)).to_row())
    slots = table.slots(keys, truncated_hash(keys))
    assert sorted(slots) == list(range(len(keys))) and table.keys.take(slots) == keys
    assert (table.slots(unknown_keys, truncated_hash(unknown_keys)) == -1).all()


def test_large_perfect_hash_uses_under_four_bits_per_key():
    keys = pa.array([f"term{i}".encode() for i in range(100_000)])
    table = PerfectHash.build(keys, hash_bytes(keys))
    assert np.bitwise_count(table.bits).sum() == len(
        keys
    ) and table.bits.nbytes * 8 < 4 * len(keys)


def test_smoothed_shares_avoid_int64_overflow():
    counts = [0, 10**13 + 1, 3 * 10**14]
    smoothed_total = 10**15 + 37
    assert compute_smoothed_shares(np.array(counts), smoothed_total).tolist() == [
        1 + 10**9 * (n + 1) // smoothed_total for n in counts
    ]


@pytest.mark.parametrize(
    "sizes",
    [
        {},
        {
            "limits": MemoryLimits(shard_terms=16, wave_bytes=1200, open_slots=100),
            "tile_sources": 2,
        },
    ],
    ids=["one wave", "many waves, shards and tiles"],
)
def test_audit_matches_reference_implementation(spark, sizes):
    rows = make_edge_case_corpus()
    audit = audit_sources(
        make_sourced_documents(spark, rows).repartition(3), top_terms=20, **sizes
    )
    assert (
        collect_sorted_tuples(audit.pairs),
        collect_sorted_tuples(audit.terms),
    ) == reference_audit(rows, 20)


def test_divergence_is_zero_when_vocabulary_is_empty(spark):
    audit = audit_sources(
        make_sourced_documents(spark, [(1, "once", "en", "a"), (2, None, "en", "b")])
    )
    assert (
        collect_sorted_tuples(audit.pairs)
        == [("en", "a", "b", 0, 1), ("en", "b", "a", 0, 1)]
        and audit.terms.isEmpty()
    )


def test_empty_input_returns_empty_audit(spark):
    assert all(df.isEmpty() for df in audit_sources(make_sourced_documents(spark, [])))
