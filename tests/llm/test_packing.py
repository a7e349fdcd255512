"""Tests that sequence packing emits every token exactly once, in sequential deficit round-robin order."""

import zlib
from collections import Counter, deque
from itertools import groupby, islice
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fairfunnel.llm import jobs
from fairfunnel.llm.packing import ID_TYPE, Mixture, pack_documents
from fairfunnel.llm.round_robin import UNIT, RoundRobinScheduler, compute_quanta
from fairfunnel.llm.word_encoder import CachingEncoder
from tests.llm.corpus import random_words, make_sourced_documents
from tests.tables import collect_dicts, read_table

END, PAD = 1, 7


@pytest.fixture(scope="module")
def path():
    return jobs.default_tokenizer_path(jobs.PACKING_TOKENIZER_FILE)


@pytest.fixture(scope="module")
def encode(path):
    tokenizer = Tokenizer.from_file(str(path))
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END,
    ]


@pytest.fixture(
    scope="module", params=[jobs.PACKING_TOKENIZER_FILE, jobs.TOKENIZER_FILE]
)
def encoders(request):
    tokenizer_json = jobs.default_tokenizer_path(request.param).read_text(
        encoding="utf-8"
    )
    return CachingEncoder(tokenizer_json, "<u4"), Tokenizer.from_str(tokenizer_json)


def reference_schedule(sizes, weights, window, packet_size):
    """Return the queue index of each token in output order by simulating deficit round-robin on packet queues."""
    queues = [
        deque(min(packet_size, size - offset) for offset in range(0, size, packet_size))
        for size in sizes
    ]
    deficits, stream = [0] * len(sizes), []
    while any(queues):
        for queue_id, quantum in enumerate(
            compute_quanta(weights, [*map(bool, queues)], window)
        ):
            deficits[queue_id] += quantum
            while queues[queue_id] and queues[queue_id][0] * UNIT <= deficits[queue_id]:
                deficits[queue_id] -= queues[queue_id][0] * UNIT
                stream += [queue_id] * queues[queue_id].popleft()
    return stream


def pack_and_collect(docs_df, path, window, *args, **kwargs):
    sequences_df = pack_documents(
        docs_df, path, END, window, *args, pad_id=PAD, **kwargs
    )
    return sorted(
        collect_dicts(sequences_df), key=lambda sequence: sequence["sequence_id"]
    )


def get_token_ids(sequence, segment):
    return np.frombuffer(sequence["tokens"], ID_TYPE)[segment["offset"] :][
        : segment["length"]
    ].tolist()


def make_edge_case_corpus():
    rng = Random(11)
    sources = ["hot"] * 4 + ["a", "b", "c", None, ""]
    rows = [
        (
            doc_id,
            " ".join(random_words(rng, rng.randrange(40))),
            "en",
            rng.choice(sources),
        )
        for doc_id in range(120)
    ]
    edge_cases = [
        (None, "no id", None, "a"),
        (200, None, None, None),
        (201, "", "en", "tiny"),
    ]
    return [
        *rows,
        *rows[:5],
        *edge_cases,
        (202, " ".join(random_words(rng, 3000)), "en", "b"),
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                [*"aZ's.,!?9 \n\x1f\x85\xa0é́İΣ<|>", "<|endoftext|>", "'ll"]
            )
        ).map("".join)
    )
)
def test_caching_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    ids = [
        np.frombuffer(row, "<u4").tolist()
        for row in encoder.encode(pa.array(texts, pa.string())).to_pylist()
    ]
    assert ids == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 90), st.floats(0.01, 5)), min_size=1, max_size=5),
    st.integers(1, 20),
    st.integers(1, 9),
    st.integers(0, 30),
)
def test_scheduler_resumes_from_any_round(queues, window, packet_size, first_round):
    sizes, weights = zip(*queues, strict=True)
    scheduler = RoundRobinScheduler(sizes, weights, window, packet_size)
    rounds = islice(scheduler.serve_from(first_round), scheduler.n_rounds)
    remaining = [
        queue
        for _, token_counts in rounds
        for queue, n in enumerate(token_counts)
        for _ in range(n)
    ]
    assert (
        remaining
        == reference_schedule(sizes, weights, window, packet_size)[
            scheduler.sent_before(first_round).sum() :
        ]
    )


@pytest.mark.parametrize("packet", [1, 40])
def test_parallel_packing_matches_sequential_scheduler(spark, path, encode, packet):
    rows = make_edge_case_corpus()
    window = 48
    mixture = Mixture({"hot": 0.1, "a": 0.5, "absent": 2}, packet)
    docs_df = make_sourced_documents(spark, rows)
    sequences = pack_and_collect(
        docs_df.repartition(5), path, window, mixture, lane_tokens=150
    )
    assert sequences == pack_and_collect(docs_df, path, window, mixture)
    assert [sequence["sequence_id"] for sequence in sequences] == list(
        range(len(sequences))
    )
    assert {sequence["n_tokens"] for sequence in sequences[:-1]} == {window}

    segments = [
        (segment, get_token_ids(sequence, segment))
        for sequence in sequences
        for segment in sequence["pieces"]
    ]
    documents = []
    for segment, ids in sorted(segments, key=lambda pair: pair[0]["source"]):
        if segment["start"] == 0:
            documents.append((segment["doc_id"], segment["doc_tokens"], []))
        assert (segment["doc_id"], segment["start"]) == (
            documents[-1][0],
            len(documents[-1][2]),
        )
        documents[-1][2].extend(ids)
    expected = [
        (doc_id, len(encode(text)), encode(text)) for doc_id, text, _, _ in rows
    ]
    assert sorted(documents, key=repr) == sorted(expected, key=repr)

    stream = [segment["source"] for segment, ids in segments for _ in ids]
    sources, sizes = zip(*sorted(Counter(stream).items()), strict=True)
    weights = [
        mixture.weights.get(source, size / len(stream))
        for source, size in zip(sources, sizes, strict=True)
    ]
    assert stream == [
        sources[queue] for queue in reference_schedule(sizes, weights, window, packet)
    ]


def test_sequences_match_mixture_weights_until_a_source_is_exhausted(spark, path):
    rng = Random(2)
    weights = {"books": 0.6, "code": 0.3, "web": 0.1}
    rows = [
        (doc_id, " ".join(random_words(rng, 50)), "en", source)
        for doc_id in range(40)
        for source in weights
    ]
    sequences = pack_and_collect(
        make_sourced_documents(spark, rows),
        path,
        256,
        Mixture(weights),
        lane_tokens=1024,
    )
    for sequence in sequences[:20]:
        token_counts = Counter(
            segment["source"]
            for segment in sequence["pieces"]
            for _ in range(segment["length"])
        )
        assert all(
            abs(token_counts[source] - 256 * weight) <= len(weights)
            for source, weight in weights.items()
        )


def test_small_sources_share_a_queue_without_dropping_documents(spark, path):
    rows = [(doc_id, "a b c", "en", f"site{doc_id}") for doc_id in range(50)]
    sequences = pack_and_collect(
        make_sourced_documents(spark, rows), path, 200, Mixture(max_queues=2)
    )
    assert [
        doc_id
        for doc_id, _ in groupby(sorted(s["doc_id"] for s in sequences[0]["pieces"]))
    ] == list(range(50))


@pytest.mark.parametrize(("n_words", "padding"), [(3, 0), (4, 11), (15, 0)])
def test_last_sequence_is_padded_unless_length_is_power_of_two(
    spark, path, encode, n_words, padding
):
    (sequence,) = pack_and_collect(
        make_sourced_documents(spark, [(1, "a " * n_words, "en", "web")]), path, 16
    )
    assert (
        np.frombuffer(sequence["tokens"], ID_TYPE).tolist()
        == encode("a " * n_words) + [PAD] * padding
    )


def test_empty_input_returns_no_sequences(spark, path):
    assert pack_and_collect(make_sourced_documents(spark, []), path, 16) == []


def test_segments_cover_sample_corpus_with_correct_checksums(spark, shop, encode):
    ids_by_doc = {
        row["doc_id"]: np.array(encode(row["text"]), ID_TYPE)
        for row in read_table(shop, "documents")
    }
    tokens_covered = Counter()
    for segment in sorted(
        collect_dicts(jobs.packing(spark, shop)), key=lambda segment: segment["start"]
    ):
        assert segment["start"] == tokens_covered[segment["doc_id"]]
        assert segment["ids_crc32"] == zlib.crc32(
            ids_by_doc[segment["doc_id"]][segment["start"] :][: segment["length"]]
        )
        tokens_covered[segment["doc_id"]] += segment["length"]
    assert tokens_covered == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
