"""Test that chat formatting round-trips losslessly. All turns in this module are synthetic."""

import hashlib
from random import Random

from pyspark.sql.functions import col, expr, lit, repeat, spark_partition_id

from fairfunnel.llm import chat_format
from fairfunnel.llm.chat_format import (
    PART_TYPE,
    escape,
    format_chats,
    round_trip_digests,
    trained_text,
    unescape,
)
from fairfunnel.plans.frames import literal_frame
from fairfunnel.plans.skew import HOT_KEY_ROWS
from tests.llm.corpus import with_clashing_columns
from tests.tables import collect_dicts, collect_sorted_tuples

CONTROL_STRINGS = [
    "<|turn|>",
    "<|says|>",
    "<|end|>",
    "<|image|>",
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
]


def make_turns(spark, rows):
    return with_clashing_columns(
        literal_frame(spark, rows, "conv_id long, turn long, role string, text string")
    )


def make_adversarial_texts(n_texts):
    rng = Random(0)
    fragments = [
        *CONTROL_STRINGS,
        "<",
        "[",
        "\\",
        "|",
        "s>",
        "INST]",
        "\n",
        "😀",
        "$1",
        " ",
    ]
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, 8))) for _ in range(n_texts)
    ]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_escapes_all_control_strings_reversibly(spark):
    texts = literal_frame(
        spark, zip([*make_adversarial_texts(2_000), r"a[0] < b \ c"]), "text string"
    )
    rows = collect_sorted_tuples(
        texts.select("text", escape(col("text")), unescape(escape(col("text"))))
    )
    assert all(
        text == unescaped and not any(s in escaped for s in CONTROL_STRINGS)
        for text, escaped, unescaped in rows
    )
    assert (r"a[0] < b \ c",) * 3 in rows


def test_typed_parts_become_placeholders_with_references_and_token_counts(spark):
    question = [
        {"type": "text", "text": "😀 <|image|>"},
        {"type": "image", "uri": "a.png", "width": 57, "height": 28},
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
    ]
    answer = [
        {"text": "See"},
        {"type": "document", "uri": "c.pdf", "pages": 2},
        {"type": "video"},
        {"type": "image"},
    ]
    rows = [
        (1, 1, "assistant", answer),
        (1, 0, "user", question),
        (1, 2, "assistant", None),
    ]
    df = literal_frame(
        spark, rows, f"conv_id long, turn long, role string, content array<{PART_TYPE}>"
    )
    (chat,) = collect_dicts(format_chats(df, col("content")))
    assert chat["text"] == (
        "<|turn|>user<|says|>😀 <\\|image|>\n<|image|>\n<|audio|><|end|>"
        "<|turn|>assistant<|says|>See\n<|document|>\n<|attachment|>\n<|image|><|end|>"
        "<|turn|>assistant<|says|><|end|>"
    )
    assert chat["loss_spans"] == [{"start": chat["text"].index("See"), "length": 3}]
    assert [
        (part["kind"], part["uri"], part["n_tokens"]) for part in chat["attachments"]
    ] == [
        ("image", "a.png", 3),
        ("audio", "b.wav", 38),
        ("document", "c.pdf", 512),
        ("attachment", None, 1),
        ("image", None, 1),
    ]
    assert all(
        chat["text"].startswith(f"<|{part['kind']}|>", part["start"])
        for part in chat["attachments"]
    )
    assert (chat["n_turns"], chat["n_attachment_tokens"]) == (3, 555)


def test_edge_case_conversations_round_trip(spark):
    roles = ["user", "assistant", "<|end|>", None]
    ordered_turns = {
        None: [(0, "assistant", None)],
        1: [
            (turn - 5, roles[turn % 4], text)
            for turn, text in enumerate(make_adversarial_texts(1_200))
        ],
        2: [
            (0, "assistant", "a"),
            (0, "assistant", "a"),
            (0, "user", "long " * 100_000),
            (None, "assistant", "last"),
        ],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, conversation in ordered_turns.items()
        for turn in conversation
    ]
    digests = round_trip_digests(make_turns(spark, Random(1).sample(rows, len(rows))))
    expected = []
    for conv_id, conversation in ordered_turns.items():
        transcript = "".join(
            f"{role or ''}\n{text or ''}\n" for _, role, text in conversation
        )
        loss_text = "".join(
            text or "" for _, role, text in conversation if role == "assistant"
        )
        expected.append(
            (
                conv_id,
                len(conversation),
                sha256(transcript),
                len(loss_text),
                sha256(loss_text),
            )
        )
    assert collect_sorted_tuples(digests, *digests.columns[:5]) == expected


def test_hot_key_conversation_round_trips_across_multiple_tasks(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS, "2000")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    texts = [*make_adversarial_texts(16 * 512), "last"]
    rows = [
        (1, turn, "assistant", text)
        for turn, text in zip([*range(16 * 512), None], texts, strict=True)
    ]
    df = make_turns(session, [*rows[::-1], (2, 0, "user", "hi")])
    assert collect_sorted_tuples(
        round_trip_digests(df), "conv_id", "n_turns", "turns_sha256", "loss_sha256"
    ) == [
        (
            1,
            len(texts),
            sha256("".join(f"assistant\n{text}\n" for text in texts)),
            sha256("".join(texts)),
        ),
        (2, 1, sha256("user\nhi\n"), sha256("")),
    ]
    # Make each of the 17 segments add its partition ID to loss_chars. A single task would give a multiple of 17.
    monkeypatch.setattr(
        chat_format, "trained_text", lambda *_: repeat(lit("x"), col("task"))
    )
    task_column = {"task": spark_partition_id()}
    monkeypatch.setattr(
        chat_format,
        "format_chats",
        lambda turns, **kwargs: format_chats(turns, **kwargs).withColumns(task_column),
    )
    assert (
        dict(collect_sorted_tuples(round_trip_digests(df), "conv_id", "loss_chars"))[1]
        % 17
        != 0
    )


def test_splits_long_conversation_into_segments(spark):
    chats = format_chats(
        make_turns(spark, [(1, turn, "user", "hi") for turn in range(5)]),
        turns_per_segment=2,
    )
    assert collect_sorted_tuples(chats, "segment", "n_turns") == [
        (0, 2),
        (1, 2),
        (2, 1),
    ]


def test_segment_limit_holds_with_duplicate_and_null_turn_numbers(either_session):
    unnumbered = [f"{i:03}" for i in range(250)]
    rows = [(None, None, "assistant", text) for text in unnumbered] + [
        (1, 0, "user", "again")
    ] * 210
    df = make_turns(
        either_session, Random(2).sample(rows, len(rows)) + [(2, 0, "user", "once")]
    )
    chats = format_chats(df, turns_per_segment=100)
    loss_texts = chats.select(
        "conv_id",
        "continuation",
        "n_turns",
        trained_text(col("text"), col("loss_spans")),
    )
    assert collect_sorted_tuples(loss_texts) == [
        (None, 0, 100, "".join(unnumbered[:100])),
        (None, 1, 100, "".join(unnumbered[100:200])),
        (None, 2, 50, "".join(unnumbered[200:])),
        (1, 0, 100, ""),
        (1, 1, 100, ""),
        (1, 2, 10, ""),
        (2, 0, 1, ""),
    ]


def test_formatting_uses_one_shuffle_and_no_python_udfs(spark, shop):
    digests = round_trip_digests(spark.read.parquet(f"{shop}/conversations.parquet"))
    plan = digests._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and not any(
        operator in plan for operator in ("Python", "Arrow", "Pandas")
    )


def test_empty_input_returns_no_chats(spark):
    assert round_trip_digests(make_turns(spark, [])).collect() == []


def test_trained_text_counts_code_points_and_preserves_byte_order_mark(spark):
    spans = expr(
        "array(named_struct('start', 2, 'length', 3), named_struct('start', 6, 'length', 0))"
    )
    assert (
        spark.range(1).select(trained_text(lit("😀a\ufeff😀bc"), spans)).first()[0]
        == "\ufeff😀b"
    )
