"""Tests for conversation formatting. All turns are synthetic."""

import random
import re
from hashlib import sha256

import pytest
from pyspark.sql.functions import spark_partition_id

from starload.llm.chat import (
    ChatTemplate,
    assemble_conversations,
    build_chat_segments,
    compute_round_trip_digests,
)
from tests.llm.corpora import with_conflicting_columns
from tests.support import (
    LARGE_DATA_CONF,
    to_multiset,
    create_df,
    get_query_plan,
    create_session,
)

CUSTOM_TEMPLATE = ChatTemplate(
    "<|start|>", ": ", "<|end|>", "", controls=("<|stop|>", "###")
)


def make_turns_df(spark, rows):
    schema = "conv_id long, turn long, role string, text string"
    return with_conflicting_columns(create_df(spark, schema, rows))


def sha256_hex(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def test_formatting_matches_hand_computed_example(any_spark):
    rows = [(1, 9, "assistant", "😀 \\</turn>"), (1, 2, "user", "Hi")]
    segments = build_chat_segments(
        make_turns_df(any_spark, rows), ChatTemplate(train_on_end=True)
    )
    example = assemble_conversations(segments).first()
    assert (
        example.formatted
        == "<turn>user\nHi</turn>\n<turn>assistant\n😀 \\0\\2</turn>\n"
    )
    assert [example.formatted[start:end] for start, end in example.loss_spans] == [
        "😀 \\0\\2",
        "</turn>",
    ]
    assert example.valid and example.violation is None


def test_reports_first_turn_order_violation(any_spark):
    cases = {
        "system user assistant tool tool assistant": None,
        "assistant": "'assistant' may not speak first",
        "user user system": "'user' may not speak after 'user'",
        "user assistant user": "'user' may not speak last",
        "user narrator assistant": "'narrator' may not speak after 'user'",
    }
    rows = [
        (conv_id, turn, role, "text")
        for conv_id, roles in enumerate(cases)
        for turn, role in enumerate(roles.split())
    ]
    conversations = assemble_conversations(
        build_chat_segments(make_turns_df(any_spark, rows))
    )
    assert to_multiset(
        conversations.select("conv_id", "violation", "valid")
    ) == to_multiset(
        (conv_id, violation, not violation)
        for conv_id, violation in enumerate(cases.values())
    )


@pytest.mark.parametrize(
    ("session", "template"),
    [("spark", ChatTemplate()), ("large_spark", CUSTOM_TEMPLATE)],
)
def test_arbitrary_turns_round_trip_exactly(request, session, template):
    rng = random.Random(10)
    fragments = [
        "\\",
        "\\1",
        "0",
        "<turn>",
        "</turn>",
        "</",
        "<|end|>",
        "<|",
        "##",
        ": ",
        "\n",
        "é😀",
    ]
    roles = ["user", "assistant", "assistant", None, "odd\n: </turn>\\"]
    rows = [
        (
            rng.choice([None, 1, 1, 1, *range(20)]),
            rng.choice([None, *range(6)]),
            rng.choice(roles),
            rng.choice([None, "".join(rng.choices(fragments, k=rng.randrange(12)))]),
        )
        for _ in range(300)
    ]
    rows += [*rows[:20], (1, 3, "assistant", "long \\ " * 100_000)]
    expected = []
    for conv_id in {row[0] for row in rows}:
        turns = sorted(
            (t is None, t, r or "", x or "") for c, t, r, x in rows if c == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        expected.append(
            (
                conv_id,
                len(turns),
                sha256_hex(transcript),
                len(loss_text),
                sha256_hex(loss_text),
            )
        )
    digests = compute_round_trip_digests(
        make_turns_df(request.getfixturevalue(session), rows), template
    )
    assert to_multiset(digests.drop("formatted_chars", "valid")) == to_multiset(
        expected
    )


def test_large_conversation_is_split_across_partitions(spark):
    session = create_session(
        spark, {**LARGE_DATA_CONF, "spark.sql.shuffle.partitions": "16"}
    )
    rows = [(1, turn, ["user", "assistant"][turn % 2], "text") for turn in range(400)]
    segments = build_chat_segments(make_turns_df(session, rows)).withColumn(
        "task", spark_partition_id()
    )
    stats = segments.selectExpr(
        "count(DISTINCT task) > 4", "count(violation)", "max(position)"
    )
    assert tuple(stats.first()) == (True, 0, 399)


def test_formatting_uses_one_shuffle_and_no_python_udfs(spark, capsys):
    plan = get_query_plan(
        compute_round_trip_digests(make_turns_df(spark, [(1, 1, "user", "Hi")])), capsys
    )
    assert len(re.findall(r"\) Exchange", plan)) == 1 and not re.search(
        "Python|Arrow", plan
    )


def test_empty_input_returns_no_conversations(spark):
    assert compute_round_trip_digests(make_turns_df(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "markers", [{"turn_end": "##"}, {"turn_start": "1>"}, {"controls": ("",)}]
)
def test_rejects_template_that_cannot_round_trip(markers):
    with pytest.raises(ValueError):
        ChatTemplate(**markers)
