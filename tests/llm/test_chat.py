"""Tests for chat formatting. All conversations are synthetic."""

import random
import re
from dataclasses import replace

import pytest

from shopwatch.llm.chat import (
    CHATML,
    Segment,
    render_chat_segments,
    validate_conversations,
    apply_with_skew_isolation,
    pack_segments,
    parse_packed_text,
)
from tests.support import make_df, collect_rows, splitting_everything

SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = {
    "s": "system",
    "u": "user",
    "a": "assistant",
    "t": "tool",
    "x": "narrator",
    "-": None,
}
BRACKET_TEMPLATE = replace(
    CHATML,
    segments=(Segment("[{role}] "), Segment("{text}</s>", ("assistant",))),
    control_strings=("[", "]", "</s>"),
    escape="\\",
)


def test_segments_and_loss_flags_match_template(spark):
    turns = make_df(
        spark, SCHEMA, [(1, 8, "assistant", "Yes 🙂"), (1, 3, "user", "Hi?")]
    )
    segments = render_chat_segments(turns)
    assert collect_rows(segments, "position", "segment", "text", "loss") == [
        (0, 0, "<|im_start|>user\n", False),
        (0, 1, "Hi?", False),
        (0, 2, "<|im_end|>\n", False),
        (1, 0, "<|im_start|>assistant\n", False),
        (1, 1, "Yes 🙂", True),
        (1, 2, "<|im_end|>\n", False),
    ]
    (chunk,) = pack_segments(segments).collect()
    assert [
        chunk.text[start : start + length] for start, length in chunk.loss_spans
    ] == ["Yes 🙂"]


def test_role_order_validation_matches_reference_regex(spark, either_plan):
    rng = random.Random(1)
    role_sequences = {
        "".join(rng.choices("suuuaaatx-", k=rng.randint(1, 4))) for _ in range(300)
    }
    role_sequences = [
        *sorted(role_sequences),
        "suattaua",
        "ua" * 700,
        "ua" * 128 + "aua",
    ]
    rows = [
        (conv_id, turn, ROLES[role_code], "")
        for conv_id, sequence in enumerate(role_sequences)
        for turn, role_code in enumerate(sequence)
    ]
    turns = make_df(spark, SCHEMA, rng.sample(rows, len(rows)))
    results = collect_rows(validate_conversations(turns))
    assert [result[:2] for result in results] == [
        (conv_id, bool(re.fullmatch("s?(ua(t+a)*)+", sequence)))
        for conv_id, sequence in enumerate(role_sequences)
    ]
    out_of_order_df = render_chat_segments(turns).where(
        f"conv_id = {len(role_sequences) - 1} AND NOT in_order"
    )
    assert (
        set(collect_rows(out_of_order_df, "position")) == {results[-1][2:]} == {(256,)}
    )


@pytest.mark.parametrize(
    ("template", "ending"), [(CHATML, ""), (BRACKET_TEMPLATE, "</s>")]
)
def test_adversarial_texts_and_roles_round_trip(spark, template, ending):
    rng = random.Random(2)
    fragments = [
        *template.control_strings,
        template.escape,
        "A",
        "B",
        "\n",
        "\r",
        "<|im_",
        "end|>",
        "é🙂",
    ]

    def make_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    messages = [
        (
            rng.choice(["assistant", "user", make_adversarial_text()]),
            make_adversarial_text(),
        )
        for _ in range(300)
    ]
    turns = make_df(
        spark, SCHEMA, [(1, turn, *message) for turn, message in enumerate(messages)]
    )
    chunks = parse_packed_text(
        pack_segments(render_chat_segments(turns, template), 64), template
    )
    chunks = chunks.orderBy("piece").collect()
    assert len(chunks) == 5
    assert [tuple(turn) for chunk in chunks for turn in chunk.turns] == messages
    assert "".join(chunk.loss_text for chunk in chunks) == "".join(
        text + ending for role, text in messages if role == "assistant"
    )


def test_handles_edge_case_rows_and_colliding_columns(spark, either_plan):
    long_text = "lo\n" * 500_000
    rows = [
        (None, 0, "user", None),
        (None, None, "assistant", long_text),
        (1, 0, None, "who"),
    ]
    rows += [
        (2, 5, "user", "b"),
        (2, 5, "user", "a"),
        (2, 5, "user", "a"),
        (2, -1, "system", ""),
    ]
    turns = make_df(spark, SCHEMA, rows).selectExpr(
        "*", "0 AS position", "0 AS valid", "0 AS key"
    )
    assert collect_rows(
        parse_packed_text(pack_segments(render_chat_segments(turns))),
        "conv_id",
        "turns",
    ) == [
        (None, [("user", ""), ("assistant", long_text)]),
        (1, [("", "who")]),
        (2, [("system", ""), ("user", "a"), ("user", "a"), ("user", "b")]),
    ]
    assert (
        collect_rows(render_chat_segments(turns, valid_only=True), "conv_id")
        == [(None,)] * 6
    )


def test_handles_empty_input_and_avoids_python_udfs_and_single_partition(spark, capsys):
    assert (
        pack_segments(render_chat_segments(make_df(spark, SCHEMA, []))).collect() == []
    )
    parse_packed_text(
        pack_segments(
            render_chat_segments(make_df(spark, SCHEMA, [(1, 0, "user", "")]))
        )
    ).explain()
    assert not re.search(
        "Python|Pandas|InArrow|SinglePartition", capsys.readouterr().out
    )


def test_unskewed_conversations_are_shuffled_once(spark, capsys):
    turns = make_df(
        spark, SCHEMA, [(conv_id, 0, "user", "Hi") for conv_id in range(50)]
    )
    pack_segments(render_chat_segments(turns)).groupBy("conv_id").agg(
        {"text": "max"}
    ).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


@pytest.mark.parametrize("long_id", [None, -1])
def test_skew_isolation_preserves_results(spark, long_id):
    rows = [(long_id, turn, ROLES["ua"[turn % 2]], str(turn)) for turn in range(600)]
    rows += [(conv_id, 0, "user", "Hi") for conv_id in range(50)]
    turns = make_df(spark, SCHEMA, rows)
    row_counts = []

    def count_and_render(subset_df):
        row_counts.append(subset_df.count())
        return render_chat_segments(subset_df)

    with splitting_everything():
        actual = collect_rows(apply_with_skew_isolation(turns, count_and_render))
    assert row_counts == [50, 600] and actual == collect_rows(
        render_chat_segments(turns)
    )


def test_rejects_template_with_ambiguous_escape():
    with pytest.raises(ValueError, match="escape"):
        replace(CHATML, escape="|")
