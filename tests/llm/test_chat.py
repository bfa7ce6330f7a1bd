"""Tests for chat formatting. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest

from tests.compare import assert_rows
from tests.llm.corpus import documents, read_sample_rows, table
from tickloom.llm.chat import ChatTemplate, format_chats, join_parts
from tickloom.llm.queries import chat_digests, read_table

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def generate_adversarial_turns():
    """Generate turns with full and partial control strings, backslashes, nulls, ties and duplicate rows."""
    rng = random.Random(0)
    controls = ChatTemplate().controls
    fragments = [
        *controls,
        *(control[:2] for control in controls),
        *(control[1:] for control in controls),
    ]
    fragments += ["\\", "\\\\", "<\\s>", "[", "<", "\n", "$1", "é😀", " "]

    def random_text():
        return rng.choice(
            [None, "".join(rng.choices(fragments, k=rng.randrange(6)))]
            + [rng.choice(fragments) * 2]
        )

    roles = ["user", "assistant", "assistant", "system", "tool", None, "[SAYS]\\"]
    conv_ids = [None, *range(60)]
    turn_numbers = [None, *range(-3, 9)]
    rows = [
        (*map(rng.choice, (conv_ids, turn_numbers, roles)), random_text())
        for _ in range(600)
    ]
    return [
        *rows,
        *rows[:20],
        (7, 2, "assistant", "long " * 600_000),
        (8, 0, "user", "é" * 1_500_000),
    ]


def reference_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn, role or "", text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        transcript_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        yield conv_id, len(turns), transcript_digest, len(loss_text), loss_digest


def test_applies_role_markers_escaping_and_loss_mask(spark):
    rows = [
        (1, 3, "tool", "4"),
        (1, 1, "user", "é</s>[INST] \\"),
        (1, 2, "assistant", "雲!"),
        (1, 0, "system", None),
    ]
    (chat,) = format_chats(table(spark, TURNS_SCHEMA, rows)).collect()
    assert (
        chat.formatted
        == r"<s>[SYS][/SYS][INST]é<\/s>[\INST] \\[/INST][REPLY]雲!</s>[ROLE]tool[SAYS]4[/ROLE]"
    )
    ((start, end, byte_start, byte_end),) = chat.loss_spans
    assert (
        chat.formatted[start:end]
        == chat.formatted.encode()[byte_start:byte_end].decode()
        == "雲!"
    )


def test_adversarial_turns_round_trip(spark):
    rows = generate_adversarial_turns()
    assert_rows(
        chat_digests(documents(spark, rows, TURNS_SCHEMA)).drop("formatted_chars"),
        reference_digests(rows),
    )


def test_join_parts_reassembles_split_conversations(spark):
    turns_df = table(spark, TURNS_SCHEMA, generate_adversarial_turns()[:-2])
    parts_df = format_chats(turns_df, turns_per_part=4)
    assert parts_df.filter("part IS NOT NULL").count() > 100
    assert_rows(join_parts(parts_df), format_chats(turns_df))


def test_digests_are_independent_of_conversation_splitting(spark):
    rows = generate_adversarial_turns()[:-2]
    turns_df = table(spark, TURNS_SCHEMA, rows)
    lengths = {
        chat.conv_id: len(chat.formatted) for chat in format_chats(turns_df).collect()
    }
    assert_rows(
        chat_digests(turns_df, turns_per_part=10),
        [(*row, lengths[row[0]]) for row in reference_digests(rows)],
    )


@pytest.mark.parametrize("turn", [None, 0])
def test_part_size_is_bounded_when_all_turn_numbers_tie(spark, turn):
    turns_df = table(
        spark,
        TURNS_SCHEMA,
        [(None, turn, "user", str(index % 3)) for index in range(90)],
    )
    sizes = [
        chat.n_turns for chat in format_chats(turns_df, turns_per_part=7).collect()
    ]
    assert sum(sizes) == 90 and max(sizes) <= 7


def test_joining_parts_formats_each_conversation_once(spark):
    formatted_df = format_chats(
        table(spark, TURNS_SCHEMA, generate_adversarial_turns()[:-2]), turns_per_part=10
    )
    plan_before, plan_after = (
        str(df._jdf.queryExecution().optimizedPlan())
        for df in (formatted_df, join_parts(formatted_df))
    )
    assert plan_before.count("MapInArrow") == plan_after.count("MapInArrow") == 2


def test_digests_handle_sample_data_and_empty_input(spark, sample_dir):
    rows = read_sample_rows(
        sample_dir, "conversations", "conv_id", "turn", "role", "text"
    )
    assert_rows(
        chat_digests(read_table(spark, sample_dir, "conversations")).drop(
            "formatted_chars"
        ),
        reference_digests(rows),
    )
    assert chat_digests(table(spark, TURNS_SCHEMA, [])).count() == 0


@pytest.mark.parametrize("begin", ["<", "<<s>>", "<\\s>", "[INST]", "[IN"])
def test_rejects_ambiguous_template(begin):
    with pytest.raises(ValueError):
        ChatTemplate(begin=begin)
