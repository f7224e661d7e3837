"""Test conversation snapshot deduplication and rendering against a Python reference. All conversations are synthetic."""

from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from barloom.llm.chat import ChatTemplate, format_conversations
from barloom.llm.queries import rendered_chats
from barloom.llm.tables import read_corpus_table
from tests.llm.support import (
    make_text,
    collect_sorted_rows,
    table,
    add_conflicting_columns,
)

MINIMAL_TEMPLATE = ChatTemplate(opening="[[", closing="]]", separator="")


def _make_turns_df(spark, rows):
    return table(
        spark,
        rows,
        conv_id=pa.int64(),
        turn=pa.int64(),
        role=pa.string(),
        text=pa.string(),
    )


def _make_conversation_rows(conv_id: int, texts, first: int = 0) -> list[tuple]:
    return [
        (conv_id, first + i, ("user", "assistant")[i % 2], text)
        for i, text in enumerate(texts)
    ]


def _brute_force(rows) -> list[tuple]:
    conversations = defaultdict(tuple)
    for conv_id, _, role, text in sorted(rows):
        conversations[conv_id] += ((role, text),)
    copy_counts = Counter(conversations.values())
    seen = {
        turns[:end] for turns in conversations.values() for end in range(len(turns))
    }
    expected = []
    for conv_id, turns in conversations.items():
        if turns not in seen:
            seen.add(turns)
            rendered, spans = "", []
            for role, text in turns:
                start = len(rendered := f"{rendered}<|im_start|>{role}\n")
                rendered += f"{text}<|im_end|>\n"
                spans += [(start, len(rendered) - 1)] * (role == "assistant")
            expected.append(
                (conv_id, 0, 1, len(turns), copy_counts[turns], rendered, spans)
            )
    return expected


@pytest.mark.usefixtures("without_python")
def test_rendered_chats_matches_brute_force_on_sample(spark, sample_dir):
    turns = collect_sorted_rows(
        read_corpus_table(spark, sample_dir, "conversations").select(
            "conv_id", "turn", "role", "text"
        )
    )
    assert collect_sorted_rows(rendered_chats(spark, sample_dir)) == _brute_force(turns)


def test_drops_prefixes_and_duplicates_but_keeps_branches(spark):
    conversations = [
        "a",
        "ab",
        "abcd",
        "abcd",
        "abce",
        "ba",
        "cb",
        "cbad",
        "aaa",
        "aa",
        "x",
    ]
    rows = [
        row
        for conv_id, texts in enumerate(conversations)
        for row in _make_conversation_rows(conv_id, texts, first=conv_id)
    ]
    rows += [
        (20, 0, "system", "a"),
        (21, 0, "user", "ab"),
        (22, 0, "user", make_text(1, 100_000)),
    ]
    actual = collect_sorted_rows(format_conversations(_make_turns_df(spark, rows)))
    assert [row[0] for row in actual] == [2, 4, 5, 7, 8, 10, 20, 21, 22]
    assert actual == _brute_force(rows)


def test_long_conversation_is_deduplicated_whole_and_rendered_in_parts(spark):
    rows = (
        _make_conversation_rows(1, "abcdefg")
        + _make_conversation_rows(2, "abcde", first=2)
        + _make_conversation_rows(3, "def")
    )
    actual = collect_sorted_rows(
        format_conversations(_make_turns_df(spark, rows), part_bytes=3 * 1025)
    )
    assert [row[:4] for row in actual] == [
        (1, 0, 3, 3),
        (1, 1, 3, 3),
        (1, 2, 3, 1),
        (3, 0, 1, 3),
    ]
    assert "".join(row[5] for row in actual[:3]) == _brute_force(rows)[0][5]


def test_turn_numbers_only_affect_ordering(spark):
    sparse_turns = [(1, turn, "user", "a") for turn in (-(2**62), 4095, 4096, 2**62)]
    tied_turns = [(2, 7, "user", f"{i:04}") for i in range(5000)]
    actual = collect_sorted_rows(
        format_conversations(_make_turns_df(spark, sparse_turns + tied_turns))
    )
    assert actual[:1] == _brute_force(sparse_turns)
    assert [row[:4] for row in actual[1:]] == [(2, 0, 2, 4081), (2, 1, 2, 919)]


def test_edge_case_rows(spark):
    rows = [
        (1, 5, "user", "x]][[y"),
        (1, 5, "assistant", "é🙂"),
        (1, 5, "assistant", "é🙂"),
        (1, None, None, None),
    ]
    turns_df = add_conflicting_columns(
        _make_turns_df(spark, [*rows, (None, 0, "user", "lost")]),
        "part digest hash position end cuts",
    )
    assert collect_sorted_rows(format_conversations(turns_df, MINIMAL_TEMPLATE)) == [
        (1, 0, 1, 3, 1, "[[unknown\n]][[assistant\né🙂]][[user\nx] ][ [y]]", [(24, 28)])
    ]


def test_empty_table(spark):
    assert format_conversations(_make_turns_df(spark, [])).collect() == []
