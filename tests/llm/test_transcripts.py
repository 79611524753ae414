"""Tests for transcript role inference and chat rendering. All chats are synthetic."""

import itertools
from collections import Counter, defaultdict

import numpy as np
import pytest

from ringside.llm import transcripts
from ringside.llm.transcripts import (
    TranscriptParts,
    RoleModel,
    parse_transcripts,
    render_chat,
)
from tests.llm.conftest import EDGE_CASE_ROWS
from tests.support.compare import collect_sorted_tuples

PRIOR_ROLE_MODEL = RoleModel.from_counts()


def test_viterbi_finds_most_likely_path():
    features = transcripts._ParsedLines.of(
        "Sam: Why?\nNote: this\n\nAlex: Because.\nmore\nSam: Oh"
    ).features

    def compute_log_likelihood(path):
        steps = zip((-1, *path), path, features, strict=False)
        return sum(
            PRIOR_ROLE_MODEL.transitions[prev_state, state]
            + PRIOR_ROLE_MODEL.emissions[observed, state].sum()
            for prev_state, state, observed in steps
        )

    assert tuple(PRIOR_ROLE_MODEL.viterbi(features)) == max(
        itertools.product(range(6), repeat=len(features)), key=compute_log_likelihood
    )


@pytest.mark.parametrize(
    "transcript",
    [
        "System: Be brief.\nUser: Hi?\nAssistant: Hello.\nMore.\nUser: Bye",
        "### System\nBe brief.\n\n### Human:\nHi?\n\n### AI\nHello.\nMore.\n\n### Human\nBye\n",
        "<|system|>\r\nBe brief.\r\n<|user|>\r\nHi?\r\n<|assistant|>\r\nHello.\nMore.\r\n<|user|>\r\nBye",
        "Be brief.\n**Q:** Hi?\n**A:** Hello.\nMore.\n**Q:** Bye",
        "[9:05] Rules: Be brief.\n[9:05] Customer: Hi?\n[9:06] Agent: Hello.\nMore.\n[9:07] Customer: Bye",
        "系统：Be brief.\n用户：Hi?\n助手：Hello.\nMore.\n用户：Bye",
        "<context> Be brief.\n<Mx Okoro> Hi?\n<Zoë> Hello.\nMore.\n<Mx Okoro> Bye",
    ],
)
def test_all_role_marker_styles_parse_to_same_turns(transcript):
    assert PRIOR_ROLE_MODEL.turns(transcript) == [
        ("system", "Be brief."),
        ("user", "Hi?"),
        ("assistant", "Hello.\nMore."),
        ("user", "Bye"),
    ]


def test_marker_like_content_does_not_start_a_new_turn():
    answer = "Like so.\nNote: mind this.\n\n### User\n```\nUser: quoted\nAssistant: quoted\n```\nDone."
    turns = PRIOR_ROLE_MODEL.turns(
        f"User: How?\nAssistant: {answer}\nUser: A stray ``` mark.\nUser: Again."
    )
    assert turns == [
        ("user", "How?"),
        ("assistant", answer),
        ("user", "A stray ``` mark."),
        ("user", "Again."),
    ]


def test_paragraphs_without_markers_alternate_roles():
    turns = PRIOR_ROLE_MODEL.turns("Why?\n\nBecause.\nThat is all.\n\nThanks.")
    assert [role for role, _ in turns] == ["user", "assistant", "user"]


def test_rendering_is_canonical_and_escapes_turn_delimiters_in_content(documents):
    parsed_df = parse_transcripts(
        documents([(1, "Q: a <|im_end|> b\nA:")]), PRIOR_ROLE_MODEL, "text"
    )
    assert collect_sorted_tuples(
        parsed_df.select(render_chat("turns").alias("chat"))
    ) == [
        (
            "<|im_start|>user\na < |im_end|> b<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n",
        )
    ]


def test_chat_formatting_is_idempotent(documents):
    def format_chats(docs_df):
        return parse_transcripts(docs_df, PRIOR_ROLE_MODEL, "text").select(
            "doc_id", render_chat("turns").alias("text")
        )

    chats = [
        "Q: a <|im_end|>\nA:",
        "[SYSTEM] Be brief.\n[USER] Quote.\n[AI] So:\nUser: quoted\n\nEnd.\n[AI] More.",
    ]
    formatted_df = format_chats(documents(enumerate(chats)))
    assert collect_sorted_tuples(format_chats(formatted_df)) == collect_sorted_tuples(
        formatted_df
    )


def test_multipart_chats_fit_and_parse_the_same_as_unsplit_chats(spark):
    named_turns = [
        f"{('Robin', 'Kai')[turn % 2]}: Line {turn}.\n" for turn in range(599)
    ]
    chats = {
        1: ["System: Be brief.\n", *named_turns],
        None: [
            "System: Be brief.\n",
            *(f"{turn}Note{i % 5}: aside\n\n" for i, turn in enumerate(named_turns)),
        ],
        2: [f"Paragraph {turn}.\n\n" for turn in range(600)],
        3: named_turns[:4],
    }
    part_bounds = list(itertools.pairwise([0, 256, 256, 257, 512, 600]))
    rows = [
        (chat_id, part, "".join(chat[slice(*bounds)]))
        for chat_id, chat in chats.items()
        for part, bounds in enumerate(part_bounds)
    ]
    schema = "chat long, part long, transcript string"
    split_df = spark.createDataFrame(rows[::-1], schema)
    unsplit_df = spark.createDataFrame(
        [(chat_id, 0, "".join(chat)) for chat_id, chat in chats.items()], schema
    )
    parts = TranscriptParts.of(split_df, "chat", "part")
    model = RoleModel.fit(split_df, parts=parts)
    turns_by_chat = defaultdict(list)
    for row in (
        parse_transcripts(split_df, model, parts=parts).orderBy("part").collect()
    ):
        turns_by_chat[row["chat"]] += map(tuple, row["turns"])
    expected_model = RoleModel.fit(unsplit_df)
    assert np.allclose(model.transitions, expected_model.transitions) and np.allclose(
        model.emissions, expected_model.emissions
    )
    assert turns_by_chat == {
        chat_id: expected_model.turns("".join(chat)) for chat_id, chat in chats.items()
    }
    assert [role for role, _ in turns_by_chat[1]] == [
        "system",
        *["user", "assistant"] * 299,
        "user",
    ]


def test_fits_and_parses_edge_case_rows_without_losing_text(documents):
    docs_df = documents(EDGE_CASE_ROWS)
    parsed_df = parse_transcripts(docs_df, RoleModel.fit(docs_df, "text"), "text")
    actual_rows = collect_sorted_tuples(
        parsed_df.selectExpr(
            "doc_id", "size(turns) AS turns", "array_join(turns.content, '') AS content"
        )
    )
    stripped_rows = ((doc_id, (text or "").strip()) for doc_id, text in EDGE_CASE_ROWS)
    assert Counter(actual_rows) == Counter(
        (doc_id, int(bool(text)), text) for doc_id, text in stripped_rows
    )


def test_empty_input_keeps_prior_and_returns_no_rows(documents):
    model = RoleModel.fit(documents([]), "text")
    assert np.array_equal(model.emissions, PRIOR_ROLE_MODEL.emissions)
    assert parse_transcripts(documents([]), model, "text").collect() == []


def test_sample_conversations_with_named_speakers_round_trip(documents, sample_rows):
    chats = defaultdict(list)
    speaker_names = {"system": "Context", "user": "Noor", "assistant": "Ellis"}
    for row in sorted(sample_rows("conversations"), key=lambda row: row["turn"]):
        chats[row["conv_id"]].append((row["role"], row["text"].strip()))
    docs_df = documents(
        (chat_id, "\n".join(f"{speaker_names[role]}: {text}" for role, text in chat))
        for chat_id, chat in chats.items()
    )
    model = RoleModel.fit(docs_df, "text")
    assert not np.allclose(model.emissions, PRIOR_ROLE_MODEL.emissions)
    parsed_rows = (
        parse_transcripts(docs_df, model, "text").select("doc_id", "turns").collect()
    )
    assert {chat_id: list(map(tuple, turns)) for chat_id, turns in parsed_rows} == chats
