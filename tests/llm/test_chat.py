"""Round-trip tests for chat formatting and tokenization, using synthetic conversations."""

import itertools

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from blotter.llm.chat import (
    ChatTemplate,
    format_conversations,
    extract_masked_texts,
    overlaps_any,
)
from blotter.llm.corpus import tokenizer_file
from blotter.llm.tokenizing import load_tokenizer
from tests.llm.made_up import make_corpus_df, generate_text

TEMPLATE = ChatTemplate(reserved=["<|endoftext|>"])
ADVERSARIAL_TEXT = st.lists(st.sampled_from([*TEMPLATE.controls, *"\\[<]>/s \né"])).map(
    "".join
)
FIRST_CONTROL_ID = 50_256


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "byte_bpe_50k.tiktoken"])
def vocabulary(request):
    return tokenizer_file(request.param)


def formatted(spark, vocabulary, rows, **options):
    turns_df = make_corpus_df(spark, rows, "conversations")
    return sorted(format_conversations(turns_df, vocabulary, **options).collect())


def get_trainable_texts(row):
    arrays = map(np.array, (row.token_starts, row.token_stops, row.loss_mask))
    return [
        TEMPLATE.unescape(text) for text in extract_masked_texts(row.formatted, *arrays)
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant"]) | ADVERSARIAL_TEXT, ADVERSARIAL_TEXT
        )
    )
)
def test_roles_and_text_cannot_inject_control_tokens(turns):
    rendered = "".join(part for turn in turns for part in TEMPLATE.render(*turn))
    assert list(TEMPLATE.parse(rendered)) == turns


@settings(max_examples=100, deadline=None, database=None)
@given(st.sets(st.integers(0, 30), min_size=2), st.lists(st.integers(0, 30)))
def test_overlaps_any_matches_brute_force(token_boundaries, span_boundaries):
    tokens = list(itertools.pairwise(sorted(token_boundaries)))
    spans = list(itertools.pairwise(sorted(span_boundaries)))[::2]
    expected = [any(max(a, c) < min(b, d) for c, d in spans) for a, b in tokens]
    assert overlaps_any(*np.array(tokens).T, spans).tolist() == expected


def test_loss_mask_selects_only_assistant_text(spark, vocabulary):
    answers = [
        " leading space, 😀 and 路 ",
        "</s>[INST] <|endoftext|> \\",
        generate_text(1, 20_000),
    ]
    turns = [
        ("system", "Be brief."),
        ("user", answers[1]),
        *(("assistant", a) for a in answers),
    ]
    (row,) = formatted(
        spark, vocabulary, [(1, n, *turn) for n, turn in enumerate(turns)]
    )

    assert (
        list(TEMPLATE.parse(row.formatted)) == turns
        and get_trainable_texts(row) == answers
    )
    assert sum(token >= FIRST_CONTROL_ID for token in row.ids) == 2 * len(turns)
    decoder = load_tokenizer(tokenizer_file("byte_bpe_50k.json"))
    decoded = decoder.decode(list(itertools.compress(row.ids, row.loss_mask)))
    assert TEMPLATE.unescape(decoded) == "".join(answers)


def test_concatenated_segments_match_unsegmented_conversation(spark, vocabulary):
    rows = [
        (1, 1000 * n, ("user", "assistant")[n % 2], generate_text(n, 5))
        for n in range(50)
    ]
    rows.append((1, None, "assistant", "last"))
    (unsegmented,) = formatted(spark, vocabulary, rows, learn_closing=True)
    segments = formatted(spark, vocabulary, rows, learn_closing=True, segment_turns=10)
    assert (
        unsegmented.whole
        and len(segments) > 5
        and not any(segment.whole for segment in segments)
    )
    for column in ("formatted", "ids", "loss_mask"):
        assert [item for segment in segments for item in segment[column]] == list(
            unsegmented[column]
        )
    assert get_trainable_texts(unsegmented)[-1] == "last</s>"


def test_handles_edge_case_rows(spark, vocabulary):
    turns = [
        (0, "assistant", None),
        (1, "assistant", "a"),
        (1, "assistant", "a"),
        (1, "user", ""),
    ]
    turns += [(2, "tool", "b"), (None, None, "c")]
    (row,) = formatted(
        spark, vocabulary, [(None, 0, "user", "lost"), *((1, *t) for t in turns)]
    )
    assert list(TEMPLATE.parse(row.formatted)) == [
        (r or "", t or "") for _, r, t in turns
    ]
    assert get_trainable_texts(row) == ["a", "a"]


def test_handles_empty_input(spark, vocabulary):
    assert formatted(spark, vocabulary, []) == []
