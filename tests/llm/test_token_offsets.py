"""Test that JSON and tiktoken vocabularies give the same IDs and offsets on synthetic text."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from blotter.llm.corpus import tokenizer_file
from blotter.llm.token_offsets import END_OF_TEXT, load_vocabulary

CONTROL_TOKENS = ["</s>", "<s>", END_OF_TEXT, "«turn»"]
FRAGMENTS = [
    *CONTROL_TOKENS,
    *" \t\n\r\0é路😀'.,<7",
    "\N{NO-BREAK SPACE}",
    "'ll",
    " the",
    "ing",
    "ще",
]


@pytest.fixture(scope="module")
def both_forms():
    paths = map(tokenizer_file, ["byte_bpe_50k.json", "byte_bpe_50k.tiktoken"])
    return [load_vocabulary(path).prepared(CONTROL_TOKENS) for path in paths]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join))
def test_offsets_derived_from_token_lengths_match_tracked_offsets(both_forms, text):
    tracked, derived = (
        [array.tolist() for array in encoder.encode(text)] for encoder in both_forms
    )
    assert derived == tracked


@pytest.mark.parametrize("unit", [" ", "\n", "ab", "路"])
def test_offsets_cover_long_repeated_text_without_gaps(both_forms, unit):
    text = unit * (1_100_000 // len(unit)) + "x"
    _, starts, stops = both_forms[1].encode(text)
    assert (
        starts[0] == 0 and stops[-1] == len(text) and (starts[1:] <= stops[:-1]).all()
    )
