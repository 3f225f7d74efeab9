"""Free-form personal data in long lists and beside long words. All names and numbers are made up."""

from __future__ import annotations

from seriesmill.llm import pii


def test_long_lists_lose_nothing():
    tagger = pii.train()
    numbers = [f"(555) 010-{i:04d}" for i in range(300)]
    for lead in ("call", "please call", "so please call", "and so please call"):
        text = lead + " " + " or call ".join(numbers)
        found = pii._free_forms(tagger, [text])[0]
        assert [text[a:b] for a, _, b in found] == numbers


def test_context_is_counted_in_words():
    text = "write to maria at northwindtraders-europe dot com today"
    for before in ("", "nothing here " * 50):
        found = pii._free_forms(pii.train(), [before + text])[0]
        assert [(before + text)[a:b] for a, _, b in found] == ["maria at northwindtraders-europe dot com"]
