"""Licence notices as files carry them: wrapped, commented and listed."""

from __future__ import annotations

import textwrap

import pytest

from seriesmill.llm.licences import SENTENCES, recognise

MIT = f"{SENTENCES['mit-grant']}:\n\n{SENTENCES['mit-notice']}."
BSD = (
    f"Copyright (c) 2020, A. Writer\nAll rights reserved.\n\n{SENTENCES['bsd-grant']}:\n\n"
    f"1. {SENTENCES['bsd-source']}.\n\n(2) {SENTENCES['bsd-names']}."
)
GPL = f"{SENTENCES['gpl-free']}: {SENTENCES['gpl-3']}."
MPL = f"{SENTENCES['mpl-2']}. If a copy of the MPL was not distributed with this file, You can obtain one."
ISC = f"{SENTENCES['isc-grant']}."
NOTICES = [(MIT, "MIT"), (BSD, "BSD-3-Clause"), (GPL, "GPL-3.0-or-later"), (MPL, "MPL-2.0"), (ISC, "ISC")]


@pytest.mark.parametrize("mark", ["", " * ", "# ", "// ", ";; "])
@pytest.mark.parametrize("width", [30, 72, 77, 1000])
@pytest.mark.parametrize(("notice", "licence"), NOTICES)
def test_wrapped_notices(notice, licence, width, mark):
    lines = [line for part in notice.split("\n") for line in textwrap.wrap(part, width) or [""]]
    text = "\n".join(mark + line for line in lines)
    assert [x[0] for x in recognise(text)] == [licence]


def test_a_blank_line_ends_a_sentence_and_a_line_may():
    assert recognise("Licensed under the\n\nMIT License v") == []
    assert [x[0] for x in recognise("Licensed under the MIT License\nfor all to use")] == ["MIT"]
    assert [x[0] for x in recognise("All rights reserved.\nNothing else")] == ["Proprietary"]
