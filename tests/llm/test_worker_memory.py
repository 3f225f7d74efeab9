"""What a worker's last task freed goes back to the system before the next one needs memory."""

from __future__ import annotations

import os
from pathlib import Path

from seriesmill.llm.workers import released


def _resident() -> int:
    return int(Path("/proc/self/statm").read_text().split()[1]) * os.sysconf("SC_PAGE_SIZE")


def test_freed_memory_goes_back_before_the_first_result():
    held = [bytes(2000) for _ in range(50_000)]
    held = held[::1000]  # these few keep the C library from shrinking its heap on its own
    before = _resident()
    assert list(released(iter([len(held)]))) == [50]
    assert before - _resident() > 50_000_000
