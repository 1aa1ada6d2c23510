"""Fixture that forces the corpus operators to use their large-scale code paths."""

import pytest

from linkpace.llm import scratch


@pytest.fixture
def nothing_is_small(as_if_huge, monkeypatch) -> None:
    monkeypatch.setattr(scratch, "BROADCAST_ROWS", -1)
