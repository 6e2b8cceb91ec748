import pytest

from tillstar.llm import blocks


@pytest.fixture
def with_relays(monkeypatch) -> None:
    """Force the large-corpus code path on small inputs: many blocks, with their cells shuffled through relays."""
    monkeypatch.setattr(blocks, "TOKEN_BLOCK_BYTES", 2_000)
    monkeypatch.setattr(blocks, "MAX_CELLS_PER_SENDER", 3)
