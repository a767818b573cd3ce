import pytest

from ticketlens.llm import tables


@pytest.fixture
def no_broadcasts(many_partitions, monkeypatch):
    """Force the code paths used when lookup tables are too large to broadcast."""
    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", -1)
