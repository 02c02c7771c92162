from __future__ import annotations

import pytest

from barscope.llm import groups


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, monkeypatch):
    """Run a test with a broadcast join, then with a low broadcast limit to force a shuffle."""
    if request.param == "shuffled":
        monkeypatch.setattr(groups, "MAX_BROADCAST_GROUPS", 2)
