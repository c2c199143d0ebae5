import random

import pytest

from tickertalk.llm import linking


@pytest.fixture
def rng() -> random.Random:
    return random.Random(7)


@pytest.fixture(params=["roomy", "crowded"])
def block_sizes(request, monkeypatch, configure):
    """Run once with defaults, and once with multi-block buckets, edges split across tasks and no broadcast joins."""
    if request.param == "crowded":
        monkeypatch.setattr(linking, "BLOCK_ITEMS", 4)
        monkeypatch.setattr(linking, "LINKS_PER_TASK", 150)
        configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
