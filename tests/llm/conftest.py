from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from claimloom.llm import frames
from claimloom.llm.pretokens import load_tokenizer


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return load_tokenizer()


@pytest.fixture
def no_broadcasts(monkeypatch: pytest.MonkeyPatch) -> None:
    """Force the code paths used for tables that are too large to broadcast."""
    monkeypatch.setattr(frames, "BROADCAST_ROWS", -1)
