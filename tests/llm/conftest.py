"""Fixtures for building small test corpora. All text is synthetic."""

from __future__ import annotations

from collections.abc import Callable

import pytest

from tests.llm.corpora import write_corpus


@pytest.fixture
def corpus(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Provide a factory that writes rows as tables in a new directory and returns its path."""
    return lambda **tables: write_corpus(tmp_path_factory.mktemp("corpus"), **tables)
