"""Folder of the larger test tables, for measures that need many rows."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def data_large() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
