"""Where the race tables for tests lie."""

import os

import pytest


def data_dir(scale: str) -> str:
    """Folder of one scale of the raw race tables, under TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, scale)
