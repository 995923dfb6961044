"""Where the tests find their tables."""

from __future__ import annotations

import os


def data_dir(name: str) -> str:
    """A folder of tables under ``TEST_DATA_DIR`` (which must be set)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
