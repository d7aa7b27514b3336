"""The date and the folders that the report tests use."""

from __future__ import annotations

import os

# The date the report tests are run at.
AS_OF = "2026-06-15"


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)
