"""Where the tests find their tables, and the name of the made-up API token."""

from __future__ import annotations

import os

TEST_TOKEN_ENV = "SALESFLOW_TEST_API_TOKEN"


def data_dir(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/{scale}"
