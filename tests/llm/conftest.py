"""The tokenizer files, by the folder that TOKENIZER_DIR names."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.fail("set TOKENIZER_DIR to the folder with the tokenizer files")
    return folder
