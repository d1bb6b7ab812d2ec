import os
from pathlib import Path

import pytest

from larder.llm.jobs import TOKENIZER_FILE


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}",
            pytrace=False,
        )
    return str(Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE)
