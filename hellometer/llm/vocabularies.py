"""Tokenizer file loading. Files are read on the driver and broadcast, so executors need no local copy."""

from __future__ import annotations

import os
from pathlib import Path

MAX_FILE_BYTES = 64 << 20


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer_file(path: str) -> bytes:
    if Path(path).stat().st_size > MAX_FILE_BYTES:
        raise ValueError(
            f"{path} has more than {MAX_FILE_BYTES} bytes, which is too large to broadcast"
        )
    return Path(path).read_bytes()
