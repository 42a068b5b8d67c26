"""Tokenizer file loading. Files are read on the driver and broadcast, so executors need no local copy."""

from __future__ import annotations

import os
from pathlib import Path

MAX_FILE_BYTES = 64 << 20


def read_vocabulary_file(path: str | None, default_name: str) -> bytes:
    """Read the file at ``path``, or ``default_name`` in the ``TOKENIZER_DIR`` directory if ``path`` is None."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"name a tokenizer file, or set TOKENIZER_DIR to a folder that holds {default_name}"
        )
    file = (
        Path(path)
        if path is not None
        else Path(os.environ["TOKENIZER_DIR"], default_name)
    )
    if file.stat().st_size > MAX_FILE_BYTES:
        raise ValueError(
            f"{file} has more than {MAX_FILE_BYTES} bytes, which is too large for a vocabulary"
        )
    return file.read_bytes()
