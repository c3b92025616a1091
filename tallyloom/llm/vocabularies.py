"""Locate the vocabulary files of public tokenizers. They are read on the driver and shipped with tasks."""

import os
from pathlib import Path

from tallyloom.errors import ConfigurationError

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

WORD_BPE = "word_bpe_49k.json"
MULTILINGUAL_BYTE_BPE = "byte_bpe_multi_50k.tiktoken"
SENTENCEPIECE_BPE = "piece_bpe_32k.model"


def locate(path: str | None, default_name: str) -> Path:
    """Return ``path`` if given, otherwise the path of ``default_name`` in the ``TOKENIZER_DIR`` directory."""
    if path is not None:
        return Path(path)
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise ConfigurationError(
            f"pass a vocabulary file, or set {TOKENIZER_DIR_ENV_VAR} to a folder with {default_name}"
        )
    return Path(os.environ[TOKENIZER_DIR_ENV_VAR], default_name)
