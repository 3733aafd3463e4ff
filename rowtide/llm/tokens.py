"""Tokenizer configuration and helpers for Spark columns of token ids.

Token ids are stored in a binary column, one little-endian unsigned 32-bit integer per token.
"""

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from rowtide.errors import ConfigurationError
from rowtide.llm.kernels.tokenizer import load_tokenizer


@dataclass(frozen=True)
class Encoding:
    """A ``tokenizers`` file path, readable by every executor, and the end-of-document token id."""

    path: str
    end_id: int

    @classmethod
    def named(
        cls, file_name: str, end_id: int, folder: str | None = None
    ) -> "Encoding":
        """Create an encoding for ``file_name`` in ``folder``, which defaults to $TOKENIZER_DIR."""
        if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
            raise ConfigurationError(
                f"set TOKENIZER_DIR to the folder that holds {file_name}"
            )
        return cls(os.path.join(folder, file_name), end_id)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize full texts inside a Spark task.

        Returns the token ids, with ``end_id`` appended to each text, and each text's offset.
        """
        return load_tokenizer(self.path).encode(texts, self.end_id)


def token_count(ids_column: str) -> Column:
    return (F.length(ids_column) / 4).cast("bigint")
