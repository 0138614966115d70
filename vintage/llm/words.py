"""Words and line texts of UTF-8 bytes.

A word is a run of characters other than space, tab, newline, vertical tab,
form feed and carriage return.  ``bytes.split()`` cuts at exactly those six,
unlike ``str.split()``, which also cuts at Unicode spaces.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def utf8_texts(texts: pa.Array) -> list[bytes]:
    """The texts of an Arrow string column as bytes; null becomes empty."""
    return [t or b"" for t in texts.cast(pa.binary()).to_pylist()]


def code_points(utf8: bytes) -> int:
    """Number of characters: every byte that does not continue another."""
    return int(np.count_nonzero(np.frombuffer(utf8, np.int8) >= -64))
