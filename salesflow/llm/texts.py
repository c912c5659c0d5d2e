"""Reading text columns inside Arrow batches."""

from __future__ import annotations

import pyarrow as pa


def text_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; a null text counts as empty.

    ``bytes.split()`` breaks them at the six ASCII white-space characters, and
    ``bytes.lower()`` changes A-Z only.
    """
    return [x or b"" for x in column.cast(pa.large_binary()).to_pylist()]
