"""Reading Arrow batches inside tasks, one value at a time, so that only one text is decoded at once."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa


def byte_values(column: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text of a string column, or of each value of a binary one; a null counts as empty."""
    if pa.types.is_string(column.type):
        column = column.cast(pa.binary())
    for value in column:
        yield value.as_py() or b""
