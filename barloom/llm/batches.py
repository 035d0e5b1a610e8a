"""Helpers for processing an Arrow batch of texts within a task."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CHUNK_BYTES = 2**19


def chunk_texts(texts: pa.Array) -> pa.ChunkedArray:
    """Split texts into chunks of about 512 KiB to keep intermediate per-token arrays small."""
    end_offsets = pc.binary_length(texts).fill_null(0).to_numpy().cumsum()
    bounds = [0, *np.flatnonzero(np.diff(end_offsets // _CHUNK_BYTES)) + 1, len(texts)]
    return pa.chunked_array(
        [texts[start:end] for start, end in zip(bounds, bounds[1:])]
    )
