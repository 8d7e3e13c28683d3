"""BPE encoding and decoding of a corpus, without a shuffle.

Token ids are packed into one binary value per document as little-endian unsigned 32-bit integers, so a
training data loader can map them directly into memory: ``numpy.frombuffer(ids, "<u4")``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from growthmart.llm.batches import to_binary_array, to_flat_bytes, with_arrow_columns
from growthmart.llm.tokenizer import Tokenizer

ID_TYPE = np.dtype("<u4")

# BPE merges run once per distinct word in a slice, so larger slices are faster but use more memory.
SLICE_BYTES = 4 * 2**20


def encode(
    docs: DataFrame, tokenizer: Tokenizer, round_trip: bool = False
) -> DataFrame:
    """Tokenize the full ``text`` of each row, adding ``n_tokens`` and the packed token ``ids``.

    ``round_trip`` also adds ``decoded`` (see `decode`) in the same pass. Null text is treated as empty. All rows,
    including duplicates, and all other columns are preserved. Existing columns with the output names are replaced.
    """

    def encode_batch(texts: pa.Array) -> list:
        ids = tokenizer.encode(texts)
        return [
            ids.value_lengths(),
            _pack(ids),
            *([tokenizer.decode(ids)] if round_trip else []),
        ]

    output_ddl = "n_tokens long, ids binary" + ", decoded string" * round_trip
    return with_arrow_columns(
        docs, [col("text").cast("binary")], output_ddl, encode_batch, SLICE_BYTES
    )


def decode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add or replace ``decoded`` by decoding the packed ``ids``. Null is treated as empty; unknown ids are skipped."""
    return with_arrow_columns(
        df, [col("ids")], "decoded string", lambda ids: [tokenizer.decode(_unpack(ids))]
    )


def _pack(ids: pa.LargeListArray) -> pa.Array:
    data = ids.values.to_numpy().astype(ID_TYPE, copy=False)
    return to_binary_array(data, ids.offsets.to_numpy() * ID_TYPE.itemsize)


def _unpack(packed: pa.Array) -> pa.LargeListArray:
    data, offsets = to_flat_bytes(packed)
    if (offsets % ID_TYPE.itemsize).any():
        raise ValueError(
            f"packed ids must be a multiple of {ID_TYPE.itemsize} bytes long"
        )
    return pa.LargeListArray.from_arrays(
        offsets // ID_TYPE.itemsize, np.frombuffer(data.tobytes(), ID_TYPE)
    )
