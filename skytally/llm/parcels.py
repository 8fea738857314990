"""Batched shuffling of many small items between buckets, with one row per sender and destination.

Each Spark row adds tens of bytes of overhead and must be sorted, while an array element costs only its
own bytes. All items sent from one bucket to another are therefore packed as parallel arrays in a
single row, called an envelope. Strings must not contain newlines: they are newline-delimited and
compressed, as Spark's default shuffle codec has no entropy coding and leaves them nearly twice as large.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from zstandard import ZstdCompressor, ZstdDecompressor


def compressed(strings: pa.Array) -> pa.Array:
    """Compress each string into a Zstandard frame."""
    compressor = ZstdCompressor()
    frames = (compressor.compress(string.as_buffer()) for string in strings)
    return pa.array(frames, pa.binary(), size=len(strings))


def decompress_strings(frames: pa.ChunkedArray) -> pa.Array:
    """Decompress frames produced by `compressed` back into strings."""
    return pa.array(map(ZstdDecompressor().decompress, frames.to_pylist()), pa.string())


def envelope_schema(**field_types: str) -> str:
    """Return the Spark DDL schema for envelopes whose items have the given fields."""
    fields = (
        f"{name} BINARY" if data_type == "STRING" else f"{name} ARRAY<{data_type}>"
        for name, data_type in field_types.items()
    )
    return f"address INT, sender INT, {', '.join(fields)}"


def build_envelopes(
    sender: int, destinations: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.Table:
    """Group items into one envelope per distinct destination bucket."""
    order = np.argsort(destinations, kind="stable")
    starts = np.flatnonzero(np.diff(destinations[order], prepend=-1))
    offsets = np.append(starts, len(order)).astype(np.int32)
    return pa.table(
        {
            "address": destinations[order[starts]].astype(np.int32),
            "sender": np.full(len(starts), sender, np.int32),
            **{
                name: _pack_values(values.take(order), offsets)
                for name, values in fields.items()
            },
        }
    )


def concat_envelopes(*tables: pa.Table) -> pa.Table:
    """Concatenate envelope tables with different schemas, filling missing fields with nulls."""
    return pa.concat_tables(tables, promote_options="default")


def items(envelopes: pa.Table, field: str) -> np.ndarray:
    """Flatten a numeric field into one value per item, in envelope order."""
    return pc.list_flatten(envelopes[field]).to_numpy()


def texts(envelopes: pa.Table, field: str) -> pa.Array:
    """Decompress a text field into one string per item, in envelope order."""
    return pc.split_pattern(
        decompress_strings(envelopes[field].drop_null()), "\n"
    ).values


def get_item_senders(envelopes: pa.Table, field: str) -> np.ndarray:
    """Return the sender of each item that has the given numeric field."""
    counts = pc.list_value_length(envelopes[field]).fill_null(0).to_numpy()
    return np.repeat(envelopes["sender"].to_numpy(), counts)


def _pack_values(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    lists = pa.ListArray.from_arrays(offsets, values)
    return (
        compressed(pc.binary_join(lists, "\n"))
        if lists.values.type == pa.string()
        else lists
    )
