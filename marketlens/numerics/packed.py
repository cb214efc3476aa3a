"""Serialise numeric rows to bytes, so Spark shuffles and stores them without per-value overhead.

A piece holds some rows of one block as records of a ``layout``, whose first field is the row's id.
A block stores the other fields in columnar order, each with its own dtype.
"""

import numpy as np
import pyarrow as pa

_MAX_ROWS_PER_BATCH = 500_000


def pieces(batches, layout):
    """Pack Arrow batches of ``group``, ``n_blocks`` and the layout's fields into block pieces."""
    buffered, n_buffered_rows = [], 0
    for batch in batches:
        buffered.append(batch)
        n_buffered_rows += len(batch)
        if n_buffered_rows >= _MAX_ROWS_PER_BATCH:
            yield from _pack_by_block(pa.Table.from_batches(buffered), layout)
            buffered, n_buffered_rows = [], 0
    if n_buffered_rows:
        yield from _pack_by_block(pa.Table.from_batches(buffered), layout)


def _pack_by_block(table, layout):
    groups = table["group"].combine_chunks().dictionary_encode(null_encoding="encode")
    block_ids = table[layout.names[0]].to_numpy() % table["n_blocks"].to_numpy()
    keys = block_ids * len(groups.dictionary) + groups.indices.to_numpy()
    order = np.argsort(keys)
    records = np.empty(len(order), layout)
    for name in layout.names:
        records[name] = table[name].to_numpy()
    starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    offsets = (np.append(starts, len(order)) * layout.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(records.take(order).view(np.uint8)),
    ]
    packed = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
    first_indices = order[starts]
    metadata = table.select(["group", "n_blocks"]).take(first_indices)
    return (
        metadata.add_column(1, "block", [block_ids[first_indices]])
        .append_column("rows", packed)
        .to_batches()
    )


def assemble_block(concatenated_pieces, layout):
    """Build a columnar block sorted by row id, regardless of the order of the pieces."""
    records = np.frombuffer(concatenated_pieces, layout)
    records = records.take(np.argsort(records[layout.names[0]], kind="stable"))
    return b"".join(records[name].tobytes() for name in layout.names[1:])


def values(block, layout):
    """Deserialise a block into a double-precision array with one row per field."""
    dtypes = [layout[name] for name in layout.names[1:]]
    n_rows = len(block) // sum(dtype.itemsize for dtype in dtypes)
    decoded = np.empty((len(dtypes), n_rows))
    offset = 0
    for row, dtype in zip(decoded, dtypes):
        row[:] = np.frombuffer(block, dtype, n_rows, offset)
        offset += n_rows * dtype.itemsize
    return decoded
