"""Binary encoding of rater lists, which Spark replicates across blocks much faster than arrays of structs.

Each rater is an id and several doubles. Most ids have trailing zero bytes, as do round doubles after a byte swap. Each
list drops the trailing bytes that are zero for all its raters and records the remaining ``widths``. This is lossless.

Similarities need only the id and the rating. The other doubles are rater attributes (``traits``), needed only for
candidate neighbours. They are stored in a separate column so that replicas can omit them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PACKED_SCHEMA = "via bigint, lane int, widths binary, raters binary, traits binary"
UNPACK_BATCH_SIZE = 65_536
_FIRST_TRAIT_INDEX = 2


def pack_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Encode batches of ``(via, lane, raters)``. Every list must be non-empty. Null doubles become NaN."""
    for batch in filter(len, batches):
        sizes = batch["raters"].value_lengths().to_numpy()
        ids, *doubles = (
            field.to_numpy(zero_copy_only=False)
            for field in batch["raters"].flatten().flatten()
        )
        words = np.column_stack(
            [ids.view("<u8"), *(column.view("<u8").byteswap() for column in doubles)]
        )
        max_words = np.maximum.reduceat(words, np.cumsum(sizes) - sizes) | 1
        byte_mask = max_words[:, :, None] >> np.arange(0, 64, 8, dtype=np.uint64) > 0
        widths = byte_mask.sum(axis=2)
        packed = {
            "widths": _to_binary_array(
                widths.astype(np.uint8).ravel(), np.full(len(batch), widths.shape[1])
            )
        }
        for name, field_slice in (
            ("raters", slice(_FIRST_TRAIT_INDEX)),
            ("traits", slice(_FIRST_TRAIT_INDEX, None)),
        ):
            data = words.view(np.uint8).reshape(*words.shape, 8)[:, field_slice][
                np.repeat(byte_mask[:, field_slice], sizes, axis=0)
            ]
            packed[name] = _to_binary_array(
                data, sizes * widths[:, field_slice].sum(axis=1)
            )
        yield pa.record_batch({"via": batch["via"], "lane": batch["lane"], **packed})


def unpack_lists(lists: pa.Table, fields: Sequence[str]) -> pa.Table:
    """Decode packed lists into ``(via, described, raters)`` sorted by via, with raters as structs of ``fields``.

    If a list's traits are null, ``described`` is false and the trait fields are zero-filled.
    """
    raters, traits = (lists[name].combine_chunks() for name in ("raters", "traits"))
    layouts = lists["widths"].combine_chunks().dictionary_encode()
    layout_ids = layouts.indices.to_numpy()
    layout_widths = layouts.dictionary.to_pylist()
    strides = np.array(
        [sum(widths[:_FIRST_TRAIT_INDEX]) for widths in layout_widths], np.int64
    )
    sizes = pc.binary_length(raters).to_numpy() // strides[layout_ids]
    via_order = np.argsort(lists["via"].to_numpy())
    offsets = np.append(0, np.cumsum(sizes[via_order]))
    starts = np.empty(len(sizes), np.int64)
    starts[via_order] = offsets[:-1]

    columns = np.zeros((len(fields), offsets[-1]), np.uint64)
    has_traits = traits.is_valid().to_numpy(zero_copy_only=False)
    for layout_id, widths in enumerate(layout_widths):
        list_idx = np.flatnonzero(layout_ids == layout_id)
        batch_ids = np.cumsum(sizes[list_idx]) // UNPACK_BATCH_SIZE
        for batch in np.split(list_idx, 1 + np.flatnonzero(np.diff(batch_ids))):
            _unpack_into_columns(
                raters.take(batch),
                widths[:_FIRST_TRAIT_INDEX],
                starts[batch],
                sizes[batch],
                columns[:_FIRST_TRAIT_INDEX],
            )
            if (
                len(with_traits := batch[has_traits[batch]])
                and len(widths) > _FIRST_TRAIT_INDEX
            ):
                _unpack_into_columns(
                    traits.take(with_traits),
                    widths[_FIRST_TRAIT_INDEX:],
                    starts[with_traits],
                    sizes[with_traits],
                    columns[_FIRST_TRAIT_INDEX:],
                )
    arrays = [
        columns[0].view(np.int64),
        *columns[1:].byteswap(inplace=True).view(np.float64),
    ]
    entries = pa.ListArray.from_arrays(
        offsets.astype(np.int32), pa.StructArray.from_arrays(arrays, fields)
    )
    return pa.table(
        {
            "via": lists["via"].take(via_order),
            "described": has_traits[via_order],
            "raters": entries,
        }
    )


def _unpack_into_columns(
    packed: pa.Array,
    widths: bytes,
    starts: np.ndarray,
    sizes: np.ndarray,
    columns: np.ndarray,
) -> None:
    """Decode lists with the same ``widths`` into ``columns`` in place, each at its start offset."""
    positions = np.arange(sizes.sum()) + np.repeat(
        starts - np.cumsum(sizes) + sizes, sizes
    )
    # Values are read as full 8-byte words and then masked, so pad the buffer for the last read.
    data = np.append(
        np.frombuffer(packed.buffers()[2], np.uint8), np.zeros(8, np.uint8)
    )
    for field_idx, (width, column) in enumerate(zip(widths, columns, strict=True)):
        words = np.ndarray(
            len(positions), "<u8", data, sum(widths[:field_idx]), (sum(widths),)
        )
        column[positions] = words & np.uint64(256**width - 1)


def _to_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(np.append(0, np.cumsum(lengths))), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )
