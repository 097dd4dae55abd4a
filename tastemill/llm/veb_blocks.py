"""An aligned subtree of a Merkle tree, stored in a pointer-free van Emde Boas layout.

The tree is split recursively at half height: the top subtree is stored first, followed by the bottom subtrees from
left to right. The layout is cache-oblivious, so a leaf-to-root path touches few cache lines or pages of any size.
"""

from __future__ import annotations

from binascii import hexlify
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tastemill.llm.words import lengths_to_offsets, from_utf8_buffer, to_struct_array

DIGEST_BYTES = 32
HEX_DIGITS = 2 * DIGEST_BYTES


def node_offset(arity: int, levels: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Return the storage offsets of the nodes at ``depth`` and ``index`` in a complete tree with ``levels`` levels."""
    if levels == 1:
        return np.zeros_like(index)
    top_levels = levels // 2
    if depth < top_levels:
        return node_offset(arity, top_levels, depth, index)
    subtree, local_index = np.divmod(index, arity ** (depth - top_levels))
    start = _n_nodes(arity, top_levels) + subtree * _n_nodes(arity, levels - top_levels)
    return start + node_offset(
        arity, levels - top_levels, depth - top_levels, local_index
    )


class Block(NamedTuple):
    """The shape of a subtree whose root is ``height`` levels above ``n_leaves`` left-aligned leaves."""

    arity: int
    height: int
    n_leaves: int

    def width(self, level: int) -> int:
        """Return the number of nodes at ``level``, where the leaves are level 0."""
        return -(-self.n_leaves // self.arity**level)

    def at(self, level: int, index: np.ndarray) -> np.ndarray:
        return node_offset(self.arity, self.height + 1, self.height - level, index)

    def build(self, leaves: bytes) -> bytes:
        """Compute and serialize all digests, from the root to the last leaf. Missing nodes are zero-filled."""
        offsets = self.at(0, np.arange(self.n_leaves))
        nodes = np.zeros((offsets[-1] + 1, DIGEST_BYTES), np.uint8)
        nodes[offsets] = _digests_from_bytes(leaves)
        stride = self.arity * HEX_DIGITS
        for level in range(1, self.height + 1):
            children, offsets = hexlify(nodes[offsets]), self.at(
                level, np.arange(self.width(level))
            )
            parents = (
                sha256(children[start : start + stride]).digest()
                for start in range(0, len(children), stride)
            )
            nodes[offsets] = _digests_from_bytes(b"".join(parents))
        return nodes.tobytes()

    def paths(self, nodes: bytes, leaf_indices: np.ndarray) -> pa.Array:
        """Return each given leaf's Merkle proof: the siblings ``before`` and ``after`` its path, bottom-up by level."""
        path = leaf_indices[:, None] // self.arity ** np.arange(self.height)
        siblings = (path - path % self.arity)[:, :, None] + np.arange(self.arity)
        exists = np.empty(siblings.shape, bool)
        offsets = np.empty_like(siblings)
        for level in range(self.height):
            exists[:, level], offsets[:, level] = siblings[:, level] < self.width(
                level
            ), self.at(level, siblings[:, level])

        def to_hex(mask: np.ndarray) -> pa.Array:
            digits = hexlify(_digests_from_bytes(nodes)[offsets[mask]].tobytes())
            return from_utf8_buffer(
                digits, lengths_to_offsets(mask.sum(axis=2).ravel()) * HEX_DIGITS
            ).cast(pa.string())

        steps = to_struct_array(
            before=to_hex(siblings < path[:, :, None]),
            after=to_hex(exists & (siblings > path[:, :, None])),
        )
        return pa.ListArray.from_arrays(
            np.arange(len(leaf_indices) + 1, dtype=np.int32) * self.height, steps
        )


def _n_nodes(arity: int, levels: int) -> int:
    return (arity**levels - 1) // (arity - 1)


def _digests_from_bytes(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(-1, DIGEST_BYTES)
