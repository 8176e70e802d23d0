"""Trees as balanced parentheses, with the search for the end of a subtree."""

from __future__ import annotations

import numpy as np

#: Parentheses in one block of the range min-max index.
BLOCK = 64


class Parentheses:
    """A tree written in preorder: an open parenthesis where a node begins, a closed one where it ends.

    ``excess`` is the number of nodes open after each position.  A binary tree
    over blocks of positions holds the least excess below each of its nodes, so
    the search for a closing parenthesis skips all that lies deeper.
    """

    def __init__(self, bits: np.ndarray):
        self.opens = np.flatnonzero(bits)
        self.excess = np.cumsum(np.where(bits, 1, -1))
        blocks = max(1, -(-len(bits) // BLOCK))
        self._leaves = 1 << (blocks - 1).bit_length()
        padded = np.full(self._leaves * BLOCK, -1)
        padded[:len(bits)] = self.excess
        self._blocks = padded.reshape(self._leaves, BLOCK)
        self._least = np.zeros(2 * self._leaves, np.int64)
        self._least[self._leaves:] = self._blocks.min(1)
        for level in range(self._leaves.bit_length() - 2, -1, -1):
            at = np.arange(1 << level, 2 << level)
            self._least[at] = np.minimum(self._least[2 * at], self._least[2 * at + 1])
        leaf = np.zeros(len(bits) + 1, np.int64)
        leaf[1:-1] = np.cumsum(bits[:-1] & ~bits[1:])
        self._leaf_rank = leaf

    def find_close(self, opens: np.ndarray) -> np.ndarray:
        """The position of the closing parenthesis of each open one."""
        target = self.excess[opens] - 1
        block = opens // BLOCK
        found = self._first_in_block(block, target, opens % BLOCK)
        far = np.flatnonzero(found < 0)
        if len(far):
            node, want = block[far] + self._leaves, target[far]
            # Up, until a tree node to the right holds the target; then down to its first block that does.
            climbing = np.ones(len(far), bool)
            while climbing.any():
                right = climbing & (node % 2 == 0)
                hit = np.zeros(len(far), bool)
                hit[right] = self._least[node[right] + 1] <= want[right]
                node = np.where(hit, node + 1, np.where(climbing, node // 2, node))
                climbing &= ~hit
            while (inner := node < self._leaves).any():
                left = np.where(inner, 2 * node, node)
                node = np.where(inner & (self._least[left] > want), left + 1, left)
            found[far] = self._first_in_block(node - self._leaves, want, np.full(len(far), -1))
        return found

    def _first_in_block(self, block: np.ndarray, target: np.ndarray, after: np.ndarray) -> np.ndarray:
        """The first position beyond ``after`` in each block with at most the target's excess, or -1."""
        found = np.full(len(block), -1)
        for start in range(0, len(block), 1 << 14):
            part = slice(start, start + (1 << 14))
            hit = (self._blocks[block[part]] <= target[part, None]) & (np.arange(BLOCK) > after[part, None])
            found[part] = np.where(hit.any(1), block[part] * BLOCK + hit.argmax(1), -1)
        return found

    def leaves_between(self, opens: np.ndarray, closes: np.ndarray) -> np.ndarray:
        """How many nodes without children stand between two positions."""
        return self._leaf_rank[closes] - self._leaf_rank[opens]
