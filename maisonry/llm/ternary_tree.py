"""A ternary search tree (Bentley and Sedgewick, "Fast algorithms for sorting and searching strings", 1997).

Each node stores one symbol. Its ``lower`` and ``higher`` links point to other symbols that follow the same prefix, and
its ``equal`` link points to the symbols at the next position. There is exactly one node per distinct key prefix.
"""

from collections.abc import Iterator, Sequence

NO_NODE = -1


class TernarySearchTree:
    """A tree built from distinct, non-empty keys in ascending order. Nodes are integer ids, and node 0 is the root.

    ``holder`` maps each node to the index of a key that passes through it. ``ends`` maps each key index to its terminal
    node.
    """

    def __init__(self, keys: Sequence[Sequence]):
        self.symbol = []
        self.holder = []
        self.lower = []
        self.equal = []
        self.higher = []
        self.ends = [NO_NODE] * len(keys)
        self._top = [NO_NODE]
        # Insert each range's median before its halves, so a search follows O(log n) lower/higher links in total.
        ranges = [(0, len(keys))]
        while ranges:
            low, high = ranges.pop()
            if low < high:
                median = (low + high) // 2
                self._insert(keys[median], median)
                ranges += (low, median), (median + 1, high)

    def __len__(self) -> int:
        return len(self.symbol)

    def prefixes(self) -> Iterator[tuple[int, int, int]]:
        """Yield ``(node, parent, depth)`` for every prefix, parents before their children.

        ``parent`` is the node of the prefix one symbol shorter, and ``depth`` is the symbol's index within its keys.
        """
        stack = [(self._top[0], NO_NODE, 0)]
        while stack:
            node, parent, depth = stack.pop()
            if node != NO_NODE:
                yield node, parent, depth
                stack += (self.lower[node], parent, depth), (
                    self.higher[node],
                    parent,
                    depth,
                )
                stack.append((self.equal[node], node, depth + 1))

    def _insert(self, key: Sequence, key_index: int) -> None:
        links, node, depth = self._top, 0, 0
        while depth < len(key):
            if links[node] == NO_NODE:
                links[node] = self._new_node(key[depth], key_index)
            node = links[node]
            if key[depth] == self.symbol[node]:
                links, depth = self.equal, depth + 1
            else:
                links = self.lower if key[depth] < self.symbol[node] else self.higher
        self.ends[key_index] = node

    def _new_node(self, symbol, key_index: int) -> int:
        self.symbol.append(symbol)
        self.holder.append(key_index)
        for links in (self.lower, self.equal, self.higher):
            links.append(NO_NODE)
        return len(self) - 1
