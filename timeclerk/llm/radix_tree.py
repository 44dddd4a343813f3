"""An adaptive radix tree over byte strings.

Inner nodes hold their children in one of four layouts and move to the next one
when it is full: up to 4 or 16 children lie beside a sorted run of their bytes, up
to 48 behind an index of 256 places, and more in a table of 256.  A run of bytes
without a branch is kept in the node below it (path compression), so the tree has
fewer nodes than keys have bytes by far.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator


class Sorted:
    """At most `room` children beside their bytes in ascending order."""

    __slots__ = ("room", "bytes", "nodes")

    def __init__(self, room: int = 4):
        self.room, self.bytes, self.nodes = room, bytearray(), []

    def find(self, byte: int) -> Node | None:
        place = self.bytes.find(byte)
        return None if place < 0 else self.nodes[place]

    def put(self, byte: int, node: Node) -> Sorted | Indexed:
        """Add or replace a child; return the layout that then holds the children."""
        place = bisect_left(self.bytes, byte)
        if place < len(self.bytes) and self.bytes[place] == byte:
            self.nodes[place] = node
        elif len(self.bytes) < self.room:
            self.bytes.insert(place, byte)
            self.nodes.insert(place, node)
        elif self.room == 4:
            self.room = 16
            return self.put(byte, node)
        else:
            return Indexed(zip(self.bytes, self.nodes)).put(byte, node)
        return self

    def __iter__(self) -> Iterator[Node]:
        return iter(self.nodes)


class Indexed:
    """At most 48 children; `places` gives each byte's place among them, 255 for none."""

    __slots__ = ("places", "nodes")

    def __init__(self, pairs):
        self.places, self.nodes = bytearray(b"\xff" * 256), []
        for byte, node in pairs:
            self.put(byte, node)

    def find(self, byte: int) -> Node | None:
        place = self.places[byte]
        return None if place == 255 else self.nodes[place]

    def put(self, byte: int, node: Node) -> Indexed | Direct:
        place = self.places[byte]
        if place != 255:
            self.nodes[place] = node
        elif len(self.nodes) < 48:
            self.places[byte] = len(self.nodes)
            self.nodes.append(node)
        else:
            return Direct((b, self.find(b)) for b in range(256)).put(byte, node)
        return self

    def __iter__(self) -> Iterator[Node]:
        return (self.nodes[place] for place in self.places if place != 255)


class Direct:
    """One place for each of the 256 bytes."""

    __slots__ = ("nodes",)

    def __init__(self, pairs):
        self.nodes = [None] * 256
        for byte, node in pairs:
            self.nodes[byte] = node

    def find(self, byte: int) -> Node | None:
        return self.nodes[byte]

    def put(self, byte: int, node: Node) -> Direct:
        self.nodes[byte] = node
        return self

    def __iter__(self) -> Iterator[Node]:
        return (node for node in self.nodes if node is not None)


class Node:
    """`run` holds the bytes that lead here from the parent, and `values` what was stored under the key that ends here."""

    __slots__ = ("run", "children", "values")

    def __init__(self, run: bytes, values: list):
        self.run, self.children, self.values = run, Sorted(), values


def insert(root: Node, key: bytes, value: object) -> None:
    """Store `value` under `key` in the tree below `root`, whose own run is empty."""
    node, at = root, 0
    while at < len(key):
        child = node.children.find(key[at])
        if child is None:
            node.children = node.children.put(key[at], Node(key[at:], [value]))
            return
        run = child.run
        if not key.startswith(run, at):
            shared = _shared(run, key, at)
            middle = Node(run[:shared], [])
            child.run = run[shared:]
            middle.children.put(child.run[0], child)
            node.children = node.children.put(run[0], middle)
            child = middle
        node, at = child, at + len(child.run)
    node.values.append(value)


def _shared(run: bytes, key: bytes, at: int) -> int:
    """How many bytes `run` shares with `key` from `at` on, found by halving."""
    low, high = 0, min(len(run), len(key) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if run[low:middle] == key[at + low : at + middle]:
            low = middle
        else:
            high = middle - 1
    return low
