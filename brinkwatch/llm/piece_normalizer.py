"""SentencePiece text normalisation that tracks the source offset of every normalised byte."""

from collections.abc import Iterator, Sequence

import numpy as np

from brinkwatch.llm.words import concat_ranges

SPACE_MARK = "▁"
_SPACE = ord(" ")

# Field numbers of NormalizerSpec in sentencepiece_model.proto.
_CHARACTER_MAP, _ADD_DUMMY_PREFIX, _REMOVE_EXTRA_WHITESPACES = 2, 3, 4


def iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the (field number, value) pairs of a serialised protobuf message."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        start = pos
        while message[pos] & 0x80:
            pos += 1
        pos += 1
        return sum((byte & 0x7F) << 7 * n for n, byte in enumerate(message[start:pos]))

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            pos += size
            yield field_number, message[pos - size : pos]


def _find_occurrences(data: np.ndarray, pattern: bytes) -> np.ndarray:
    positions = np.flatnonzero(
        data[: max(len(data) - len(pattern) + 1, 0)] == pattern[0]
    )
    for offset, byte in enumerate(pattern[1:], 1):
        positions = positions[data[positions + offset] == byte]
    return positions


class CharacterMap:
    """Compiled normalisation rules: a double-array trie over source bytes whose leaves point into a replacement pool."""

    def __init__(self, compiled: bytes):
        trie_bytes = int.from_bytes(compiled[:4], "little")
        self._units = np.frombuffer(compiled, "<u4", trie_bytes // 4, 4).astype(
            np.int64
        )
        self._offsets = self._units >> 10 << ((self._units & 0x200) >> 6)
        self._pool = np.frombuffer(compiled, np.uint8, offset=4 + trie_bytes)
        self._terminators = np.flatnonzero(self._pool == 0)

    def _longest_rules(
        self, data: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the longest matching rule's length (0 if none) and pool offset, vectorised over `starts`."""
        lengths = np.zeros_like(starts)
        targets = np.zeros_like(starts)
        active = np.arange(len(starts))
        nodes = np.full(len(starts), self._offsets[0])
        depth = 0
        while len(active):
            positions = starts[active] + depth
            labels = data.take(positions, mode="clip")
            nodes = nodes ^ labels
            has_transition = (positions < len(data)) & (
                self._units.take(nodes, mode="clip") & 0x800000FF == labels
            )
            active = active[has_transition]
            nodes = nodes[has_transition]
            depth = depth + 1
            has_leaf = self._units[nodes] & 0x100 != 0
            nodes = nodes ^ self._offsets[nodes]
            lengths[active[has_leaf]] = depth
            targets[active[has_leaf]] = self._units[nodes[has_leaf]] & 0x7FFFFFFF
        return lengths, targets

    def apply(
        self, data: np.ndarray, starts: np.ndarray, protected: Sequence[bytes]
    ) -> tuple:
        """Apply the rules left to right by longest match. `protected` strings, sorted shortest first, take precedence.

        Returns the output bytes, the source offset of each, and the source offsets of the characters that rules delete.
        """
        lengths, targets = self._longest_rules(data, starts)
        widths = np.diff(starts, append=len(data))
        has_rule = lengths > 0
        consumed = np.where(has_rule, lengths, widths)
        copy_offsets = np.where(has_rule, len(data) + targets, starts)
        produced = np.where(
            has_rule,
            self._terminators[np.searchsorted(self._terminators, targets)] - targets,
            widths,
        )
        for symbol in protected:
            matches = np.searchsorted(starts, _find_occurrences(data, symbol))
            consumed[matches], produced[matches], copy_offsets[matches] = (
                len(symbol),
                len(symbol),
                starts[matches],
            )
        deleted, next_index = starts[produced == 0], 0
        for char_index in np.flatnonzero(consumed > widths):
            if char_index >= next_index:
                next_index = np.searchsorted(
                    starts, starts[char_index] + consumed[char_index]
                )
                produced[char_index + 1 : next_index] = 0
        return (
            np.concatenate([data, self._pool])[concat_ranges(copy_offsets, produced)],
            np.repeat(starts, produced),
            deleted,
        )


class Normalizer:
    """A normaliser built from a serialised NormalizerSpec. Its output uses plain spaces instead of `SPACE_MARK`."""

    def __init__(
        self,
        spec: bytes,
        protected: Sequence[bytes] = (),
        space_as_suffix: bool = False,
    ):
        fields = dict(iter_protobuf_fields(spec))
        self._map = (
            CharacterMap(fields[_CHARACTER_MAP]) if fields.get(_CHARACTER_MAP) else None
        )
        self._adds_space = bool(fields.get(_ADD_DUMMY_PREFIX, True))
        self._squeezes = bool(fields.get(_REMOVE_EXTRA_WHITESPACES, True))
        self._protected = sorted(protected, key=len)
        self._space_as_suffix = space_as_suffix

    def normalize(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the normalised bytes and their source offsets, including a final entry for the end offset."""
        data = np.frombuffer(text, np.uint8)
        starts = np.flatnonzero(data & 0xC0 != 0x80)
        if self._map:
            data, offsets, deleted = self._map.apply(data, starts, self._protected)
        else:
            deleted = starts[:0]
            offsets = (
                starts
                if len(starts) == len(data)
                else np.repeat(starts, np.diff(starts, append=len(data)))
            )

        if self._squeezes:
            # Collapse each run of spaces to those produced by its first source character, and drop leading spaces.
            run_starts = np.maximum.accumulate(
                np.where(data == _SPACE, 0, np.arange(1, len(data) + 1))
            )
            keep_mask = (data != _SPACE) | (run_starts > 0) & (
                offsets.take(run_starts, mode="clip") == offsets
            )
            data = data[keep_mask]
            offsets = offsets[keep_mask]
        if len(mark_starts := _find_occurrences(data, SPACE_MARK.encode())):
            data = data.copy()
            continuation_indices = np.concatenate([mark_starts + 1, mark_starts + 2])
            data[mark_starts] = _SPACE
            data = np.delete(data, continuation_indices)
            offsets = np.delete(offsets, continuation_indices)
        offsets = np.append(offsets, len(text)).astype(np.int32)
        if self._squeezes:
            size = len(data.tobytes().rstrip(b" "))
            data, offsets = data[:size], offsets[: size + 1]

        if not self._adds_space or not (len(data) if self._squeezes else len(text)):
            return data, offsets
        space = np.full(1, _SPACE, np.uint8)
        if self._space_as_suffix:
            return np.concatenate([data, space]), np.concatenate(
                [offsets, offsets[-1:]]
            )
        prefix_offset = np.int32(deleted.min(initial=offsets[0]))
        return np.concatenate([space, data]), np.append(prefix_offset, offsets)
