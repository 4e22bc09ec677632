"""Re-Pair compression (Larsson and Moffat, 1999) of a token id sequence, with random access.

The serialized format starts with a header: the magic bytes ``RPG1`` and four little-endian 32-bit integers
(the number of terminals, rules and sequence symbols, and the bit width of an expansion length). It is
followed by the terminal token ids, the rule pairs, their expansion lengths and the sequence. Each section
is bit-packed at a fixed width and padded to a byte boundary.
"""

from __future__ import annotations

import struct
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from layerloom.llm.arrays import (
    TOKEN_ID,
    lengths_to_offsets,
    bytes_and_bounds,
    split_at_offsets,
)

_HEADER = struct.Struct("<4s4I")
_MAGIC = b"RPG1"
# Storing a rule costs about three symbols, so it only saves space when used at least four times.
_MIN_PAIR_COUNT = 4
_MIN_GAIN = 0.01
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
# Chunks of this many elements fit in the CPU cache.
_CHUNK_SIZE = 2**15


class Grammar(NamedTuple):
    """A Re-Pair grammar. The lowest symbols map to token ids in ``terminals``, the rest to pairs in ``rules``."""

    terminals: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    @classmethod
    def compress(cls, token_ids: np.ndarray) -> Grammar:
        """Repeatedly replace frequent pairs with nonterminals until a round shrinks the sequence by less than 1%.

        Each round replaces many pairs at once. When pairs overlap, the more frequent one takes priority, as it
        would with sequential replacement. An infrequent pair cannot become frequent, so it is not recounted.
        """
        encoded = pa.array(token_ids).dictionary_encode()
        empty_rules = np.empty((0, 2), np.int64)
        empty_lengths = np.empty(0, np.int64)
        grammar = cls(
            encoded.dictionary.to_numpy(),
            empty_rules,
            empty_lengths,
            encoded.indices.to_numpy(),
        )
        is_candidate = np.ones(len(token_ids), bool)[1:]
        while (prev_length := len(grammar.sequence)) > _MIN_PAIR_COUNT:
            grammar, is_candidate = grammar._with_pairs_replaced(is_candidate)
            if len(grammar.sequence) > prev_length * (1 - _MIN_GAIN):
                break
        return grammar

    @classmethod
    def from_bytes(cls, data: bytes) -> Grammar:
        magic, *counts = _HEADER.unpack_from(data)
        sections = _section_layout(*counts)
        offsets = _HEADER.size + lengths_to_offsets(
            [(count * bits + 7) // 8 for count, bits in sections]
        )
        if magic != _MAGIC or offsets[-1] != len(data):
            raise ValueError("these bytes are not a whole grammar")
        payloads = (data[start:stop] for start, stop in pairwise(offsets))
        terminals, rules, *rest = (
            _unpack_bits(payload, *section)
            for payload, section in zip(payloads, sections)
        )
        return cls(terminals, rules.reshape(-1, 2), *rest)

    def to_bytes(self) -> bytes:
        counts = (
            len(self.terminals),
            len(self.rules),
            len(self.sequence),
            int(self.lengths.max(initial=1)).bit_length(),
        )
        packed = (
            _pack_bits(values.ravel(), bits)
            for values, (_, bits) in zip(self, _section_layout(*counts))
        )
        return b"".join([_HEADER.pack(_MAGIC, *counts), *packed])

    def expand(self) -> np.ndarray:
        """Decompress the full sequence of token ids."""
        return self._expanded(self.sequence)

    def extract(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, expanding only the symbols that overlap the range."""
        offsets = lengths_to_offsets(self._symbol_lengths()[self.sequence])
        first = np.searchsorted(offsets, start, "right") - 1
        last = np.searchsorted(offsets, stop, "left")
        return self._expanded(self.sequence[first:last])[
            start - offsets[first] : stop - offsets[first]
        ]

    def _symbol_lengths(self) -> np.ndarray:
        return np.append(np.ones(len(self.terminals), np.int64), self.lengths)

    def _expanded(self, symbols: np.ndarray) -> np.ndarray:
        """Expand each distinct symbol once, breadth-first, then copy its expansion to every occurrence."""
        encoded = pa.array(symbols).dictionary_encode()
        lengths = self._symbol_lengths()
        pending = encoded.dictionary.to_numpy()
        offsets = lengths_to_offsets(lengths[pending])
        expanded = np.empty(offsets[-1], np.int64)
        positions = offsets[:-1]
        while len(pending):
            expanded[positions] = pending
            is_rule = pending >= len(self.terminals)
            (left, right), positions = (
                self.rules[pending[is_rule] - len(self.terminals)].T,
                positions[is_rule],
            )
            pending = np.append(left, right)
            positions = np.append(positions, positions + lengths[left])
        table = split_at_offsets(
            self.terminals.astype(TOKEN_ID)[expanded], offsets * TOKEN_ID.itemsize
        )
        return bytes_and_bounds(table.take(encoded.indices))[0].view(TOKEN_ID)

    def _with_pairs_replaced(
        self, is_candidate: np.ndarray
    ) -> tuple[Grammar, np.ndarray]:
        """Run one replacement round over the candidate pairs and return the new grammar and candidate mask."""
        num_symbols = len(self.terminals) + len(self.rules)
        pairs, ranks = _rank_pairs(_downcast(self.sequence, num_symbols), is_candidate)
        positions = np.flatnonzero(_select_non_overlapping(ranks))
        pair_ids = ranks.take(positions).astype(np.intp)
        # After resolving overlaps, a frequent pair may have too few occurrences left to justify a rule.
        is_accepted = np.bincount(pair_ids, minlength=len(pairs)) >= _MIN_PAIR_COUNT - 1
        rules = pairs[is_accepted]
        is_used = is_accepted.take(pair_ids)
        sequence = _downcast(self.sequence, num_symbols + len(rules))
        keep_mask = np.ones(len(self.sequence), bool)
        positions = positions[is_used]
        sequence[positions] = (
            (np.cumsum(is_accepted) + num_symbols - 1)
            .astype(sequence.dtype)
            .take(pair_ids)[is_used]
        )
        keep_mask[1:][positions] = False
        keep_idx = np.flatnonzero(keep_mask)
        sequence = sequence.take(keep_idx)
        is_candidate = (
            (sequence[:-1] >= num_symbols)
            | (sequence[1:] >= num_symbols)
            | (ranks > 0).take(keep_idx[:-1])
        )
        lengths = np.append(self.lengths, self._symbol_lengths()[rules].sum(axis=1))
        return (
            Grammar(self.terminals, np.vstack([self.rules, rules]), lengths, sequence),
            is_candidate,
        )


def _downcast(values: np.ndarray, upper_bound: int) -> np.ndarray:
    """Copy ``values`` as uint16 if ``upper_bound`` fits, else as uint32. 16-bit rounds are about twice as fast."""
    return values.astype("<u2" if upper_bound < 2**16 else "<u4")


def _rank_pairs(
    sequence: np.ndarray, is_candidate: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the frequent pairs by ascending count and each position's pair rank. Rank 0 is a no-match sentinel."""
    keys = np.ndarray(
        len(is_candidate),
        f"<u{2 * sequence.itemsize}",
        sequence,
        strides=sequence.strides,
    ).copy()
    positions = (
        np.s_[:]
        if 2 * np.count_nonzero(is_candidate) > len(is_candidate)
        else np.flatnonzero(is_candidate)
    )
    sorted_keys = np.sort(keys := keys[positions])
    in_run = sorted_keys[_MIN_PAIR_COUNT - 1 :] == sorted_keys[: 1 - _MIN_PAIR_COUNT]
    run_starts, run_ends = (
        np.flatnonzero(np.diff(in_run, prepend=False, append=False)).reshape(-1, 2).T
    )
    # Break ties by hash. With symbol order, a repeated passage would shrink by only one pair per round.
    by_count = np.lexsort(
        [
            sorted_keys[run_starts].astype(np.uint64) * _HASH_MULTIPLIER,
            run_ends - run_starts,
        ]
    )
    frequent_keys = np.append(~keys.dtype.type(0), sorted_keys[run_starts[by_count]])
    ranks = _downcast(np.zeros_like(is_candidate), 2 * len(frequent_keys))
    ranks[positions] = _hash_lookup(frequent_keys, keys)
    return frequent_keys.view(sequence.dtype).reshape(-1, 2), ranks


def _hash_lookup(table_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return each key's index in ``table_keys``, or 0 if absent. Uses a sparse hash table, rehashing collisions."""
    width = 8 * keys.itemsize
    bits = len(table_keys).bit_length() + 3
    multiplier = (
        (_HASH_MULTIPLIER >> 64 - width | 1) * (2 * len(table_keys) + 1) % 2**width
    )
    slots = table_keys * multiplier >> width - bits
    table = np.zeros(2**bits, np.min_scalar_type(len(table_keys)))
    np.maximum.at(table, slots, np.arange(len(table_keys), dtype=table.dtype))
    indices = np.empty(len(keys), table.dtype)
    is_mismatch = np.empty(len(keys), bool)
    for chunk in (
        np.s_[start : start + _CHUNK_SIZE] for start in range(0, len(keys), _CHUNK_SIZE)
    ):
        candidates = table.take(keys[chunk] * multiplier >> width - bits)
        indices[chunk] = candidates * (table_keys.take(candidates) == keys[chunk])
        is_mismatch[chunk] = indices[chunk] != candidates
    collisions = np.append(
        0, np.flatnonzero(table[slots[1:]] != np.arange(1, len(table_keys))) + 1
    )
    if len(collisions) > 1:
        retry_idx = np.flatnonzero(is_mismatch)
        indices[retry_idx] = collisions[
            _hash_lookup(table_keys[collisions], keys[retry_idx])
        ]
    return indices


def _select_non_overlapping(ranks: np.ndarray) -> np.ndarray:
    """Return a mask of positions that outrank both neighbours, with a second pass over those still available."""
    # The low bit breaks ties so that alternating positions are selected within a run of one symbol.
    priority = np.pad(ranks + ranks, 1)
    priority[1:-1:2] |= ranks[::2] > 0
    selected = np.zeros(len(priority), bool)
    for _ in range(2):
        selected[1:-1] |= (priority[1:-1] > priority[:-2]) & (
            priority[1:-1] > priority[2:]
        )
        priority[1:-1] *= ~(selected[:-2] | selected[2:])
    return selected[1:-1]


def _section_layout(
    num_terminals: int, num_rules: int, seq_length: int, length_bits: int
) -> list[tuple[int, int]]:
    """Return the element count and bit width of each serialized section."""
    symbol_bits = (num_terminals + num_rules).bit_length()
    return [
        (num_terminals, 32),
        (2 * num_rules, symbol_bits),
        (num_rules, length_bits),
        (seq_length, symbol_bits),
    ]


def _pack_bits(values: np.ndarray, bits: int) -> bytes:
    narrowed = _downcast(values, 2**bits - 1)
    bit_matrix = np.unpackbits(narrowed.view(np.uint8), bitorder="little").reshape(
        -1, 8 * narrowed.itemsize
    )
    return np.packbits(bit_matrix[:, :bits], bitorder="little").tobytes()


def _unpack_bits(data: bytes, count: int, bits: int) -> np.ndarray:
    bit_offsets = np.arange(count) * bits
    windows = np.ndarray(len(data) + 1, "<i8", data + bytes(8), strides=(1,))
    return windows[bit_offsets >> 3] >> (bit_offsets & 7) & 2**bits - 1
