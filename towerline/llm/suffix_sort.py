"""Distributed suffix sorting with DC3, difference cover {1, 2} mod 3 (Karkkainen et al., 2006).

The triples at the sampled positions are sorted and given lexicographic names, the reduced string
of names is sorted recursively, and the resulting ranks are used to merge the sampled suffixes with
the rest. Suffixes are compared up to a given depth, so two suffixes have the same rank if and only
if their prefixes of that length are equal.

The text is stored as a table of blocks: ``block`` (an id), ``symbols`` and ``wanted`` (a mask of
the suffixes to sort, each of which must fit in the block up to the full depth). Each sort takes two
Spark shuffles, one by key range and one back by block. Keys are deduplicated within each block and
shuffled as packed arrays.
"""

import io
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from towerline.llm.batches import to_binary_array, sizes_to_offsets, run_starts
from towerline.scratch import StagingScope, staged

# Each key range reserves ranks for this multiple of its expected size. The probability that sampling
# produces a larger range is below 1e-40, and the ranks of a billion keys still fit in 32 bits.
_RANK_ROOM = 4
_SAMPLES_PER_RANGE = 64
# Up to this depth, sort directly by prefix, since it is smaller than the merge key would be.
_DIRECT_DEPTH = 7
# For each pair of residues mod 3, the shift that moves both suffixes to sampled positions.
_SHIFTS = {(0, 1): 1, (1, 2): 0, (2, 0): 2}

Block = dict[str, np.ndarray]
RankFunction = Callable[[np.ndarray], np.ndarray]


def serialize_array(array: np.ndarray) -> bytes:
    """Serialize a NumPy array for storage in a binary column."""
    buffer = io.BytesIO()
    np.save(buffer, array)
    return buffer.getvalue()


def deserialize_array(value: pa.Scalar) -> np.ndarray:
    return np.load(io.BytesIO(value.as_py()))


@dataclass(frozen=True)
class BlockedText:
    """Input to one recursion level: the stored blocks, their decode function and their sizes."""

    blocks: DataFrame
    symbols: int
    suffixes: int
    alphabet: int = 256
    read: Callable[[Block], Block] = dict


@dataclass(frozen=True)
class SuffixSorter:
    """Sorts suffixes in ranges of about ``range_keys`` keys, releasing staged tables after use."""

    scope: StagingScope
    range_keys: int

    def sort(
        self, text: BlockedText, depth: int, beside: DataFrame | None = None
    ) -> tuple[DataFrame, int]:
        """Rank the ``wanted`` suffixes; return one row per ``block`` and an upper bound on ranks.

        Each row has two arrays. ``ranks`` orders the suffixes across all blocks by their first
        ``depth`` symbols. ``tied`` flags the suffixes that share that prefix with another suffix.

        The output also includes the columns of ``beside``, which must have one row per block. They
        are cogrouped with the ranks in the final shuffle, as a later join would reshuffle both.
        """
        read = text.read

        def build_result(
            ranks: np.ndarray, is_tied: np.ndarray, _: np.ndarray
        ) -> Block:
            return {"ranks": ranks, "tied": is_tied}

        rank_suffixes = partial(
            self._rank,
            count=text.suffixes,
            result=build_result,
            names=("ranks", "tied"),
            beside=beside,
        )
        if depth <= _DIRECT_DEPTH:
            alphabet_sizes = [text.alphabet] * depth
            return rank_suffixes(
                text.blocks,
                lambda block: _build_prefix_keys(read(block), depth),
                _rank_lexicographically,
                alphabet_sizes,
            )

        reduced = self._name_triples(text)
        blocks, rank_bound = self.sort(reduced, (depth - 2) // 3, beside=text.blocks)
        if reduced.blocks is not text.blocks:
            self.scope.release(reduced.blocks)
        merged = rank_suffixes(
            blocks.drop("tied"),
            lambda block: _build_merge_keys(read(block), block["ranks"], depth),
            _rank_merge_keys,
            [
                3,
                rank_bound,
                rank_bound,
                *(text.alphabet for _ in _outer_symbol_offsets(depth)),
            ],
        )
        self.scope.release(blocks)
        return merged

    def _name_triples(self, text: BlockedText) -> BlockedText:
        """Build the reduced text by mapping each sampled triple to an order-preserving name."""
        read, alphabet_size = text.read, text.alphabet
        sizes = ceil(text.symbols * 2 / 3), ceil(text.suffixes * 2 / 3)

        def build_sample_mask(block: Block) -> np.ndarray:
            return _needed_sample_mask(read(block)["wanted"])

        def pack_triples(block: Block) -> Block:
            first, second, third = _build_triple_keys(read(block)).astype(np.uint32)
            names = (first * alphabet_size + second) * alphabet_size + third
            return {"symbols": names, "wanted": build_sample_mask(block)}

        if alphabet_size**3 <= 1 << 32:
            # Triples that fit in 32 bits can be packed directly into names, with no sort.
            return BlockedText(text.blocks, *sizes, alphabet_size**3, pack_triples)
        blocks, rank_bound = self._rank(
            text.blocks,
            lambda block: _build_triple_keys(read(block)),
            _rank_lexicographically,
            [alphabet_size] * 3,
            count=sizes[0],
            result=lambda names, _, wanted: {"symbols": names, "wanted": wanted},
            names=("symbols", "wanted"),
            note_of=build_sample_mask,
        )
        return BlockedText(blocks, *sizes, rank_bound)

    def _rank(
        self,
        blocks: DataFrame,
        key_fn: Callable[[Block], np.ndarray],
        rank_fn: RankFunction,
        alphabet_sizes: Sequence[int],
        count: int,
        result: Callable[[np.ndarray, np.ndarray, np.ndarray], Block],
        names: tuple[str, ...],
        note_of: Callable[[Block], np.ndarray] = lambda _: np.zeros(0, bool),
        beside: DataFrame | None = None,
    ) -> tuple[DataFrame, int]:
        """Sample-sort about ``count`` keys and stage ``result(ranks, is_tied, payload)`` per block.

        ``alphabet_sizes`` bounds the values of each key column. ``note_of`` computes the payload,
        which is passed through the shuffles unchanged.
        """
        record = np.dtype(
            [("", np.min_scalar_type(size - 1)) for size in alphabet_sizes]
        )
        boundaries = _sample_range_boundaries(
            blocks, key_fn, rank_fn, count, self.range_keys
        )
        capacity = (
            _RANK_ROOM * max(self.range_keys, _SAMPLES_PER_RANGE)
            if boundaries.size
            else 1 << 31
        )
        rank_bound = (boundaries.shape[1] + 1) * capacity

        def assemble_ranks(range_ranks: pa.Table) -> pa.Table:
            range_ranks = range_ranks.sort_by("range")
            metadata, *rank_buffers = range_ranks["places"].to_pylist()
            stream = io.BytesIO(metadata)
            inverse = np.load(stream).astype(np.int64)
            payload = np.load(stream)
            packed_ranks = np.frombuffer(b"".join(rank_buffers), np.uint32)
            range_ids = np.repeat(
                range_ranks["range"].to_numpy(), range_ranks["count"].to_numpy()
            )
            ranks = (range_ids * capacity + (packed_ranks >> 1)).astype(
                np.min_scalar_type(rank_bound - 1)
            )
            is_tied = (packed_ranks & 1 == 1) | (np.bincount(inverse) > 1)
            arrays = result(ranks.take(inverse), is_tied.take(inverse), payload)
            columns = {name: [serialize_array(arrays[name])] for name in names}
            return pa.table({"block": range_ranks["block"][:1], **columns})

        def append_ranks(range_ranks: pa.Table, row: pa.Table) -> pa.Table:
            ranked = assemble_ranks(range_ranks)
            for name in names:
                row = row.append_column(name, ranked[name])
            return row

        def rank_range(partition: pa.Table) -> pa.Table:
            return _rank_partition(rank_fn, record, capacity, partition)

        header_schema = "block bigint, range bigint, count bigint"
        partition_fn = partial(
            _partition_keys, key_fn, note_of, rank_fn, boundaries, record
        )
        keys_by_range = blocks.mapInArrow(
            partition_fn, f"{header_schema}, keys binary"
        ).groupBy("range")
        ranks_by_block = keys_by_range.applyInArrow(
            rank_range, f"{header_schema}, places binary"
        ).groupBy("block")
        result_schema = ", ".join(f"{name} binary" for name in names)
        if beside is None:
            ranked = ranks_by_block.applyInArrow(
                assemble_ranks, f"block bigint, {result_schema}"
            )
        else:
            cogrouped = ranks_by_block.cogroup(beside.groupBy("block"))
            ranked = cogrouped.applyInArrow(
                append_ranks, f"{beside.schema.toDDL()}, {result_schema}"
            )
        return staged(ranked), rank_bound


def _iter_blocks(rows: pa.RecordBatch | pa.Table) -> Iterator[tuple[int, Block]]:
    array_columns = [name for name in rows.schema.names if name != "block"]
    for row, block_id in enumerate(rows["block"].to_pylist()):
        yield block_id, {
            name: deserialize_array(rows[name][row]) for name in array_columns
        }


def _sample_range_boundaries(
    blocks: DataFrame,
    key_fn: Callable[[Block], np.ndarray],
    rank_fn: RankFunction,
    count: int,
    range_keys: int,
) -> np.ndarray:
    """Pick boundaries for ranges of about ``range_keys`` keys, at a fixed sample size per range."""
    if count <= range_keys:
        return np.zeros((0, 0), np.int64)
    samples_per_range = min(_SAMPLES_PER_RANGE, range_keys)

    def sample_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, block in _iter_blocks(batch):
                keys = key_fn(block)
                rng = np.random.default_rng(block_id)
                sample_size = rng.binomial(
                    keys.shape[1], samples_per_range / range_keys
                )
                sample = keys[:, rng.integers(keys.shape[1], size=sample_size)]
                yield pa.record_batch({"keys": [serialize_array(sample)]})[
                    : min(sample_size, 1)
                ]

    parts = [
        deserialize_array(part)
        for part in blocks.mapInArrow(sample_keys, "keys binary").toArrow()["keys"]
    ]
    if not parts:
        return np.zeros((0, 0), np.int64)
    sample = np.hstack(parts)
    return sample[:, np.argsort(rank_fn(sample))[samples_per_range::samples_per_range]]


def _partition_keys(
    key_fn: Callable[[Block], np.ndarray],
    note_of: Callable[[Block], np.ndarray],
    rank_fn: RankFunction,
    boundaries: np.ndarray,
    record: np.dtype,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Range-partition each block's sorted distinct keys, emitting one row per non-empty range.

    Each block also emits a metadata row under its own negative range id. It holds the inverse index
    (position to distinct key) and the ``note_of`` payload, so ranks can be reassembled without
    rereading the block or sorting again.
    """
    for batch in batches:
        for block_id, block in _iter_blocks(batch):
            keys = key_fn(block)
            count = keys.shape[1]
            ranks = rank_fn(np.hstack([keys, boundaries]) if boundaries.size else keys)
            key_indices = np.full(len(ranks), -1)
            key_indices[ranks[:count]] = np.arange(count)
            distinct_ranks = np.flatnonzero(key_indices >= 0)
            range_ids = np.searchsorted(ranks[count:], distinct_ranks)
            offsets = np.append(run_starts(range_ids), len(range_ids))
            dense_ranks = np.cumsum(key_indices >= 0) - 1
            key_indices = key_indices.take(distinct_ranks)
            records = np.empty(len(distinct_ranks), record)
            for name, column in zip(record.names, keys, strict=True):
                records[name] = column.take(key_indices)
            columns = {
                "block": np.full(len(offsets) - 1, block_id),
                "range": range_ids[offsets[:-1]],
                "count": np.diff(offsets),
                "keys": to_binary_array(
                    records.view(np.uint8), offsets * record.itemsize
                ),
            }
            yield pa.record_batch(columns)
            inverse = dense_ranks.astype(np.min_scalar_type(count)).take(ranks[:count])
            metadata = serialize_array(inverse) + serialize_array(note_of(block))
            yield pa.record_batch(
                [[block_id], [-1 - block_id], [0], [metadata]], list(columns)
            )


def _rank_partition(
    rank_fn: RankFunction, record: np.dtype, capacity: int, partition: pa.Table
) -> pa.Table:
    """Rank the keys within one range, packing each rank with a tie flag in the lowest bit."""
    if partition["range"][0].as_py() < 0:
        return partition.rename_columns({"keys": "places"})
    records = np.frombuffer(b"".join(partition["keys"].to_pylist()), record)
    ranks = rank_fn(np.stack([records[name] for name in record.names]))
    if ranks.max() >= capacity:
        raise ValueError("a key range has outgrown its ranks")
    packed_ranks = (ranks << 1 | (np.bincount(ranks) > 1).take(ranks)).astype(np.uint32)
    offsets = sizes_to_offsets(partition["count"].to_numpy()) * packed_ranks.itemsize
    return partition.drop_columns("keys").append_column(
        "places", to_binary_array(packed_ranks, offsets)
    )


def _sample_positions(length: int) -> np.ndarray:
    """Return positions 1, 4, 7, ... then 2, 5, 8, ..., so consecutive triples stay adjacent."""
    return np.concatenate([np.arange(1, length, 3), np.arange(2, length, 3)])


def _take_samples(values: np.ndarray) -> np.ndarray:
    return np.concatenate([values[1::3], values[2::3]])


def _build_triple_keys(block: Block) -> np.ndarray:
    symbols = np.pad(block["symbols"], (0, 2))
    length = len(block["symbols"])
    return np.stack(
        [_take_samples(symbols[offset : offset + length]) for offset in range(3)]
    )


def _needed_sample_mask(wanted: np.ndarray) -> np.ndarray:
    """Return a mask of sampled suffixes starting at most two positions after a ``wanted`` one."""
    padded = np.pad(wanted, (2, 0))
    return _take_samples(padded[2:] | padded[1:-1] | padded[:-2])


def _build_prefix_keys(block: Block, depth: int) -> np.ndarray:
    positions = np.flatnonzero(block["wanted"])
    return np.stack(
        [block["symbols"][offset:].take(positions) for offset in range(depth)]
    )


def _outer_symbol_offsets(depth: int) -> tuple[int, ...]:
    """Return the offsets of the leading and trailing symbols that a sample rank may not cover."""
    return 0, 1, *range((depth - 2) // 3 * 3, depth)


def _build_merge_keys(block: Block, sample_ranks: np.ndarray, depth: int) -> np.ndarray:
    """Build each suffix's merge key: its residue, first two sample ranks and outer symbols."""
    symbols = block["symbols"]
    positions = np.flatnonzero(block["wanted"])
    ranks = np.zeros(len(symbols), sample_ranks.dtype)
    ranks[_sample_positions(len(symbols))[_needed_sample_mask(block["wanted"])]] = (
        sample_ranks
    )
    residues = (positions % 3).astype(np.uint8)
    first_sample = positions + (residues == 0)
    second_sample = positions + 1 + (residues != 1)
    outer_symbols = (
        symbols[offset:].take(positions) for offset in _outer_symbol_offsets(depth)
    )
    return np.stack(
        [residues, ranks.take(first_sample), ranks.take(second_sample), *outer_symbols]
    )


def _split_radix_digits(keys: np.ndarray, width: int) -> list[np.ndarray]:
    """Bit-pack each key's columns into ``width``-bit digits, least significant digit first."""
    digits = [np.zeros(keys.shape[1], np.uint64)]
    used_bits = 0
    for column in keys[::-1]:
        column = (column - column.min()).astype(np.uint64)
        bits = int(column.max()).bit_length()
        while bits > (free_bits := width - used_bits):
            digits[-1] |= (column & (1 << free_bits) - 1) << used_bits
            digits.append(np.zeros_like(column))
            column = column >> free_bits
            bits = bits - free_bits
            used_bits = 0
        digits[-1] |= column << used_bits
        used_bits += bits
    return digits


def _rank_lexicographically(keys: np.ndarray) -> np.ndarray:
    """Compute dense lexicographic ranks of ``keys[column, key]`` with a wide-digit LSD radix sort.

    Each digit is sorted with its index in the low bits, which is stable and faster than ``argsort``.
    """
    count = keys.shape[1]
    ranks = np.zeros(count, np.int64)
    index_bits = count.bit_length()
    if not count:
        return ranks
    digits = _split_radix_digits(keys, 64 - index_bits)
    indices = np.arange(count, dtype=np.uint64)
    order = None
    for digit in digits:
        packed = (digit if order is None else digit.take(order)) << index_bits
        packed |= indices
        packed.sort()
        packed &= (1 << index_bits) - 1
        order = (
            packed.view(np.int64)
            if order is None
            else order.take(packed.view(np.int64))
        )
    is_new_key = np.zeros(count, bool)
    for digit in digits:
        sorted_digit = digit.take(order)
        is_new_key[1:] |= sorted_digit[1:] != sorted_digit[:-1]
    ranks[order] = np.cumsum(is_new_key)
    return ranks


def _rank_merge_keys(keys: np.ndarray) -> np.ndarray:
    """Compute dense ranks of merge keys.

    Two suffixes are compared by the symbols before their shift, then by the sample ranks at that
    shift, then by the trailing symbols those ranks don't cover. Sorting each pair of residue classes
    this way gives, for every suffix, the number of smaller suffixes in each class.
    """
    residues = keys[0]
    ranks = keys[1:3]
    heads = keys[3:5]
    tails = keys[5:]
    by_residue = [np.flatnonzero(residues == residue) for residue in range(3)]
    num_smaller = np.zeros(len(residues), np.int64)
    for pair, shift in _SHIFTS.items():
        left, right = (by_residue[residue] for residue in pair)
        # A suffix's first sample is at shift 1 if its residue is 0, and at shift 0 otherwise.
        shifted_ranks = [
            ranks[int(shift > (residue == 0))].take(by_residue[residue])
            for residue in pair
        ]
        indices = np.concatenate([left, right])
        leading = heads[:shift].take(indices, axis=1)
        trailing = tails[shift:].take(indices, axis=1)
        pair_ranks = _rank_lexicographically(
            np.vstack([leading, np.concatenate(shifted_ranks), trailing])
        )
        left_ranks, right_ranks = np.split(pair_ranks, [len(left)])
        num_smaller[left] += sizes_to_offsets(np.bincount(pair_ranks)).take(left_ranks)
        num_smaller[right] += sizes_to_offsets(
            np.bincount(left_ranks, minlength=len(indices))
        ).take(right_ranks)
    return sizes_to_offsets(np.bincount(num_smaller) > 0).take(num_smaller)
