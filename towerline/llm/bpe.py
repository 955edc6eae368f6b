"""Byte-level BPE encoding and decoding with a fixed rank table.

Long texts are split into overlapping chunks, which are pre-tokenised in separate tasks. A chunk
starts at an arbitrary character, so its first piece (pre-token) boundaries may be wrong, but they
quickly realign with those of the previous chunk. Adjacent chunks are stitched at their first shared
boundary, and the segments between those points are then encoded. Short texts are not split.
"""

import base64
import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from towerline.llm.batches import (
    to_binary_array,
    bounded_slices,
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    make_text_udf,
    iter_text_slices,
)
from towerline.llm.corpus import document_key

# Pre-tokenisation pattern for the public GPT-2 family of rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 64

# With this pattern, splitting a text only affects boundaries within this distance of the split.
_BOUNDARY_MARGIN_CHARS = 4
_SHORT_PIECE_BYTES = 48
_SLICE_BYTES = 2 << 20
_NO_MERGE = np.iinfo(np.int32).max


@dataclass(frozen=True)
class Vocabulary:
    """Tokens indexed by rank, and a merge table of all token pairs that form another token."""

    tokens: pa.Array
    byte_ranks: np.ndarray
    pairs: pd.Index
    merged: np.ndarray

    @classmethod
    def from_ranks(cls, ranks: dict[bytes, int]) -> Self:
        """Build a vocabulary from ``ranks``, which must contain all 256 single-byte tokens."""
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        return cls(
            pa.array(
                [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
                pa.binary(),
            ),
            np.array([ranks[bytes([byte])] for byte in range(256)], np.int32),
            pd.Index(list(merges), np.int64),
            np.array([*merges.values(), _NO_MERGE], np.int32),
        )

    @classmethod
    def load(cls, path: str | Path) -> Self:
        """Read a rank file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in lines}
        )

    def merge_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_indices = self.pairs.get_indexer(
            (left.astype(np.int64) << 32 | right).ravel()
        )
        return self.merged[pair_indices].reshape(left.shape)


def encode(
    docs: DataFrame, vocabulary: Vocabulary, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` for every row; other columns are dropped.

    There are no special tokens, and a null or empty text has no ids. Only texts of more than
    ``chunk_chars`` bytes are shuffled. The ids don't depend on ``chunk_chars``.
    """
    if chunk_chars < OVERLAP_CHARS:
        raise ValueError(f"chunk_chars must be at least {OVERLAP_CHARS}")
    is_long = F.coalesce(F.octet_length("text"), F.lit(0)) > chunk_chars
    short_df = docs.where(~is_long).select(F.col("doc_id").alias("owner"), "text")
    segments_df = _stitch_chunks(
        _pre_tokenise_chunks(docs.where(is_long), chunk_chars), chunk_chars
    )
    sorted_segments = F.sort_array(F.collect_list(F.struct("owner.stretch", "ids")))
    long_df = (
        _encode_rows(segments_df, vocabulary)
        .groupBy("owner.doc", "owner.copies")
        .agg(F.flatten(sorted_segments["ids"]).alias("ids"))
        .select(
            "doc.doc_id",
            "ids",
            F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"),
        )
    )
    return (
        _encode_rows(short_df, vocabulary)
        .toDF("doc_id", "ids")
        .unionByName(long_df.drop("copy"))
    )


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to raw bytes. Return null if the list is null or contains an unknown id."""
    tokens = vocabulary.tokens

    def concatenate(id_lists: pa.Array) -> pa.Array:
        sizes = id_lists.value_lengths().fill_null(0).to_numpy()
        decoded_slices = []
        for row_slice in bounded_slices(sizes):
            ranks = id_lists[row_slice].flatten().fill_null(-1).to_numpy()
            token_bytes = tokens.take(
                pa.array(ranks, mask=(ranks < 0) | (ranks >= len(tokens)))
            )
            decoded = pc.binary_join(to_list_array(token_bytes, sizes[row_slice]), b"")
            decoded_slices.append(
                pc.if_else(id_lists[row_slice].is_valid(), decoded, None)
            )
        return pa.concat_arrays(decoded_slices)

    return F.arrow_udf(concatenate, "binary")(ids)


def _split_into_chunks(chunk_chars: int, texts: list[bytes]) -> pa.Array:
    decoded_texts = (text.decode(errors="replace") for text in texts)
    chunks = [
        [
            text[start : start + chunk_chars + OVERLAP_CHARS]
            for start in range(0, max(len(text) - OVERLAP_CHARS, 1), chunk_chars)
        ]
        for text in decoded_texts
    ]
    return pa.array(chunks, pa.list_(pa.string()))


def _find_piece_starts(texts: list[bytes]) -> pa.ListArray:
    """Return the character offset of each pre-token in each text."""
    find_all = regex.compile(SPLIT_PATTERN).findall
    piece_lengths = (
        list(map(len, find_all(text.decode(errors="replace")))) for text in texts
    )
    starts = [sizes_to_offsets(lengths)[:-1] for lengths in piece_lengths]
    return to_list_array(
        np.concatenate(starts).astype(np.int32), [len(offsets) for offsets in starts]
    )


def _pre_tokenise_chunks(docs: DataFrame, chunk_chars: int) -> DataFrame:
    """Pre-tokenise chunks across tasks. Duplicate rows are processed once and counted in ``copies``."""
    chunk_udf = make_text_udf(partial(_split_into_chunks, chunk_chars), "array<string>")
    return (
        docs.select(document_key().alias("doc"), "text")
        .select("doc", F.posexplode(chunk_udf("text")).alias("chunk", "text"))
        .groupBy("doc", "chunk", "text")
        .agg(F.count("*").alias("copies"))
        .withColumn("starts", make_text_udf(_find_piece_starts, "array<int>")("text"))
    )


def _stitch_chunks(chunks: DataFrame, chunk_chars: int) -> DataFrame:
    """Stitch chunks into segments of whole pieces, each with its ``text`` and piece ``starts``.

    If adjacent chunks share no boundary, their overlap lies inside one long piece. They are then
    joined at the midpoint of the overlap and stay in the same segment.
    """

    def stable_starts(overlap_start: int) -> Column:
        low = overlap_start + _BOUNDARY_MARGIN_CHARS
        high = overlap_start + OVERLAP_CHARS - _BOUNDARY_MARGIN_CHARS
        overlap_starts = F.filter("starts", lambda pos: pos.between(low, high))
        return F.transform(overlap_starts, lambda pos: pos - overlap_start)

    doc_window = Window.partitionBy("doc").orderBy("chunk")
    segment_window = Window.partitionBy("doc", "stretch").orderBy("chunk")
    shared_boundary = F.array_min(
        F.array_intersect(stable_starts(0), F.lag("tail").over(doc_window))
    )
    stitch_offset = F.when(F.col("chunk") == 0, 0).otherwise(
        F.coalesce("shared", F.lit(OVERLAP_CHARS // 2))
    )
    begin, end = F.col("seam"), F.col("end")
    trimmed_starts = F.filter("starts", lambda pos: (pos >= begin) & (pos < end))
    bounds_df = (
        chunks.withColumn("tail", stable_starts(chunk_chars))
        .withColumn("shared", shared_boundary)
        .withColumns(
            {"seam": stitch_offset, "stretch": F.count("shared").over(doc_window)}
        )
        .withColumn(
            "end",
            F.coalesce(F.lead("seam").over(doc_window) + chunk_chars, F.length("text")),
        )
        .withColumn(
            "shift", (F.sum(end - begin).over(segment_window) - end).cast("int")
        )
    )
    trimmed_chunk = F.struct(
        "chunk",
        F.substr(F.col("text"), begin + 1, end - begin).alias("text"),
        F.transform(trimmed_starts, lambda pos: pos + F.col("shift")).alias("starts"),
    )
    return (
        bounds_df.groupBy(F.struct("doc", "copies", "stretch").alias("owner"))
        .agg(F.sort_array(F.collect_list(trimmed_chunk)).alias("parts"))
        .select(
            "owner",
            F.concat_ws("", "parts.text").alias("text"),
            F.flatten("parts.starts").alias("starts"),
        )
    )


def _encode_rows(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``owner`` and ``ids`` for each ``text``, pre-tokenising it if ``starts`` is absent."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, texts in iter_text_slices(batch["text"], _SLICE_BYTES):
                texts = [text.decode(errors="replace").encode() for text in texts]
                has_starts = "starts" in batch.schema.names
                starts = (
                    batch["starts"][row_slice]
                    if has_starts
                    else _find_piece_starts(texts)
                )
                ids = _encode_pieces(vocabulary, texts, starts)
                yield pa.record_batch({"owner": batch["owner"][row_slice], "ids": ids})

    return df.mapInArrow(
        encode_batches, f"owner {dict(df.dtypes)['owner']}, ids array<int>"
    )


def _encode_pieces(
    vocabulary: Vocabulary, texts: list[bytes], starts: pa.ListArray
) -> pa.Array:
    """Encode texts, processing each distinct piece once. Pieces in the vocabulary skip merging."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    char_offsets = np.flatnonzero((data & 0xC0) != 0x80)
    first_chars = np.searchsorted(
        char_offsets, sizes_to_offsets([len(text) for text in texts])[:-1]
    )
    piece_counts = starts.value_lengths().to_numpy()
    byte_starts = char_offsets[
        starts.flatten().to_numpy() + np.repeat(first_chars, piece_counts)
    ]
    pieces = to_binary_array(
        data, np.append(byte_starts, len(data))
    ).dictionary_encode()
    piece_ids = pieces.indices.to_numpy().astype(np.intp)

    # Store each distinct piece's tokens in place, at the byte offset of one of its occurrences.
    offsets = np.zeros(len(pieces.dictionary), np.intp)
    offsets[piece_ids] = byte_starts
    tokens = vocabulary.byte_ranks.take(data)
    piece_ranks = (
        pc.index_in(pieces.dictionary, vocabulary.tokens).fill_null(-1).to_numpy()
    )
    tokens[offsets[piece_ranks >= 0]] = piece_ranks[piece_ranks >= 0]
    sizes = np.where(
        piece_ranks >= 0, 1, pc.binary_length(pieces.dictionary).to_numpy()
    )
    long_pieces = np.flatnonzero(sizes > _SHORT_PIECE_BYTES)
    _merge_short_pieces(vocabulary, tokens, offsets, sizes)
    for piece in long_pieces:
        merged = _merge_long_piece(
            vocabulary, tokens[offsets[piece] : offsets[piece] + sizes[piece]]
        )
        tokens[offsets[piece] : offsets[piece] + len(merged)], sizes[piece] = (
            merged,
            len(merged),
        )

    token_counts = np.diff(
        sizes_to_offsets(sizes[piece_ids])[sizes_to_offsets(piece_counts)]
    )
    return to_list_array(
        tokens.take(concat_ranges(offsets[piece_ids], sizes[piece_ids])), token_counts
    )


def _merge_short_pieces(
    vocabulary: Vocabulary, tokens: np.ndarray, offsets: np.ndarray, sizes: np.ndarray
) -> None:
    """Apply BPE to all short pieces in place, repeatedly merging the leftmost lowest-rank pair.

    Pieces with the same token count are batched into a matrix that loses one column per iteration.
    """
    pieces = np.zeros(0, np.intp)
    matrix = np.zeros((0, _SHORT_PIECE_BYTES), np.int32)
    ranks = matrix[:, 1:]
    for width in range(_SHORT_PIECE_BYTES, 1, -1):
        new_pieces = np.flatnonzero(sizes == width)
        new_rows = tokens[offsets[new_pieces, None] + np.arange(width)]
        pieces = np.concatenate([pieces, new_pieces])
        matrix = np.concatenate([matrix, new_rows])
        ranks = np.concatenate(
            [ranks, vocabulary.merge_ranks(new_rows[:, :-1], new_rows[:, 1:])]
        )
        merge_pos = ranks.argmin(axis=1)
        min_rank = ranks[np.arange(len(merge_pos)), merge_pos]
        done = min_rank == _NO_MERGE
        tokens[offsets[pieces[done], None] + np.arange(width)] = matrix[done]
        sizes[pieces[done]] = width

        keep_mask = (np.arange(width) != merge_pos[:, None]) & ~done[:, None]
        pieces = pieces[~done]
        merge_pos = merge_pos[~done]
        min_rank = min_rank[~done]
        matrix = matrix[keep_mask].reshape(len(pieces), width - 1)
        ranks = ranks[keep_mask[:, :-1]].reshape(len(pieces), width - 2)
        matrix[np.arange(len(merge_pos)), merge_pos] = min_rank
        for pair_pos in (merge_pos - 1, merge_pos):
            row = np.flatnonzero((pair_pos >= 0) & (pair_pos < width - 2))
            left = pair_pos[row]
            ranks[row, left] = vocabulary.merge_ranks(
                matrix[row, left], matrix[row, left + 1]
            )


def _merge_long_piece(vocabulary: Vocabulary, piece: np.ndarray) -> list[int]:
    """Apply BPE to one long piece in O(n log n) time, using a heap and a doubly linked list."""
    tokens, count = piece.tolist(), len(piece)
    prev_pos = list(range(-1, count))
    next_pos = list(range(1, count + 1))
    ranks = [*vocabulary.merge_ranks(piece[:-1], piece[1:]).tolist(), _NO_MERGE]
    heap = sorted((rank, pos) for pos, rank in enumerate(ranks) if rank != _NO_MERGE)
    while heap:
        rank, pos = heapq.heappop(heap)
        if ranks[pos] != rank:
            continue
        right = next_pos[pos]
        tokens[pos], tokens[right], ranks[right] = rank, None, _NO_MERGE
        next_pos[pos], prev_pos[next_pos[right]], ranks[pos] = (
            next_pos[right],
            pos,
            _NO_MERGE,
        )
        for left in (prev_pos[pos], pos):
            if left >= 0 and next_pos[left] < count:
                pair, ranks[left] = (
                    tokens[left] << 32 | tokens[next_pos[left]],
                    _NO_MERGE,
                )
                if pair in vocabulary.pairs:
                    ranks[left] = int(vocabulary.merged[vocabulary.pairs.get_loc(pair)])
                    heapq.heappush(heap, (ranks[left], left))
    return [token for token in tokens if token is not None]
