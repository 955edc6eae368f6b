"""Data selection by cross-entropy difference (Moore and Lewis, 2010).

Two bigram models with the same vocabulary and smoothing are trained, one on the target corpus and
one on the background corpus. A document's score is its per-token loss under the target model minus
its loss under the background model, so lower scores are closer to the target.

Smoothing is interpolated absolute discounting with a discount of 1. A bigram seen once is treated
like an unseen one, so a training document gets no credit for bigrams that only occur once in it.

The vocabulary, token statistics and bigram counts are materialized as sharded tables, and no task
loads more than one shard. Each block of documents looks up each distinct word, token and bigram
only once, so frequent ones do not become hot keys.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from towerline.llm.batches import (
    bounded_slices,
    to_list_array,
    sizes_to_offsets,
    iter_text_slices,
    value_counts,
)
from towerline.llm.corpus import workspace
from towerline.llm.packets import PACKET_SCHEMA, estimate_num_buckets
from towerline.llm.shards import Sharding, serialize_records, sum_by_key, unpack
from towerline.llm.words import Words
from towerline.operators.combine import union_all
from towerline.scratch import staged

SIDES = ("target", "background")

# One boundary token marks both start and end of text, so a token's context count equals its
# unigram count. The unknown token is 0, which is what a shard lookup returns for a missing word.
_EDGE, _RESERVED = 1, 2
_BLOCK_BYTES = 1 << 23

_word_sharding = partial(Sharding, 1, 1)
_token_sharding = partial(Sharding, 1, 2 * len(SIDES))
_bigram_sharding = partial(Sharding, 2, len(SIDES))


@dataclass(frozen=True)
class ContrastiveModels:
    """Target and background models, stored as three tables of ``shard_count`` shards each.

    ``vocabulary`` maps word hashes to token IDs. ``contexts`` holds each token's count per corpus,
    followed by its number of distinct successors per corpus. ``bigrams`` holds bigram counts per
    corpus. ``totals`` is each corpus's token count plus the vocabulary size (add-one smoothing).
    """

    vocabulary: DataFrame
    contexts: DataFrame
    bigrams: DataFrame
    totals: np.ndarray
    shard_count: int
    shard_bytes: int


def fit_contrastive_models(
    target: DataFrame, background: DataFrame, shard_bytes: int = 1 << 24
) -> ContrastiveModels:
    """Train bigram models on the full ``text`` column of both corpora. Either may be empty.

    Words are case-insensitive runs of letters and digits, and end of text is also a token. The
    vocabulary contains every word that occurs at least twice in the target; both models map other
    words to the unknown token. One shard is created per ``shard_bytes`` of text, which does not
    affect the scores.
    """
    corpora = [
        corpus.select(F.lit(0).alias("doc_id"), "text")
        for corpus in (target, background)
    ]
    with workspace(target.sparkSession) as scope:
        num_shards = estimate_num_buckets(union_all(corpora), shard_bytes)

        def materialize_shards(
            packets: DataFrame, build_fn: Callable, *extra_fields: str
        ) -> DataFrame:
            def build_shard(bucket: pa.Table) -> pa.Table:
                return build_fn(num_shards, bucket)

            shards = packets.groupBy("bucket").applyInArrow(
                build_shard, ", ".join([PACKET_SCHEMA, *extra_fields])
            )
            return scope.keep(staged(shards))

        word_counts = corpora[0].mapInArrow(
            partial(_count_words, num_shards), PACKET_SCHEMA
        )
        vocab_shards = materialize_shards(
            word_counts, _assign_token_ids, "words bigint"
        )
        vocabulary = vocab_shards.drop("words")

        encoded = [
            _encode_documents(corpus, vocabulary, num_shards, shard_bytes)
            for corpus in corpora
        ]
        bigram_counts = union_all(
            blocks.select("records").mapInArrow(
                partial(_emit_bigram_counts, side, num_shards), PACKET_SCHEMA
            )
            for side, blocks in enumerate(encoded)
        )
        bigrams = materialize_shards(
            bigram_counts, _aggregate_bigrams, "contexts binary"
        )

        partial_stats = bigrams.select("contexts").mapInArrow(
            partial(_partition_contexts, num_shards), PACKET_SCHEMA
        )
        contexts = materialize_shards(
            partial_stats, _aggregate_contexts, *(f"{side} bigint" for side in SIDES)
        )
        totals = (
            _sum_columns(contexts, *SIDES)
            + _sum_columns(vocab_shards, "words")
            + _RESERVED
        )
    return ContrastiveModels(
        vocabulary,
        contexts.drop(*SIDES),
        bigrams.drop("contexts"),
        totals,
        num_shards,
        shard_bytes,
    )


def score_cross_entropy(docs: DataFrame, models: ContrastiveModels) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``target_loss``, ``background_loss`` and ``score`` per row.

    Losses are in nats per token, and the score is target loss minus background loss. A null or
    empty text has only the end-of-text token. Other columns are dropped.
    """
    totals = models.totals
    num_shards = models.shard_count
    token_sharding = _token_sharding(num_shards)
    bigram_sharding = _bigram_sharding(num_shards)
    blocks = _encode_documents(docs, models.vocabulary, num_shards, models.shard_bytes)
    num_replicas = _replication_factor(blocks, num_shards, models.shard_bytes)

    def get_token_keys(records: np.ndarray) -> np.ndarray:
        return value_counts(records[0])[0][None]

    def get_bigram_keys(records: np.ndarray) -> np.ndarray:
        return _count_bigrams(records[0])[0]

    def compute_losses(block: pa.Table, lookup_results: pa.Table) -> pa.Table:
        (tokens,) = unpack(block["records"][0])
        unique_tokens, bigram_codes = _pairs(tokens)
        bigram_codes, inverse = np.unique(bigram_codes, return_inverse=True)
        context_idx, token_idx = indices = np.stack(
            np.divmod(bigram_codes, len(unique_tokens))
        )
        is_token_result = lookup_results["of_tokens"]
        token_stats = token_sharding.values_of(
            unique_tokens[None], lookup_results.filter(is_token_result)
        )
        bigram_counts = bigram_sharding.values_of(
            unique_tokens.take(indices),
            lookup_results.filter(pc.invert(is_token_result)),
        )
        lengths = np.diff(np.flatnonzero(tokens == _EDGE), prepend=-1)
        losses = []
        for side, total in enumerate(totals):
            unigram_counts, num_successors = token_stats[side :: len(SIDES)]
            discounted_counts = np.maximum(bigram_counts[side] - 1, 0)
            backoff_mass = np.maximum(num_successors, 1).take(context_idx) * (
                (unigram_counts + 1) / total
            ).take(token_idx)
            neg_log_probs = np.log(
                np.maximum(unigram_counts, 1).take(context_idx)
                / (discounted_counts + backoff_mass)
            )
            losses.append(
                np.add.reduceat(
                    neg_log_probs.take(inverse), sizes_to_offsets(lengths)[:-1]
                )
                / lengths
            )
        names = ["doc_id", "n_tokens", "target_loss", "background_loss"]
        return pa.table([block["ids"][0].values, lengths, *losses], names)

    token_results = token_sharding.look_up(
        models.contexts, blocks, get_token_keys, num_replicas
    )
    bigram_results = bigram_sharding.look_up(
        models.bigrams, blocks, get_bigram_keys, num_replicas
    )
    lookup_results = union_all(
        df.withColumn("of_tokens", F.lit(df is token_results))
        for df in (token_results, bigram_results)
    )
    id_type = dict(docs.dtypes)["doc_id"]
    schema = (
        f"doc_id {id_type}, n_tokens bigint, target_loss double, background_loss double"
    )
    cogrouped = blocks.groupBy("block").cogroup(lookup_results.groupBy("block"))
    scored = cogrouped.applyInArrow(compute_losses, schema)
    return scored.withColumn("score", F.col("target_loss") - F.col("background_loss"))


def _encode_documents(
    docs: DataFrame, vocabulary: DataFrame, num_shards: int, shard_bytes: int
) -> DataFrame:
    """Tokenize documents into a materialized table of blocks.

    ``records`` holds each text's token IDs, followed by the end-of-text token.
    """
    word_sharding = _word_sharding(num_shards)

    def encode_block(block: pa.Table, lookup_results: pa.Table) -> pa.Table:
        token_ids = word_sharding.values_of(unpack(block["records"][0]), lookup_results)
        tokens = np.append(_EDGE, token_ids).take(unpack(block["places"][0]))
        return block.select(["block", "ids", "size"]).append_column(
            "records", [[serialize_records(tokens)]]
        )

    schema = f"ids array<{dict(docs.dtypes)['doc_id']}>, size bigint, records binary"
    with workspace(docs.sparkSession) as scope:
        blocks = docs.select("doc_id", "text").mapInArrow(
            _build_blocks, f"{schema}, places binary"
        )
        # The table is materialized, so the generated block IDs are stable.
        blocks = staged(blocks.withColumn("block", F.monotonically_increasing_id()))
        num_replicas = _replication_factor(blocks, num_shards, shard_bytes)
        lookup_results = word_sharding.look_up(
            vocabulary, blocks, lambda words: words, num_replicas
        )
        cogrouped = blocks.groupBy("block").cogroup(lookup_results.groupBy("block"))
        return scope.keep(
            staged(cogrouped.applyInArrow(encode_block, f"block bigint, {schema}"))
        )


def _replication_factor(blocks: DataFrame, num_shards: int, shard_bytes: int) -> int:
    """Return the replicas needed per shard, which grows once the input exceeds the training size."""
    return ceil((_sum_columns(blocks, "size")[0] or 1) / (num_shards * shard_bytes))


def _sum_columns(df: DataFrame, *columns: str) -> np.ndarray:
    return np.array([total or 0 for total in df.agg(*map(F.sum, columns)).first()])


def _hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return all word hashes in text order, and the word count of each text."""
    sizes = np.array([len(text) for text in texts])
    chunks = (Words.split(texts[rows]) for rows in bounded_slices(sizes))
    hashes, counts = zip(
        *((words.hashes(), words.counts) for words in chunks), strict=True
    )
    return np.concatenate(hashes).view(np.int64), np.concatenate(counts)


def _count_words(
    num_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, texts in iter_text_slices(batch["text"], _BLOCK_BYTES):
            hashes, _ = _hash_words(texts)
            yield _word_sharding(num_shards).deal(np.stack(value_counts(hashes)))


def _assign_token_ids(num_shards: int, packets: pa.Table) -> pa.Table:
    """Build a vocabulary shard. Token IDs are interleaved across shards to keep them unique."""
    (words,), (counts,) = _word_sharding(num_shards).add_up(packets)
    words = words[counts > 1]
    token_ids = (
        _RESERVED + packets["bucket"][0].as_py() + num_shards * np.arange(len(words))
    )
    return _build_shard(packets, np.stack([words, token_ids]), words=len(words))


def _pairs(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct tokens and a code for the bigram ending at each position.

    A code combines the indices of the bigram's two tokens among the distinct tokens.
    """
    indices, unique_tokens = pd.factorize(tokens, sort=True)
    return unique_tokens, np.roll(indices, 1) * len(unique_tokens) + indices


def _count_bigrams(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct (context, token) bigrams and their counts."""
    unique_tokens, bigram_codes = _pairs(tokens)
    bigram_codes, counts = value_counts(bigram_codes)
    return unique_tokens.take(np.divmod(bigram_codes, len(unique_tokens))), counts


def _emit_bigram_counts(
    side: int, num_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for records in batch["records"]:
            bigrams, counts = _count_bigrams(unpack(records)[0])
            count_records = np.pad(bigrams, ((0, len(SIDES)), (0, 0)))
            count_records[len(bigrams) + side] = counts
            yield _bigram_sharding(num_shards).deal(count_records)


def _aggregate_bigrams(num_shards: int, packets: pa.Table) -> pa.Table:
    """Build a shard of the bigrams whose count exceeds the discount, with partial context stats."""
    bigrams, counts = _bigram_sharding(num_shards).add_up(packets)
    contexts = serialize_records(
        np.vstack(sum_by_key(bigrams[:1], np.vstack([counts, counts > 0])))
    )
    above_discount = counts.max(axis=0) > 1
    return _build_shard(
        packets,
        np.vstack([bigrams[:, above_discount], counts[:, above_discount]]),
        contexts=contexts,
    )


def _partition_contexts(
    num_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for contexts in batch["contexts"]:
            yield _token_sharding(num_shards).deal(unpack(contexts))


def _aggregate_contexts(num_shards: int, packets: pa.Table) -> pa.Table:
    """Build a shard of token statistics, with the shard's total token count for each corpus."""
    tokens, token_stats = _token_sharding(num_shards).add_up(packets)
    corpus_totals = dict(zip(SIDES, token_stats[: len(SIDES)].sum(axis=1), strict=True))
    return _build_shard(packets, np.vstack([tokens, token_stats]), **corpus_totals)


def _build_shard(
    packets: pa.Table, records: np.ndarray, **extra_columns: int | bytes
) -> pa.Table:
    columns = {name: [value] for name, value in extra_columns.items()}
    return pa.table(
        {
            "bucket": packets["bucket"][:1],
            "records": [serialize_records(records)],
            **columns,
        }
    )


def _build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield dictionary-encoded blocks of documents.

    ``records`` holds the block's distinct word hashes. ``places`` holds each text as 1-based
    indices into them, terminated by 0.
    """
    for batch in batches:
        for rows, texts in iter_text_slices(batch["text"], _BLOCK_BYTES):
            hashes, counts = _hash_words(texts)
            indices, unique_hashes = pd.factorize(hashes, sort=True)
            columns = {
                "ids": to_list_array(batch["doc_id"][rows], [len(texts)]),
                "size": [sum(map(len, texts))],
                "records": [serialize_records(unique_hashes[None])],
                "places": [
                    serialize_records(
                        np.insert(indices + 1, np.cumsum(counts), 0)[None]
                    )
                ],
            }
            yield pa.record_batch(columns)
