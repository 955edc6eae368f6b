"""Language identification with span-level labels for mixed-language text.

Each word's script restricts the candidates to the languages written in that script. Naive Bayes
over character n-grams scores the candidates, and Viterbi decoding finds the highest-scoring label
sequence, with a penalty for each language switch.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from towerline.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    run_starts,
    to_struct_array,
    make_text_udf,
    iter_text_slices,
    value_counts,
)
from towerline.llm.corpus import with_struct_fields
from towerline.llm.training import in_hash_sample
from towerline.llm.words import Words, build_char_table, letters

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Unicode ranges of common scripts. Other letters get one script ID per 128-code-point block.
SCRIPTS = {
    "Latin": ((0x0041, 0x036F), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F),),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": ((0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "Devanagari": ((0x0900, 0x097F),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Ethiopic": ((0x1200, 0x139F),),
    "Hangul": ((0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)),
    "Kana": ((0x3040, 0x30FF), (0xFF66, 0xFF9F)),
    "Han": ((0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)),
}
# A language is a candidate for a script if at least this fraction of its words use that script.
MIN_SCRIPT_SHARE = 0.02

_SCRIPT_IDS = len(SCRIPTS) + (0x110000 >> 7)
_NGRAM_LENGTHS = (1, 3, 4)
_NUM_HASH_BUCKETS = 1 << 18
_SMOOTHING_WEIGHT = 0.01
# Scores are fixed-point integers (0.01 nat), so sums are exact. Per-word scores are clipped so
# that no single word outweighs the switch penalty.
_LOG_PROB_SCALE = 100
_MAX_WORD_NATS = 6
_EXCLUDED_SCORE = -(1 << 28)
_BLOCK_WORDS = 64

_RESULT_SCHEMA = """
    lang_pred string, score double, spans array<struct<start: bigint, end: bigint, lang: string>>
"""


@dataclass(frozen=True)
class LanguageModel:
    """Per-language n-gram log-probabilities and script masks, most frequent language first."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    scripts: np.ndarray


def fit_language_model(
    examples: DataFrame, max_per_language: int = 5_000
) -> LanguageModel:
    """Train a language model on the rows with non-null ``text`` and ``lang``.

    Each language is downsampled to about ``max_per_language`` rows. Features are counted in Spark,
    and the model has a fixed size per language. Raises ``ValueError`` if there are more than
    ``MAX_LANGUAGES`` languages.
    """
    examples = examples.select("text", "lang").dropna()
    lang_counts = examples.groupBy("lang").count().orderBy(F.desc("count"), "lang")
    lang_counts = dict(lang_counts.take(MAX_LANGUAGES + 1))
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    counts = np.zeros((len(lang_counts), _NUM_HASH_BUCKETS + _SCRIPT_IDS), np.float32)
    if lang_counts:
        index = (F.array_position(F.lit(list(lang_counts)), F.col("lang")) - 1).cast(
            "int"
        )
        fractions = F.lit(
            [max_per_language / num_rows for num_rows in lang_counts.values()]
        )
        sample = examples.filter(in_hash_sample(fractions[index], "text")).select(
            "text", index.alias("index")
        )
        partial_counts = sample.distinct().mapInArrow(
            _count_features, "cell bigint, count bigint"
        )
        totals = (
            partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
        )
        counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()

    ngram_probs, script_probs = (
        _normalize_rows(part) for part in np.split(counts, [_NUM_HASH_BUCKETS], axis=1)
    )
    pooled = ngram_probs.sum(axis=0) / max(len(lang_counts), 1) + 1 / _NUM_HASH_BUCKETS
    smoothed = (1 - _SMOOTHING_WEIGHT) * ngram_probs + _SMOOTHING_WEIGHT * pooled
    return LanguageModel(
        tuple(lang_counts), np.log(smoothed), script_probs >= MIN_SCRIPT_SHARE
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 10.0
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans``, computed from ``text`` without a shuffle.

    ``spans`` are half-open character ranges labeled with a language; each language switch costs
    ``switch_penalty`` nats. ``lang_pred`` is the language covering the most letters, with ties
    broken by training frequency. ``score`` is that language's fraction of the letters times its
    probability on those words, so it is low for mixed or ambiguous texts. Words in a script that
    no language uses form ``und`` spans and lower the score. The result is ``und`` with score 0 if
    the text is null or has no letters, or if the model has no languages.
    """
    identify = partial(_identify_batch, model, round(switch_penalty * _LOG_PROB_SCALE))
    return with_struct_fields(docs, make_text_udf(identify, _RESULT_SCHEMA)("text"))


def _normalize_rows(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _get_script_id(char: str) -> int:
    for script_id, ranges in enumerate(SCRIPTS.values()):
        if any(low <= ord(char) <= high for low, high in ranges):
            return script_id
    return len(SCRIPTS) + (ord(char) >> 7)


def _get_word_scripts(words: Words, word_indices: np.ndarray) -> np.ndarray:
    first_chars = words.codes[words.starts[word_indices]]
    return build_char_table(first_chars, _get_script_id)[first_chars]


def _extract_word_features(
    words: Words, word_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each selected word and its character n-grams, including word boundaries.

    Returns each feature's position in ``word_indices`` and its hash bucket.
    """
    starts = words.starts[word_indices] - 1
    ends = words.ends[word_indices] + 1
    word_ids = [np.arange(len(word_indices))]
    hashes = [words.hash_between(starts, ends)]
    for length in _NGRAM_LENGTHS:
        ngram_counts = ends - starts - length + 1
        ngram_starts = concat_ranges(starts, ngram_counts)
        word_ids.append(np.repeat(word_ids[0], ngram_counts))
        hashes.append(words.hash_between(ngram_starts, ngram_starts + length))
    return np.concatenate(word_ids), (
        np.concatenate(hashes) & (_NUM_HASH_BUCKETS - 1)
    ).view(np.int64)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in iter_text_slices(batch["text"]):
            words = Words.split(texts, letters)
            word_indices = np.arange(len(words.starts))
            lang_ids = batch["index"][rows].to_numpy().astype(np.int64)[words.text]
            row_start = lang_ids * (_NUM_HASH_BUCKETS + _SCRIPT_IDS)
            word_ids, buckets = _extract_word_features(words, word_indices)
            script_cells = (
                row_start + _NUM_HASH_BUCKETS + _get_word_scripts(words, word_indices)
            )
            cell_counts = value_counts(
                np.concatenate([row_start[word_ids] + buckets, script_cells])
            )
            yield pa.record_batch(list(cell_counts), ["cell", "count"])


def _score_words(model: LanguageModel, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return ``scores[language, word]`` and a mask of the words in a known script.

    Scores are relative to each word's best language, which scores 0.
    """
    encoded = pa.array(words.hashes()).dictionary_encode()
    inverse = encoded.indices.to_numpy().astype(np.intp)
    unique_indices = np.zeros(len(encoded.dictionary), np.intp)
    unique_indices[inverse] = np.arange(len(inverse))

    candidates = model.scripts[:, _get_word_scripts(words, unique_indices)]
    is_known = candidates.any(axis=0)
    word_ids, buckets = _extract_word_features(words, unique_indices)
    sums = [np.bincount(word_ids, row.take(buckets)) for row in model.log_probabilities]
    # Average over n-gram lengths, since each length counts the same letters again.
    log_probs = np.where(
        candidates, np.array(sums) / len(_NGRAM_LENGTHS), np.finfo(np.float32).min
    )
    log_ratios = np.maximum(log_probs - log_probs.max(axis=0), -_MAX_WORD_NATS)
    scores = np.where(
        candidates | ~is_known, np.rint(log_ratios * _LOG_PROB_SCALE), _EXCLUDED_SCORE
    ).astype(np.int32)
    return scores.take(inverse, axis=1), is_known.take(inverse)


def _scan_blocks(
    scan_fn: Callable[[np.ndarray, np.ndarray], np.ndarray], in_states: np.ndarray
) -> None:
    """Evaluate a recurrence over all blocks at once, with the same result as a sequential scan.

    ``scan_fn(blocks, states)`` returns each block's output state. Input states start as guesses,
    and a block is recomputed whenever its input state changes. This converges quickly because the
    influence of earlier states decays fast.
    """
    num_blocks = in_states.shape[-1]
    pending = np.arange(num_blocks)
    while len(pending):
        out_states = scan_fn(pending, in_states[..., pending])[
            ..., pending + 1 < num_blocks
        ]
        next_blocks = pending[pending + 1 < num_blocks] + 1
        changed = np.atleast_2d(out_states != in_states[..., next_blocks]).any(axis=0)
        in_states[..., next_blocks] = out_states
        pending = next_blocks[changed]


def viterbi_decode(scores: np.ndarray, penalties: np.ndarray) -> np.ndarray:
    """Return the Viterbi label path for ``scores[label, word]``.

    ``penalties[word]`` is the cost of switching labels after that word.
    """
    num_labels, num_words = scores.shape
    padding = -num_words % _BLOCK_WORDS
    num_blocks = (num_words + padding) // _BLOCK_WORDS
    scores = np.pad(scores, ((0, 0), (0, padding))).reshape(
        num_labels, num_blocks, _BLOCK_WORDS
    )
    scores = scores.transpose(2, 0, 1)
    switch_scores = -np.pad(penalties, (0, padding)).reshape(num_blocks, _BLOCK_WORDS).T
    trellis = np.empty(scores.shape, scores.dtype)
    path = np.empty((_BLOCK_WORDS, num_blocks), np.intp)

    def forward(block_ids: np.ndarray, state: np.ndarray) -> np.ndarray:
        totals = scores.take(block_ids, axis=2)
        for total, switch_score in zip(
            totals, switch_scores.take(block_ids, axis=1), strict=True
        ):
            total += state
            total -= total.max(axis=0)
            state = np.maximum(total, switch_score)
        trellis[:, :, block_ids] = totals
        return state

    def backtrack(reversed_ids: np.ndarray, label: np.ndarray) -> np.ndarray:
        block_ids = num_blocks - 1 - reversed_ids
        for step in reversed(range(_BLOCK_WORDS)):
            switched = np.flatnonzero(
                trellis[step, label, block_ids] <= switch_scores[step, block_ids]
            )
            label[switched] = trellis[step][:, block_ids[switched]].argmax(axis=0)
            path[step, block_ids] = label
        return label

    _scan_blocks(forward, np.zeros((num_labels, num_blocks), scores.dtype))
    _scan_blocks(backtrack, np.zeros(num_blocks, np.intp))
    return path.T.ravel()[:num_words]


def _identify_batch(
    model: LanguageModel, penalty: int, texts: list[bytes]
) -> pa.StructArray:
    if not model.languages:
        model = LanguageModel(
            (UNDETERMINED,),
            np.zeros((1, _NUM_HASH_BUCKETS)),
            np.zeros((1, _SCRIPT_IDS), bool),
        )
    labels = pa.array([*model.languages, UNDETERMINED])
    unknown_id = len(model.languages)
    rows = np.arange(len(texts))
    words = Words.split(texts, letters)
    scores, is_known = _score_words(model, words)
    penalties = np.full(len(is_known), penalty, np.int32)
    penalties[sizes_to_offsets(words.counts)[1:][words.counts > 0] - 1] = 0
    path = np.where(is_known, viterbi_decode(scores, penalties), unknown_id)

    text_lang_keys = words.text * len(labels) + path
    letter_counts = np.bincount(
        text_lang_keys, words.ends - words.starts, len(texts) * len(labels)
    )
    fractions = _normalize_rows(letter_counts.reshape(len(texts), len(labels)))
    pred_ids = fractions[:, :unknown_id].argmax(axis=1)
    matches_pred = path == pred_ids[words.text]
    logits = (
        np.array([words.sum_by_text(row * matches_pred) for row in scores])
        / _LOG_PROB_SCALE
    )
    confidence = np.exp(logits[pred_ids, rows] - np.logaddexp.reduce(logits, axis=0))
    has_letter = [
        any(map(str.isalpha, text.decode(errors="replace"))) for text in texts
    ]

    first_words = run_starts(text_lang_keys)
    last_words = first_words + np.diff(first_words, append=len(text_lang_keys)) - 1
    text_offsets = words.origins[words.text[first_words]]
    spans = to_struct_array(
        start=words.starts[first_words] - text_offsets,
        end=words.ends[last_words] - text_offsets,
        lang=labels.take(path[first_words]),
    )
    return to_struct_array(
        lang_pred=labels.take(np.where(has_letter, pred_ids, unknown_id)),
        score=np.where(
            has_letter, np.minimum(fractions[rows, pred_ids] * confidence, 1.0), 0.0
        ),
        spans=to_list_array(
            spans, np.bincount(words.text[first_words], minlength=len(texts))
        ),
    )
