"""Test byte-level BPE for parity with tiktoken and lossless round trips."""

import random

import pytest
import tiktoken

from tests.building import make_df
from tests.comparing import assert_same_rows
from tests.llm.documents import EDGE_CASE_ROWS, documents, generate_text
from towerline.llm import bpe
from towerline.llm.queries import load_vocabulary


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return load_vocabulary()


def make_chunk_boundary_texts() -> list[str]:
    """Build texts with contractions, whitespace runs and long pre-tokens on chunk boundaries."""
    rng = random.Random(0)
    parts = [
        *"'sltrevmd!1 \n",
        "'ll",
        "'re",
        "  ",
        "\t ",
        "\x1c",
        "\x85",
        " ",
        " ",
        "\x00",
    ]
    parts += [
        "é",
        "漢字",
        "😀",
        "é",
        "²",
        " the",
        "<|endoftext|>",
        "a" * 70,
        " " * 90,
        "!" * 59,
    ]
    texts = ["".join(rng.choices(parts[: 14 + n % 20], k=10 * n)) for n in range(80)]
    return [
        *texts,
        generate_text("long", 15_000),
        "".join(rng.choices("etaoin", k=70_000)),
        " " * 999,
    ]


@pytest.mark.parametrize("chunk_chars", [bpe.OVERLAP_CHARS, bpe.CHUNK_CHARS])
def test_encode_matches_tiktoken_and_round_trips(spark, vocabulary, chunk_chars):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    reference = tiktoken.Encoding(
        "plain", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    rows = [
        *enumerate(make_chunk_boundary_texts()),
        *EDGE_CASE_ROWS,
        *[(None, generate_text("twice", 50))] * 2,
    ]
    encoded_df = bpe.encode(documents(spark, rows), vocabulary, chunk_chars)
    expected = [
        (doc_id, (text or "").encode(), reference.encode_ordinary(text or ""))
        for doc_id, text in rows
    ]
    assert_same_rows(
        encoded_df.select("doc_id", bpe.decode("ids", vocabulary), "ids"), expected
    )


def test_invalid_token_ids_decode_to_null(spark, vocabulary):
    lead_byte_id = int(vocabulary.byte_ranks[0xC3])
    ids_df = make_df(
        spark,
        "ids array<int>",
        zip([[lead_byte_id], [], None, [1, None], [-1], [10**6]]),
    )
    decoded_df = ids_df.coalesce(1).select(bpe.decode("ids", vocabulary))
    assert_same_rows(decoded_df, zip([b"\xc3", b"", None, None, None, None]))
