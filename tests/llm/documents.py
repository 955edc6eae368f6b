"""Small test corpora. All words, languages and insults are synthetic."""

import random
from collections.abc import Iterable
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.building import make_df

SYLLABLES = {
    "aa": "ka ro mi tu sen pol ri va no le".split(),
    "bb": "sch wei ung ber ach zu äh pf gro dix".split(),
    "cc": "да ни ко ту ре ми жа ло ве сы".split(),
}
# Names that collide with the operators' output and intermediate columns, plus one containing a dot.
CONFLICTING_COLUMNS = "score Margin doc key found result tie line lines id words spans kept others a.b".split()

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\r\n"),
    (9004, "123 ... !"),
    (None, "a row without an id"),
    (None, None),
    (9005, "one id with two texts"),
    (9005, "the other text of that id"),
    (9006, "a row that comes twice\nwith ünïcödé 漢字 and 😀 in it"),
    (9006, "a row that comes twice\nwith ünïcödé 漢字 and 😀 in it"),
]


def words(seed: object, count: int, language: str = "aa") -> list[str]:
    rng = random.Random(str(seed))
    syllables = SYLLABLES[language]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(seed: object, count: int, language: str = "aa") -> str:
    """Generate ``count`` words of text, with ten words per sentence and three sentences per line."""
    sentences = (
        f"{' '.join(batch)}." for batch in batched(words(seed, count, language), 10)
    )
    return "\n".join(map(" ".join, batched(sentences, 3)))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` rows and add all ``CONFLICTING_COLUMNS``."""
    return with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", rows).coalesce(2)
    )


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    )
