"""Property-based tests comparing string functions with plain Python reference implementations."""

import math
import re
from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.building import make_df
from towerline.functions import naming, numbers, text, times

property_test_settings = settings(
    max_examples=6, deadline=None, derandomize=True, database=None
)


def text_batches(*tokens: str):
    """Return a strategy for random strings, batched because each example runs a Spark job."""
    return st.randoms(use_true_random=True).map(
        lambda rng: [
            "".join(rng.choices(tokens, k=rng.randrange(9))) for _ in range(3000)
        ]
    )


def assert_matches_reference(spark, spark_fn, reference_fn, values):
    df = make_df(spark, "value string", [(value,) for value in values])
    for row in (
        df.select("value", spark_fn("value").alias("found")).toArrow().to_pylist()
    ):
        assert row["found"] == reference_fn(row["value"]), row


@property_test_settings
@given(values=text_batches(*"0159.eE+- ", "f", "d", "\t", "_", "999", "inf"))
def test_parse_number_matches_reference(spark, values):
    def reference(value):
        try:
            number = float(value)
        except ValueError:
            return None
        return (
            number
            if math.isfinite(number) and set(value) <= set("0123456789.eE+- ")
            else None
        )

    assert_matches_reference(spark, numbers.parse_number, reference, values)


@property_test_settings
@given(timestamp=st.datetimes())
def test_parse_timestamp_matches_reference_on_single_character_edits(spark, timestamp):
    def reference(value):
        try:
            parsed = datetime.fromisoformat(value)
        except ValueError:
            return None
        return parsed if str(parsed) == value else None

    valid = str(timestamp.replace(microsecond=0))
    replacements = ["", *"0123456789 -:T+.Z\n"]
    values = [
        valid[:i] + char + valid[i + 1 :] for i in range(20) for char in replacements
    ]
    assert_matches_reference(
        spark,
        lambda value: times.parse_timestamp(value, times.SECOND_FORMAT),
        reference,
        values,
    )


@property_test_settings
@given(values=text_batches("/", "-", "/A", "/A-", "/B-", "1", "2", " "))
def test_dn_parsing_matches_reference(spark, values):
    def reference_components(value):
        tokens = (segment.split("-") for segment in value.split("/")[1:])
        last_by_key = {key: rest for key, *rest in tokens}
        return [
            {"key": key, "value": rest[0]}
            for key, rest in sorted(last_by_key.items())
            if rest
        ]

    def reference_ancestors(value):
        return [value[:i] for i, char in enumerate(value) if char == "/"]

    def sorted_components(value):
        return F.sort_array(F.map_entries(naming.parse_dn(value)))

    assert_matches_reference(spark, sorted_components, reference_components, values)
    assert_matches_reference(spark, naming.ancestor_paths, reference_ancestors, values)


@property_test_settings
@given(values=text_batches(*"aZ0'/ \t\xa0 É"))
def test_link_key_matches_reference(spark, values):
    def reference(port):
        normalized = port.lower().replace("'", "").strip().replace(" ", "")
        return "r1" + re.sub("[^a-z0-9]+", "&1&", normalized)

    assert_matches_reference(
        spark, lambda port: text.link_key(F.lit("R-1"), port), reference, values
    )
