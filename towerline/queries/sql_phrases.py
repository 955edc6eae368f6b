"""Shared DuckDB expression builders for the SQL queries."""

import re

_WHITESPACE_PATTERN = r"[\t-\r \x{85}\p{Z}]+"


def try_parse_timestamp(text: str, fmt: str = "%Y-%m-%d %H:%M:%S") -> str:
    pattern = re.sub("%[mdHMS]", "[0-9]{2}", fmt.replace("%Y", "[0-9]{4}"))
    return (
        f"CASE WHEN regexp_full_match({text}, '{pattern}') AND NOT starts_with({text}, '0000') "
        f"THEN try_strptime({text}, '{fmt}') END"
    )


def finite(value: str) -> str:
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def non_negative(value: str) -> str:
    return f"CASE WHEN isfinite({value}) AND {value} >= 0 THEN {value} END"


def number(text: str) -> str:
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    value = finite(f"TRY_CAST(trim({text}) AS DOUBLE)")
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN {value} END"


def ratio(numerator: str, denominator: str) -> str:
    return f"CASE WHEN {denominator} > 0 THEN {numerator} / {denominator} END"


def strip_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')"


def bucket(timestamp: str, minutes: int) -> str:
    return f"time_bucket(INTERVAL {minutes} MINUTE, {timestamp})"


def week_start(day: str) -> str:
    return f"CAST(date_trunc('week', {day}) AS DATE)"
