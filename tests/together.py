"""Run the cases of slow tests concurrently, since small Spark jobs leave most cores idle."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def run_concurrently(
    request: pytest.FixtureRequest, check: Callable[[str], None]
) -> dict[str, Future]:
    """Run ``check(name)`` for each selected test using the calling fixture; return futures by name."""
    case_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(5) as executor:
        return {
            name: executor.submit(check, name) for name in dict.fromkeys(case_names)
        }
