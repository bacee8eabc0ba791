"""Submitting independent Spark jobs together, so that small ones share the executors."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor


def run_concurrently(tasks: dict[str, Callable[[], None]], max_workers: int = 8,
                     on_done: Callable[[str], None] | None = None) -> None:
    """Run the tasks as concurrent jobs; re-raise the first failure once all have ended."""
    if not tasks:
        return
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        errors = []
        for name, future in futures.items():
            try:
                future.result()
                if on_done is not None:
                    on_done(name)
            except Exception as err:
                errors.append(err)
        if errors:
            raise errors[0]
