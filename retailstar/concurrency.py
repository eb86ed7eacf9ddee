"""Running independent Spark jobs at the same time.

Spark schedules jobs submitted from several driver threads concurrently, so
independent actions (writing four tables, numbering two dimensions) can share
the cluster instead of queueing behind each other's last tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor


def run_together(tasks: dict[str, Callable[[], object]], max_workers: int = 8) -> dict[str, object]:
    """Run the callables in parallel threads; return their results by name, re-raising failures."""
    if len(tasks) <= 1:
        return {name: fn() for name, fn in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}
