"""Measure the shuffle write size of a block of code from Spark's shuffle files."""

import os
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from glob import glob
from threading import Event, Thread

from pyspark.sql import SparkSession


@contextmanager
def shuffle_files(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter of bytes per shuffle file written in the block. It is complete only after the block exits."""
    local_dirs = [
        str(local_dir)
        for local_dir in spark._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirs()
    ]

    def list_shuffle_files() -> set[str]:
        return {
            path
            for local_dir in local_dirs
            for path in glob(f"{local_dir}/*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    file_sizes = Counter()
    stop_event = Event()

    def record_file_sizes() -> None:
        for path in list_shuffle_files() - existing_files:
            with suppress(FileNotFoundError):
                file_sizes[path] = os.path.getsize(path)

    def poll_file_sizes() -> None:
        while not stop_event.wait(0.2):
            record_file_sizes()

    (thread := Thread(target=poll_file_sizes)).start()
    try:
        yield file_sizes
    finally:
        stop_event.set()
        thread.join()
        record_file_sizes()
