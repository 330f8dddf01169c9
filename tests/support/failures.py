"""Fault injection for table writes."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter


@contextmanager
def stopped_at(table: str, after_writing: bool = False) -> Iterator[None]:
    """Inject a failure on a write to the directory named ``table``, and assert that the block raises it.

    The failure occurs before the write, or just after it if ``after_writing`` is set.
    """
    original_save = DataFrameWriter.save

    def save_or_fail(
        writer: DataFrameWriter, path: str, *args: object, **options: object
    ) -> None:
        should_fail = f"/{table}/" in path
        if after_writing or not should_fail:
            original_save(writer, path, *args, **options)
        if should_fail:
            raise OSError("made-up failure")

    with patch.object(DataFrameWriter, "save", save_or_fail), pytest.raises(
        Exception, match="made-up failure"
    ):
        yield
