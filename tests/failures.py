"""Fault injection that simulates a cluster failure at a chosen point in a job."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from millwright.sources.files import Folder


@contextmanager
def stopped_before_publishing(table: str) -> Iterator[None]:
    """Inject a failure after the files of `table` are written but before the commit, and assert that the job fails."""
    original_create_text = Folder.create_text

    def fail_on_commit(folder: Folder, name: str, text: str) -> None:
        if folder.uri.endswith(table):
            raise OSError("stopped by the test")
        original_create_text(folder, name, text)

    with patch.object(Folder, "create_text", fail_on_commit), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield
