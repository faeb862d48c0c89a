"""Fault injection that interrupts a job when its rows are written but not yet committed."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from pactline.sources.files import Folder


@contextmanager
def stopped_at_commit(table_path: str, committed: bool = False) -> Iterator[None]:
    """Inject and expect a failure just before the table commit, or just after if ``committed``."""
    original_create_text = Folder.create_text

    def fail_on_commit(folder: Folder, name: str, text: str) -> None:
        is_target = folder.path == f"{table_path}/versions"
        if committed or not is_target:
            original_create_text(folder, name, text)
        if is_target:
            raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "create_text", fail_on_commit)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
