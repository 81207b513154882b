"""Inject a job failure after the data is written but before the commit record is published."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from lapsewise.sources import files

INJECTED_FAILURE_MESSAGE = "stopped on purpose"


@contextmanager
def stopped_at(path_part: str, skip: int = 0) -> Iterator[None]:
    """Fail publishes to paths containing ``path_part`` after the first ``skip``, and expect the error."""
    original_publish = files.publish_json
    matched_paths = []

    def publish_or_fail(spark, document, path):
        if path_part in path:
            matched_paths.append(path)
            if len(matched_paths) > skip:
                raise RuntimeError(INJECTED_FAILURE_MESSAGE)
        original_publish(spark, document, path)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(files, "publish_json", publish_or_fail)
        yield
