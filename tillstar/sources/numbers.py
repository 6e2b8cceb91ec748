"""Sequence number allocation shared by all publishers to a topic."""

from collections.abc import Callable

from pyspark.sql import SparkSession

from tillstar.files import Folder

_LOG_ENTRY_TEMPLATE = "{:012d}"


class SequenceAllocator:
    """Allocate sequence numbers from a high-water mark log. If two publishers race to write an entry, one fails.

    `get_initial_seq` is called only while the log is empty, to account for messages that predate it.
    """

    def __init__(
        self, spark: SparkSession, path: str, get_initial_seq: Callable[[], int]
    ):
        self._folder = Folder(spark, path)
        self._highest_sent = get_initial_seq

    def reserve(self, count: int) -> int:
        """Permanently reserve `count` consecutive sequence numbers and return the previous high-water mark."""
        return self._advance(lambda last_seq: last_seq + count)

    def pass_over(self, seq: int) -> None:
        """Advance the high-water mark to at least `seq`, an externally assigned sequence number."""
        self._advance(lambda last_seq: max(last_seq, seq))

    def _advance(self, update: Callable[[int], int]) -> int:
        version = self._folder.last_number(_LOG_ENTRY_TEMPLATE)
        last_seq = (
            int(self._folder.read_text(_LOG_ENTRY_TEMPLATE.format(version)))
            if version
            else self._highest_sent()
        )
        if update(last_seq) != last_seq:
            self._folder.write_text(
                _LOG_ENTRY_TEMPLATE.format(version + 1), str(update(last_seq))
            )
        return last_seq
