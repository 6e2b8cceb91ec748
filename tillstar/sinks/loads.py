"""Load identifiers for idempotent writes, and the interface that every star schema sink implements."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame

from tillstar.model import StarTable

CommitCallback = Callable[[], None]


@dataclass(frozen=True)
class Load:
    """The idempotency key of a write. A table tracks each writer's last committed batch and skips replays.

    Facts have no primary key and identical rows are valid, so a retry can only be detected by this identifier.
    """

    writer: str
    batch: int = 0

    @classmethod
    def new(cls) -> "Load":
        """Create a load with a unique writer ID."""
        return cls(uuid.uuid4().hex)


def nothing_to_commit() -> None:
    """No-op commit callback for a load that is already committed."""


class StarTarget(Protocol):
    """A sink for the six star schema tables. Rows are stored with arrival-order columns hidden from readers."""

    def create(self) -> None:
        """Create any tables that do not exist yet."""

    def reset(self) -> None:
        """Truncate all tables and clear their load history."""

    def generation(self, launch_id: str | None = None) -> int:
        """Return the launch's generation number, allocating one if it is new. Without an ID, return the latest."""

    def last_batch(self, table: StarTable, writer: str) -> int | None:
        """Return the last batch that the writer committed to the table, if any."""

    def stage(self, table: StarTable, df: DataFrame, load: Load) -> CommitCallback:
        """Stage rows with their `seq`, and return a callback that commits them and makes them visible.

        Facts are appended. Dimensions take one row per key and are upserted, keeping the latest by arrival order.
        """

    def read(self, table: StarTable, with_seq: bool = False) -> DataFrame:
        """Read the table's current contents."""

    def count(self, table: StarTable) -> DataFrame:
        """Return a single-row DataFrame with the table's `row_count`."""


def with_arrival_order(df: DataFrame, target: StarTarget) -> DataFrame:
    """Add `generation` and `tiebreak` if missing, defaulting to the target's latest generation and an empty string."""
    defaults = (
        [] if "generation" in df.columns else [f"{target.generation()} AS generation"]
    )
    defaults += [] if "tiebreak" in df.columns else ["'' AS tiebreak"]
    return df.selectExpr("*", *defaults) if defaults else df
