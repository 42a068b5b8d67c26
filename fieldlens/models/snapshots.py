"""The state of a long training run, kept so that a new application can go on where a stopped one left off."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from fieldlens.sources.store import Store

_SLOTS = ("snapshot_a", "snapshot_b")
_RESULT = "result"


@dataclass(frozen=True)
class CheckpointStore:
    """The two latest states and the result of the ``run``: its settings and a checksum of its input, as JSON values.

    Each table has a label, which is voided before the table is replaced and written after it. The older state is the
    one replaced, so a stop at any moment leaves the newer one whole. What another run has left is never used.
    """

    store: Store
    run: Mapping[str, Any]

    def latest(self) -> tuple[int, DataFrame | None]:
        """The number of finished steps and the state after them, or 0 and None."""
        steps, slot = max((self._steps(slot), slot) for slot in _SLOTS)
        return steps, self.store.read(slot) if steps else None

    def keep(self, steps: int, state: DataFrame) -> None:
        """Store the ``state`` after so many ``steps``."""
        self._replace(min(_SLOTS, key=self._steps), state, steps)

    def result(self) -> DataFrame | None:
        """The result, if the run has come to its end."""
        return self.store.read(_RESULT) if self._steps(_RESULT) else None

    def finish(self, result: DataFrame) -> DataFrame:
        """Store the ``result`` and return its scan."""
        return self._replace(_RESULT, result, steps=1)

    def _steps(self, name: str) -> int:
        label = (
            self.store.read_parameters(f"{name}_label")
            if self.store.has(f"{name}_label")
            else {}
        )
        return label["steps"] if label.get("run") == self.run else 0

    def _replace(self, name: str, rows: DataFrame, steps: int) -> DataFrame:
        if self.store.has(f"{name}_label"):
            self.store.write_parameters(f"{name}_label", {})
        stored = self.store.write(name, rows)
        self.store.write_parameters(f"{name}_label", {"run": self.run, "steps": steps})
        return stored
