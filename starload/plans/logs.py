"""Load and maintenance logs, stored as empty marker files alongside the warehouse tables."""

from dataclasses import dataclass
from datetime import date

from starload.errors import LoadOrderError
from starload.sources.folders import Folder


@dataclass(frozen=True)
class LoadLog:
    """Tracks the completed steps of each load day under ``load_log/<day>/<attempt>``."""

    root: Folder

    def days(self) -> list[date]:
        """Return all days for which a load was started, in ascending order."""
        return [
            date.fromisoformat(name)
            for (name,) in (self.root / "load_log").find("[0-9]*")
        ]

    def finished(self, day: date) -> set[str]:
        """Return the steps completed by the latest attempt for ``day``."""
        return {name for (name,) in self._attempt(day).find("[a-z]*")} - {"started"}

    def record(self, day: date, step: str) -> None:
        """Mark a step as completed."""
        self._attempt(day).touch(str(step))

    def reopen(self, day: date) -> None:
        """Start a new attempt for ``day`` with no completed steps."""
        self._attempt(day, ahead=1).touch("started")

    def _attempt(self, day: date, ahead: int = 0) -> Folder:
        attempts = self.root / "load_log" / str(day)
        latest = max((int(name) for (name,) in attempts.find("[0-9]*")), default=1)
        return attempts / str(latest + ahead)


@dataclass(frozen=True)
class MaintenanceLog:
    """Tracks multi-table operations, such as ``compaction-7``, under ``maintenance_log``.

    Facts and dimensions are inconsistent while an operation is in progress, so no other job may
    assign keys or write facts until it finishes.
    """

    root: Folder

    def unfinished(self) -> str | None:
        """Return the name of the unfinished operation, if any."""
        for (name,) in self._folder.find("[0-9]*")[-1:]:
            if not self._folder.has(f"{name}/finished"):
                return name.partition("_")[2]
        return None

    def require_finished(self, unless: str | None = None) -> None:
        """Raise a ``LoadOrderError`` if an operation other than ``unless`` is unfinished."""
        if (operation := self.unfinished()) not in (None, unless):
            raise LoadOrderError(f"{operation} is unfinished; run it again first")

    def begin(self, operation: str) -> None:
        """Start or resume an operation."""
        self.require_finished(unless=operation)
        if not self.unfinished():
            sequence_number = len(self._folder.find("[0-9]*")) + 1
            (self._folder / f"{sequence_number:06d}_{operation}").touch("started")

    def finish(self) -> None:
        """Mark the most recently started operation as finished."""
        (name,) = self._folder.find("[0-9]*")[-1]
        (self._folder / name).touch("finished")

    @property
    def _folder(self) -> Folder:
        return self.root / "maintenance_log"


def retire_keys(root: Folder, table_name: str, max_key: int) -> None:
    """Prevent reuse of surrogate keys through ``max_key``, even after their rows are deleted."""
    (root / "retired_keys" / table_name).touch(f"through{max_key}")


def last_retired_key(root: Folder, table_name: str) -> int | None:
    """Return the highest key recorded by ``retire_keys``, if any."""
    markers = (root / "retired_keys" / table_name).find("through*")
    return max((int(name.removeprefix("through")) for (name,) in markers), default=None)
