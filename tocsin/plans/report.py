"""Record counts reported by load jobs."""

import logging
from dataclasses import dataclass, field

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Record counts for one delivery. All counts are zero if it was already loaded."""

    delivery: str
    n_read: int = 0
    n_rejected: int = 0
    rows_loaded: dict[str, int] = field(default_factory=dict)
    already_loaded: bool = False

    @property
    def n_accepted(self) -> int:
        return self.n_read - self.n_rejected

    def __str__(self) -> str:
        if self.already_loaded:
            return f"{self.delivery}: already loaded"
        loaded = ", ".join(
            f"{table} {count}" for table, count in self.rows_loaded.items()
        )
        return (
            f"{self.delivery}: read {self.n_read}, accepted {self.n_accepted}, "
            f"rejected {self.n_rejected}; loaded {loaded}"
        )

    def logged(self) -> "LoadReport":
        """Log the report and return it."""
        log.info("%s", self)
        return self
