"""Typed run settings. Plans never read the clock or the environment, so every run is reproducible."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

PROGRAMME_END = datetime(2018, 12, 1)


@dataclass(frozen=True)
class PayScheme:
    """Payment rules for a pay period. The rates are per counted report, keyed by trial arm."""

    base: int = 10_000
    cap: int = 30
    late_after: timedelta = timedelta(weeks=6)
    worker_rates: Mapping[int, int] = field(
        default_factory=lambda: {2: 2_000, 3: 1_000}
    )
    supervisor_rates: Mapping[int, int] = field(
        default_factory=lambda: {1: 2_000, 3: 1_000}
    )


@dataclass(frozen=True)
class Settings:
    """Everything a run depends on besides its input tables.

    Attributes:
        run_time: The UTC reference time for period cut-offs and lookback windows.
        target_rate: The fraction of each worker's recent reports that should get an audit call.
        call_weeks: The lookback window for visits eligible for audit.
        report_weeks: The lookback window for the verification report.
        seed: The seed for all random sampling. Defaults to the run time, so reruns are deterministic.
        practice_calls: The length of the practice queue.
        care_question: The id of the question that asks whether care was provided.
        pay: The pay scheme.
    """

    run_time: datetime = PROGRAMME_END
    target_rate: Decimal = Decimal("0.2")
    call_weeks: float = 4
    report_weeks: float = 9999
    seed: int | None = None
    practice_calls: int = 500
    care_question: str = "q_care"
    pay: PayScheme = field(default_factory=PayScheme)

    def __post_init__(self) -> None:
        # Convert via str so that a float such as 0.07 becomes exactly Decimal("0.07").
        object.__setattr__(self, "target_rate", Decimal(str(self.target_rate)))
        if self.run_time.tzinfo is not None:
            run_time_utc = self.run_time.astimezone(timezone.utc)
            object.__setattr__(self, "run_time", run_time_utc.replace(tzinfo=None))
        if not 0 <= self.target_rate <= 1:
            raise ValueError(
                f"target_rate must lie between 0 and 1, not {self.target_rate}"
            )
        if min(self.call_weeks, self.report_weeks, self.practice_calls) < 0:
            raise ValueError(
                "call_weeks, report_weeks and practice_calls must not be negative"
            )

    @property
    def run_day(self) -> date:
        return self.run_time.date()

    @property
    def run_number(self) -> int:
        """The run time as an integer that sorts chronologically (YYYYMMDDHHMMSS)."""
        return int(self.run_time.strftime("%Y%m%d%H%M%S"))

    @property
    def draw_seed(self) -> int:
        return self.run_number if self.seed is None else self.seed

    def weeks_back(self, weeks: float) -> date:
        """Return the date the given number of weeks before the run time."""
        return (self.run_time - timedelta(weeks=weeks)).date()


DEFAULTS = Settings()
