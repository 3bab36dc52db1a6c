"""Run configuration. No job reads the system clock, so every run is reproducible."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, timedelta


@dataclass(frozen=True)
class WeekRange:
    """The install weeks whose Monday falls in ``[start, end)``."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.first_day >= self.end:
            raise ValueError(f"no week starts between {self.start} and {self.end}")

    @property
    def first_day(self) -> date:
        """The Monday of the first week."""
        return self.start + timedelta(-self.start.weekday() % 7)

    @property
    def last_day(self) -> date:
        """The Sunday of the last week, which may fall after ``end``."""
        return self.end + timedelta(-self.end.weekday() % 7 - 1)


@dataclass(frozen=True)
class Settings:
    """Forecast scope, run date and training windows.

    Attributes:
        run_date: The date of the run. Only earlier dates are considered complete.
        mature_apps: Apps with enough history to measure growth through the horizon.
        young_app: The app whose curves must be extrapolated.
        platforms: Platforms in scope.
        organic_label: The traffic source value that identifies unpaid installs.
        checkpoints: Cohort ages, in days, at which campaigns are evaluated.
        horizon: The cohort age, in days, by which a cohort should break even.
        history_start: First install date used to estimate growth.
        young_lookback: The young app's installs must be less than this many days old.
        campaign_lookback: Campaign cohorts up to this many days old are reported.
        min_installs: A daily cohort needs more installs than this to be used for training.
        young_baseline: Weeks used to compute the young app's baseline growth.
        mature_baseline: The same season in the mature apps' history.
        decay_start: Number of initial day-over-day ratios excluded from the decay estimate.
        season_year: The reference year for a campaign's seasonal growth.
        batch_size: Maximum number of report rows per output file or database batch.
        buckets: Number of buckets for the per-install tables of a new merge or stream. Each bucket is read by one
            task, so size this for the expected history. 0 uses the session's shuffle partition count, which a
            revenue-to-installs join increases if the install count of its first load requires it.
    """

    run_date: date = date(2022, 10, 15)
    mature_apps: tuple[str, ...] = ("alpha", "beta")
    young_app: str = "gamma"
    platforms: tuple[str, ...] = ("ios", "android")
    organic_label: str = "Organic"
    checkpoints: tuple[int, ...] = (1, 3, 7, 14, 30, 60, 90, 120, 150, 180)
    horizon: int = 270
    history_start: date = date(2021, 4, 1)
    young_lookback: int = 274
    campaign_lookback: int = 185
    min_installs: int = 50
    young_baseline: WeekRange = WeekRange(date(2022, 8, 1), date(2022, 9, 1))
    mature_baseline: WeekRange = WeekRange(date(2021, 8, 1), date(2021, 9, 1))
    decay_start: int = 20
    season_year: int = 2021
    batch_size: int = 10_000
    buckets: int = 0

    def __post_init__(self) -> None:
        days = list(self.report_days)
        if not self.checkpoints or days[0] < 1 or days != sorted(set(days)):
            raise ValueError(
                f"checkpoints must rise from 1 and stay below the horizon, got {days}"
            )
        if not self.mature_apps or not self.platforms:
            raise ValueError("at least one mature app and one platform are needed")
        if self.young_app in self.mature_apps:
            raise ValueError(f"{self.young_app!r} cannot be both young and mature")
        if min(self.young_lookback, self.campaign_lookback, self.batch_size) < 1:
            raise ValueError("lookbacks and the batch size must be positive")
        if min(self.min_installs, self.decay_start, self.buckets) < 0:
            raise ValueError(
                "min_installs, decay_start and buckets must not be negative"
            )

    @property
    def apps(self) -> tuple[str, ...]:
        """All apps in scope."""
        return (*self.mature_apps, self.young_app)

    @property
    def report_days(self) -> tuple[int, ...]:
        """The checkpoints followed by the horizon."""
        return (*self.checkpoints, self.horizon)

    @property
    def curve_days(self) -> range:
        """All cohort ages from 0 through the horizon."""
        return range(self.horizon + 1)

    @property
    def last_finished_date(self) -> date:
        """The latest date with complete revenue data."""
        return self.run_date - timedelta(1)

    @property
    def last_mature_install(self) -> date:
        """The latest install date that has been observed through the horizon."""
        return self.last_finished_date - timedelta(self.horizon)

    def on(self, run_date: date) -> Settings:
        """Return a copy of these settings with a different run date."""
        return replace(self, run_date=run_date)

    def check_young_baseline(self) -> None:
        """Refuse a young baseline that the lookback misses, as it would silently empty the targets."""
        first_install_date = self.run_date - timedelta(self.young_lookback - 1)
        baseline = self.young_baseline
        if (
            baseline.last_day < first_install_date
            or baseline.first_day > self.last_finished_date
        ):
            raise ValueError(
                f"the young baseline ({baseline.first_day} to {baseline.last_day}) lies outside "
                f"the young lookback ({first_install_date} to {self.last_finished_date})"
            )


DEFAULT_SETTINGS = Settings()
