import pytest

from recoup import Settings, WeekRange
from tests.samples import day


def test_week_range_includes_weeks_whose_monday_is_in_range():
    august = WeekRange(day("2021-08-01"), day("2021-09-01"))
    assert (august.first_day, august.last_day) == (day("2021-08-02"), day("2021-09-05"))


def test_rejects_week_range_without_monday():
    with pytest.raises(ValueError, match="no week"):
        WeekRange(day("2021-08-03"), day("2021-08-09"))


@pytest.mark.parametrize(
    "changes",
    [
        {"checkpoints": ()},
        {"checkpoints": (3, 1)},
        {"checkpoints": (0, 1)},
        {"checkpoints": (1, 270)},
        {"young_app": "alpha"},
        {"mature_apps": ()},
        {"batch_size": 0},
        {"decay_start": -1},
    ],
)
def test_rejects_invalid_settings(changes):
    with pytest.raises(ValueError):
        Settings(**changes)


@pytest.mark.parametrize("run_date", ["2022-08-02", "2023-06-04"])
def test_accepts_baseline_overlapping_lookback_window(run_date):
    Settings(run_date=day(run_date)).check_young_baseline()


@pytest.mark.parametrize("run_date", ["2022-08-01", "2023-06-05"])
def test_rejects_baseline_outside_lookback_window(run_date):
    with pytest.raises(ValueError, match="outside the young lookback"):
        Settings(run_date=day(run_date)).check_young_baseline()
