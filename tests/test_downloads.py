import random
from datetime import timedelta

import pytest

from recoup.models.downloads import organic_download_uplift
from tests.samples import day, make_attribution_row, collect_rows, warehouse


def test_recovers_known_uplift_when_baseline_correlates_with_spend(spark):
    rng = random.Random(3)
    attribution = []
    downloads = []
    for size, country in enumerate(("DE", "FR", "US"), start=1):
        costs = [
            10 * size * rng.randint(0, 3 + day_offset) for day_offset in range(30)
        ] + [0]
        for day_offset, (cost, previous_cost) in enumerate(
            zip(costs, [0, *costs], strict=False)
        ):
            date = day("2022-05-01") + timedelta(day_offset)
            attribution += [
                make_attribution_row(date, reported_age, geo=country, cost=cost)
                for reported_age in (0, 1)
                if cost
            ]
            count = 500 * size + 20 * day_offset + (cost + previous_cost) // 5
            downloads += [
                (
                    date,
                    "alpha",
                    "ios",
                    country,
                    count - 1,
                    2 * count - 2 if day_offset < 20 else None,
                )
            ]
            downloads += [
                (date, app, "ios", country, 1, None)
                for app in ("alpha", "beta", "Alpha")
            ]
    tables = warehouse(spark, attribution=attribution, organic_downloads=downloads)
    uplift = organic_download_uplift(spark, tables, lag_shares=(0.5, 0.5))
    select_exprs = (
        "downloads_per_spend",
        "standard_error",
        "try_divide(uplift_revenue_7, spend)",
    )
    assert collect_rows(uplift, *select_exprs) == [
        pytest.approx((0.4, 0, 0.8), abs=1e-9),
        (None, None, None),
    ]
