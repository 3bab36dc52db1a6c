"""Compare approximate results with exact results on the deliberately dirty dataset."""

import numpy as np
import pytest

from recoup.analytics import sketches
from recoup.analytics.bootstrap import growth_bootstrap_intervals
from recoup.definitions import build_definition_sql
from tests.compare import assert_same_table, connect


@pytest.fixture(scope="module")
def exact(rough_dir):
    with connect(rough_dir) as connection:
        for name in ("paid_installs", "paid_revenue", "mature_installs", "checkpoints"):
            connection.execute(f"CREATE TABLE {name} AS {build_definition_sql(name)}")
        yield lambda query: connection.sql(query).to_arrow_table().to_pandas()


def join_estimates_with_exact(estimated_df, exact_pdf, keys):
    estimated_pdf = estimated_df.toArrow().to_pandas()
    joined = estimated_pdf.merge(
        exact_pdf, "outer", keys, suffixes=("", "_true"), indicator=True, validate="1:1"
    )
    assert len(joined) > 0 and (joined["_merge"] == "both").all()
    return joined


def assert_close_counts(estimated, expected):
    assert (np.abs(estimated - expected) <= np.maximum(0.05 * expected, 2)).all()


def test_cohort_earners(shuffling_spark, rough_dir, exact):
    exact_pdf = exact(
        """
        SELECT app_name, source, date_trunc('month', date)::DATE AS revenue_month,
               3 - bit_count(grouping(app_name, source, revenue_month)) AS level,
               sum(revenue) AS revenue, count(DISTINCT install_pk) AS earners
        FROM paid_revenue WHERE revenue > 0 AND date IS NOT NULL GROUP BY ROLLUP (app_name, source, revenue_month)"""
    )
    joined = join_estimates_with_exact(
        sketches.approx_cohort_earners(shuffling_spark, rough_dir),
        exact_pdf,
        list(exact_pdf.columns[:4]),
    )
    assert (joined.revenue == joined.revenue_true).all()
    assert_close_counts(joined.earners, joined.earners_true)


def test_rolling_earners(shuffling_spark, rough_dir, exact):
    exact_pdf = exact("""
        SELECT app_name, platform, r.date + back::INT AS date,
               count(DISTINCT install_pk) FILTER (back = 0) AS earners_1,
               count(DISTINCT install_pk) FILTER (back < 7) AS earners_7, count(DISTINCT install_pk) AS earners_28
        FROM paid_revenue r, range(28) days(back)
        WHERE revenue > 0 AND r.date + back::INT BETWEEN DATE '2021-04-01' AND DATE '2022-10-14'
        GROUP BY ALL HAVING earners_1 > 0""")
    joined = join_estimates_with_exact(
        sketches.approx_rolling_earners(shuffling_spark, rough_dir),
        exact_pdf,
        list(exact_pdf.columns[:3]),
    )
    for days in (1, 7, 28):
        assert_close_counts(joined[f"earners_{days}"], joined[f"earners_{days}_true"])


def test_install_value_quantiles(shuffling_spark, rough_dir, exact):
    exact_pdf = exact("""
        SELECT app_name, platform, source, day, unnest([50, 75, 90, 99]) AS percentile,
               list(value ORDER BY value) AS ranked
        FROM (SELECT install_pk, app_name, platform, source, day,
                     coalesce(sum(revenue) FILTER (date - install_date BETWEEN 0 AND day), 0) AS value
              FROM (SELECT unnest([7, 30, 90, 270]) AS day), paid_installs LEFT JOIN user_revenue USING (install_pk)
              WHERE install_date + day < DATE '2022-10-15' GROUP BY ALL)
        GROUP BY app_name, platform, source, day""")
    estimated_df = sketches.approx_install_value_quantiles(shuffling_spark, rough_dir)
    for row in join_estimates_with_exact(
        estimated_df, exact_pdf, list(exact_pdf.columns[:5])
    ).itertuples():
        ranks = 1 + np.flatnonzero(row.ranked == row.install_value)
        assert row.installs == len(row.ranked)
        assert (
            np.abs(ranks - row.installs * row.percentile / 100).min()
            <= 0.002 * row.installs + 1
        )


@pytest.mark.parametrize("share", [0.002, 0.05])
def test_heavy_installs(spark, rough_dir, exact, share):
    exact_pdf = exact(
        """
        SELECT *, (sum(n) OVER (PARTITION BY revenue_month))::BIGINT AS total
        FROM (SELECT date_trunc('month', date)::DATE AS revenue_month, install_pk, count(*) AS n FROM user_revenue
              WHERE install_pk IS NOT NULL AND date BETWEEN DATE '2021-04-01' AND DATE '2022-10-14' GROUP BY ALL)"""
    )
    estimated_pdf = (
        sketches.approx_heavy_installs(spark, rough_dir, share=share)
        .toArrow()
        .to_pandas()
    )
    joined = exact_pdf.merge(
        estimated_pdf, "outer", ["revenue_month", "install_pk"], validate="1:1"
    )
    reported = joined[joined.estimated_rows.notna()]
    unreported = joined[joined.estimated_rows.isna()]
    assert len(reported) > 0 and (reported.month_rows == reported.total).all()
    assert (reported.n >= share / 2 * reported.total).all() and (
        unreported.n <= share * unreported.total
    ).all()
    assert (
        (reported.estimated_rows - reported.n).abs() <= share / 4 * reported.total
    ).all()


def test_bootstrap_matches_normal_approximation_and_is_deterministic(
    spark, shuffling_spark, rough_dir, exact
):
    exact_pdf = exact("""
        WITH pairs AS (
            SELECT install_pk, app_name, platform, day,
                   coalesce(sum(revenue) FILTER (date - install_date BETWEEN 0 AND day), 0)::DOUBLE AS x,
                   coalesce(sum(revenue) FILTER (date - install_date BETWEEN 0 AND 270), 0)::DOUBLE AS y
            FROM checkpoints, mature_installs LEFT JOIN user_revenue USING (install_pk) GROUP BY ALL)
        SELECT app_name, platform, day, count(*) AS installs, growth, sqrt(sum((y - growth * x) ** 2)) / sum(x) AS s
        FROM (SELECT *, sum(y) OVER w / sum(x) OVER w AS growth
              FROM pairs WINDOW w AS (PARTITION BY app_name, platform, day))
        GROUP BY ALL""")
    intervals_df = growth_bootstrap_intervals(spark, rough_dir)
    joined = join_estimates_with_exact(
        intervals_df, exact_pdf, list(exact_pdf.columns[:3])
    )
    assert (joined.installs == joined.installs_true).all() and np.allclose(
        joined.growth, joined.growth_true
    )
    assert (
        (joined.growth_low - (joined.growth - 1.96 * joined.s)).abs() <= 1.5 * joined.s
    ).all()
    assert (
        (joined.growth_high - (joined.growth + 1.96 * joined.s)).abs() <= 1.5 * joined.s
    ).all()
    assert_same_table(
        growth_bootstrap_intervals(shuffling_spark, rough_dir).toArrow(),
        intervals_df.toArrow(),
        rel=0,
    )
