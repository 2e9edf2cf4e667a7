"""Compare sketch estimates with exact counts, including inputs large enough to force approximation."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from outlay.queries import estimates
from outlay.queries.inputs import SILVER, load, table_path
from tests.helpers import collect_tuples


@pytest.fixture(scope="module", params=["sample", "odd", "empty", "long_tail"])
def data_dir(request, spark, data_dirs, tmp_path_factory):
    if request.param in data_dirs:
        return data_dirs[request.param]
    long_tail_dir = str(tmp_path_factory.mktemp("long_tail"))
    spark.range(0, 200_000, numPartitions=5).selectExpr(
        "nullif(int(id % 3), 0) AS report_year",
        "string(id % 7) AS category",
        """CASE WHEN id % 1000 < 333 THEN 'hot' WHEN id % 1000 < 344 THEN '' WHEN id % 1000 < 348 THEN 'rare'
                ELSE string(id % 90001) END AS vendor""",
        "CAST(pow(pmod(hash(id), 3000), 2) / 100 - 50 AS DECIMAL(18, 2)) AS total_cost",
    ).write.parquet(table_path(long_tail_dir, SILVER))
    return long_tail_dir


def test_approx_distinct_vendors_within_tolerance(spark, data_dir):
    vendors_by_group = defaultdict(list)
    vendors_df = load(spark, data_dir, SILVER).filter("vendor IS NOT NULL")
    for year, category, vendor in collect_tuples(
        vendors_df.select("report_year", "category", "vendor")
    ):
        vendors_by_group["year_category", year, category].append(vendor)
        vendors_by_group["year", year, None].append(vendor)
        vendors_by_group["category", None, category].append(vendor)
        vendors_by_group["all", None, None].append(vendor)

    result = collect_tuples(estimates.approx_distinct_vendors(spark, data_dir))
    assert Counter(row[:4] for row in result) == Counter(
        (*key, len(vendors)) for key, vendors in vendors_by_group.items()
    )
    for *key, _, estimate in result:
        assert estimate == pytest.approx(
            len(set(vendors_by_group[tuple(key)])), rel=0.05, abs=2
        )


def test_approx_spend_quantiles_within_rank_tolerance(spark, data_dir):
    amounts_by_year = defaultdict(list)
    costs_df = (
        load(spark, data_dir, SILVER)
        .filter("total_cost IS NOT NULL")
        .orderBy("total_cost")
    )
    for year, amount in collect_tuples(costs_df.select("report_year", "total_cost")):
        amounts_by_year[year].append(float(amount))

    result = collect_tuples(estimates.approx_spend_quantiles(spark, data_dir))
    assert Counter(row[:3] for row in result) == Counter(
        (year, percentile, len(amounts))
        for year, amounts in amounts_by_year.items()
        for percentile in (25, 50, 75, 95, 99)
    )
    for year, percentile, count, amount in result:
        lower_rank = bisect_left(amounts_by_year[year], amount)
        upper_rank = bisect_right(amounts_by_year[year], amount)
        assert lower_rank < upper_rank
        assert (
            lower_rank - (0.001 * count + 1)
            <= count * percentile / 100
            <= upper_rank + (0.001 * count + 1)
        )


def test_approx_frequent_vendors_finds_heavy_hitters_within_tolerance(spark, data_dir):
    rows = collect_tuples(
        load(spark, data_dir, SILVER)
        .filter("vendor IS NOT NULL")
        .select("report_year", "vendor")
    )
    counts = Counter(rows)
    year_totals = Counter(year for year, _ in rows)

    result = collect_tuples(estimates.approx_frequent_vendors(spark, data_dir))
    assert {row[:2] for row in result} >= {
        key for key, count in counts.items() if count * 100 >= year_totals[key[0]]
    }
    for year, vendor, year_row_count, estimate in result:
        assert year_row_count == year_totals[year]
        assert (
            abs(estimate - counts[year, vendor])
            <= 0.005 * year_row_count
            <= counts[year, vendor]
        )
