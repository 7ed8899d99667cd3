"""Tests for converting percentage shares to integer quotas."""

import pytest

from allotra.operators.contracts import clean_contracts
from allotra.operators.coverage import with_office_means, rank_offices
from allotra.operators.eligibility import (
    clean_eligibility,
    clean_shares,
    clean_valid_offices,
)
from allotra.operators.quotas import cell_quotas, quotas_by_score, rescale_shares
from tests.support import contract, input_table, office, collect_sorted_tuples


def make_group_totals(spark, total_contracts):
    schema = "portfolio string, region string, tracker_flag int, total_contracts bigint"
    return spark.createDataFrame([("Auto", "South", 1, total_contracts)], schema)


def rescaled(spark, rows):
    shares = input_table(spark, "shares_tracked", rows)
    offices = clean_valid_offices(input_table(spark, "valid_offices", rows))
    return rescale_shares(offices, clean_shares(shares, shares))


def quotas_by_office(quotas):
    rows = collect_sorted_tuples(
        quotas.filter("tracker_flag = 1"), "office_code", "quota_total"
    )
    return [quota for _, quota in rows]


@pytest.mark.parametrize(
    "contracts, percents, options, expected",
    [
        pytest.param(7, [34, 33, 33], {}, [3, 2, 2], id="largest remainder gains"),
        pytest.param(5, [60, 60], {}, [3, 2], id="excess is taken from the last"),
        pytest.param(10, [10, 10], {}, [2, 2], id="no cell gains twice"),
        pytest.param(100, [0.57, 43], {}, [57, 43], id="no binary rounding"),
        pytest.param(3, [0, None], {}, [2, 1], id="equal split"),
        pytest.param(4, [90, 10, 0], {"quota_min": 2}, [4, 2, 0], id="minimum"),
        pytest.param(
            3, [50], {"within_share": True}, [2], id="half a contract rounds up"
        ),
        pytest.param(
            200, [1, 99], {"pct_scale": "percent"}, [2, 198], id="one percent"
        ),
        pytest.param(2, [1.5], {"pct_scale": "fraction"}, [2], id="fraction above one"),
        pytest.param(
            10**12 + 1,
            [33.333333, 66.666667],
            {},
            [333_333_330_000, 666_666_670_001],
            id="a trillion contracts",
        ),
        pytest.param(1, [1e15], {}, [10**13 - 1], id="absurd percent"),
    ],
)
def test_cell_quotas(spark, contracts, percents, options, expected):
    rows = [office(code, pct) for code, pct in zip("ABC", percents)]
    eligibility = clean_eligibility(input_table(spark, "office_eligibility", rows))
    assert (
        quotas_by_office(
            cell_quotas(eligibility, make_group_totals(spark, contracts), **options)
        )
        == expected
    )


@pytest.mark.parametrize(
    "contracts, percents, expected",
    [
        pytest.param(10, [20, 30], [4, 6], id="rescaled to 100"),
        pytest.param(4, [None, None, None], [1, 1, 2], id="score breaks the tie"),
        pytest.param(9, [0, 0], [1, 1], id="zeros stay"),
    ],
)
def test_quotas_by_score(spark, contracts, percents, expected):
    rows = [
        office(code, pct, score=score)
        for score, code, pct in zip(range(3), "ABC", percents)
    ]
    assert (
        quotas_by_office(
            quotas_by_score(rescaled(spark, rows), make_group_totals(spark, contracts))
        )
        == expected
    )


def test_large_percentages_and_scores_are_not_clamped(spark):
    rows = [office("A", 2 * 10**12, score=2e12), office("B", 6 * 10**12, score=6e12)]
    shares = rescaled(spark, rows).filter("tracker_flag = 1")
    assert quotas_by_office(quotas_by_score(shares, make_group_totals(spark, 8))) == [
        2,
        6,
    ]
    assert collect_sorted_tuples(
        with_office_means(shares), "mean_score", "mean_pct"
    ) == [(2e12, 25), (6e12, 75)]

    eligibility = clean_eligibility(input_table(spark, "office_eligibility", rows))
    quotas = cell_quotas(eligibility, make_group_totals(spark, 8)).filter(
        "tracker_flag = 1"
    )
    assert collect_sorted_tuples(quotas, "target_share") == [(2e10,), (6e10,)]
    contracts = clean_contracts(
        input_table(spark, "contract_base", [contract("1", "p")])
    )
    ranked_offices = rank_offices(contracts, eligibility)
    assert collect_sorted_tuples(ranked_offices, "office_rank", "office_code") == [
        (1, "B"),
        (2, "A"),
    ]


def test_mean_outside_decimal_range_falls_back_to_double(spark):
    rows = [office("A", 1, score=1e300), office("B", 3, score=2.0000005)]
    office_means = with_office_means(rescaled(spark, rows)).filter("tracker_flag = 1")
    assert collect_sorted_tuples(office_means, "mean_score", "mean_pct") == [
        (2.000001, 75),
        (1e300, 25),
    ]


@pytest.mark.parametrize(
    "percent, contracts, what", [(1e300, 1, "quota_pct"), (1e17, 10**6, "quota")]
)
def test_overflow_error_identifies_cell(spark, percent, contracts, what):
    eligibility = clean_eligibility(
        input_table(spark, "office_eligibility", [office("A", percent)])
    )
    with pytest.raises(
        Exception, match=f"the {what} is too large .* Auto / South / . / A"
    ):
        cell_quotas(eligibility, make_group_totals(spark, contracts)).collect()
