"""Tests for quota allocation: wave admission, sequential party placement and ordered filling."""

import logging
from collections import Counter
from random import Random

import pytest

from allotra import staging
from allotra.keys import CELL_KEYS, GROUP_KEYS
from allotra.operators import admission, turns
from allotra.operators.filling import fill_in_order
from allotra.operators.lots import assign_range_blocks
from tests.bruteforce import waves
from tests.bruteforce.cleaning import group_key, group_by
from tests.bruteforce.stepwise import take
from tests.columns import CONTRACT
from tests.support import assert_same_rows, collect_sorted_tuples

GROUP_SCHEMA = "portfolio string, region string, tracker_flag int"
GROUPS = [("Auto", "South", 1), ("Auto", "South", 0), ("Farm", "South", 1)]
OFFICES = "ABCD"


def free_quota(spark, quota_by_cell):
    rows = [
        (*cell, quota, OFFICES.index(cell[-1])) for cell, quota in quota_by_cell.items()
    ]
    schema = f"{GROUP_SCHEMA}, office_code string, free_quota bigint, merit_rank int"
    return spark.createDataFrame(rows, schema)


def random_book(seed):
    """Generate contracts and ranked offices per party, and cell quotas too small to fit them all."""
    rng = Random(seed)
    parties, ranked_offices = {}, {}
    for party in (f"p{i}" for i in range(60)):
        parties[party] = [
            dict(
                zip(GROUP_KEYS, rng.choice(GROUPS)),
                party_id=party,
                contract_id=f"{party}-{j}",
            )
            for j in range(rng.choice([1, 1, 2, 3, 5, 25]))
        ]
        ranked_offices[party] = rng.sample(OFFICES, rng.randrange(4))
    quotas = Counter(
        {(*key, code): rng.randrange(35) for key in GROUPS for code in OFFICES}
    )
    del quotas[(*GROUPS[-1], "D")]
    return parties, ranked_offices, quotas


def test_refused_offers_keep_their_slots(spark):
    rows = [(str(i), party, *GROUPS[0], "A") for i, party in enumerate("abbc", 1)]
    offers = spark.createDataFrame(
        rows, f"contract_id string, party_id string, {GROUP_SCHEMA}, office_code string"
    )
    batch = admission.admit_batch(offers, free_quota(spark, {(*GROUPS[0], "A"): 2}))
    assert collect_sorted_tuples(batch.offers, "slot", "admitted") == [
        (slot, slot == 1) for slot in (1, 2, 3, 4)
    ]
    assert collect_sorted_tuples(batch.free, "free_quota") == [(1,)]


@pytest.mark.parametrize("seed, per_task", [(1, 20), (2, 20), (1, 70), (2, 1000)])
def test_admit_waves_matches_brute_force(
    spark, as_if_large, monkeypatch, seed, per_task
):
    monkeypatch.setattr(admission, "LEAST_LOTS_PER_TASK", per_task)
    parties, ranked_offices, quotas = random_book(seed)
    offers = {
        party: dict(
            zip(sorted(Random(party).sample([0, 1, 2, 999], len(codes))), codes)
        )
        for party, codes in ranked_offices.items()
    }
    rows = [
        (party, *key, len(group_contracts), offers[party])
        for party, contracts in parties.items()
        for key, group_contracts in group_by(contracts, group_key).items()
    ]
    lots = spark.createDataFrame(
        rows,
        f"holder string, {GROUP_SCHEMA}, contracts bigint, offers map<int, string>",
    )
    result = admission.admit_waves(assign_range_blocks(lots), free_quota(spark, quotas))

    contract_offers = [
        dict(contract, priority=priority, office_code=code)
        for party, contracts in parties.items()
        for contract in contracts
        for priority, code in offers[party].items()
    ]
    cells = sorted(quotas)
    admitted_priorities = {
        row["party_id"]: row["priority"]
        for row in waves.admit_in_waves(contract_offers, quotas)
    }
    assert collect_sorted_tuples(
        result.decided, "holder", "priority", "office_code"
    ) == sorted(
        (
            party,
            admitted_priorities.get(party),
            offers[party].get(admitted_priorities.get(party)),
        )
        for party, *_ in rows
    )
    assert set(collect_sorted_tuples(result.refused, "holder", "priority")) == {
        (party, wave)
        for party in offers
        for wave in offers[party]
        if wave < admitted_priorities.get(party, 1000)
    }
    assert collect_sorted_tuples(result.free, *CELL_KEYS, "free_quota") == [
        (*cell, quotas[cell]) for cell in cells
    ]


def test_pending_lots_are_not_rewritten_in_every_wave(spark, rows_written):
    rows = [(f"p{i:03}", *GROUPS[0], 1, dict(enumerate(OFFICES))) for i in range(1000)]
    schema = f"holder string, {GROUP_SCHEMA}, contracts bigint, offers map<int, string>"
    lots = spark.createDataFrame(rows, schema).selectExpr(
        "*", "int(holder > 'p015') AS block"
    )
    quotas = {(*GROUPS[0], code): 10 for code in OFFICES}
    result = admission.admit_waves(lots, free_quota(spark, quotas))

    expected = [(f"p{i:03}", OFFICES[i // 10]) for i in range(40)]
    assert collect_sorted_tuples(result.admitted, "holder", "office_code") == expected
    assert result.refused.count() == 990 + 980 + 970 + 960
    assert sum(rows_written) < 1.2 * len(rows)


def test_block_count_scales_with_lot_count(spark, monkeypatch):
    monkeypatch.setattr(staging, "ROWS_PER_TASK", 50)
    lots = assign_range_blocks(spark.range(1000).selectExpr("string(id) AS holder"))
    assert max(collect_sorted_tuples(lots.groupBy("block").count(), "count")) < (100,)


@pytest.mark.parametrize("offers_per_contract", [0, 2])
def test_custom_offers_are_evaluated_per_contract(
    spark, as_if_large, offers_per_contract
):
    parties, _, quotas = random_book(5)
    rng = Random(6)
    offers = [
        dict(
            contract,
            priority=priority,
            office_code=rng.choice([*OFFICES, None]),
            slot="mine",
        )
        | rng.choice([{}, {}, {"party_id": None}] if party == "p1" else [{}])
        for party, contracts in parties.items()
        for contract in contracts
        for priority in rng.sample([-7, -1, 0, 10, 2**31 - 1], offers_per_contract)
    ]
    input_schema = f"{CONTRACT}, office_code string, priority int"
    offers_df = spark.createDataFrame(offers, f"{input_schema}, slot string")
    cells = sorted(quotas)
    result = admission.admit_offers(offers_df, free_quota(spark, quotas), "Own")

    expected = [
        dict(row, orig_slot="mine", final_rule="Own" if row["admitted"] else None)
        for row in waves.evaluate_waves(offers, quotas)
    ]
    added_schema = "slot bigint, free_quota bigint, admitted boolean, final_rule string"
    assert_same_rows(
        result.offers, f"{input_schema}, orig_slot string, {added_schema}", expected
    )
    assert collect_sorted_tuples(result.free, *CELL_KEYS, "free_quota") == [
        (*cell, quotas[cell]) for cell in cells
    ]


def test_skewed_input_with_tight_quotas_converges_in_few_iterations(
    spark, monkeypatch, caplog
):
    monkeypatch.setattr(turns, "PARTIES_PER_BLOCK", 100)
    sizes = [1500 if i == 700 else 1 + i % 3 for i in range(3000)]
    rows = [
        (f"p{i:04}", [(*GROUPS[0], size)], list(OFFICES))
        for i, size in enumerate(sizes)
    ]
    lots_type = f"array<struct<{GROUP_SCHEMA}, contracts bigint>>"
    queue = spark.createDataFrame(
        rows, f"holder string, lots {lots_type}, options array<string>"
    )
    quotas = dict.fromkeys(OFFICES, sum(sizes) // 4 - 10)
    free_quota_df = free_quota(
        spark, {(*GROUPS[0], code): quota for code, quota in quotas.items()}
    )
    with caplog.at_level(logging.INFO, turns.__name__):
        placements = turns.place_sequentially(queue, free_quota_df)

    expected = []
    for (party, *_), size in zip(rows, sizes):
        code = next((code for code in OFFICES if quotas[code] >= size), None)
        quotas[code] = quotas.get(code, 0) - size
        expected.append((party, code))
    assert collect_sorted_tuples(placements, "holder", "office_code") == expected
    blocks_per_iteration = [
        record.args[1] for record in caplog.records if record.name == turns.__name__
    ]
    assert (
        blocks_per_iteration[0] == 30
        and len(blocks_per_iteration) <= 2 * len(OFFICES) + 1
    )


@pytest.mark.parametrize(
    "seed, per_block, fallback",
    [(1, 4, True), (2, 15, False), (3, 30, True), (4, 1000, True)],
)
def test_blockwise_placement_matches_single_pass(
    spark, monkeypatch, seed, per_block, fallback
):
    monkeypatch.setattr(turns, "PARTIES_PER_BLOCK", per_block)
    parties, ranked_offices, quotas = random_book(seed)
    rows = [
        (
            party,
            [(*key, n) for key, n in Counter(map(group_key, party_contracts)).items()],
            ranked_offices[party],
        )
        for party, party_contracts in parties.items()
    ]
    lots_type = f"array<struct<{GROUP_SCHEMA}, contracts bigint>>"
    queue = spark.createDataFrame(
        rows, f"holder string, lots {lots_type}, options array<string>"
    )
    placements = turns.place_sequentially(
        queue, free_quota(spark, quotas), fallback=fallback
    )

    expected = []
    for party, contracts in sorted(parties.items()):
        party_office = take(contracts, ranked_offices[party], quotas)
        for key, group_contracts in sorted(group_by(contracts, group_key).items()):
            expected.append(
                (
                    party,
                    *key,
                    party_office
                    or take(group_contracts, OFFICES if fallback else [], quotas),
                )
            )
    assert collect_sorted_tuples(placements, "holder", *CELL_KEYS) == expected


def test_offices_are_filled_in_rank_order(spark, as_if_large):
    rows = [(contract_id, *GROUPS[0]) for contract_id in ("9", "8", "10", "7", "11")]
    contracts = spark.createDataFrame(rows, f"contract_id string, {GROUP_SCHEMA}")
    quotas = {(*GROUPS[0], code): quota for code, quota in zip(OFFICES, [2, 0, 2])}
    placements = fill_in_order(contracts, free_quota(spark, quotas), ["merit_rank"])
    office_by_contract = dict(
        collect_sorted_tuples(placements, "contract_id", "office_code")
    )
    assert office_by_contract == {"10": "A", "11": "A", "7": "C", "8": "C", "9": None}
