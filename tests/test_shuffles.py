"""Tests that steps affecting only a few contracts do not shuffle or recompute the rest."""

import itertools
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from allotra import run_stepwise, staging
from allotra.analytics.outcomes import summarize_placements_by_rule
from allotra.keys import CONTRACT_COLUMNS, GROUP_KEYS
from allotra.operators import admission, coverage, greedy, offers, sieve
from allotra.operators.contracts import clean_contracts, stage_contracts
from allotra.operators.lots import aggregate_lots
from allotra.operators.quotas import initial_free_quota
from allotra.plans import verification, wave_run
from allotra.plans.assignment import run_waves
from allotra.plans.resumable import ResumableRun
from allotra.sources.handover import handover_lines
from tests.support import (
    contract,
    input_table,
    office,
    count_shuffled_text_rows,
    collect_shuffle_stats,
    collect_sorted_tuples,
)

# Single-contract parties, a party no single office covers, and a contract with no eligible office.
BOOK = [
    *(
        contract(str(i), f"p{i}", flag=i % 2, origin_code="AB"[i % 3 > 0])
        for i in range(400)
    ),
    contract("split-1", "split"),
    contract("split-2", "split", portfolio="Fleet"),
    contract("split-3", "split", flag=0),
    contract("unserved", None, portfolio=None),
]
OFFICES = [
    office("A", 100),
    office("A", 100, flag=0),
    office("B", 100, portfolio="Fleet"),
]


@pytest.fixture(autouse=True)
def no_automatic_broadcasts(setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture(scope="module")
def waves(spark):
    tables = {
        "contract_base": BOOK,
        "legacy_history": [],
        "office_eligibility": OFFICES,
    }
    return run_waves(*(input_table(spark, name, rows) for name, rows in tables.items()))


@pytest.fixture(scope="module")
def stepwise(spark):
    tables = {
        "contract_base": BOOK,
        "legacy_history": [],
        "valid_offices": OFFICES,
        "shares_tracked": OFFICES[::2],
        "shares_untracked": OFFICES[1:2],
    }
    return run_stepwise(
        *(input_table(spark, name, rows) for name, rows in tables.items())
    )


@pytest.mark.parametrize("words", [1, sieve.BITMAP_WORDS])
def test_split_by_key_hash_preserves_rows_regardless_of_bitmap_size(
    spark, monkeypatch, words
):
    monkeypatch.setattr(sieve, "BITMAP_WORDS", words)
    df = spark.range(1000).selectExpr("nullif(id % 500, 0) AS key")
    predicate = "key IS NULL OR key < 40"
    key_hash = F.xxhash64("key")
    candidates_df, unmatched_df = sieve.split_by_key_hash(
        df, key_hash, df.filter(predicate).select(key_hash)
    )
    assert collect_sorted_tuples(
        candidates_df.union(unmatched_df)
    ) == collect_sorted_tuples(df)
    assert collect_sorted_tuples(unmatched_df) and not collect_sorted_tuples(
        unmatched_df.filter(predicate)
    )


def test_ranking_partition_count_scales_with_party_count(waves, monkeypatch):
    monkeypatch.setattr(staging, "ROWS_PER_TASK", 20)
    inputs = waves.allocation.inputs
    ranked_offices = coverage.rank_offices(inputs.contracts, inputs.eligibility)
    assert max(
        collect_sorted_tuples(
            ranked_offices.groupBy(F.spark_partition_id()).count(), "count"
        )
    ) < (50,)


def test_cleaning_shuffles_only_rows_with_duplicate_ids(spark):
    raw_df = input_table(
        spark, "contract_base", [*BOOK, contract(" 7", "a"), contract(None, "b")]
    )
    cleaned = collect_sorted_tuples(clean_contracts(raw_df), "contract_id", "party_id")
    assert len(cleaned) == len(BOOK) and ("7", "a") in cleaned
    assert count_shuffled_text_rows(clean_contracts(raw_df)) <= 2


def test_staged_contracts_are_clustered_and_compressed(spark):
    staged_df = stage_contracts(input_table(spark, "contract_base", BOOK).coalesce(1))
    (file,) = (pq.ParquetFile(urlparse(path).path) for path in staged_df.inputFiles())
    cluster_keys = [
        tuple(row.values())
        for row in file.read([*GROUP_KEYS, "origin_code"]).to_pylist()
    ]
    assert len(list(itertools.groupby(cluster_keys))) == len(set(cluster_keys))
    assert file.metadata.row_group(0).column(0).compression == "ZSTD"


def test_stepwise_result_shuffles_only_sequentially_processed_parties(stepwise):
    assert stepwise.result().count() == len(BOOK) - 1
    assert count_shuffled_text_rows(stepwise.result()) < 20


def test_stepwise_result_does_not_rejoin_contracts_and_placements(stepwise):
    assert count_shuffled_text_rows(stepwise.result()) == 0


def test_common_offices_are_computed_only_for_concentration_candidates(
    stepwise, monkeypatch
):
    candidate_holders = set()

    def spy_common_offices(lots, office_means):
        candidate_holders.update(collect_sorted_tuples(lots, "holder"))
        return coverage.common_offices(lots, office_means)

    monkeypatch.setattr(greedy, "common_offices", spy_common_offices)
    inputs = stepwise.inputs
    free_quota_df = initial_free_quota(inputs.quotas, "merit_rank")
    result = greedy.greedy_concentration(
        inputs.party_lots(1), inputs.legacy, inputs.standing, free_quota_df
    )
    assert collect_sorted_tuples(result.lots, "holder", "office_code") == [
        ("psplit", "A"),
        ("psplit", "B"),
    ]
    assert candidate_holders == {("psplit",)}


def test_dispersed_report_shuffles_only_split_parties(stepwise):
    dispersed = stepwise.dispersed()
    assert collect_sorted_tuples(dispersed, "contract_id") == [
        ("split-1",),
        ("split-2",),
        ("split-3",),
    ]
    assert count_shuffled_text_rows(dispersed) < 20


def test_office_lists_are_looked_up_after_shuffle(stepwise):
    office_options = coverage.common_offices(
        stepwise.inputs.lots, stepwise.inputs.standing
    )
    assert [
        schema
        for schema, row_count in collect_shuffle_stats(office_options)
        if row_count > 100
    ] == [stepwise.inputs.lots.schema.simpleString()]


def test_lots_are_ranked_and_range_partitioned_in_one_extra_shuffle(
    spark, waves, monkeypatch
):
    monkeypatch.setattr(staging, "ROWS_PER_TASK", 40)
    inputs = waves.allocation.inputs
    legacy = input_table(spark, "legacy_history", [])
    lots = offers.build_ranked_lots(inputs.contracts, legacy, inputs.eligibility)
    blocks = [block for _, block in collect_sorted_tuples(lots, "holder", "block")]
    assert blocks == sorted(blocks) and len(set(blocks)) > 10
    assert (
        count_shuffled_text_rows(lots) < 2.1 * aggregate_lots(inputs.contracts).count()
    )


def test_anchor_untracked_queues_only_parties_with_multiple_lots(waves, monkeypatch):
    queued_holders = []

    def spy_admit_waves(lots, free_quota_df):
        queued_holders.extend(collect_sorted_tuples(lots, "holder"))
        return admission.admit_waves(lots, free_quota_df)

    monkeypatch.setattr(wave_run, "admit_waves", spy_admit_waves)
    allocation = waves.allocation
    result = wave_run.anchor_untracked(
        allocation.inputs, waves.params, allocation.stages[:1]
    )
    assert queued_holders == [("psplit",)]
    assert (result.placed.count(), result.unplaced.count()) == (1, 200)


def test_verification_checks_do_not_reshuffle_contracts(waves):
    inputs = waves.allocation.inputs
    tables = {
        "result": waves.result(),
        "pending": waves.pending(),
        "summary": waves.summary(),
    }
    staged_tables = {name: staging.stage(df, name) for name, df in tables.items()}
    checks = verification._build_checks(staged_tables, inputs.contracts, inputs.quotas)
    assert checks["complete"].filter("ok").count() == len(BOOK)
    assert (
        count_shuffled_text_rows(checks["one_destination"])
        == count_shuffled_text_rows(checks["complete"])
        == 0
    )


def test_pending_report_shuffles_only_pending_contracts(waves):
    assert collect_sorted_tuples(waves.pending(), "contract_id") == [("unserved",)]
    assert count_shuffled_text_rows(waves.pending()) < 20


def test_custom_offers_are_split_into_blocks_without_extra_shuffle(waves, monkeypatch):
    shuffled_row_counts = []
    original_admit_waves = admission.admit_waves

    def spy_admit_waves(lots, free_quota_df):
        shuffled_row_counts.append(count_shuffled_text_rows(lots))
        return original_admit_waves(lots, free_quota_df)

    monkeypatch.setattr(admission, "admit_waves", spy_admit_waves)
    inputs = waves.allocation.inputs
    offers_df = inputs.contracts.selectExpr(
        *CONTRACT_COLUMNS, "origin_code AS office_code", "1 AS priority"
    )
    assert admission.admit_offers(
        offers_df, initial_free_quota(inputs.quotas), "own"
    ).offers.count() == len(BOOK)
    assert shuffled_row_counts == [len(BOOK)]


def test_handover_lines_evaluates_export_once(spark):
    udf_calls = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def get_dest_code(contract_id):
        udf_calls.add(1)
        return "C"

    contracts = input_table(spark, "contract_base", BOOK)
    lines = handover_lines(
        contracts.withColumn("dest_code", get_dest_code("contract_id"))
    )
    assert (lines.count(), udf_calls.value) == (2 * len(BOOK), len(BOOK))


def test_rule_summary_counts_parties_without_duplicating_rows_per_rollup_level(spark):
    levels = ("portfolio", "final_rule", "sub_rule")
    cardinalities = zip(
        ("party_id", *levels, "origin_code", "dest_code"), (300, 3, 3, 3, 3, 9)
    )
    columns = (
        f"string(nullif(pmod(hash(id, '{name}'), {n}), 0)) AS {name}"
        for name, n in cardinalities
    )
    placements = spark.range(1000).selectExpr(
        *columns, "nullif(id % 7, 0) AS balance_cents"
    )
    placed_df = placements.filter("dest_code IS NOT NULL")
    expected = placed_df.rollup(*levels).agg(
        F.expr("3 - bit_count(grouping_id()) AS depth"),
        F.expr("count(*) AS contracts"),
        F.expr("count(DISTINCT party_id) AS parties"),
        F.expr("count_if(origin_code != dest_code) AS moved"),
        F.expr("sum(balance_cents) AS balance_cents"),
    )
    assert collect_sorted_tuples(
        summarize_placements_by_rule(placements), *expected.columns
    ) == collect_sorted_tuples(expected)
    assert (
        count_shuffled_text_rows(summarize_placements_by_rule(placements))
        < 2.2 * placed_df.count()
    )


def test_resumable_run_writes_contracts_and_lots_once(spark, tmp_path, monkeypatch):
    tables = {
        "contract_base": BOOK,
        "legacy_history": [],
        "office_eligibility": OFFICES,
    }
    inputs = [input_table(spark, name, rows) for name, rows in tables.items()]
    written_tables = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path, **options):
        written_tables.append(path.rpartition("/")[2].partition("-")[0])
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    ResumableRun(spark, str(tmp_path)).start(*inputs)

    assert (written_tables.count("contracts"), written_tables.count("lots")) == (1, 1)
    restored_inputs = ResumableRun(spark, str(tmp_path)).advance(through_stage=0).inputs
    assert (
        restored_inputs.contracts.count() == restored_inputs.lots.count() == len(BOOK)
    )
