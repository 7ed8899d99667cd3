"""Reports on the outcome of an assignment run.

``placements`` has one row per contract with its ``dest_code`` and rules, which are null if pending.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from allotra.keys import CONTRACT_COLUMNS, GROUP_KEYS
from allotra.operators.coverage import with_covering
from allotra.operators.lots import IS_PARTY_SQL, party_id_from_holder
from allotra.plans.wave_run import LOT_KEYS, Allocation
from allotra.staging import broadcast_if_small, union_all


def summarize_placements_by_rule(placements: DataFrame) -> DataFrame:
    """Roll up placed contracts, parties, moves and balances by portfolio, rule and sub-rule.

    ``depth`` is the number of grouping columns for a row. The grand total row is present even if
    nothing was placed.
    """
    levels = ("portfolio", "final_rule", "sub_rule")
    measures = {
        "contracts": "count(*)",
        "moved": "count_if(origin_code != dest_code)",
        "balance_cents": "sum(balance_cents)",
    }
    # Each of a party's sorted rows counts the party starting at the depth where it first differs
    # from the previous row. The rollup then needs only sums instead of distinct counts.
    previous_keys = F.lag(F.struct(*levels)).over(
        Window.partitionBy("party_id").orderBy(*levels)
    )
    first_new_depth = F.when(F.isnull("party_id"), len(levels) + 1).when(
        F.isnull("before"), 0
    )
    for depth, level in enumerate(levels, 1):
        first_new_depth = first_new_depth.when(
            F.expr(f"NOT {level} <=> before.{level}"), depth
        )
    sums = [F.sum(name).alias(name) for name in measures]
    subtotals = (
        placements.filter("dest_code IS NOT NULL")
        .groupBy("party_id", *levels)
        .agg(*(F.expr(measure).alias(name) for name, measure in measures.items()))
        .withColumn("before", previous_keys)
        .groupBy(*levels, first_new_depth.alias("new_from"))
        .agg(F.count("*").alias("parties"), *sums)
        .selectExpr("*", f"explode(sequence(0, {len(levels)})) AS depth")
        .selectExpr(
            "depth",
            *(
                f"if(depth > {index}, {name}, NULL) AS {name}"
                for index, name in enumerate(levels)
            ),
            "if(depth >= new_from, parties, 0) AS parties",
            *measures,
        )
    )
    total_columns = ("contracts", "parties", "moved", "balance_cents")
    grand_total = placements.sparkSession.range(1).selectExpr("0 AS depth")
    return (
        union_all([subtotals, grand_total])
        .groupBy("depth", *levels)
        .agg(*(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in total_columns))
    )


def summarize_office_transfers(placements: DataFrame) -> DataFrame:
    """Aggregate contracts, parties and balances by origin and destination office."""
    transfers = placements.groupBy("origin_code", "dest_code").agg(
        F.count("*").alias("contracts"),
        F.count_distinct("party_id").alias("parties"),
        F.expr("coalesce(sum(balance_cents), 0) AS balance_cents"),
    )
    return transfers.withColumns(
        {
            f"{side}_share": F.col("contracts")
            / F.sum("contracts").over(Window.partitionBy(f"{side}_code"))
            for side in ("origin", "dest")
        }
    )


def summarize_party_outcomes(lots: DataFrame) -> DataFrame:
    """Report whether each party in the decided ``lots`` has one office and kept its legacy one."""
    status_sql = """
        CASE WHEN placed = 0 THEN 'pending'
             WHEN size(offices) > 1 THEN 'dispersed'
             WHEN placed < contracts THEN 'partial'
             ELSE 'together' END AS status
    """
    return (
        lots.filter(IS_PARTY_SQL)
        .groupBy(party_id_from_holder().alias("party_id"), "legacy_code")
        .agg(
            F.sum("contracts").alias("contracts"),
            F.expr("sum(if(office_code IS NULL, 0, contracts)) AS placed"),
            F.collect_set("origin_code").alias("origins"),
            F.collect_set("office_code").alias("offices"),
        )
        .selectExpr(
            "party_id",
            "contracts",
            "placed",
            "bigint(size(origins)) AS offices_before",
            "bigint(size(offices)) AS offices_after",
            status_sql,
            "if(placed > 0 AND isnotnull(legacy_code), offices = array(legacy_code), NULL)"
            " AS kept_legacy",
        )
    )


def diagnose_pending_contracts(run: Allocation) -> DataFrame:
    """Return the root ``cause`` for each pending contract, based on the run's remaining quota.

    The cause tells staff whether to add an office, raise shares, or allow a party to be split.
    """
    free_by_group = broadcast_if_small(
        run.free.groupBy(*GROUP_KEYS).agg(F.sum("free_quota").alias("group_free"))
    )
    cause_sql = """
        CASE WHEN group_free IS NULL THEN 'no_active_office'
             WHEN group_free = 0 THEN 'group_full'
             WHEN size(covering) = 0 THEN 'no_covering_office'
             ELSE 'party_did_not_fit' END AS cause
    """
    lots = (
        with_covering(run.unplaced, run.inputs.eligibility)
        .join(free_by_group, list(GROUP_KEYS), "left")
        .selectExpr("holder", *LOT_KEYS, "party_contracts", "group_free", cause_sql)
    )
    return run.contracts_of(lots).selectExpr(
        *CONTRACT_COLUMNS,
        "_lot.party_contracts AS party_pending",
        "coalesce(_lot.group_free, 0) AS group_free",
        "_lot.cause",
    )


def compare_flows(wave_result: DataFrame, stepwise_result: DataFrame) -> DataFrame:
    """Find and classify placement differences between the wave run and the stepwise run."""
    shared_columns = ("party_id", *GROUP_KEYS)

    def select_with_prefix(result: DataFrame, prefix: str) -> DataFrame:
        return result.select(
            "contract_id",
            F.struct(*shared_columns).alias(prefix),
            F.col("dest_code").alias(f"{prefix}_dest"),
            F.col("final_rule").alias(f"{prefix}_rule"),
        )

    difference_sql = """
        CASE WHEN stepwise_dest IS NULL THEN 'only_wave'
             WHEN wave_dest IS NULL THEN 'only_stepwise'
             WHEN wave_dest != stepwise_dest THEN 'other_office'
             WHEN wave_rule != stepwise_rule THEN 'other_rule' END AS difference
    """
    return (
        select_with_prefix(wave_result, "wave")
        .join(select_with_prefix(stepwise_result, "stepwise"), "contract_id", "full")
        .selectExpr(
            "contract_id",
            *(f"coalesce(wave, stepwise).{name} AS {name}" for name in shared_columns),
            "wave_dest",
            "wave_rule",
            "stepwise_dest",
            "stepwise_rule",
            difference_sql,
        )
        .filter("difference IS NOT NULL")
    )
