"""Brute-force reference for office coverage, offers, batch admission and wave assignment."""

from collections import Counter
from fractions import Fraction
from functools import cached_property

from tests.bruteforce.cleaning import (
    CONTRACT,
    Cleaning,
    apportion,
    cell,
    group_key,
    group_by,
    market,
    most_common,
    nulls_last,
    round6,
    trim,
)

FALLBACK_SUB_RULE = "Concentracao fallback por grupo"
ANCHORED_SUB_RULE = "Concentracao prio escritorio rast"


def unit(contract):
    return contract["party_id"] or ("alone", contract["contract_id"])


def contracts_with_party(contracts):
    return [contract for contract in contracts if contract["party_id"] is not None]


def exclude_placed(contracts, placed):
    placed_ids = {row["contract_id"] for row in placed}
    return [row for row in contracts if row["contract_id"] not in placed_ids]


def filter_by_flag(rows, flag):
    return [row for row in rows if row["tracker_flag"] == flag]


def initial_free_quota(quotas):
    return Counter({cell(row): row["quota_total"] for row in quotas})


def rank_offices_by_holder(contracts, quotas):
    """Rank offices, best first, for each holder (a party, or a contract with no party)."""
    cells_by_group = group_by(quotas, group_key)
    result = {}
    for holder, rows in group_by(contracts, unit).items():
        groups = set(map(group_key, rows))
        eligible_cells = [
            c for row in rows for c in cells_by_group.get(group_key(row), [])
        ]
        offices = [
            {
                "party_id": holder,
                "office_code": office,
                "party_groups": len(groups),
                "covered_groups": len(set(map(group_key, office_cells))),
                "covers_all": set(map(group_key, office_cells)) == groups,
                "weight": sum(c["quota_pct"] for c in office_cells),
            }
            for office, office_cells in group_by(eligible_cells, "office_code").items()
        ]
        offices.sort(
            key=lambda o: (not o["covers_all"], -o["weight"], o["office_code"])
        )
        result[holder] = [
            dict(o, office_rank=rank) for rank, o in enumerate(offices, 1)
        ]
    return result


def covering_offices(contracts, quotas):
    ranks = rank_offices_by_holder(contracts, quotas)
    return {
        holder: [o["office_code"] for o in ranks[holder] if o["covers_all"]]
        for holder in ranks
    }


def concentration(contracts, quotas, legacy, single_choice=False):
    offices = covering_offices(contracts, quotas)
    cells_by_group = group_by(quotas, group_key)
    offers = []
    for party, rows in group_by(contracts_with_party(contracts), "party_id").items():
        legacy_code, is_multi_contract = legacy.get(party), len(rows) > 1
        legacy_sub_rule = (
            "Concentracao com legado"
            if is_multi_contract
            else "Concentracao com legado ativo"
        )
        choices = sorted(
            (
                (0, office, legacy_sub_rule)
                if office == legacy_code
                else (rank, office, "Concentracao")
            )
            for rank, office in enumerate(offices[party], 1)
            if is_multi_contract or legacy_code is not None
        )
        if single_choice:
            choices = [
                (1, *choice[1:])
                for choice in choices[:1]
                if is_multi_contract or choice[0] == 0
            ]
        for row in rows:
            if not offices[party] and not single_choice:
                fallbacks = sorted(
                    (-c["quota_pct"], c["office_code"])
                    for c in cells_by_group.get(group_key(row), [])
                )
                choices = [
                    (999, fallbacks[0][1] if fallbacks else None, FALLBACK_SUB_RULE)
                ]
            offers += [
                dict(row, priority=p, office_code=o, sub_rule=s) for p, o, s in choices
            ]
    return offers


def evaluate_batch(offers, free_quota):
    """Admit or reject each offer in a batch, deducting admitted offers from ``free_quota``."""
    slots, decisions = Counter(), []
    for offer in sorted(offers, key=lambda o: (o["party_id"] or "", o["contract_id"])):
        slots[cell(offer)] += 1
        decisions.append(
            dict(offer, slot=slots[cell(offer)], free_quota=free_quota[cell(offer)])
        )
    rejected_holders = {
        unit(offer) for offer in decisions if offer["slot"] > offer["free_quota"]
    }
    for offer in decisions:
        offer["admitted"] = unit(offer) not in rejected_holders
        free_quota[cell(offer)] -= offer["admitted"]
    return decisions


def admitted(decisions):
    return [
        dict(offer, dest_code=offer["office_code"])
        for offer in decisions
        if offer["admitted"]
    ]


def evaluate_waves(offers, free_quota):
    """Evaluate offers in waves by priority, skipping holders admitted in an earlier wave."""
    decisions = []
    for _, wave_offers in sorted(group_by(offers, "priority").items()):
        admitted_holders = set(map(unit, admitted(decisions)))
        decisions += evaluate_batch(
            [offer for offer in wave_offers if unit(offer) not in admitted_holders],
            free_quota,
        )
    return decisions


def admit_in_waves(offers, free_quota):
    return admitted(evaluate_waves(offers, free_quota))


def anchor_offers(contracts, placed, office_col="dest_code"):
    parties = group_by(contracts_with_party(placed), "party_id")
    anchors = {
        party: most_common(row[office_col] for row in rows)
        for party, rows in parties.items()
    }
    anchored = (row for row in contracts if row["party_id"] in anchors)
    return [dict(row, office_code=anchors[row["party_id"]]) for row in anchored]


def loyalty_offers(contracts, quotas):
    active_cells = set(map(cell, quotas))
    offers = (
        dict(contract, office_code=contract["origin_code"]) for contract in contracts
    )
    return [offer for offer in offers if cell(offer) in active_cells]


def merit_offers(contracts, quotas):
    offices = covering_offices(contracts, quotas)
    return [
        dict(contract, office_code=office, priority=wave, wave=wave)
        for contract in contracts
        for wave, office in enumerate(offices[unit(contract)], 1)
    ]


def admit_by_merit(contracts, quotas, free_quota):
    return admit_in_waves(merit_offers(contracts, quotas), free_quota)


def run(
    contracts, legacy, eligibility, single_choice=False, refusals=None, **quota_rules
):
    quotas = apportion(eligibility, contracts, **quota_rules)
    offers = concentration(contracts, quotas, legacy, single_choice)
    office_names = {
        code: min(filter(None, (row["office_name"] for row in rows)), default=None)
        for code, rows in group_by(eligibility, "office_code").items()
    }
    free_quota = initial_free_quota(quotas)
    placed = []

    def record_stage(stage, decisions, final_rule, sub_rule=None):
        if refusals is not None:
            refusals.extend(
                dict(row, stage=stage) for row in decisions if not row["admitted"]
            )
        for row in admitted(decisions):
            rules = {"final_rule": final_rule, "sub_rule": sub_rule or row["sub_rule"]}
            labels = {
                "dest_name": office_names[row["dest_code"]],
                "algorithm_version": "1.0.0",
            }
            placed.append(dict(row, **rules, **labels, stage=stage))

    record_stage(
        1, evaluate_waves(filter_by_flag(offers, 1), free_quota), "Concentracao"
    )
    record_stage(
        2,
        evaluate_batch(anchor_offers(filter_by_flag(contracts, 0), placed), free_quota),
        "Concentracao",
        ANCHORED_SUB_RULE,
    )
    record_stage(
        3,
        evaluate_waves(exclude_placed(filter_by_flag(offers, 0), placed), free_quota),
        "Concentracao",
    )
    record_stage(
        4,
        evaluate_batch(
            loyalty_offers(exclude_placed(contracts, placed), quotas), free_quota
        ),
        "Fidelizacao",
        "Fidelizacao",
    )
    remaining_offers = merit_offers(exclude_placed(contracts, placed), quotas)
    record_stage(
        5, evaluate_waves(remaining_offers, free_quota), "Meritocracia", "Meritocracia"
    )
    return placed


def summary(quotas, placed, tolerance=Fraction(1, 10)):
    by_cell = group_by(placed, lambda row: cell(row, "dest_code"))
    result = []
    for row in quotas:
        allocated = by_cell.get(cell(row), [])
        target_pct = row["target_share"] * 100 if "target_share" in row else row["pct"]
        actual_pct = Fraction(100 * len(allocated), row["total_contracts"] or 1)
        deviation = round6(actual_pct - target_pct)
        result.append(
            dict(
                row,
                dest_code=row["office_code"],
                dest_name=allocated and allocated[0]["dest_name"],
            )
            | dict(
                allocated=len(allocated),
                target_pp=round6(target_pct),
                real_pp=round6(actual_pct),
            )
            | dict(deviation_pp=deviation, within_tolerance=abs(deviation) <= tolerance)
        )
    return result


def dispersed(placed):
    result = []
    for rows in group_by(contracts_with_party(placed), "party_id").values():
        counts_by_office = Counter(row["dest_code"] for row in rows)
        for row in rows if len(counts_by_office) > 1 else ():
            result.append(
                dict(
                    row,
                    party_total=len(rows),
                    party_in_office=counts_by_office[row["dest_code"]],
                )
            )
    return result


def find_unmapped_markets(contracts, office_rows):
    listed_markets = {tuple(map(trim, market(row))) for row in office_rows}
    return [
        dict(rows[0], contracts=len(rows))
        for key, rows in group_by(contracts, market).items()
        if None in key or key not in listed_markets
    ]


def with_outcome(contracts, placed, *columns):
    by_id = {row["contract_id"]: row for row in placed}
    return [
        contract
        | {name: by_id.get(contract["contract_id"], {}).get(name) for name in columns}
        for contract in contracts
    ]


class Waves(Cleaning):
    @cached_property
    def eligible_pairs(self):
        cells_by_group = group_by(self.cell_quotas, group_key)
        return [
            row | c
            for row in self.clean_contracts
            for c in cells_by_group.get(group_key(row), [])
        ]

    @cached_property
    def party_demand(self):
        result = []
        for rows in group_by(
            contracts_with_party(self.clean_contracts), "party_id"
        ).values():
            groups = group_by(rows, group_key)
            flag_counts = Counter(row["tracker_flag"] for row in rows)
            totals = {"party_contracts": len(rows), "party_groups": len(groups)}
            for (*_, flag), group_rows in groups.items():
                result.append(
                    dict(
                        group_rows[0],
                        **totals,
                        contracts=len(group_rows),
                        flag_contracts=flag_counts[flag],
                    )
                )
        return result

    @cached_property
    def rank_offices(self):
        ranks = rank_offices_by_holder(
            contracts_with_party(self.clean_contracts), self.cell_quotas
        )
        return [office for offices in ranks.values() for office in offices]

    @cached_property
    def concentration_best(self):
        return concentration(self.clean_contracts, self.cell_quotas, self.legacy, True)

    @cached_property
    def concentration_ranked(self):
        return concentration(self.clean_contracts, self.cell_quotas, self.legacy)

    @cached_property
    def not_concentrated_reasons(self):
        covered_parties = {
            row["party_id"] for row in self.rank_offices if row["covers_all"]
        }
        uncovered = (
            row
            for row in contracts_with_party(self.clean_contracts)
            if row["party_id"] not in covered_parties
        )
        return [dict(row, reason="sem_escritorio_valido") for row in uncovered]

    @cached_property
    def admit_batch(self):
        return evaluate_batch(
            self.concentration_best, initial_free_quota(self.cell_quotas)
        )

    @cached_property
    def concentration_waves(self):
        free_quota = initial_free_quota(self.cell_quotas)
        return [
            row
            for flag in (1, 0)
            for row in admit_in_waves(
                filter_by_flag(self.concentration_ranked, flag), free_quota
            )
        ]

    @cached_property
    def anchor_untracked(self):
        offers = anchor_offers(
            filter_by_flag(self.clean_contracts, 0),
            filter_by_flag(self.concentration_waves, 1),
        )
        return evaluate_batch(offers, initial_free_quota(self.cell_quotas))

    @cached_property
    def loyalty_contracts(self):
        return evaluate_batch(
            loyalty_offers(self.clean_contracts, self.cell_quotas),
            initial_free_quota(self.cell_quotas),
        )

    @cached_property
    def merit_waves(self):
        return admit_by_merit(
            self.clean_contracts, self.cell_quotas, initial_free_quota(self.cell_quotas)
        )

    @cached_property
    def assign_contracts(self):
        return run(self.clean_contracts, self.legacy, self.clean_eligibility)

    @cached_property
    def assign_from_folder(self):
        return run(self.clean_contracts, self.legacy, self.build_eligibility)

    @cached_property
    def assign_single_choice(self):
        return run(
            self.clean_contracts,
            self.legacy,
            self.clean_eligibility,
            single_choice=True,
        )

    @cached_property
    def assign_uploaded_sheets(self):
        sorted_rows = sorted(
            self.standardize_sheets, key=lambda row: nulls_last(*row.values())
        )
        contracts = [
            rows[0] for key, rows in group_by(sorted_rows, "contract_id").items() if key
        ]
        return run(contracts, self.legacy, self.clean_eligibility)

    @cached_property
    def assign_with_parameters(self):
        quotas = apportion(self.clean_eligibility, self.clean_contracts, quota_min=25)
        placed = run(
            self.clean_contracts, self.legacy, self.clean_eligibility, quota_min=25
        )
        return [
            dict(c, algorithm_version="1.1.0")
            for c in summary(quotas, placed, Fraction(1, 2))
        ]

    @cached_property
    def assign_resume(self):
        return [
            dict(row, attempt=1 + (row["stage"] > 3)) for row in self.assign_contracts
        ]

    @cached_property
    def placements(self):
        columns = ("dest_code", "dest_name", "final_rule", "sub_rule")
        return with_outcome(self.clean_contracts, self.assign_contracts, *columns)

    @cached_property
    def assignment_audit(self):
        rows = with_outcome(self.placements, self.not_concentrated_reasons, "reason")
        return [
            dict(row, not_concentrated_reason=row["reason"])
            | {
                "algorithm_version": (
                    "1.0.0" if row["reason"] or row["dest_code"] else None
                )
            }
            | {
                f"orig_{name}": value
                for name, value in row.items()
                if name not in CONTRACT
            }
            for row in rows
        ]

    @cached_property
    def assignment_summary(self):
        return [
            c
            for c in summary(self.cell_quotas, self.assign_contracts)
            if c["allocated"]
        ]

    @cached_property
    def pending_contracts(self):
        unplaced = exclude_placed(self.clean_contracts, self.assign_contracts)
        return [dict(row, reason="quota_atingida") for row in unplaced]

    @cached_property
    def unmapped_groups(self):
        return find_unmapped_markets(
            self.clean_contracts, self.tables["office_eligibility"]
        )

    @cached_property
    def dispersed_parties(self):
        return dispersed(self.assign_contracts)

    @cached_property
    def export_changes(self):
        return [
            r
            for r in self.assign_contracts
            if r["origin_code"] not in (None, r["dest_code"])
        ]

    @cached_property
    def capacity_ledger(self):
        quota_usage = Counter(
            (cell(row, "dest_code"), row["stage"]) for row in self.assign_contracts
        )
        result = []
        for row in self.cell_quotas:
            free_quota = row["quota_total"]
            for stage in range(1, 6):
                consumed = quota_usage[cell(row), stage]
                balance = dict(
                    free_before=free_quota,
                    consumed=consumed,
                    free_after=free_quota - consumed,
                )
                result.append(dict(row, **balance, stage=stage))
                free_quota -= consumed
        return result

    @cached_property
    def refused_offers(self):
        refusals = []
        active_cells = set(map(cell, self.cell_quotas))
        placed = run(
            self.clean_contracts, self.legacy, self.clean_eligibility, refusals=refusals
        )
        for row in refusals:
            causes = {
                "no_cell": cell(row) not in active_cells,
                "cell_full": row["free_quota"] == 0,
                "beyond_quota": row["slot"] > row["free_quota"],
                "party_refused": True,
            }
            row.update(
                wave=row.get("priority", 0), cause=next(filter(causes.get, causes))
            )
        return with_outcome(refusals, placed, "dest_code")

    @cached_property
    def coverage_gaps(self):
        active_cells = set(map(cell, self.cell_quotas))
        listed_cells = set(map(cell, self.clean_eligibility))
        party_sizes = {}
        for rows in group_by(self.not_concentrated_reasons, "party_id").values():
            for office in {key[-1] for key in active_cells}:
                required_cells = {(*group_key(row), office) for row in rows}
                gap, *other_gaps = required_cells - active_cells
                if required_cells & active_cells and not other_gaps and None not in gap:
                    party_sizes.setdefault(gap, []).append(len(rows))
        ranked_gaps = sorted(
            party_sizes,
            key=lambda gap: (-len(party_sizes[gap]), -sum(party_sizes[gap]), gap),
        )
        return [
            dict(
                zip(("portfolio", "region", "tracker_flag", "office_code"), gap),
                gap_rank=rank,
            )
            | dict(
                listed=gap in listed_cells,
                parties=len(party_sizes[gap]),
                contracts=sum(party_sizes[gap]),
            )
            for rank, gap in enumerate(ranked_gaps, 1)
        ]
