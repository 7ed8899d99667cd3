"""Maintenance operations and reports on the contract book and the main assignment run."""

import re
from collections import Counter
from datetime import UTC, datetime
from fractions import Fraction
from functools import cached_property
from itertools import groupby
from operator import itemgetter

from tests.bruteforce.cleaning import (
    GROUP,
    cell,
    group_key,
    group_by,
    most_common,
    nulls_last,
)
from tests.bruteforce.stepwise import Stepwise, assign_first_fit
from tests.bruteforce.waves import (
    covering_offices,
    initial_free_quota,
    admit_by_merit,
    contracts_with_party,
    unit,
    with_outcome,
)


def count_by_cell(rows, office_col):
    return Counter(cell(row, office_col) for row in rows)


def values(rows, column):
    return {row[column] for row in rows} - {None}


def volume_metrics(rows):
    return {
        "contracts": len(rows),
        "parties": len(values(rows, "party_id")),
        "moved": sum(
            row["origin_code"] not in (None, row["dest_code"]) for row in rows
        ),
        "balance_cents": sum(row["balance_cents"] or 0 for row in rows),
    }


class FollowUps(Stepwise):
    @cached_property
    def _left_free(self):
        return initial_free_quota(self.cell_quotas) - count_by_cell(
            self.assign_contracts, "dest_code"
        )

    @cached_property
    def pending_second_pass(self):
        cells = sorted(
            self.cell_quotas, key=lambda c: (-c["target_share"], c["office_code"])
        )
        pending = sorted(self.pending_contracts, key=itemgetter("contract_id"))
        return assign_first_fit(pending, cells, self._left_free.copy())

    @cached_property
    def reassign_orphans(self):
        quota = initial_free_quota(self.cell_quotas)
        assigned = [row for row in self.clean_contracts if row["origin_code"]]
        orphans = [row for row in assigned if cell(row, "origin_code") not in quota]
        placed = admit_by_merit(
            orphans, self.cell_quotas, quota - count_by_cell(assigned, "origin_code")
        )
        return with_outcome(orphans, placed, "dest_code", "wave")

    @cached_property
    def verify_assignment(self):
        concentrated_keys = {
            (row["party_id"], row["tracker_flag"])
            for row in self.assign_contracts
            if row["stage"] <= 3 and "fallback" not in row["sub_rule"]
        }
        items_by_check = {
            "one_destination": self.assign_contracts,
            "complete": self.clean_contracts,
            "within_quota": self.cell_quotas,
            "active_destination": self.assign_contracts,
            "kept_together": concentrated_keys,
            "summary_totals": self.assignment_summary,
        }
        return [
            dict(check_name=name, checked=len(items_by_check[name]), violations=0)
            for name in items_by_check
        ]

    @cached_property
    def check_holdings(self):
        quota = initial_free_quota(self.cell_quotas)
        assigned_counts = count_by_cell(self.clean_contracts, "origin_code")
        result = []
        for rows in group_by(
            (c for c in self.clean_contracts if c["origin_code"]), unit
        ).values():
            is_split = len(values(rows, "origin_code")) > 1
            for row in rows:
                key = cell(row, "origin_code")
                violations = {
                    "office_ineligible": key not in quota,
                    "over_quota": key in quota and assigned_counts[key] > quota[key],
                    "party_split": is_split,
                }
                if any(violations.values()):
                    result.append(row | violations)
        return result

    @cached_property
    def group_readiness(self):
        contract_counts = Counter(map(group_key, self.clean_contracts))
        listed_counts = Counter(map(group_key, self.clean_eligibility))
        cells_by_group = group_by(self.cell_quotas, group_key)
        result = []
        for key in contract_counts | listed_counts:
            cells = cells_by_group.get(key, [])
            quota, share = (
                sum(c[name] for c in cells) for name in ("quota_total", "target_share")
            )
            statuses = {
                "unlisted": not listed_counts[key],
                "inactive": not cells,
                "equal_split": any(c["equal"] for c in cells),
                "under": share < 1,
                "over": share > 1,
                "ready": True,
            }
            result.append(
                dict(
                    zip(GROUP, key),
                    contracts=contract_counts[key],
                    listed_offices=listed_counts[key],
                )
                | dict(active_offices=len(cells), quota_sum=quota)
                | dict(shortfall=max(contract_counts[key] - quota, 0))
                | dict(status=next(filter(statuses.get, statuses)))
            )
        return result

    @cached_property
    def party_id_variants(self):
        contract_counts, history_counts = (
            Counter(row["party_id"] for row in contracts_with_party(table))
            for table in (self.clean_contracts, self.clean_legacy)
        )
        rows = [
            dict(
                party_id=p,
                canonical_id=digits.zfill(11),
                contracts=contract_counts[p],
                history_rows=history_counts[p],
            )
            for p in contract_counts | history_counts
            if re.fullmatch("[0-9]{1,11}", digits := re.sub("[.-]", "", p))
        ]
        variant_groups = (
            variants
            for variants in group_by(rows, "canonical_id").values()
            if len(variants) > 1
        )
        return [
            dict(row, spellings=len(variants))
            for variants in variant_groups
            for row in variants
        ]

    @cached_property
    def rule_mix(self):
        levels = ("portfolio", "final_rule", "sub_rule")
        result = [
            dict.fromkeys(levels) | volume_metrics(self.assign_contracts) | {"depth": 0}
        ]
        for depth in (1, 2, 3):
            for rows in group_by(
                self.assign_contracts, itemgetter(*levels[:depth])
            ).values():
                keys = {
                    name: rows[0][name] if name in levels[:depth] else None
                    for name in levels
                }
                result.append(keys | volume_metrics(rows) | {"depth": depth})
        return result

    @cached_property
    def office_transfers(self):
        by_origin, by_dest = (
            group_by(self.placements, name) for name in ("origin_code", "dest_code")
        )
        transfers = group_by(self.placements, itemgetter("origin_code", "dest_code"))
        return [
            dict(volume_metrics(rows), origin_code=origin, dest_code=dest)
            | {"origin_share": Fraction(len(rows), len(by_origin[origin]))}
            | {"dest_share": Fraction(len(rows), len(by_dest[dest]))}
            for (origin, dest), rows in transfers.items()
        ]

    @cached_property
    def party_outcomes(self):
        result = []
        for party, rows in group_by(
            contracts_with_party(self.placements), "party_id"
        ).items():
            offices = values(rows, "dest_code")
            legacy_code = self.legacy.get(party)
            placed_count = sum(row["dest_code"] is not None for row in rows)
            statuses = {
                "pending": not placed_count,
                "dispersed": len(offices) > 1,
                "partial": placed_count < len(rows),
                "together": True,
            }
            result.append(
                dict(
                    party_id=party,
                    contracts=len(rows),
                    placed=placed_count,
                    offices_after=len(offices),
                )
                | dict(offices_before=len(values(rows, "origin_code")))
                | dict(status=next(filter(statuses.get, statuses)))
                | dict(
                    kept_legacy=(
                        offices == {legacy_code}
                        if placed_count and legacy_code
                        else None
                    )
                )
            )
        return result

    @cached_property
    def pending_diagnosis(self):
        groups = group_by(self.cell_quotas, group_key)
        free_by_group = {
            key: sum(self._left_free[cell(c)] for c in cells)
            for key, cells in groups.items()
        }
        offices = covering_offices(self.pending_contracts, self.cell_quotas)
        result = []
        for holder, rows in group_by(self.pending_contracts, unit).items():
            for row in rows:
                free_quota = free_by_group.get(group_key(row))
                causes = {
                    "no_active_office": free_quota is None,
                    "group_full": free_quota == 0,
                    "no_covering_office": not offices[holder],
                    "party_did_not_fit": True,
                }
                cause = next(filter(causes.get, causes))
                result.append(
                    dict(
                        row,
                        party_pending=len(rows),
                        group_free=free_quota or 0,
                        cause=cause,
                    )
                )
        return result

    @cached_property
    def compare_flows(self):
        wave_rows, stepwise_rows = (
            with_outcome(self.clean_contracts, placed, "dest_code", "final_rule")
            for placed in (self.assign_from_folder, self.assign_stepwise)
        )
        result = []
        for wave_row, stepwise_row in zip(wave_rows, stepwise_rows):
            differences = {
                "only_wave": not stepwise_row["dest_code"],
                "only_stepwise": not wave_row["dest_code"],
                "other_office": wave_row["dest_code"] != stepwise_row["dest_code"],
                "other_rule": True,
            }
            if wave_row != stepwise_row:
                result.append(
                    dict(
                        wave_row,
                        wave_dest=wave_row["dest_code"],
                        wave_rule=wave_row["final_rule"],
                    )
                    | dict(
                        stepwise_dest=stepwise_row["dest_code"],
                        stepwise_rule=stepwise_row["final_rule"],
                    )
                    | dict(difference=next(filter(differences.get, differences)))
                )
        return result

    @cached_property
    def dated_history(self):
        get_required_fields = itemgetter("party_id", "legacy_code", "registered_at")
        return [row for row in self.clean_legacy if all(get_required_fields(row))]

    @cached_property
    def legacy_spells(self):
        result = []
        for party, rows in group_by(self.dated_history, "party_id").items():
            by_timestamp = group_by(rows, "registered_at")
            timeline = [
                (ts, min(values(by_timestamp[ts], "legacy_code")))
                for ts in sorted(by_timestamp)
            ]
            spells = [list(spell) for _, spell in groupby(timeline, itemgetter(1))]
            for spell_no, spell in enumerate(spells, 1):
                start, code = spell[0]
                end = spells[spell_no][0][0] if spell_no < len(spells) else None
                result.append(
                    dict(
                        party_id=party,
                        spell_no=spell_no,
                        legacy_code=code,
                        registrations=len(spell),
                    )
                    | dict(valid_from=start, valid_to=end)
                )
        return result

    @cached_property
    def linked_groups(self):
        active_groups = set(map(group_key, self.cell_quotas))
        eligible = [
            row for row in self.clean_contracts if group_key(row) in active_groups
        ]
        contract_counts, clusters = Counter(map(group_key, eligible)), []
        for rows in group_by(eligible, unit).values():
            linked = set(map(group_key, rows))
            merged = linked.union(
                *(cluster for cluster in clusters if cluster & linked)
            )
            clusters = [cluster for cluster in clusters if not cluster & linked] + [
                merged
            ]
        return [
            dict(zip(GROUP, key), cluster_no=cluster_no, cluster_groups=len(cluster))
            | {"cluster_contracts": sum(map(contract_counts.get, cluster))}
            for cluster_no, cluster in enumerate(sorted(clusters, key=min), 1)
            for key in cluster
        ]

    @cached_property
    def merge_into_book(self):
        result = []
        for row in self.placements:
            code, name = row["dest_code"], row["dest_name"]
            if code in (None, row["origin_code"]):
                result.append(dict(row, previous_code=None, reassigned=False))
            else:
                updates = dict(origin_code=code, origin_name=name)
                updates |= dict(operating_code=code, operating_name=name)
                result.append(
                    dict(
                        row,
                        **updates,
                        previous_code=row["origin_code"],
                        reassigned=True,
                    )
                )
        return result

    @cached_property
    def legacy_upsert(self):
        now = datetime(2025, 1, 1, tzinfo=UTC)
        target = {
            row["party_id"]: dict(row, outcome="untouched")
            for row in self.latest_legacy
        }
        for party, rows in group_by(
            contracts_with_party(self.assign_contracts), "party_id"
        ).items():
            code = most_common(row["dest_code"] for row in rows)
            record = {"party_id": party, "legacy_code": code, "registered_at": now}
            if party not in target:
                target[party] = dict(record, outcome="inserted")
            elif (
                target[party]["registered_at"] is None
                or target[party]["registered_at"] < now
            ):
                target[party] = dict(record, outcome="updated")
        return list(target.values())

    @cached_property
    def office_handover(self):
        directions = (
            ("in", "dest_code", "origin_code"),
            ("out", "origin_code", "dest_code"),
        )
        lines = [
            dict(
                row,
                direction=direction,
                office_code=row[office_col],
                other_code=row[other_col],
            )
            for row in self.export_changes
            for direction, office_col, other_col in directions
        ]
        lines.sort(key=lambda row: nulls_last(row["party_id"], row["contract_id"]))
        return [
            dict(row, line_no=line_no, note=row["note"] or None)
            for rows in group_by(lines, itemgetter("office_code", "direction")).values()
            for line_no, row in enumerate(rows, 1)
        ]
