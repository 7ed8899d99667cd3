"""Brute-force reference for stepwise assignment, processing parties and contracts sequentially."""

from collections import Counter
from functools import cached_property
from operator import itemgetter
from statistics import mean

from tests.bruteforce.cleaning import (
    cell,
    group_key,
    group_by,
    market,
    nulls_last,
    round6,
)
from tests.bruteforce.waves import (
    ANCHORED_SUB_RULE,
    Waves,
    admitted,
    dispersed,
    anchor_offers,
    initial_free_quota,
    filter_by_flag,
    contracts_with_party,
    summary,
    find_unmapped_markets,
    with_outcome,
    exclude_placed,
)

party_and_flag = itemgetter("party_id", "tracker_flag")


def take(contracts, offices, free_quota):
    """Consume quota at the first office that fits all the contracts. Return that office, or None."""
    demand = Counter(map(group_key, contracts))
    for office in offices:
        if all(free_quota[(*key, office)] >= count for key, count in demand.items()):
            free_quota.subtract(
                {(*key, office): count for key, count in demand.items()}
            )
            return office
    return None


def assign_first_fit(contracts, cells, free_quota):
    """Assign each contract, in input order, to the first cell in its group with free quota."""
    offices = {
        key: [c["office_code"] for c in group_cells]
        for key, group_cells in group_by(cells, group_key).items()
    }
    return [
        dict(c, dest_code=take([c], offices.get(group_key(c), []), free_quota))
        for c in contracts
    ]


class Stepwise(Waves):
    @cached_property
    def served(self):
        groups = set(map(group_key, self.rescale_shares))
        return [row for row in self.clean_contracts if group_key(row) in groups]

    @cached_property
    def _by_merit(self):
        groups = group_by(self.rescale_shares, group_key)
        return {key: [c["office_code"] for c in cells] for key, cells in groups.items()}

    @cached_property
    def _means(self):
        offices = group_by(
            self.rescale_shares, itemgetter("tracker_flag", "office_code")
        )
        return {
            key: {
                f"mean_{name}": round6(mean(c[name] for c in cells))
                for name in ("score", "pct")
            }
            for key, cells in offices.items()
        }

    def _common(self, rows):
        common_offices = set.intersection(
            *(set(self._by_merit[key]) for key in set(map(group_key, rows)))
        )
        means = {
            office: self._means[rows[0]["tracker_flag"], office]
            for office in common_offices
        }
        return sorted(
            common_offices,
            key=lambda o: (-means[o]["mean_score"], -means[o]["mean_pct"], o),
        )

    def _concentrate(self, contracts, free_quota):
        result = []
        for (party, _), rows in sorted(
            group_by(contracts_with_party(contracts), party_and_flag).items()
        ):
            if len(rows) < 2:
                continue
            legacy_code = self.legacy.get(party)
            if office := take(
                rows,
                sorted(self._common(rows), key=lambda o: o != legacy_code),
                free_quota,
            ):
                rule = (
                    "Concentracao com legado"
                    if office == legacy_code
                    else "Concentracao intersecao"
                )
                rules = {"sub_rule": rule, "source_rule": "concentracao_total"}
                result += [dict(row, **rules, dest_code=office) for row in rows]
                continue
            rules = {
                "sub_rule": "Concentracao fallback com quota",
                "source_rule": "sem_intersecao_com_capacidade",
            }
            for key, group_rows in group_by(rows, group_key).items():
                if office := take(group_rows, self._by_merit[key], free_quota):
                    result += [
                        dict(row, **rules, dest_code=office) for row in group_rows
                    ]
        return result

    def _blocks(self, contracts, free_quota):
        result = []
        for key, rows in group_by(
            contracts, lambda row: cell(row, "operating_code")
        ).items():
            if key[-1] in self._by_merit[key[:-1]]:
                block_fields = {
                    "office_code": key[-1],
                    "block_size": len(rows),
                    "free_quota": free_quota[key],
                }
                is_admitted = take(rows, [key[-1]], free_quota) is not None
                result += [
                    dict(row, **block_fields, admitted=is_admitted) for row in rows
                ]
        return result

    def _fill(self, contracts, free_quota):
        assignments = assign_first_fit(
            sorted(contracts, key=itemgetter("contract_id")),
            self.rescale_shares,
            free_quota,
        )
        return [row for row in assignments if row["dest_code"]]

    def _three_layers(self, contracts, free_quota):
        placed = [
            dict(c, final_rule="Concentracao")
            for c in self._concentrate(contracts, free_quota)
        ]
        rules = dict(
            final_rule="Fidelizacao",
            sub_rule="Fidelizacao",
            source_rule="origem_atuante",
        )
        placed += [
            row | rules
            for row in admitted(
                self._blocks(exclude_placed(contracts, placed), free_quota)
            )
        ]
        rules = dict(
            final_rule="Meritocracia",
            sub_rule="Meritocracia",
            source_rule="ranking_percentual",
        )
        return placed + [
            row | rules
            for row in self._fill(exclude_placed(contracts, placed), free_quota)
        ]

    @cached_property
    def _tracked(self):
        return self._three_layers(
            filter_by_flag(self.served, 1), initial_free_quota(self.quotas_by_score)
        )

    def _anchor(self, free_quota):
        offers = anchor_offers(filter_by_flag(self.served, 0), self._tracked)
        result = []
        for _, rows in sorted(group_by(offers, "party_id").items()):
            is_admitted = take(rows, [rows[0]["office_code"]], free_quota) is not None
            result += [dict(row, admitted=is_admitted) for row in rows]
        return result

    @cached_property
    def rank_offices_by_score(self):
        return [
            dict(
                rows[0],
                **self._means[flag, office],
                office_code=office,
                office_rank=rank,
            )
            for (_, flag), rows in group_by(
                contracts_with_party(self.served), party_and_flag
            ).items()
            for rank, office in enumerate(self._common(rows), 1)
        ]

    @cached_property
    def greedy_concentration(self):
        return self._concentrate(self.served, initial_free_quota(self.quotas_by_score))

    @cached_property
    def loyalty_blocks(self):
        return self._blocks(self.served, initial_free_quota(self.quotas_by_score))

    @cached_property
    def merit_fill(self):
        ranks = {cell(row): row["merit_rank"] for row in self.rescale_shares}
        placed = self._fill(self.served, initial_free_quota(self.quotas_by_score))
        return [dict(row, merit_rank=ranks[cell(row, "dest_code")]) for row in placed]

    @cached_property
    def greedy_anchor(self):
        return self._anchor(initial_free_quota(self.quotas_by_score))

    @cached_property
    def assign_stepwise(self):
        free_quota = initial_free_quota(self.quotas_by_score)
        rules = {
            "final_rule": "Concentracao",
            "sub_rule": ANCHORED_SUB_RULE,
            "source_rule": "ancora_flag1",
        }
        anchored = [row | rules for row in admitted(self._anchor(free_quota))]
        unanchored = self._three_layers(
            exclude_placed(filter_by_flag(self.served, 0), anchored), free_quota
        )
        shares = sorted(self.clean_shares, key=itemgetter("tracker_flag"))
        office_names = {
            (market(row), row["office_code"]): row["office_name"] for row in shares
        }
        return [
            dict(row, dest_name=office_names[market(row), row["dest_code"]])
            | {"algorithm_version": "mvp1_plus_ancora_v2"}
            for row in self._tracked + anchored + unanchored
        ]

    @cached_property
    def stepwise_audit(self):
        columns = "dest_code dest_name final_rule sub_rule source_rule algorithm_version".split()
        return [
            dict(
                row,
                pending_reason=(
                    None if row["dest_code"] else "Sem capacidade/mapeamento"
                ),
            )
            for row in with_outcome(
                self.clean_contracts, self.assign_stepwise, *columns
            )
        ]

    @cached_property
    def stepwise_summary(self):
        return summary(self.quotas_by_score, self.assign_stepwise)

    @cached_property
    def stepwise_export(self):
        rows = [
            row
            for row in self.assign_stepwise
            if row["operating_code"] != row["dest_code"]
        ]
        rows.sort(
            key=lambda r: nulls_last(
                *group_key(r), r["party_id"], r["dest_code"], r["contract_id"]
            )
        )
        return [dict(row, line_no=line_no) for line_no, row in enumerate(rows, 1)]

    @cached_property
    def stepwise_dispersed(self):
        return dispersed(self.assign_stepwise)

    @cached_property
    def stepwise_unmapped(self):
        return find_unmapped_markets(self.clean_contracts, self.clean_shares)
