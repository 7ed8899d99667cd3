"""Reference implementation of the change feed queries, processing one event at a time."""

from collections import Counter
from datetime import timedelta
from fractions import Fraction
from functools import cached_property
from operator import itemgetter

from tests.bruteforce.cleaning import (
    apportion,
    cell,
    distinct,
    group_key,
    group_by,
    most_common,
    normalize,
    round6,
    trim,
)
from tests.bruteforce.followups import count_by_cell
from tests.bruteforce.stepwise import Stepwise, assign_first_fit
from tests.bruteforce.waves import (
    admitted,
    evaluate_batch,
    anchor_offers,
    initial_free_quota,
    admit_by_merit,
    contracts_with_party,
    run,
    with_outcome,
    exclude_placed,
)


def apply_events(contracts, events):
    book = {row["contract_id"]: dict(row, last_event_id=None) for row in contracts}
    for event in sorted(events, key=itemgetter("changed_at", "event_id")):
        book[event["contract_id"]] = dict(event, last_event_id=event["event_id"])
        if event["change_kind"] == "close":
            del book[event["contract_id"]]
    return list(book.values())


class Feed(Stepwise):
    @cached_property
    def stream_feed_intake(self):
        events = (
            dict(normalize(raw), change_kind=trim(raw["change_kind"]))
            for raw in distinct(self.tables["contract_feed"])
        )
        valid_kinds = ("open", "update", "close")
        return [
            e for e in events if e["contract_id"] and e["change_kind"] in valid_kinds
        ]

    def _first_opens(self, time_column):
        open_events = (e for e in self.stream_feed_intake if e["change_kind"] == "open")
        by_contract = group_by(
            sorted(open_events, key=itemgetter(time_column, "event_id")), "contract_id"
        )
        return [events[0] for events in by_contract.values()]

    @cached_property
    def stream_book_upsert(self):
        return apply_events(self.clean_contracts, self.stream_feed_intake)

    @cached_property
    def stream_latest_legacy(self):
        return self.latest_legacy

    @cached_property
    def stream_daily_arrivals(self):
        daily_events = group_by(
            self.stream_feed_intake, lambda e: (e["changed_at"].date(), group_key(e))
        )
        result = []
        for (day, _), events in daily_events.items():
            kind_counts = Counter(event["change_kind"] for event in events)
            opened_cents = sum(
                e["balance_cents"] or 0 for e in events if e["change_kind"] == "open"
            )
            late_count = sum(
                e["received_at"] - e["changed_at"] > timedelta(hours=24) for e in events
            )
            result.append(
                dict(
                    events[0],
                    change_day=day,
                    opened_cents=opened_cents,
                    late_events=late_count,
                )
                | dict(
                    opened=kind_counts["open"],
                    updated=kind_counts["update"],
                    closed=kind_counts["close"],
                )
            )
        return result

    @cached_property
    def stream_live_quotas(self):
        holdings = count_by_cell(self.stream_book_upsert, "origin_code")
        return [
            dict(
                row,
                held=holdings[cell(row)],
                headroom=row["quota_total"] - holdings[cell(row)],
            )
            for row in apportion(self.clean_eligibility, self.stream_book_upsert)
        ]

    @cached_property
    def stream_split_parties(self):
        assigned = [
            row
            for row in contracts_with_party(self.stream_book_upsert)
            if row["origin_code"]
        ]
        result = []
        for party_id, rows in group_by(assigned, "party_id").items():
            codes = [row["origin_code"] for row in rows]
            main_code = most_common(codes)
            if len(set(codes)) > 1:
                result.append(
                    dict(
                        party_id=party_id, offices=len(set(codes)), contracts=len(codes)
                    )
                    | dict(
                        main_code=main_code,
                        stray_contracts=len(codes) - codes.count(main_code),
                    )
                )
        return result

    @cached_property
    def stream_unserved_alerts(self):
        active_groups = set(map(group_key, self.cell_quotas))
        active_cells = set(map(cell, self.cell_quotas))
        alerts = []
        for event in self.stream_feed_intake:
            if event["change_kind"] == "close":
                continue
            if group_key(event) not in active_groups:
                alerts.append(dict(event, alert="no_active_office"))
            elif (
                event["origin_code"] and cell(event, "origin_code") not in active_cells
            ):
                alerts.append(dict(event, alert="office_ineligible"))
        return alerts

    @cached_property
    def stream_merit_fill(self):
        free_quota = initial_free_quota(self.quotas_by_score) - count_by_cell(
            self.clean_contracts, "operating_code"
        )
        arrivals = exclude_placed(
            self._first_opens("received_at"), self.clean_contracts
        )
        return assign_first_fit(arrivals, self.rescale_shares, free_quota)

    @cached_property
    def assign_increment(self):
        quotas = self.stream_live_quotas
        assigned = [row for row in self.stream_book_upsert if row["origin_code"]]
        unassigned = exclude_placed(self.stream_book_upsert, assigned)
        free_quota = initial_free_quota(quotas) - count_by_cell(assigned, "origin_code")
        anchor_placements = admitted(
            evaluate_batch(
                anchor_offers(unassigned, assigned, "origin_code"), free_quota
            )
        )
        merit_placements = admit_by_merit(
            exclude_placed(unassigned, anchor_placements), quotas, free_quota
        )
        placements = [dict(row, final_rule="Concentracao") for row in anchor_placements]
        placements += [dict(row, final_rule="Meritocracia") for row in merit_placements]
        return with_outcome(unassigned, placements, "dest_code", "final_rule")

    @cached_property
    def monthly_cycles(self):
        first_opens = self._first_opens("changed_at")
        by_month = group_by(
            first_opens, lambda e: e["changed_at"].date().replace(day=1)
        )
        legacy, result = dict(self.legacy), []
        for month, contracts in sorted(by_month.items()):
            placements = run(contracts, legacy, self.clean_eligibility)
            legacy |= {
                row["party_id"]: row["office_code"]
                for row in anchor_offers(placements, placements)
            }
            rows = with_outcome(
                contracts, placements, "dest_code", "final_rule", "sub_rule"
            )
            result += [dict(row, cycle_month=month) for row in rows]
        return result

    @cached_property
    def daily_share_drift(self):
        result = []
        for day in {event["changed_at"].date() for event in self.stream_feed_intake}:
            events_to_date = [
                e for e in self.stream_feed_intake if e["changed_at"].date() <= day
            ]
            book = apply_events(self.clean_contracts, events_to_date)
            totals = Counter(map(group_key, book))
            holdings = count_by_cell(book, "origin_code")
            for row in self.cell_quotas:
                counts = dict(
                    total_contracts=totals[group_key(row)], held=holdings[cell(row)]
                )
                share = Fraction(counts["held"], counts["total_contracts"] or 1)
                deviation_pp = round6(100 * (share - row["target_share"]))
                drift = dict(
                    deviation_pp=deviation_pp,
                    within_tolerance=abs(deviation_pp) <= Fraction(1, 10),
                )
                result.append(dict(row, book_day=day) | counts | drift)
        return result

    @cached_property
    def reconcile_runs(self):
        book = apply_events(self.merge_into_book, self.stream_feed_intake)
        legacy = {row["party_id"]: row["legacy_code"] for row in self.legacy_upsert}
        first_run_codes = {
            row["contract_id"]: row["dest_code"] for row in self.assign_contracts
        }
        second_run = run(book, legacy, self.clean_eligibility)
        closed = exclude_placed(self.clean_contracts, book)
        rows = with_outcome(book + closed, second_run, "dest_code", "final_rule")
        for index, row in enumerate(rows):
            first_code = first_run_codes.get(row["contract_id"])
            second_code = row["dest_code"]
            outcomes = {
                "closed": index >= len(book),
                "pending": first_code is None and second_code is None,
                "placed": first_code is None,
                "released": second_code is None,
                "kept": first_code == second_code,
                "moved": True,
            }
            row.update(
                first_code=first_code, outcome=next(filter(outcomes.get, outcomes))
            )
        return rows
