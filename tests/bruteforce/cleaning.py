"""Reference implementation of input cleaning and quota apportionment."""

import math
import re
import unicodedata
from collections import Counter, defaultdict
from datetime import UTC, datetime
from fractions import Fraction
from functools import cached_property
from operator import itemgetter

GROUP = ("portfolio", "region", "tracker_flag")
CONTRACT = ("contract_id", "party_id", *GROUP)
CORE = (*CONTRACT, "origin_code", "origin_name", "operating_code", "operating_name")

# Accepted header slugs for each core column, in priority order.
SLUGS = {
    "contract_id": (
        "numero_de_contrato numero_do_contrato numero_contrato numero_de_casos numero_do_caso"
    ),
    "party_id": "cpf",
    "portfolio": "carteira",
    "region": "regiao",
    "tracker_flag": "flag_rastreador flag flagrastreador",
    "origin_code": "escritorio_origem_cod cod_escritorio_origem",
    "origin_name": "escritorio_origem escritorio_origem_nome",
    "operating_code": "cod_escritorio codigo_escritorio",
    "operating_name": "escritorio nome_escritorio",
}

market = itemgetter("portfolio", "region")
group_key = itemgetter(*GROUP)


def cell(row, office="office_code"):
    return (*group_key(row), row[office])


def pick(row, names):
    return {name: row[name] for name in names}


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[row[key] if isinstance(key, str) else key(row)].append(row)
    return dict(groups)


def distinct(rows):
    return list({repr(row): row for row in rows}.values())


def nulls_last(*values):
    return tuple((value is None, value) for value in values)


def most_common(codes):
    counts = Counter(codes)
    return min(counts, key=lambda code: (-counts[code], code))


def round6(value):
    rounded = Fraction(math.floor(abs(Fraction(value)) * 10**6 + Fraction(1, 2)), 10**6)
    return rounded if value >= 0 else -rounded


def trim(text):
    return None if text is None else text.strip(" ") or None


def to_fraction_or_zero(number):
    return (
        Fraction(repr(number))
        if number is not None and math.isfinite(number)
        else Fraction(0)
    )


def is_active(text):
    return text in (None, "Sim", "SIM") or text.lower() in (
        "1",
        "t",
        "true",
        "y",
        "yes",
    )


def read_percent(text):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+([.,][0-9]+)?", text):
        return None
    return round6(Fraction(text.replace(",", ".")))


def read_time(text):
    if text is None or not re.fullmatch(
        r"\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?", text, re.ASCII
    ):
        return None
    try:
        return datetime(*map(int, re.findall(r"\d+", text)), tzinfo=UTC)
    except ValueError:
        return None


def normalize(raw):
    row = raw | {name: trim(raw[name]) for name in CORE}
    row["tracker_flag"] = int(
        row["tracker_flag"] in ("1", "true", "True", "Y", "Sim", "SIM")
    )
    row["origin_code"] = row["origin_code"] or row["operating_code"]
    row["origin_name"] = row["origin_name"] or row["operating_name"]
    return row


def office_rows(rows):
    trimmed = (
        {k: trim(v) if isinstance(v, str) else v for k, v in row.items()}
        for row in rows
    )
    return [row for row in trimmed if all((row["office_code"], *market(row)))]


def apportion(eligibility, contracts, quota_min=0, within_share=False):
    totals = Counter(map(group_key, contracts))
    result = []
    for key, rows in group_by(
        (row for row in eligibility if row["is_active"]), group_key
    ).items():
        total = totals[key]
        shares = [
            row["quota_pct"] / (100 if row["quota_pct"] > 1 else 1) for row in rows
        ]
        use_equal_shares = sum(shares) <= 0
        if use_equal_shares:
            shares = [Fraction(1, len(rows))] * len(rows)
        budget = (
            math.floor(sum(shares) * total + Fraction(1, 2)) if within_share else total
        )
        by_remainder = sorted(
            zip(shares, rows),
            key=lambda x: (-(x[0] * total % 1), -x[0], x[1]["office_code"]),
        )
        quotas = [math.floor(share * total) for share, _ in by_remainder]
        residual = budget - sum(quotas)
        for i in range(min(abs(residual), len(quotas))):
            if residual > 0:
                quotas[i] += 1
            else:
                quotas[-1 - i] -= 1
        for (share, row), quota in zip(by_remainder, quotas):
            group_stats = {
                "total_contracts": total,
                "group_budget": budget,
                "offices": len(rows),
            }
            quota = max(quota, quota_min) if share > 0 else 0
            result.append(
                dict(
                    row,
                    **group_stats,
                    target_share=share,
                    quota_total=quota,
                    equal=use_equal_shares,
                )
            )
    return result


class Cleaning:
    def __init__(self, tables):
        self.tables = tables

    @cached_property
    def _contract_rows(self):
        rows = map(normalize, self.tables["contract_base"])
        return group_by(
            sorted(rows, key=lambda row: nulls_last(*row.values())), "contract_id"
        )

    @cached_property
    def clean_contracts(self):
        return [rows[0] for key, rows in self._contract_rows.items() if key is not None]

    @cached_property
    def rejected_contracts(self):
        rejected = [
            dict(row, reason="missing_id") for row in self._contract_rows.get(None, [])
        ]
        for clean_row in self.clean_contracts:
            for row in self._contract_rows[clean_row["contract_id"]][1:]:
                rejected.append(
                    dict(
                        row,
                        reason=(
                            "repeated_row" if row == clean_row else "conflicting_row"
                        ),
                    )
                )
        return rejected

    @cached_property
    def clean_legacy(self):
        return [
            {k: trim(v) if isinstance(v, str) else v for k, v in row.items()}
            | {"registered_at": read_time(trim(row["registered_at"]))}
            for row in self.tables["legacy_history"]
        ]

    @cached_property
    def latest_legacy(self):
        result = []
        for party_id, rows in group_by(self.clean_legacy, "party_id").items():
            latest_time = max(
                filter(None, (row["registered_at"] for row in rows)), default=None
            )
            candidates = [row for row in rows if row["registered_at"] == latest_time]
            latest_row = min(candidates, key=lambda row: nulls_last(row["legacy_code"]))
            if party_id is not None:
                result.append(dict(latest_row, history_rows=len(rows)))
        return result

    @cached_property
    def legacy(self):
        return {row["party_id"]: row["legacy_code"] for row in self.latest_legacy}

    @cached_property
    def clean_eligibility(self):
        raw = self.tables["office_eligibility"]
        applies_to_both_flags = len({row["tracker_flag"] for row in raw}) == 1
        entries = [
            dict(
                row,
                tracker_flag=flag,
                is_active=is_active(row["is_active"]),
                quota_pct=round6(to_fraction_or_zero(row["quota_pct"])),
            )
            for row in office_rows(raw)
            for flag in (0, 1)
            if applies_to_both_flags or row["tracker_flag"] == flag
        ]
        entries.sort(
            key=lambda e: nulls_last(
                not e["is_active"], -e["quota_pct"], e["office_name"]
            )
        )
        return [rows[0] for rows in group_by(entries, cell).values()]

    @cached_property
    def clean_shares(self):
        entries = [
            dict(
                row,
                tracker_flag=flag,
                office_name=row["office_name"] or row["office_code"],
                pct=read_percent(row["pct_text"]),
                score=to_fraction_or_zero(row["score"]),
            )
            for flag, name in ((1, "shares_tracked"), (0, "shares_untracked"))
            for row in office_rows(self.tables[name])
        ]
        entries.sort(
            key=lambda e: nulls_last(
                e["pct"] and -e["pct"], -e["score"], e["office_name"]
            )
        )
        return [rows[0] for rows in group_by(entries, cell).values()]

    @cached_property
    def build_eligibility(self):
        shares = {cell(row): row for row in self.clean_shares}
        entries = [
            dict(row, tracker_flag=flag, is_active=is_active(row["is_active"]))
            for row in office_rows(self.tables["valid_offices"])
            for flag in (0, 1)
        ]
        entries.sort(key=lambda e: nulls_last(not e["is_active"], e["office_name"]))
        return [
            dict(
                rows[0],
                quota_pct=shares.get(key, {}).get("pct") or Fraction(0),
                score=shares.get(key, {}).get("score") or Fraction(0),
            )
            for key, rows in group_by(entries, cell).items()
        ]

    @cached_property
    def load_input_folder(self):
        parsers = {"registered_at": read_time, "pct_text": read_percent}
        names = "contract_base legacy_history valid_offices shares_tracked shares_untracked".split()
        tables = pick(self.tables, names) | {"eligibility": self.build_eligibility}
        return [
            {
                "input_name": name,
                "row_count": len(rows),
                "coerced_values": sum(
                    parse(text) is None
                    for row in rows
                    for column, parse in parsers.items()
                    if (text := trim(row.get(column)))
                ),
            }
            for name, rows in tables.items()
        ]

    @cached_property
    def _headers(self):
        lines = self.tables["sheet_lines"]
        return {
            row["sheet_id"]: row["texts"] or [] for row in lines if row["line_no"] == 0
        }

    @cached_property
    def sheet_header_map(self):
        def slugify(text):
            decomposed = unicodedata.normalize("NFKD", text)
            unaccented = (
                c
                for c in decomposed
                if unicodedata.category(c) not in ("Mn", "Mc", "Me")
            )
            return re.sub("[^a-z0-9]+", "_", "".join(unaccented).lower()).strip("_")

        result = []
        for sheet_id, headers in self._headers.items():
            rows = [
                dict(
                    sheet_id=sheet_id,
                    column_no=column_no,
                    header=h,
                    slug=h and slugify(h),
                    target=None,
                )
                for column_no, h in enumerate(headers, 1)
            ]
            for target, slugs in SLUGS.items():
                matches = [
                    row for s in slugs.split() for row in rows[::-1] if row["slug"] == s
                ]
                if matches:
                    matches[0]["target"] = target
            result += rows
        return result

    @cached_property
    def standardize_sheets(self):
        targets = {
            (h["sheet_id"], h["column_no"]): h["target"] for h in self.sheet_header_map
        }
        result = []
        for line in distinct(self.tables["sheet_lines"]):
            if line["line_no"] != 0 and line["sheet_id"] in self._headers:
                row = (
                    dict.fromkeys(CORE)
                    | pick(line, ["sheet_id", "line_no"])
                    | {"extras": []}
                )
                for column_no, text in enumerate(line["texts"] or [], 1):
                    if target := targets.get((line["sheet_id"], column_no)):
                        row[target] = text
                    else:
                        row["extras"].append(text)
                result.append(normalize(row))
        return result

    @cached_property
    def cell_quotas(self):
        return apportion(self.clean_eligibility, self.clean_contracts)

    @cached_property
    def quotas_within_share(self):
        return apportion(
            self.clean_eligibility, self.clean_contracts, within_share=True
        )

    @cached_property
    def flagless_quotas(self):
        totals = Counter(map(group_key, self.clean_contracts))
        flags = {flag for *_, flag in totals}
        cells = (
            c
            for c in self.build_eligibility
            if c["is_active"] and c["tracker_flag"] in flags
        )
        return [
            dict(
                row,
                total_contracts=totals[key],
                offices=len(rows),
                quota_total=totals[key] // len(rows)
                + (index < totals[key] % len(rows)),
            )
            for key, rows in group_by(sorted(cells, key=cell), group_key).items()
            for index, row in enumerate(rows)
        ]

    @cached_property
    def rescale_shares(self):
        active_cells = {cell(row) for row in self.build_eligibility if row["is_active"]}
        result = []
        for rows in group_by(
            (s for s in self.clean_shares if cell(s) in active_cells), group_key
        ).values():
            all_null = all(row["pct"] is None for row in rows)
            weights = [Fraction(1 if all_null else row["pct"] or 0) for row in rows]
            factor = 100 / sum(weights) if sum(weights) > 0 else 1
            scaled = [
                dict(row, pct=weight * factor) for row, weight in zip(rows, weights)
            ]
            scaled.sort(
                key=lambda s: (
                    -s["score"],
                    -s["pct"],
                    s["office_name"],
                    s["office_code"],
                )
            )
            result += [dict(row, merit_rank=rank) for rank, row in enumerate(scaled, 1)]
        return result

    @cached_property
    def quotas_by_score(self):
        totals = Counter(map(group_key, self.clean_contracts))
        result = []
        for key, rows in group_by(self.rescale_shares, group_key).items():
            total = totals[key]
            by_remainder = sorted(rows, key=lambda row: -(row["pct"] * total % 100))
            base_quotas = [row["pct"] * total // 100 for row in by_remainder]
            for index, (row, base_quota) in enumerate(
                zip(by_remainder, base_quotas) if total else ()
            ):
                quota = max(base_quota + (index < total - sum(base_quotas)), 0)
                result.append(dict(row, total_contracts=total, quota_total=quota))
        return result
