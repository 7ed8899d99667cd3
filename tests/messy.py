"""Small input tables full of data quality issues. All values, including tax IDs, are synthetic."""

from datetime import UTC, datetime, timedelta
from math import inf, nan
from random import Random

MARKETS = [("Auto", "South"), ("Auto", "Nörth"), ("Farm", "South"), ("Farm", "East")]
UNSERVED_MARKETS = [
    ("auto", "South"),
    ("Auto", "South\t"),
    (None, "South"),
    ("Boat", None),
]

# "10" sorts before "9"; the last two sort differently by code point than as UTF-16.
OFFICES = ["9", "10", "A", "a/b=c", "Ａ", "\U0001d400"]

FLEET = "00000000191"
FLAGS = ["1", "1", " Sim ", "Y", "0", "0", "Nao", "sim", "", None]
ACTIVE = ["Sim", "Sim", "Sim", " SIM ", "yes", "T", "", None, "Nao", "sim"]
NOTES = [
    None,
    "",
    "  padded ",
    'say "hi", twice',
    "two\r\nlines\n",
    "back\\slash\\",
    "ação;#",
]
DATES = [
    *(
        "2020-01-01",
        " 2020-01-01 00:00:00 ",
        "2020-01-02",
        "2020-01-03 10:00:00",
        "2020-01-04",
    ),
    *(
        "2021-06-30 23:59:59",
        "2024-02-29",
        "2026-01-01",
        "0001-01-01",
        "1582-10-10",
        "9999-12-31",
    ),
    *(
        "2023-02-29",
        "31/12/2020",
        "2020-01-01 24:00:00",
        "2020-1-1",
        "0000-01-01",
        "2020",
        None,
    ),
]
PERCENTS = [
    [50.0, 30.0, 20.0],
    [0.57, 0.29, 0.14],
    [60.0, 40.0, 10.0, 10.0],
    [33.3333335, 33.3333335, 1.0, 0.0],
    [None, nan, 0.0, inf],
    [45.0, -5.0, 20.0, 20.0],
]
PERCENT_TEXTS = [
    ["50", "30,0", " 20.00 ", "0"],
    ["20", "30", "12%", "+7,0000005"],
    [None, "n/a", "", "1e2"],
    ["0", "0,0", None, "-0"],
    ["1", "1", "1", "-0,5"],
    ["25", "25", "25", "25"],
]
HEADERS = {
    "contract_id": ["Número do Contrato", "NUMERO_DE_CONTRATO", " numero de casos "],
    "party_id": ["CPF", "ćpf", "ＣＰＦ"],
    "portfolio": ["Carteira "],
    "region": ["Região", "regiao"],
    "tracker_flag": ["Flag-Rastreador", "flag"],
    "origin_code": ["Escritório origem (cod)"],
    "operating_code": ["Cód. Escritório"],
    "operating_name": ["Escritório"],
    "note": ["Observação", "", None],
}


def generate_messy_tables(seed: int = 7, size: int = 360) -> dict[str, list[dict]]:
    """Generate all eight input tables, skewed so that one party holds a third of the contracts."""
    generator = _MessyDataGenerator(seed, size)
    return {
        "contract_base": generator.resent([generator.contract() for _ in range(size)]),
        "legacy_history": generator.resent(
            [generator.placement() for _ in range(size)]
        ),
        "contract_feed": generator.resent(
            [generator.event(event_id) for event_id in range(size)]
        ),
        "sheet_lines": generator.resent(
            [line for sheet_id in range(16) for line in generator.sheet(sheet_id)]
        ),
        "office_eligibility": generator.office_rows(1) + generator.office_rows(0),
        "valid_offices": generator.office_rows(1),
        "shares_tracked": generator.office_rows(1),
        "shares_untracked": generator.office_rows(0),
    }


class _MessyDataGenerator:
    def __init__(self, seed, size):
        self.random = Random(seed)
        self.pick = self.random.choice
        self.size = size

    def typed(self, text):
        """Simulate manual entry: return the text unchanged or, rarely, padded, blank or null."""
        if text is None:
            return None
        return self.random.choices([text, f" {text}  ", " ", None], [44, 4, 1, 1])[0]

    def resent(self, rows):
        rows = rows + self.random.choices(rows, k=len(rows) // 10) + rows[:1] * 12
        return self.random.sample(rows, len(rows))

    def party(self):
        number = self.random.randrange(self.size // 4)
        candidate_ids = [
            FLEET,
            f"{number:011d}",
            str(number),
            f"000.000.000-{number:02d}",
            None,
        ]
        return self.typed(self.random.choices(candidate_ids, [33, 55, 3, 3, 6])[0])

    def market(self):
        portfolio, region = self.pick(MARKETS[:1] * 24 + MARKETS * 8 + UNSERVED_MARKETS)
        return {"portfolio": self.typed(portfolio), "region": self.typed(region)}

    def code(self):
        return self.typed(self.pick([*OFFICES, "closed", None]))

    def debt(self):
        cents = self.pick([None, 0, -150, *self.random.sample(range(1, 10**7), 8)])
        return {"balance_cents": cents, "days_overdue": self.pick([None, 5, 90, 400])}

    def contract(self, ids=2):
        code = self.code()
        return {
            "contract_id": self.typed(str(self.random.randrange(self.size * ids))),
            "party_id": self.party(),
            **self.market(),
            "tracker_flag": self.pick(FLAGS),
            "origin_code": code,
            "origin_name": self.typed(code and f"Office {code}"),
            "operating_code": self.pick([code, code, self.code()]),
            "operating_name": self.typed("Operator"),
            **self.debt(),
            "note": self.pick(NOTES),
        }

    def placement(self):
        return {
            "party_id": self.party(),
            "legacy_code": self.code(),
            "legacy_name": self.typed("Former"),
            **self.market(),
            "registered_at": self.pick(DATES),
            **self.debt(),
            "recovered": self.pick([True, False, None]),
        }

    def event(self, event_id):
        offset = timedelta(
            days=self.pick([0, 30, 30, 31, 45]), hours=self.pick([0, 23])
        )
        changed_at = datetime(2025, 1, 1, tzinfo=UTC) + offset
        delay = timedelta(seconds=self.pick([0, 5, 86_400, 86_401, 4_000_000]))
        change_kinds = [
            "open",
            "open",
            " open ",
            "update",
            "update",
            "close",
            "OPEN",
            None,
        ]
        return {
            "event_id": event_id,
            "changed_at": changed_at,
            "received_at": changed_at + delay,
            "change_kind": self.pick(change_kinds),
            **self.contract(ids=1),
        }

    def sheet(self, sheet_id):
        columns = [name for name in HEADERS if self.random.random() < 0.9]
        columns = self.random.sample([*columns, self.pick(columns)], len(columns) + 1)
        lines = [[self.pick(HEADERS[name]) for name in columns]]
        for _ in range(self.size // 20):
            row = self.contract()
            cells = [row[name] for name in columns]
            lines.append(
                self.pick([*[cells] * 12, cells[:3], [*cells, "more", None], [], None])
            )
        rows = [
            dict(sheet_id=sheet_id, line_no=i, texts=cells)
            for i, cells in enumerate(lines)
        ]
        if sheet_id == 1:
            rows[0]["texts"] = None
        return rows[1:] if sheet_id == 0 else rows

    def office_rows(self, flag):
        rows = []
        for market_index, (portfolio, region) in enumerate(MARKETS):
            codes = (
                OFFICES[market_index // 2 :][:4] if market_index < 3 else OFFICES[3:]
            )
            pct_index = (2 * market_index + flag) % len(PERCENTS)
            for code, pct, text in zip(
                codes, PERCENTS[pct_index] * 2, PERCENT_TEXTS[pct_index]
            ):
                row = {
                    "office_code": self.typed(code),
                    "office_name": self.pick(
                        [f"Office {code}", f" Branch {code}", None]
                    ),
                    "portfolio": self.typed(portfolio),
                    "region": region,
                    "is_active": self.pick(ACTIVE),
                    "tracker_flag": self.pick([flag] * 20 + [None, 2]),
                    "quota_pct": pct,
                    "pct_text": text,
                    "score": self.pick([7.5, 7.5, 9.1, 3.0, None, nan]),
                }
                conflicting_row = row | {
                    "is_active": self.pick(ACTIVE),
                    "office_name": "Rival",
                }
                rows += self.pick([[row], [row], [row, row], [row, conflicting_row]])
        return rows
