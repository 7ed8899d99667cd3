"""Input table schemas and the mapping of source columns onto them."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from allotra.functions.clock import to_utc_timestamp_ntz
from allotra.functions.names import quoted, slug


@dataclass(frozen=True)
class Layout:
    """Expected schema and header aliases for an input table.

    ``core`` columns are added as typed nulls when missing, ``optional`` columns are cast only when
    present, and ``required`` columns must exist in the source. ``headers`` maps each column to the
    slugs of its accepted spreadsheet headers, in priority order.
    """

    core: Mapping[str, str]
    optional: Mapping[str, str] = field(default_factory=dict)
    headers: Mapping[str, Sequence[str]] = field(default_factory=dict)
    required: Sequence[str] = ()

    @property
    def types(self) -> dict[str, str]:
        """The SQL type of every declared column."""
        return {**self.core, **self.optional}

    @property
    def ddl(self) -> str:
        """The declared columns as a DDL schema string."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.types.items())

    def preferring(self, **slugs: str) -> "Layout":
        """Return a copy with each given slug as the highest-priority alias for its column."""
        overrides = {
            name: (preferred, *self.headers[name]) for name, preferred in slugs.items()
        }
        return replace(self, headers={**self.headers, **overrides})


def _string_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


# Slugs of the Portuguese headers used in manually created sheets, in priority order.
_MARKET_HEADERS = {"portfolio": ("carteira",), "region": ("regiao",)}
_FLAG_HEADERS = ("flag_rastreador", "flag", "flagrastreador")
CONTRACT_HEADERS = {
    "contract_id": (
        "numero_de_contrato",
        "numero_do_contrato",
        "numero_contrato",
        "numero_de_casos",
        "numero_do_caso",
    ),
    "party_id": ("cpf",),
    **_MARKET_HEADERS,
    "tracker_flag": _FLAG_HEADERS,
    "origin_code": ("escritorio_origem_cod", "cod_escritorio_origem"),
    "origin_name": ("escritorio_origem", "escritorio_origem_nome"),
    "operating_code": ("cod_escritorio", "codigo_escritorio"),
    "operating_name": ("escritorio", "nome_escritorio"),
}
_LEGACY_HEADERS = {
    "party_id": ("cpf",),
    "legacy_code": ("escritorio_legado_cod", "cod_escritorio_legado", "cod_escritorio"),
    "legacy_name": ("escritorio_legado", "nome_escritorio_legado"),
    **_MARKET_HEADERS,
    "registered_at": ("data_cadastrato",),
}
_OFFICE_HEADERS = {
    "office_code": (
        "escritorio_cod",
        "cod_escritorio",
        "codigo_escritorio",
        "id_escritorio",
    ),
    "office_name": ("escritorio_nome", "escritorio"),
    **_MARKET_HEADERS,
}
_ACTIVE_HEADERS = ("atua_na_carteira_regiao", "atua")
_PERCENT_HEADERS = ("quota_percentual", "percentual", "meta_percentual")

_DEBT_COLUMNS = {"balance_cents": "bigint", "days_overdue": "int"}

CONTRACTS = Layout(
    core=_string_columns(*CONTRACT_HEADERS),
    optional={**_DEBT_COLUMNS, "note": "string"},
    headers=CONTRACT_HEADERS,
)
LEGACY = Layout(
    core=_string_columns(*_LEGACY_HEADERS),
    optional={**_DEBT_COLUMNS, "recovered": "boolean"},
    headers=_LEGACY_HEADERS,
)
VALID_OFFICES = Layout(
    core=_string_columns(*_OFFICE_HEADERS, "is_active"),
    headers={**_OFFICE_HEADERS, "is_active": _ACTIVE_HEADERS},
    required=("office_code",),
)
ELIGIBILITY = Layout(
    core={**VALID_OFFICES.core, "quota_pct": "double", "tracker_flag": "int"},
    headers={
        **VALID_OFFICES.headers,
        "quota_pct": _PERCENT_HEADERS,
        "tracker_flag": _FLAG_HEADERS,
    },
)
SHARES = Layout(
    core={
        **_string_columns("office_code", "office_name", "pct_text"),
        "score": "double",
    },
    optional=_string_columns(*_MARKET_HEADERS),
    headers={**_OFFICE_HEADERS, "pct_text": _PERCENT_HEADERS, "score": ("nota",)},
    required=("office_code",),
)
FEED = Layout(
    core={
        "event_id": "bigint",
        "changed_at": "timestamp",
        "received_at": "timestamp",
        "change_kind": "string",
        **CONTRACTS.types,
    },
    headers=CONTRACT_HEADERS,
    required=("event_id", "changed_at", "change_kind", "contract_id"),
)
SHEET_LINES = Layout(
    core={"sheet_id": "bigint", "line_no": "int", "texts": "array<string>"}
)


def conform(table: DataFrame, layout: Layout) -> DataFrame:
    """Rename header aliases, cast to the declared types and add missing core columns.

    Source columns keep their order and unknown columns pass through. Values that cannot be cast
    become null.
    """
    column_map = _match_headers(table.columns, layout)
    missing_columns = [name for name in layout.core if name not in column_map.values()]
    for name in layout.required:
        if name in missing_columns:
            raise ValueError(f"no {name} column among {table.columns}")

    target_dtypes = [
        (
            (column_map[name], layout.types[column_map[name]])
            if name in column_map
            else (name, dtype)
        )
        for name, dtype in table.dtypes
    ]
    if target_dtypes == table.dtypes and not missing_columns:
        return table
    return table.select(
        *(
            _cast(F.col(quoted(name)), source_type, target_type).alias(target_name)
            for (name, source_type), (target_name, target_type) in zip(
                table.dtypes, target_dtypes
            )
        ),
        *(F.lit(None).cast(layout.core[name]).alias(name) for name in missing_columns),
    )


def _match_headers(headers: Sequence[str], layout: Layout) -> dict[str, str]:
    """Map source headers to declared columns by exact name, then by highest-priority slug."""
    by_slug = {slug(header): header for header in headers}
    column_map = {}
    for name in layout.types:
        candidates = [
            by_slug[s] for s in (name, *layout.headers.get(name, ())) if s in by_slug
        ]
        if candidates:
            column_map[name if name in headers else candidates[0]] = name
    return column_map


def _cast(column: Column, source_type: str, target_type: str) -> Column:
    if source_type == target_type:
        return column
    if (source_type, target_type) == ("timestamp", "string"):
        return to_utc_timestamp_ntz(column).cast("string")
    if (source_type, target_type) == ("string", "double"):
        return F.translate(column, ",", ".").try_cast("double")
    if (
        source_type.startswith(("double", "float", "decimal"))
        and target_type == "string"
    ):
        # Strip trailing zeros: spreadsheets export code 12 and flag 1 as 12.0 and 1.0.
        return F.regexp_replace(
            column.try_cast("decimal(38,6)").cast("string"), r"\.?0{1,6}$", ""
        )
    return column.try_cast(target_type)
