"""Parameters for a wave run."""

import math
from collections.abc import Mapping
from dataclasses import dataclass, fields
from datetime import UTC, datetime
from typing import Any

from allotra import labels

CHOICES = {
    "concentration": ("ranked", "best"),
    "remainder": ("total", "within_share"),
    "pct_scale": ("auto", "percent", "fraction"),
}


@dataclass(frozen=True)
class AssignParams:
    """Configuration options for :func:`allotra.assign`.

    Attributes:
        tolerance_pp: allowed deviation from a cell's target in the summary, in percentage points.
        quota_min: minimum quota for any cell with a positive share.
        algorithm_version: version label written to the outputs.
        processed_at: timestamp written to the outputs; defaults to the run's start time.
        concentration: ``ranked`` tries every covering office of a party and then a fallback per
            group; ``best`` tries only one office per party.
        remainder: ``total`` rounds a group's quotas towards its total contract count;
            ``within_share`` rounds only towards the portion covered by its shares.
        pct_scale: whether ``quota_pct`` is a ``percent`` (35) or a ``fraction`` (0.35); ``auto``
            treats values above 1 as percentages.
        undated_legacy_wins: treat history rows without a date as the newest, not the oldest.
        export_unknown_origin: include placed contracts with no origin office in the export.
        summarize_empty_cells: include cells with no allocated contracts in the summary.
    """

    tolerance_pp: float = 0.1
    quota_min: int = 0
    algorithm_version: str = labels.WAVE_VERSION
    processed_at: datetime | None = None
    concentration: str = "ranked"
    remainder: str = "total"
    pct_scale: str = "auto"
    undated_legacy_wins: bool = False
    export_unknown_origin: bool = False
    summarize_empty_cells: bool = False

    def __post_init__(self) -> None:
        for field in fields(self):
            value = getattr(self, field.name)
            expected_type = int | float if field.type is float else field.type
            if not isinstance(value, expected_type) or isinstance(value, bool) != (
                field.type is bool
            ):
                raise TypeError(f"{field.name} cannot be {value!r}")
        for name in ("tolerance_pp", "quota_min"):
            if not 0 <= getattr(self, name) < math.inf:
                raise ValueError(f"{name} must be finite and not negative")
        for name, choices in CHOICES.items():
            if getattr(self, name) not in choices:
                raise ValueError(f"{name} must be one of {', '.join(choices)}")


ParamsLike = AssignParams | Mapping[str, Any] | None


def as_params(params: ParamsLike) -> AssignParams:
    """Validate ``params`` and convert it to :class:`AssignParams`; ``None`` uses the defaults."""
    if params is None:
        return AssignParams()
    if isinstance(params, AssignParams):
        return params
    if not isinstance(params, Mapping):
        raise TypeError(f"parameters must be a mapping or AssignParams, not {params!r}")
    unknown_keys = set(params) - {field.name for field in fields(AssignParams)}
    if unknown_keys:
        raise ValueError(
            f"unknown parameters: {', '.join(sorted(map(str, unknown_keys)))}"
        )
    return AssignParams(**params)


def resolve_run_time(timestamp: datetime | None) -> datetime:
    """Return the run timestamp in UTC, defaulting to now. Naive datetimes are treated as UTC."""
    if timestamp is None:
        return datetime.now(UTC)
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )
