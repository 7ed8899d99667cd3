"""Quota-constrained assignment of overdue contracts to collection offices, on Spark."""

from allotra.operators.admission import admit_offers
from allotra.params import AssignParams
from allotra.plans.assignment import (
    assign,
    eligibility_from_lists,
    run_stepwise,
    run_waves,
)
from allotra.plans.outputs import RunOutputs
from allotra.session import session_builder
from allotra.sources.publishing import publish, read_published

__all__ = [
    "AssignParams",
    "RunOutputs",
    "admit_offers",
    "assign",
    "eligibility_from_lists",
    "publish",
    "read_published",
    "run_stepwise",
    "run_waves",
    "session_builder",
]
