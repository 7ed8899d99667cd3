"""Tests that read back the side outputs queries write in addition to their returned DataFrame."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from allotra import read_published
from allotra.queries import layers, reports
from allotra.staging import shared_folder
from tests.bruteforce.cleaning import cell
from tests.bruteforce.followups import count_by_cell
from tests.bruteforce.waves import (
    initial_free_quota,
    evaluate_waves,
    filter_by_flag,
    exclude_placed,
)
from tests.columns import CELL, CONTRACT
from tests.support import assert_same_rows, model_of


def refused(model):
    free_quota = initial_free_quota(model.cell_quotas)
    evaluated = (
        evaluate_waves(filter_by_flag(model.concentration_ranked, flag), free_quota)
        for flag in (0, 1)
    )
    return [offer for offers in evaluated for offer in offers if not offer["admitted"]]


def unplaced(model):
    return exclude_placed(model.clean_contracts, model.merit_waves)


# Layer name -> (model attribute holding its initial quotas, side tables other than free_quota).
LAYERS = {
    "admit_batch": ("cell_quotas", {}),
    "concentration_waves": (
        "cell_quotas",
        {"refused": (f"{CONTRACT}, office_code string, priority int", refused)},
    ),
    "merit_waves": ("cell_quotas", {"unplaced": (CONTRACT, unplaced)}),
    "greedy_concentration": ("quotas_by_score", {}),
}


@pytest.mark.parametrize("name", LAYERS)
def test_layer_publishes_inputs_for_next_layer(
    spark, name, messy_folder, tmp_path, side_by_side
):
    def run_layer(layer):
        getattr(layers, layer)(spark, messy_folder, str(tmp_path / layer))
        return read_published(spark, str(tmp_path / layer))

    published = side_by_side(run_layer)
    model = model_of(messy_folder)
    quotas_attr, side_tables = LAYERS[name]
    placed = [row for row in getattr(model, name) if row.get("admitted", True)]
    used_quota = count_by_cell(
        placed, "office_code" if name == "admit_batch" else "dest_code"
    )
    expected_quota = [
        dict(c, free_quota=c["quota_total"] - used_quota[cell(c)])
        for c in getattr(model, quotas_attr)
    ]

    assert set(published) == {"free_quota", *side_tables}
    assert_same_rows(
        published["free_quota"].drop("merit_rank"),
        f"{CELL}, free_quota bigint",
        expected_quota,
    )
    for table_name, (schema, get_expected_rows) in side_tables.items():
        assert get_expected_rows(model)
        assert_same_rows(published[table_name], schema, get_expected_rows(model))


def test_publishing_report_cleans_up_staging_directories(spark, empty_folder, tmp_path):
    def list_staging_dirs():
        paths = Path(urlparse(shared_folder(spark)).path).iterdir()
        return {path.name for path in paths if not path.name.startswith("rdd-")}

    initial_dirs = list_staging_dirs()
    assert reports.pending_contracts(spark, empty_folder, str(tmp_path)).count() == 0
    assert list_staging_dirs() == initial_dirs
