"""Previews of model changes: what swapping, adding and removing columns counts."""

from dataclasses import replace

import pytest

from fleetlake.models import SHIPPED_MODELS, VEHICLE_MODEL, ColumnSpec
from fleetlake.operators.quality import preview_model_change
from fleetlake.plans import checks
from fleetlake.sources.tables import feed_lines
from tests.test_corrections import event, lines_of


def counts(df):
    return {(r.table_name, r.column_name): (r.changed, r.lost, r.gained) for r in df.collect()}


def test_swapping_the_models_swaps_lost_and_gained(spark, data_dir):
    lines = feed_lines(spark, f"{data_dir}/odd")
    proposed = checks.with_policies(SHIPPED_MODELS, checks.PROPOSED_POLICIES)
    there, back = counts(preview_model_change(lines, SHIPPED_MODELS, proposed)), counts(preview_model_change(lines, proposed, SHIPPED_MODELS))
    assert back == {k: (changed, gained, lost) for k, (changed, lost, gained) in there.items()}
    assert any(lost for _, lost, _ in there.values()) and any(gained for *_, gained in there.values())


def test_added_removed_and_retyped_columns(spark):
    lines = lines_of(spark, {"a": [event("7"), event("x"), event("7")]})
    retyped = tuple(replace(c, data_type="IntegerType", null_policy="drop", replacement=None) if c.column_name == "data_id" else c
                    for c in VEHICLE_MODEL.columns if c.column_name != "organization_id")
    new = replace(VEHICLE_MODEL, columns=(*retyped, ColumnSpec(8, "event", "kind", "StringType")))
    found = {k[1]: v for k, v in counts(preview_model_change(lines, [VEHICLE_MODEL], [new])).items() if any(v)}
    assert found == {"data_id": (0, 1, 0), "organization_id": (2, 0, 0), "kind": (2, 0, 0)}


def test_invalid_proposals_are_refused(spark, data_dir):
    broken = checks.with_policies(SHIPPED_MODELS, {("vehicle", "event"): ("ignore", None)})
    with pytest.raises(ValueError, match="unknown_policy"):
        checks.preview_model_change(spark, f"{data_dir}/odd", broken)
