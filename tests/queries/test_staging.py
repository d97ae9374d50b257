"""Test the staging models against pure-Python reference implementations."""

import pytest

from marketmill.staging import queries
from tests.support import models
from tests.support.compare import assert_rows

MODELS = [
    (source, model)
    for source, names in models.MODELS_BY_SOURCE.items()
    for model in names
]


@pytest.mark.parametrize(("source", "model"), MODELS)
def test_model_matches_reference(run, data, source, model):
    columns = models.columns(model)
    assert_rows(
        run(getattr(queries, model)),
        ", ".join(
            f"{name} {dtype.replace('json', 'string')}"
            for name, dtype in columns.items()
        ),
        models.rows(model, data.raw[source]),
        json_columns=[name for name, dtype in columns.items() if dtype == "json"],
        hashed="uid",
    )
