import pytest

from larder.jobs import discover_jobs, predictions

PREDICTION_JOBS = [
    name
    for name, job in discover_jobs().items()
    if job.__module__ == predictions.__name__
]


@pytest.mark.parametrize("name", PREDICTION_JOBS)
def test_empty_input_returns_no_predictions(spark, empty_folder, name):
    assert discover_jobs()[name](spark, empty_folder).isEmpty()
