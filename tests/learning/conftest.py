import pytest


@pytest.fixture(scope="session")
def learnable_folder(sample_data) -> str:
    """Return the path to a sample dataset with enough users for model evaluation."""
    return str(sample_data / "sf0.01")


@pytest.fixture(params=["messy_folder", "unsound_folder"])
def odd_folder(request) -> str:
    return request.getfixturevalue(request.param)
