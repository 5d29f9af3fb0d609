import pytest

from fleetlake.operators import joins


@pytest.fixture(params=["broadcast", "salted"])
def join_strategy(
    request: pytest.FixtureRequest, monkeypatch: pytest.MonkeyPatch
) -> None:
    """Run a test twice: once with broadcast joins, and once with broadcasting disabled to force salted joins."""
    if request.param == "salted":
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
