import os
from pathlib import Path

import pytest

from dewline.session import BROADCAST_BYTES, MAX_UNSPLIT_ROWS, settings_in
from tests.sessions import create_local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def large_scale(spark):
    """Force large-scale query plans: no broadcast lookups, and range partitioning for every window."""
    with settings_in(
        spark, {BROADCAST_BYTES.setting: "0", MAX_UNSPLIT_ROWS.setting: "0"}
    ):
        yield


@pytest.fixture(params=["small_scale", "large_scale"])
def any_scale(request):
    """Run the test with both small-scale and large-scale query plans."""
    if request.param == "large_scale":
        request.getfixturevalue("large_scale")


@pytest.fixture
def berlin_time(spark):
    """Use a session time zone with a DST gap from 02:00 to 03:00 on 30 March 2025."""
    with settings_in(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        yield
