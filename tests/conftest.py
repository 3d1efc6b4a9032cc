import os
import tempfile

import pytest

from courierflow.session import build_session, ensure_checkpoint_dir


@pytest.fixture(scope="session")
def spark():
    if not os.environ.get("TEST_DATA_DIR"):
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    session = build_session("local[4]", shuffle_partitions=4, app="courierflow-tests")
    scratch = tempfile.mkdtemp(prefix="courierflow-tests-")
    ensure_checkpoint_dir(session, os.path.join(scratch, "checkpoints"))
    session.conf.set("courierflow.work.dir", os.path.join(scratch, "work"))
    yield session
    session.stop()
