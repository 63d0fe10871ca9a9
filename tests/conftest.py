import tempfile

import pytest

from aerolith.session import build_session


@pytest.fixture(scope="session")
def spark():
    # Tests run on one machine, so the checkpoint folder is a local scratch folder.
    folder = tempfile.mkdtemp(prefix="aerolith-test-checkpoints-")
    session = build_session("local[4]", shuffle_partitions=8, app_name="aerolith-tests",
                            extra={"spark.checkpoint.dir": folder})
    yield session
    session.stop()
