import os
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, ROOT)
# Spark's Python workers import the package too.
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))


@pytest.fixture(scope="session")
def spark():
    from chargeflow.session import build_session, shared_dir

    session = build_session("local[4]", shuffle_partitions=8)
    # Uses spark.checkpoint.dir when the environment sets it, else a fresh local folder.
    shared_dir(session)
    yield session
    session.stop()
