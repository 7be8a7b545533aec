import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from bracketry.session import build_session, checkpoint_root

DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", shuffle_partitions=8, app="bracketry-tests")
    checkpoint_root(session)
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return DATA_DIR


def sf(name: str) -> str:
    return f"{DATA_DIR}/{name}"
