"""Shared fixtures: one local Spark session with a fresh checkpoint folder."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))
sys.path.insert(0, os.path.dirname(os.path.dirname(__file__)))


@pytest.fixture(scope="session")
def spark():
    from arenalytics.session import local_session

    session = local_session(cores=8, shuffle_partitions=8, app="arenalytics-tests")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="arenalytics-test-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    from helpers import sf_dir

    return sf_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    from helpers import sf_dir

    return sf_dir("odd")
