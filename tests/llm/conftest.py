import pytest

from tests.compare import LARGE_DATA_SETTINGS
from tests.llm.corpus import documents


@pytest.fixture(scope="package")
def cluster(spark):
    """Return a session with auto-broadcast disabled, so joins are planned as for large tables."""
    session = spark.newSession()
    for name, value in {
        **LARGE_DATA_SETTINGS,
        "spark.sql.shuffle.partitions": "3",
    }.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(scope="package")
def no_documents(spark):
    return documents(spark, [])
