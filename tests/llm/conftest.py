import pytest

from vitrine.llm.tables import share_package


@pytest.fixture(scope="session", autouse=True)
def shared_code(spark):
    """Python tasks import the package under test."""
    share_package(spark)
