import pytest

from driftwood.llm.storage import ship_code


@pytest.fixture(autouse=True)
def shipped(spark):
    ship_code(spark)
