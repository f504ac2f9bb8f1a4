import pytest


@pytest.fixture(scope="package")
def spark(spark):
    """Create a session without automatic broadcast joins, to test the plans for a large corpus."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session
