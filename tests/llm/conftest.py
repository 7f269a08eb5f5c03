import pytest


@pytest.fixture(scope="session")
def spark(spark):
    """Disable whole-stage codegen: on tiny corpora, the many short jobs don't amortise its cost."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.codegen.wholeStage", "false")
    return session
