import pytest

from hourcast.llm.work import Workspace


@pytest.fixture()
def work(spark):
    return Workspace(spark, "test")


@pytest.fixture()
def docs_of(spark):
    """Documents from (id, text) or (id, text, source), with a column named like the operators' working columns."""

    def make(rows):
        full = [(i, t, *(rest or ["web"]), 7, "x") for i, t, *rest in rows]
        return spark.createDataFrame(full, "doc_id long, text string, source string, bucket int, row string")

    return make
