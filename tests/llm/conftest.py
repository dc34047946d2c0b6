"""Edge-case and empty corpus fixtures that every operator must handle."""

import pytest

from tallyforge.sources.local import create_local_df
from tests.llm.corpora import DOCUMENT_SCHEMA, EDGE_CASE_ROWS, with_clashing_columns


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("odd") / "documents.parquet")
    with_clashing_columns(
        create_local_df(spark, EDGE_CASE_ROWS, DOCUMENT_SCHEMA)
    ).coalesce(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(spark):
    return create_local_df(spark, [], DOCUMENT_SCHEMA)
