import pytest

from reelrank.workspace import materialize, summary_frame
from tests.llm import corpora


@pytest.fixture(scope="session")
def odd(spark):
    """Documents with null, empty and very long texts, null and duplicate IDs, and column conflicts."""
    return materialize(corpora.make_edge_case_documents(spark).repartition(3))


@pytest.fixture(scope="session")
def odd_labels(spark):
    rows = [
        (1, 1, 0),
        (1, 1, 0),
        (2, 0, 1),
        (5, 0, None),
        (6, None, 0),
        (9, 1, 0),
        (9, 0, 1),
    ]
    return summary_frame(
        spark, [*rows, (None, 1, 1), (404, 0, 1)], corpora.LABELS_SCHEMA
    )


@pytest.fixture(scope="session")
def nothing(spark):
    """An empty documents table."""
    return materialize(corpora.documents(spark, []))
