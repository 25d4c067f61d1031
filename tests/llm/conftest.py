import pyarrow.parquet as pq
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, generate_text


@pytest.fixture(scope="session")
def texts(sample_snapshot):
    """Return the sample corpus texts, the edge-case texts and one very long text."""
    sample_texts = pq.read_table(f"{sample_snapshot}/documents.parquet")[
        "text"
    ].to_pylist()
    return [*sample_texts, *EDGE_CASE_TEXTS, generate_text(0, 120_000)]
