import pytest

from tests.support import Dataset


@pytest.fixture(scope="session")
def corpus(sample) -> Dataset:
    """A corpus of 1,000 documents with duplicates, boilerplate, PII and benchmark contamination."""
    return sample
