import pytest


@pytest.fixture
def documents(table):
    """Return a DataFrame factory for `(doc_id, text)` rows, or plain texts given IDs from 0."""

    def create_documents(rows):
        rows_with_ids = [
            row if isinstance(row, tuple) else (n, row) for n, row in enumerate(rows)
        ]
        return table("doc_id long, text string", rows_with_ids)

    return create_documents
