import pytest
from pyspark.sql import functions as F

from shoplens.session import add_library_to_worker_path
from tests.llm.corpora import CONFLICTING_NAMES, DOCUMENT_SCHEMA


@pytest.fixture(scope="session")
def documents(make):
    """Return a DataFrame factory for ``(doc_id, text[, lang, source])`` rows.

    The ``CONFLICTING_NAMES`` columns are added to expose column name collisions.
    """
    add_library_to_worker_path(make.spark)

    def build_documents(rows):
        full_rows = [
            (*row, "en", "web")[:4] + (row[1] and len(row[1]) or None,) for row in rows
        ]
        return make.of(DOCUMENT_SCHEMA, full_rows).withColumns(
            {name: F.lit(name) for name in CONFLICTING_NAMES}
        )

    return build_documents


@pytest.fixture
def corpus(documents, tmp_path):
    """Return a function that writes a two-file ``documents`` table and returns the corpus path."""

    def write_corpus(rows):
        documents(rows).coalesce(2).write.parquet(f"{tmp_path}/documents.parquet")
        return str(tmp_path)

    return write_corpus
