"""Fixtures shared by the corpus operator tests."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from farelake.llm.queries import load_byte_tokenizer
from tests.llm.samples import EDGE_CASE_ROWS

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = "score count node root group block label key rank address ids start length kept".split()


@pytest.fixture
def docs_of(frame):
    """Return a factory that builds a documents DataFrame from texts, with IDs starting at 0."""
    return lambda *texts: frame("doc_id long, text string", *enumerate(texts))


@pytest.fixture
def odd_docs(frame):
    """Return the edge-case documents, plus columns with conflicting names that are set to 'x'."""
    extra_columns_ddl = ", ".join(
        f"`{name}` string" for name in [*CONFLICTING_COLUMN_NAMES, "a.b"]
    )
    rows = [
        (*row, *"x" * (len(CONFLICTING_COLUMN_NAMES) + 1)) for row in EDGE_CASE_ROWS
    ]
    return frame(f"doc_id long, text string, {extra_columns_ddl}", *rows)


@pytest.fixture(scope="session")
def corpus(data_dir) -> dict[int, str]:
    """Return the sample document texts keyed by document ID."""
    documents = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    return dict(zip(documents["doc_id"], documents["text"]))


@pytest.fixture(scope="session")
def plain_ids():
    """Return a reference encoder that calls `tokenizers` directly and appends the EOS token ID."""
    tokenizer = Tokenizer.from_str(load_byte_tokenizer().definition)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
