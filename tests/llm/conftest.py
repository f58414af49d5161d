from pathlib import Path

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_dir(data_root) -> Path:
    return data_root / "sf0.01"


@pytest.fixture(scope="session")
def sample_documents(sample_dir) -> dict[int, dict]:
    rows = pq.read_table(sample_dir / "documents.parquet").to_pylist()
    return {row["doc_id"]: row for row in rows}
