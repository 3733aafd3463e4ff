from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import Row, make_edge_case_rows


@pytest.fixture(params=["odd", "empty"])
def rows(request: pytest.FixtureRequest) -> list[Row]:
    return make_edge_case_rows() if request.param == "odd" else []


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sample_rows(sample_dir: str) -> list[Row]:
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
