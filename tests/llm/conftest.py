import pyarrow.parquet as pq
import pytest

from lendlake.operators import ordering


@pytest.fixture(scope="session")
def sample(data_dir):
    """Return the directory containing the sample tables."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def sample_documents(sample):
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{sample}/documents.parquet").to_pylist()
    }


@pytest.fixture
def range_sizes(as_if_huge, monkeypatch):
    """Return a list that records the row count of each range partition sorted during a ranking."""
    sizes = []
    original_sorted_ranges = ordering._sorted_ranges

    def record_range_sizes(df, order_by):
        ranges_df = original_sorted_ranges(df, order_by)
        sizes.extend(
            row["count"] for row in ranges_df.groupBy("_range").count().collect()
        )
        return ranges_df

    monkeypatch.setattr(ordering, "_sorted_ranges", record_range_sizes)
    return sizes
