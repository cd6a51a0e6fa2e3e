import pyarrow.parquet as pq

from lendlake.llm.__main__ import main


def test_job_writes_all_result_rows(spark, sample, tmp_path):
    main(["url_filter", "--tables", sample, "--output", str(tmp_path / "verdicts")])
    assert (
        pq.read_table(tmp_path / "verdicts").num_rows
        == pq.read_table(f"{sample}/pages.parquet").num_rows
    )
