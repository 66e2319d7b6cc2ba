"""Tests for the corpus jobs' command-line interface."""

import pandas as pd
import pytest

from railcast.llm.__main__ import main


@pytest.mark.usefixtures("spark")
def test_job_writes_output(small_dir, tmp_path):
    main(["main_texts", "--data", small_dir, "--output", str(tmp_path / "texts")])
    assert len(pd.read_parquet(tmp_path / "texts")) == len(
        pd.read_parquet(f"{small_dir}/pages.parquet")
    )
