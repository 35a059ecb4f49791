import pytest
from pyspark.sql import DataFrameWriter

from tests.llm.samples import get_executed_plan


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the executed plan of each intermediate table written during the test."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_executed_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans
