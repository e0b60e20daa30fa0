"""Stored series are clustered by area and year, so partial aggregation shrinks them pre-shuffle."""

import pytest
from pyspark.sql.functions import input_file_name
from demandlake.plans import lakehouse
from demandlake.sources.catalog import create_temp_schema
from demandlake.sources.scratch import working_scope
from tests.test_data_movement import make_report_df


@pytest.fixture(scope="module")
def many_tasks(spark):
    """Return a session that splits small inputs across as many tasks as it would large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.files.minPartitionNum", 8)
    return session


def count_files_per_area(series_df):
    area_files_df = series_df.select("area_id", input_file_name()).distinct()
    return {row["count"] for row in area_files_df.groupBy("area_id").count().collect()}


def test_publish_silver_writes_each_area_year_to_one_file(many_tasks):
    with working_scope():
        schema = create_temp_schema(many_tasks, "layout")
        silver_df = lakehouse.publish_silver(make_report_df(many_tasks, 1, 500), schema)
        assert count_files_per_area(silver_df) == {1}
        assert silver_df.count() == 500
