"""Plan invariants: relational jobs stay in JVM expressions and never gather raw rows in one task."""

import json

import pytest
from pyspark.sql.types import StructType

from tablewright.plans.catalog import products, reviews


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job,read", [
    (products.price_histogram_job, {"id", "price"}),
    (products.category_share_job, {"id", "category"}),
    (reviews.brand_performance_job, {"id", "price", "brand", "reviews"}),
], ids=["price_histogram", "category_share", "brand_performance"])
def test_catalogue_scan_reads_only_the_needed_fields(spark, folder, job, read):
    leaves = job(spark, folder)._jdf.queryExecution().sparkPlan().collectLeaves()
    scans = [p for p in map(leaves.apply, range(leaves.size())) if p.nodeName().startswith("Scan parquet")]
    assert scans
    for scan in scans:
        fields = StructType.fromJson(json.loads(scan.requiredSchema().json()))
        assert set(fields["products"].dataType.elementType.names) == read
