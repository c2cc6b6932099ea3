import pytest
from pyspark.sql import functions as F

from tablewright.plans.catalog import ingest, oracle, products, reviews
from tests.oracle import assert_same

JOBS = [
    ("flatten_catalog_products", products.flat_products_job),
    ("explode_catalog_reviews", reviews.explode_catalog_reviews_job),
    ("catalog_null_profile", products.catalog_null_profile_job),
    ("catalog_describe_numeric", products.catalog_describe_numeric_job),
    ("catalog_correlations", products.catalog_correlations_job),
    ("price_rating_trend", products.price_rating_trend_job),
    ("price_histogram", products.price_histogram_job),
    ("price_box_stats", products.price_box_stats_job),
    ("rating_density", products.rating_density_job),
    ("category_share", products.category_share_job),
    ("top_category_products", products.top_category_products_job),
    ("price_by_category", products.price_by_category_job),
    ("price_segments", products.price_segments_job),
    ("stock_by_category", products.stock_by_category_job),
    ("category_segment_rating", products.category_segment_rating_job),
    ("stock_availability_matrix", products.stock_availability_matrix_job),
    ("volume_by_category", products.volume_by_category_job),
    ("stock_levels", products.stock_levels_job),
    ("discount_segment_rating", products.discount_segment_rating_job),
    ("revenue_potential", products.revenue_potential_job),
    ("price_rating_terciles", products.price_rating_terciles_job),
    ("low_stock_restock", products.low_stock_restock_job),
    ("discounted_low_rated", products.discounted_low_rated_job),
    ("overpriced_and_overstocked", products.overpriced_and_overstocked_job),
    ("unreviewed_products", products.unreviewed_products_job),
    ("monthly_review_trend", reviews.monthly_review_trend_job),
    ("cumulative_reviews", reviews.cumulative_reviews_job),
    ("review_activity_heatmap", reviews.review_activity_heatmap_job),
    ("negative_review_flags", reviews.negative_review_flags_job),
    ("reviews_per_product", reviews.reviews_per_product_job),
    ("rating_comparison", reviews.rating_comparison_job),
    ("rating_discrepancies", reviews.rating_discrepancies_job),
    ("category_performance", reviews.category_performance_job),
    ("brand_performance", reviews.brand_performance_job),
    ("top_brands_by_rating", reviews.top_brands_by_rating_job),
    ("most_reviewed_products", reviews.most_reviewed_products_job),
    ("policy_impact", reviews.policy_impact_job),
    ("policy_warranty_matrix", reviews.policy_warranty_matrix_job),
    ("top_reviewers", reviews.top_reviewers_job),
    ("most_negative_products", reviews.most_negative_products_job),
    ("catalog_ingest", ingest.catalog_ingest_job),
]


@pytest.mark.parametrize("name,job", JOBS, ids=[n for n, _ in JOBS])
def test_matches_sql(spark, folder, name, job):
    assert_same(job(spark, folder), folder, oracle(name))


@pytest.mark.parametrize("name,job", JOBS[:3], ids=[n for n, _ in JOBS[:3]])
def test_matches_sql_on_odd_rows(spark, name, job):
    from tests.conftest import data_dir

    odd = data_dir("odd")
    assert_same(job(spark, odd), odd, oracle(name))


def test_approx_quantiles_within_rank_tolerance(spark, folder):
    flat = products.flat_products_job(spark, folder)
    got = {r.category: r for r in products.category_price_quantiles_approx(flat).collect()}
    exact = (
        flat.where(F.col("category").isNotNull() & F.col("price").isNotNull())
        .groupBy("category").agg(F.sort_array(F.collect_list("price")).alias("prices")).collect()
    )
    for row in exact:
        prices, n = row.prices, len(row.prices)
        r = got[row.category]
        assert r.n == n
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.9, r.p90)):
            ranks = [i for i, p in enumerate(prices) if p == v]
            assert ranks, "reported value must be a price of the category"
            slack = max(1, 0.01 * n)
            assert any(abs(i - q * (n - 1)) <= slack + 1 for i in ranks)


def test_kpis_one_row(spark, folder):
    rows = ingest.business_kpis_job(spark, folder).collect()
    assert len(rows) == 1
    assert rows[0].reviewed_products + rows[0].unreviewed_products == rows[0].product_count
