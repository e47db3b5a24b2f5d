"""Stock cover of SKUs with and without a listing."""

import pytest

from runout.plans.prepare_jobs import cover_features


def test_an_unlisted_sku_has_no_category(spark, tmp_path):
    sold = {1: [2, 4], 2: [1, 1], 3: [100, 100]}
    days = [(sku, f"2025-03-0{i + 3}", v, 1.0, "X", "standard", "depot", "free", 1440.0) for sku, values in sold.items()
            for i, v in enumerate(values)]
    spark.createDataFrame(days, "sku long, date string, sold_quantity long, current_price double, currency string, listing_type "
                                "string, shipping_logistic_type string, shipping_payment string, minutes_active double"
                          ).write.parquet(f"{tmp_path}/daily_sales.parquet")
    spark.createDataFrame([(s, None, "i", "t", "SA", None, None) for s in (1, 2)], "sku long, item_domain_id string, item_id string, "
                          "item_title string, site_id string, product_id string, product_family_id string"
                          ).write.parquet(f"{tmp_path}/listings.parquet")
    spark.createDataFrame([(10 + s, s, 8) for s in (1, 2, 3)], "request_id long, sku long, target_stock long").write.parquet(
        f"{tmp_path}/stock_requests.parquet")
    got = {(r["request_id"], r["scope"]): r["cover"] for r in cover_features(spark, str(tmp_path)).collect()}
    assert len(got) == 9
    # The null category holds SKUs 1 and 2 alone, with a mean of 2; the third takes their median.
    assert [got[r, "group"] for r in (11, 12, 13)] == pytest.approx([4, 4, 4])
    assert got[13, "all"] == pytest.approx(0.08)
