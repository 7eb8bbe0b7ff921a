import pytest

from shopstream.plans import products
from tests.compare import assert_same, duck


@pytest.mark.parametrize("scale", ["sf_small", "sf_mid", "odd_dir"])
def test_area_top_products_matches_sql(spark, request, scale):
    base = request.getfixturevalue(scale)
    df = products.area_top_products_job(spark, base)
    assert df.count() > 0
    assert_same(df, duck(base), products.AREA_TOP_PRODUCTS_SQL)


def test_product_status_matches_sql(spark, sf_mid):
    assert_same(products.product_status_report(spark, sf_mid), duck(sf_mid), products.PRODUCT_STATUS_SQL)
