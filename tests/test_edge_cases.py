"""Reports on hand-sized rows with a malformed line, an unknown customer, shared and unknown places."""

import pytest

from retail_insights.plans import customer_reports as C
from retail_insights.plans import sales_reports as S
from retail_insights.plans import weather_reports as W

from .fixtures import frames


@pytest.fixture(scope="module")
def inputs(spark):
    return frames(spark)


def as_dict(df, key=0, value=-1):
    return {r[key]: r[value] for r in df.collect()}


def test_sales_per_customer_truncates_each_price(inputs):
    users, sales, _ = inputs
    assert as_dict(C.sales_per_customer(users, sales)) == {1: 10, 2: 20, 3: 5, 4: 7, 5: None}


def test_sales_per_customer_exact(inputs):
    users, sales, _ = inputs
    assert as_dict(C.sales_per_customer_exact(users, sales)) == {1: 11.98, 2: 20.5, 3: 5.25, 4: 7.75, 5: None}


def test_avg_quantity_rounds_half_up(inputs):
    _, sales, _ = inputs
    assert as_dict(S.avg_quantity_per_product(sales)) == {"10": 3.0, "20": 5.0, "30": 1.0, "40": 4.0, "50": None}


def test_monthly_and_quarterly_amounts(inputs):
    _, sales, _ = inputs
    assert as_dict(S.monthly_sales_amount(sales)) == {1: 20.5, 3: 5.25, 4: 7.75, 6: 11.98, 12: 100.0, None: None}
    assert as_dict(S.quarterly_sales_amount(sales)) == {1: 25.75, 2: 19.73, 4: 100.0, None: None}


def test_monthly_and_quarterly_quantities(inputs):
    _, sales, _ = inputs
    assert as_dict(S.monthly_sales_quantity(sales)) == {1: 5.0, 3: 1.0, 4: 1.0, 6: 5.0, 12: 4.0, None: None}
    assert as_dict(S.quarterly_sales_quantity(sales)) == {1: 6.0, 2: 6.0, 4: 4.0, None: None}


def test_top_products(inputs):
    _, sales, _ = inputs
    assert [tuple(r) for r in S.top_product_by_quantity(sales).collect()] == [("10", 5)]
    assert [tuple(r) for r in S.top_product_by_price(sales).collect()] == [("40", 100.0)]


def test_top_customer(inputs):
    users, sales, _ = inputs
    assert [tuple(r) for r in C.top_customers(users, sales, k=1).collect()] == [(2, "User 2", 20)]


def test_sales_by_weather_labels(inputs):
    users, sales, weather = inputs
    assert as_dict(W.sales_by_weather(users, sales, weather)) == {
        "Rain": 11.98, "Clear": 25.75, "Other": 7.75, "Snow": None
    }
    assert as_dict(W.avg_sales_by_weather(users, sales, weather)) == {
        "Rain": 5.99, "Clear": 12.88, "Other": 7.75, "Snow": None
    }


def test_joins_keep_users_and_add_no_rows(inputs):
    users, sales, weather = inputs
    joined = C.join_customer_sales(users, sales)
    assert joined.count() == 7
    assert joined.where("customer_id = '99'").count() == 0
    assert joined.where("id = 5 AND order_id IS NULL").count() == 1
    assert joined.where("id = 1").select("email").distinct().collect()[0][0] == "u1@example.invalid"
    assert W.join_weather(users, sales, weather).count() == 7
    flat = C.flat_customer_sales(users, sales)
    assert flat.count() == 7
    assert dict(flat.dtypes)["order_id"] == "bigint" and dict(flat.dtypes)["quantity"] == "double"


def test_sorted_reports_are_ordered_with_nulls_first(spark, data_root):
    import os

    folder = os.path.join(data_root, "odd")
    for runner, part in [(S.run_sales_sorted_by_month, "month"), (S.run_sales_sorted_by_quarter, "quarter")]:
        values = [r[0] for r in runner(spark, folder).select(part).collect()]
        nulls = [v for v in values if v is None]
        assert values[: len(nulls)] == nulls
        rest = values[len(nulls):]
        assert rest == sorted(rest)
