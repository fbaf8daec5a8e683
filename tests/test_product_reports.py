"""Product reports against results worked out by hand, on made-up lines."""

from retail_insights.plans.product_reports import products_bought_together, sales_by_category

LINE = "order_id string, customer_id string, product_id string, quantity string, price string"


def test_sales_by_category_keeps_every_line(spark):
    lines = [
        ("1", "1", "0042", "2", "10.10"),
        ("1", "1", " 42", "x", "0.005"),
        ("2", None, "7", "1", "free"),
        ("3", "9", "8", "3", "1"),
        ("3", "9", "SKU-17", None, None),
        ("4", "9", None, "1", "2"),
    ]
    products = spark.createDataFrame([(42, "Pens", "Office"), (7, "Rug", ""), (9, "Cup", "Kitchen")], "product_id bigint, name string, category string")
    got = {r["category"]: tuple(r)[1:] for r in sales_by_category(spark.createDataFrame(lines, LINE), products).collect()}
    assert got == {"Office": (2, 2.0, 10.11), "Other": (4, 5.0, 3.0)}


def test_products_bought_together_counts_orders_once(spark):
    # Order 1 is used by two customers and by lines without a customer
    lines = [("1", "a", "p"), ("1", "a", "q"), ("1", "a", "q"), ("1", "b", "p"), ("1", None, "p"), ("1", None, "q"), ("2", "a", "10"), ("2", "a", "9"), ("2", "a", None)]
    sales = spark.createDataFrame([(*line, "1", "1") for line in lines], LINE)
    got = sorted(tuple(r) for r in products_bought_together(sales).collect())
    assert got == [("10", "9", 1, 1, 1, 4.0), ("p", "q", 2, 3, 2, 2 * 4 / 6)]
