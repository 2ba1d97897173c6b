import datetime as dt
from decimal import Decimal

from termgraph.operators import sales

UTC = dt.timezone.utc
LINE = "tx_id long, date timestamp, client_id long, prod_id long, prod_price decimal(12,2), prod_qty int, recorded_at timestamp"


def _lines(spark):
    # Made-up sales lines for the test.
    def t(*a):
        return dt.datetime(*a, tzinfo=UTC)

    rows = [
        (1, t(2019, 1, 1, 0, 0, 0), 10, 100, Decimal("2.50"), 2, t(2019, 1, 1, 1)),
        (2, t(2019, 12, 31, 23, 59, 59), 10, 200, Decimal("1.00"), 3, t(2020, 1, 2)),
        (3, t(2018, 12, 31, 23, 59, 59), 10, 100, Decimal("9.99"), 1, t(2019, 1, 1)),
        (4, t(2020, 1, 1, 0, 0, 0), 10, 100, Decimal("9.99"), 1, t(2020, 1, 1)),
        (5, t(2019, 6, 1, 12), 11, 300, Decimal("4.00"), 1, t(2019, 6, 1, 13)),
        (6, t(2019, 6, 1, 13), 12, 999, Decimal("7.00"), 1, t(2019, 6, 1, 14)),
        (7, t(2019, 6, 1, 14), None, 100, Decimal("1.00"), -1, t(2019, 6, 2)),
        (8, t(2019, 6, 2, 9), 13, 100, None, 1, t(2019, 6, 2, 10)),
        (8, t(2019, 6, 2, 9), 13, 100, None, 1, t(2019, 6, 2, 10)),
        (9, t(2019, 6, 3, 9), 14, None, Decimal("5.00"), 0, t(2019, 6, 3, 10)),
        (10, t(2019, 6, 4, 9), 15, 400, Decimal("5.00"), 2, t(2019, 6, 4, 10)),
    ]
    return spark.createDataFrame(rows, LINE)


def _products(spark):
    rows = [(100, "MEUBLE"), (200, "DECO"), (300, "LUMINAIRE"), (400, "meuble")]
    return spark.createDataFrame(rows, "product_id long, product_type string")


def test_range_includes_both_whole_boundary_days(spark):
    got = {r.tx_id for r in sales.date_range_filter(_lines(spark)).collect()}
    assert got == {1, 2, 5, 6, 7, 8, 9, 10}


def test_daily_sales_counts_every_line(spark):
    got = [tuple(r) for r in sales.daily_sales(_lines(spark)).collect()]
    assert got == [
        (dt.date(2019, 1, 1), Decimal("5.00")),
        (dt.date(2019, 6, 1), Decimal("10.00")),
        (dt.date(2019, 6, 2), None),
        (dt.date(2019, 6, 3), Decimal("0.00")),
        (dt.date(2019, 6, 4), Decimal("10.00")),
        (dt.date(2019, 12, 31), Decimal("3.00")),
    ]


def test_client_report(spark):
    got = {r.client_id: (r.ventes_meubles, r.ventes_deco) for r in sales.client_category_sales(_lines(spark), _products(spark)).collect()}
    assert got == {
        10: (Decimal("5.00"), Decimal("3.00")),
        11: (Decimal("0.00"), Decimal("0.00")),
        None: (Decimal("-1.00"), Decimal("0.00")),
        13: (None, Decimal("0.00")),
        15: (Decimal("0.00"), Decimal("0.00")),
    }


def _add(a, b):
    return b if a is None else (a if b is None else a + b)


def test_client_report_equals_two_level_sum(spark):
    lines, products = _lines(spark), _products(spark)
    inner = sales.client_type_sales(lines, products)
    outer = {}
    for r in inner.collect():
        m, d = outer.get(r.client_id, (None, None))
        outer[r.client_id] = (_add(m, r.ventes_meubles), _add(d, r.ventes_deco))
    one = {r.client_id: (r.ventes_meubles, r.ventes_deco) for r in sales.client_category_sales(lines, products).collect()}
    assert one == outer


def test_orphans_and_daily_types(spark):
    orphans = {r.prod_id: (r.n_lines, r.ventes) for r in sales.orphan_transactions(_lines(spark), _products(spark)).collect()}
    assert orphans == {999: (1, Decimal("7.00")), None: (1, Decimal("0.00"))}
    types = [tuple(r) for r in sales.daily_category_sales(_lines(spark), _products(spark)).collect()]
    assert (dt.date(2019, 6, 4), "meuble", Decimal("10.00")) in types
    assert all(t[0] != dt.date(2019, 6, 3) for t in types)


def test_range_filter_reaches_the_scan(spark, tmp_dir, capsys):
    _lines(spark).write.parquet(f"{tmp_dir}/lines")
    sales.daily_sales(spark.read.parquet(f"{tmp_dir}/lines")).explain()
    plan = capsys.readouterr().out
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date," in plan


def test_days_are_utc_whatever_the_session_time_zone(spark):
    lines = _lines(spark)
    utc = [tuple(r) for r in sales.daily_sales(lines).collect()]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        shifted = [tuple(r) for r in sales.daily_sales(_lines(spark)).collect()]
        kept = {r.tx_id for r in sales.date_range_filter(_lines(spark)).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert shifted == utc
    assert kept == {1, 2, 5, 6, 7, 8, 9, 10}
