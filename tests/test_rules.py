import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from vaultline.plans import marts as K


def test_measures_examples(spark):
    from vaultline.plans import marts

    class FakeWarehouse:
        def __init__(self, tables, snaps):
            self.tables, self._snaps = tables, snaps

        def table(self, name):
            return self.tables[name]

        def snapshots(self):
            return self._snaps

    s = dt.datetime(2022, 3, 14, 23, 59, 59)
    snaps = spark.createDataFrame([(s,)], "sdts timestamp_ntz")
    psv = spark.createDataFrame(
        [(s, "O1_1", True, False, Decimal(4), "2,50 €", None, None, None),
         (s, "RS1_P", False, True, None, None, Decimal(10), Decimal("10.00"), Decimal(10)),
         (s, "O1_2", True, False, Decimal(20_000_000_000), "250000000", None, None, None),
         (s, "RS2_P", False, True, None, None, Decimal(3), Decimal("250000000.12345678"), Decimal("2.12345679")),
         (s, "RS3_P", False, True, Decimal(7), "3,00", None, None, Decimal(5)),
         (s, "O2_1", True, False, Decimal(7), "1.5", None, None, None),
         (s, "O2_2", True, False, Decimal(3), "0,123456789012", None, None, None),
         (s, "O1_3", True, False, Decimal(1000), "1234567890123456789.5", None, None, None),
         (s, "X_1", False, False, None, None, None, None, None)],
        "sdts timestamp_ntz, position_bk string, has_ws_data boolean, has_rs_data boolean, menge decimal(38,0), "
        "preis string, menge_rs decimal(38,0), preis_rs decimal(20,8), rabatt_rs decimal(20,8)")
    order_sat = spark.createDataFrame([("h1", "O1", dt.datetime(2022, 3, 14, 8), Decimal(10)),
                                       ("h2", "O2", dt.datetime(2022, 3, 14, 8), Decimal("2.1234567891"))],
                                      "hk_order_h string, order_bk string, ldts timestamp_ntz, rabatt decimal(28,10)")
    wh = FakeWarehouse({"order_ws_sat": order_sat}, snaps)
    out = {r.position_bk: r for r in marts.sales_line_measures(wh, psv).collect()}
    web, rs = out["O1_1"], out["RS1_P"]
    assert (web.ordersource, web.gross_profit, web.discount, web.revenue) == ("ws", Decimal(10), Decimal(1), Decimal(9))
    assert (rs.ordersource, rs.gross_profit, rs.discount, rs.revenue) == ("rs", Decimal(100), Decimal("11.8"), Decimal("88.2"))
    large = out["O1_2"]
    assert (large.gross_profit, large.discount) == (Decimal(5 * 10**18), Decimal(5 * 10**17))
    exact = 3 * Decimal("250000000.12345678")
    share = Decimal("0.02") + Decimal("0.0098") * Decimal("2.12345679")
    places = Decimal("1e-12")
    assert out["RS2_P"].discount == (exact * share).quantize(places, ROUND_HALF_UP)
    assert out["RS2_P"].revenue == (exact * (1 - share)).quantize(places, ROUND_HALF_UP)
    assert (out["RS3_P"].amount, out["RS3_P"].price, out["RS3_P"].revenue) == (None, None, None)
    assert out["O2_1"].rate == Decimal("2.1234567891")
    assert out["O2_1"].discount == (Decimal("10.5") * Decimal("0.021234567891")).quantize(places, ROUND_HALF_UP)
    assert (out["O2_2"].price, out["O2_2"].gross_profit) == (Decimal("0.123456789012"), Decimal("0.370370367036"))
    assert out["O2_2"].discount == (Decimal("0.370370367036") * Decimal("0.021234567891")).quantize(places, ROUND_HALF_UP)
    assert (out["O1_3"].gross_profit, out["O1_3"].revenue) == (1234567890123456789500, Decimal("1111111101111111110550"))
    assert (out["X_1"].discount, out["X_1"].revenue) == (0, None)


def test_point_in_time_table_is_shuffled_once_for_all_histories(spark):
    pit = spark.createDataFrame([("k", 1, 3), ("l", 2, 9), (None, 1, 1)], "hk string, a int, b int")
    first = spark.createDataFrame([("k", 1, "a1"), ("k", 2, "a2"), ("l", 2, "l2")], "hk string, a int, x string")
    second = spark.createDataFrame([("k", 3, "b3"), ("l", 3, "no")], "hk string, b int, y string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = K._pointed_at(K._pointed_at(pit, first, "hk", "a"), second, "hk", "b")
        assert sorted(map(tuple, joined.collect()), key=repr) == [("k", 1, 3, "a1", "b3"), ("l", 2, 9, "l2", None), (None, 1, 1, None, None)]
        plan = joined.select("*")._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 3  # one for each table
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
