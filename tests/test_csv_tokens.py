"""CSV exports with missing tokens and decimals in integer columns."""

from starmart.functions import columns as C
from starmart.schemas import SOURCES
from starmart.sources.raw import read_table


def test_integers_with_tokens_and_decimals(spark, scratch):
    names = [f.name for f in SOURCES["order_payments"].fields]
    values = {"order_id": "a", "payment_sequential": "1", "payment_type": "voucher", "payment_value": "5.00"}
    rows = [",".join({**values, "payment_installments": x}[n] for n in names) for x in ("nan", "NA", "3.0", "4", "")]
    with open(f"{scratch}/p.csv", "w") as f:
        f.write("\n".join([",".join(names), *rows]) + "\n")
    got = read_table(spark, f"{scratch}/p.csv", SOURCES["order_payments"], "csv")
    assert [r.payment_installments for r in got.collect()] == [None, None, 3, 4, None]


def test_trailing_line_break_is_not_part_of_an_id_or_time(spark):
    df = spark.createDataFrame([("0" * 32 + "\n", "0" * 32)], "bad string, good string")
    assert df.filter(df.bad.rlike(C.HEX32)).count() == 0
    assert df.filter(df.good.rlike(C.HEX32)).count() == 1
