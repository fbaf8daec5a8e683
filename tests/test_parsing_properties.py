"""The column readers agree with plain-Python readings of the same rules on generated text."""

import re
from decimal import Decimal, InvalidOperation, localcontext

from hypothesis import given, settings
from hypothesis import strategies as st

from retail_insights.functions.parsing import customer_key, money, num, whole

ALPHABET = "0123456789+-. eE$,x"
texts = st.lists(st.text(alphabet=ALPHABET, min_size=0, max_size=12), min_size=1, max_size=60)

NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def py_key(s):
    t = s.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -(2**63) <= v < 2**63 else None


def py_decimal(s):
    t = s.strip(" ")
    if not NUMBER.fullmatch(t):
        return None
    try:
        return Decimal(t)
    except InvalidOperation:
        return None


def py_money(s):
    d = py_decimal(s)
    if d is None or abs(d) >= Decimal(10) ** 30:
        return None
    with localcontext() as ctx:
        ctx.prec = 100
        q = d.quantize(Decimal("0.000001"), rounding="ROUND_HALF_UP")
    return q if abs(q) < Decimal(10) ** 18 else None


def py_whole(s):
    d = py_decimal(s)
    if d is None or abs(d) >= Decimal(10) ** 29:
        return None
    with localcontext() as ctx:
        ctx.prec = 100
        v = int(d)
    return v if -(2**31) <= v < 2**31 else None


def py_num(s):
    d = py_decimal(s)
    return None if d is None else float(s.strip(" "))


@settings(max_examples=25, deadline=None)
@given(texts)
def test_readers_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select(customer_key("s"), money("s"), whole("s"), num("s")).collect()
    for value, (key, amount, integer, number) in zip(values, got):
        assert key == py_key(value), value
        assert amount == py_money(value), value
        assert integer == py_whole(value), value
        expected = py_num(value)
        assert (number is None and expected is None) or number == expected, value
