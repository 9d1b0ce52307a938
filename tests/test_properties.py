"""Property tests: the message codec round-trips any reading, and the gear
rule equals exact rational rounding for any speed and band."""

from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gearwatch.functions.codec import encode_json, parse_json
from gearwatch.functions.rules import expected_gear
from gearwatch.schemas import READING_SCHEMA

ints = st.one_of(st.none(), st.integers(min_value=-(2**31), max_value=2**31 - 1))
texts = st.one_of(st.none(), st.text(max_size=40))
readings = st.lists(st.tuples(texts, texts, ints, ints, ints, ints), min_size=1, max_size=25)


@settings(max_examples=15, deadline=None)
@given(readings)
def test_encoded_readings_decode_to_themselves(spark, rows):
    df = spark.createDataFrame(rows, READING_SCHEMA)
    encoded = df.select(encode_json(list(READING_SCHEMA.names)).alias("value"))
    back = parse_json(encoded, "value", READING_SCHEMA).collect()
    assert sorted(map(tuple, back), key=repr) == sorted(rows, key=repr)


def _round_half_away(q: Fraction) -> int:
    n = abs(q)
    whole = int(n)
    if n - whole >= Fraction(1, 2):
        whole += 1
    return whole if q >= 0 else -whole


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=-(2**31), max_value=2**31 - 1), min_size=1, max_size=30),
       st.integers(min_value=1, max_value=500))
def test_expected_gear_is_exact_rounding(spark, speeds, band):
    df = spark.createDataFrame([(s,) for s in speeds], "speed int")
    got = [r[0] for r in df.select(expected_gear(F.col("speed"), band)).collect()]
    assert got == [_round_half_away(Fraction(s, band)) for s in speeds]
