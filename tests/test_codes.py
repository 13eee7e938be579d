"""Text codes against an independent reading of their definition over UTF-16 units."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from blotter.functions import shift_xor_hash, signed_byte_sum


def utf16_units(text: str) -> list[int]:
    data = text.encode("utf-16-be")
    return [int.from_bytes(data[i : i + 2], "big") for i in range(0, len(data), 2)]


def to_int32(v: int) -> int:
    v &= 0xFFFFFFFF
    return v - (1 << 32) if v >= (1 << 31) else v


def expected_hash(text: str, modulus: int = 2147483647) -> float:
    h = 0
    for u in utf16_units(text):
        h = to_int32(to_int32(h << 5) ^ (h >> 27) ^ u)
    r = abs(h) % modulus
    return float(-r if h < 0 else r)


def expected_byte_sum(text: str) -> float:
    total = 0
    for u in utf16_units(text):
        b = u & 0xFF
        total += b - 256 if b >= 128 else b
    return float(total)


KNOWN_TIMES = {
    "0:05:09": 1998220853,
    "01:02:03": 924446655,
    "12:00:00": -149360716,
    "13:05:09": -1223004227,
    "23:59:59": 1219727589,
    "0:00:00": 1998122556,
    "00:00:00": 1998122940,
    "01:00:00": 924381116,
    "05:00:01": 924381116,
    "22:21:00": 147296332,
    "21:17:00": -923496372,
    "20:22:00": -2000285620,
}
KNOWN_CATEGORIES = {
    "THEFT": 379,
    "BATTERY": 539,
    "BURGLARY": 616,
    "NARCOTICS": 678,
    "OTHER OFFENSE": 936,
    "AB": 131,
    "BA": 131,
    "CAFÉ": 147,
}


def _codes(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s STRING")
    return {r["s"]: (r["h"], r["b"]) for r in df.select("s", shift_xor_hash("s").alias("h"), signed_byte_sum("s").alias("b")).collect()}


def test_known_time_codes(spark):
    got = _codes(spark, list(KNOWN_TIMES))
    assert {t: got[t][0] for t in KNOWN_TIMES} == {t: float(v) for t, v in KNOWN_TIMES.items()}


def test_known_category_codes(spark):
    got = _codes(spark, list(KNOWN_CATEGORIES))
    assert {t: got[t][1] for t in KNOWN_CATEGORIES} == {t: float(v) for t, v in KNOWN_CATEGORIES.items()}


def test_independent_reading_agrees_on_known_values():
    assert all(expected_hash(t) == v for t, v in KNOWN_TIMES.items())
    assert all(expected_byte_sum(t) == v for t, v in KNOWN_CATEGORIES.items())


TEXT = st.text(
    alphabet=st.characters(blacklist_categories=("Cs",), max_codepoint=0x10FFFF), min_size=0, max_size=40
)


@settings(max_examples=30, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=30))
def test_codes_match_definition(spark, texts):
    got = _codes(spark, texts)
    for t in texts:
        assert got[t] == (expected_hash(t), expected_byte_sum(t)), repr(t)


def test_non_bmp_characters_count_as_two_units(spark):
    texts = ["a\U0001f600", "\U0001f600", "盗窃", "ＴＨＥＦＴ"]
    got = _codes(spark, texts)
    for t in texts:
        assert got[t] == (expected_hash(t), expected_byte_sum(t))
