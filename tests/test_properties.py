"""Line parsing agrees with plain-Python statements of the rules on many generated lines."""

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from sluice.functions.text import INT_OVERFLOW_TOKEN, WHITESPACE_CHARS
from sluice.operators import scan
from tests.lines import lines_df

TOKENS = ["1", "09", "69", "0", "-2", "+6", "3.5", "x", "", "١٨", "2147483647", "2147483648", "0002147483648",
          "99999999999", "40000", "1\t2", "　", "²"]
SPACES = [" ", "  ", "\t", " ", "　", ""]
DATES = ["3/7/2021", "03/07/2021", "12/31/1999", "2/29/2024", "2/29/2100", "02/30/2021", "13/1/2021", "0/1/2021",
         "1/0/2021", "1/1/0000", "1/1/0001", "03/07/21", "2021-03-07", " 3/7/2021", "3/7/2021 ", "０７/１２/２０１７",
         "Draw Date", "", "11/5/19999", "4/31/2020", "9/30/2020"]


def py_numbers(raw):
    tokens = (raw or "").strip().split(" ")
    out = []
    for t in tokens:
        if t and t.isascii() and t.isdigit():
            v = int(t)
            out.append(v if v <= 2**31 - 1 else None)
    return out


def py_date(raw):
    if raw is None:
        return None
    parts = raw.split("/")
    if len(parts) != 3 or not all(p.isascii() and p.isdigit() for p in parts):
        return None
    m, d, y = parts
    if not (1 <= len(m) <= 2 and 1 <= len(d) <= 2 and len(y) == 4):
        return None
    try:
        day = dt.date(int(y), int(m), int(d))
    except ValueError:
        return None
    return f"{day.year:04d}-{day.month:02d}-{day.day:02d}"


def random_line(rng):
    date = rng.choice(DATES)
    numbers = rng.choice(SPACES) + " ".join(rng.choice(TOKENS) for _ in range(rng.randint(0, 8))) + rng.choice(SPACES)
    return f"{date},{numbers},{rng.choice(['2', '', 'x'])}"


def test_generated_lines_parse_like_the_rules(spark):
    rng = random.Random(17)
    text = "\n".join(random_line(rng) for _ in range(3000))
    df = lines_df(spark, {"f": text})
    got_numbers = {r.line_id: (r.raw_numbers, r.winning_numbers) for r in scan.parse_numbers(df).collect()}
    got_dates = {r.line_id: (r.raw_date, r.draw_date) for r in scan.date_reformat(df).collect()}
    for line_id, (raw, numbers) in got_numbers.items():
        assert numbers == py_numbers(raw), raw
    for line_id, (raw, iso) in got_dates.items():
        assert iso == py_date(raw), raw


def test_python_whitespace_set_is_complete():
    assert set(WHITESPACE_CHARS) == {chr(c) for c in range(0x110000) if chr(c).isspace()}


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 10**12).map(str), st.sampled_from(TOKENS)), max_size=6),
       st.sampled_from(SPACES), st.sampled_from(SPACES))
def test_overflow_regex_matches_the_rule(tokens, lead, tail):
    import re

    raw = lead + " ".join(tokens) + tail
    stripped = raw.strip(WHITESPACE_CHARS)
    assert bool(re.search(INT_OVERFLOW_TOKEN, stripped)) == (None in py_numbers(raw))
