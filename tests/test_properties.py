"""Properties: splitting and reordering trades never changes the statistics."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tradewind.operators.parse import parse_lines, well_formed
from tradewind.operators.stats import hourly_stats, merge_stats

# Made-up trades for the test: (minute offset, stock, price in cents, volume).
TRADE = st.tuples(
    st.integers(min_value=0, max_value=600),
    st.sampled_from(["AAA", "aaa", "AAA ", "0417", ""]),
    st.integers(min_value=-500, max_value=50000),
    st.integers(min_value=-10, max_value=10000),
)


def _line(t) -> str:
    minute, stock, cents, volume = t
    ts = dt.datetime(2026, 3, 1) + dt.timedelta(minutes=minute)
    return f"1,{ts:%Y-%m-%d %H:%M:%S},{stock},s,b,{cents / 100},{volume}"


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(trades=st.lists(TRADE, min_size=1, max_size=40), cuts=st.lists(st.integers(0, 40), max_size=3),
       seed=st.randoms())
def test_batches_merge_to_the_whole(spark, trades, cuts, seed):
    lines = [_line(t) for t in trades]
    shuffled = lines[:]
    seed.shuffle(shuffled)
    bounds = sorted({min(c, len(shuffled)) for c in cuts} | {0, len(shuffled)})
    parts = [shuffled[a:b] for a, b in zip(bounds, bounds[1:]) if b > a]

    def stats(rows):
        df = spark.createDataFrame([(r,) for r in rows], "line string")
        return hourly_stats(well_formed(parse_lines(df)))

    whole = stats(lines)
    merged = merge_stats(*[stats(p) for p in parts])
    assert merged.exceptAll(whole).count() == 0 and whole.exceptAll(merged).count() == 0
    total = sum(t[3] for t in trades)
    assert whole.groupBy().sum("volume").first()[0] == total


# Made-up trade fields for the round trip: ids, times, codes, members, prices, volumes.
FIELDS = st.tuples(
    st.integers(min_value=-(2 ** 63), max_value=2 ** 63 - 1),
    st.datetimes(min_value=dt.datetime(1970, 1, 1), max_value=dt.datetime(2100, 12, 31)),
    st.text(alphabet=st.characters(blacklist_characters=",[]\n\r", blacklist_categories=("Cs",)), max_size=8),
    st.text(alphabet="ABCXYZ0123-é ", max_size=12),
    st.floats(min_value=-1e6, max_value=1e6, allow_nan=False),
    st.integers(min_value=-(2 ** 63), max_value=2 ** 63 - 1),
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(FIELDS, min_size=1, max_size=30))
def test_parse_round_trip(spark, rows):
    lines = [f"{i},{t:%Y-%m-%d %H:%M:%S},{code},{m},{m},{repr(p)},{v}" for i, t, code, m, p, v in rows]
    df = spark.createDataFrame([(k, line) for k, line in enumerate(lines)], "k int, line string")
    parsed = well_formed(parse_lines(df)).collect()
    got = sorted((r["trans_id"], r["ts"], r["stock"], r["seller"], r["price"], r["volume"]) for r in parsed)
    want = sorted((i, t.replace(microsecond=0), code, m, p, v) for i, t, code, m, p, v in rows)
    assert got == want
