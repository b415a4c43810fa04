"""Property tests: history features equal a plain-Python computation on random series."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from shipcast.operators import features as FE

PANEL = "week_start date, category string, brand string, whseid string, total_qty double, total_cbm double"

series = st.lists(st.tuples(st.integers(0, 40), st.integers(0, 5)), min_size=1, max_size=30)


def brute(values, spec):
    """Lags and shifted rolling means of one series by hand."""
    out = []
    for i in range(len(values)):
        row = {}
        for n in spec.safe_lags:
            row[spec.lag_name(n)] = values[i - n] if i - n >= 0 else None
        for n in spec.windows:
            window = values[max(0, i - spec.h - n + 1): max(0, i - spec.h + 1)] if i - spec.h >= 0 else []
            row[spec.rolling_name(n)] = sum(window) / n if len(window) == n else None
        out.append(row)
    return out


@settings(max_examples=15, deadline=None)
@given(rows=series, horizon=st.integers(1, 3))
def test_history_features_match_brute_force(spark, rows, horizon):
    # Made-up weekly series: (week offset, quantity) pairs; repeated offsets are dropped.
    seen = {}
    for week, qty in rows:
        seen.setdefault(week, float(qty))
    weeks = sorted(seen)
    start = dt.date(2024, 1, 1)
    data = [(start + dt.timedelta(days=7 * w), "C", "B", "W", seen[w], 0.0) for w in weeks]
    spec = FE.FeatureSpec(horizon=horizon, lags=(1, 2, 4), windows=(2, 3))
    df = spark.createDataFrame(data, PANEL)
    got = [r.asDict() for r in df.select("week_start", *FE.lag_columns(spec), *FE.rolling_mean_columns(spec))
           .orderBy("week_start").collect()]
    want = brute([seen[w] for w in weeks], spec)
    for g, w in zip(got, want):
        for k, v in w.items():
            assert (g[k] is None and v is None) or abs(g[k] - v) < 1e-9, (k, g[k], v)


WHITE = "\t\n\x0b\x0c\r \x85\xa0    　"
TEXT = st.text(alphabet=st.sampled_from(list("aAnN/ xyzươạ0") + list(WHITE)), max_size=8)


def python_key(s):
    """Canonical key by hand: strip the listed white space, upper-case, blank and tokens to None."""
    if s is None:
        return None
    t = s.strip(WHITE).upper()
    return None if t in ("", "NA", "N/A", "NAN", "NULL", "NONE") else t


@settings(max_examples=10, deadline=None)
@given(values=st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=40))
def test_canonical_key_matches_a_plain_definition(spark, values):
    from shipcast.functions.text import canonical_key
    # Made-up key texts mixing letters, tokens and Unicode white space.
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.k for r in df.select(canonical_key("s").alias("k")).collect()]
    assert got == [python_key(v) for v in values]


MEASURE = st.one_of(st.none(), st.sampled_from(["1,250", "12d", "NaN", "-", "0,5", " 7 ", "+3", "-2.5", ".5", "5.",
                                                "1e3", "1E-2", "abc", "", "\xa042\t", "--1", "1.2.3"]))


@settings(max_examples=10, deadline=None)
@given(values=st.lists(MEASURE, min_size=1, max_size=20))
def test_measure_parsing_matches_a_plain_definition(spark, values):
    import re
    from shipcast.functions.text import DECIMAL_NUMBER, parse_measure

    def by_hand(s):
        if s is None:
            return None
        t = s.strip(WHITE)
        return float(t) if re.fullmatch(DECIMAL_NUMBER.removeprefix("^").removesuffix("\\z"), t) else None

    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.v for r in df.select(parse_measure("s").alias("v")).collect()]
    assert got == [by_hand(v) for v in values]


DATE_TEXT = st.builds(
    lambda y, m, d, t: f"{y:04d}-{m:02d}-{d:02d}" + t,
    st.integers(1999, 2030), st.integers(0, 13), st.integers(0, 32),
    st.sampled_from(["", " 00:00:00", " 23:59:59", " 24:00:00", " 12:60:00", "T10:00:00", " 9:00:00", " "]))


@settings(max_examples=10, deadline=None)
@given(values=st.lists(st.one_of(st.none(), DATE_TEXT, st.sampled_from(["TBD", "", "22/07/2024"])),
                       min_size=1, max_size=30))
def test_ship_date_parsing_matches_a_plain_definition(spark, values):
    import re
    from shipcast.functions.text import parse_ship_date

    def by_hand(s):
        if s is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?", s):
            return None
        fmt = "%Y-%m-%d %H:%M:%S" if len(s) > 10 else "%Y-%m-%d"
        try:
            return dt.datetime.strptime(s, fmt)
        except ValueError:
            return None

    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.d for r in df.select(parse_ship_date("s").alias("d")).collect()]
    assert got == [by_hand(v) for v in values]


GAP_ROWS = st.lists(st.tuples(st.sampled_from(["A", "B", None]), st.integers(0, 60)), min_size=1, max_size=25)


@settings(max_examples=12, deadline=None)
@given(rows=GAP_ROWS)
def test_date_gaps_match_a_spine_by_hand(spark, rows):
    from shipcast.operators.quality import date_gaps
    # Made-up (series, day offset) rows; any weekday, so the first expected Monday varies.
    start = dt.date(2024, 1, 3)
    data = [(str(start + dt.timedelta(days=d)), g, "b", "w") for g, d in rows]
    df = spark.createDataFrame(data, "week_start string, category string, brand string, whseid string")
    got = {r.category: (r.missing_periods, r.first_missing_date)
           for r in date_gaps(df, "week_start").collect()}
    want = {}
    for g in {g for g, _ in rows}:
        days = sorted({start + dt.timedelta(days=d) for gg, d in rows if gg == g})
        if len(days) < 2:
            continue
        first = days[0] + dt.timedelta(days=(7 - days[0].weekday()) % 7)
        expected = []
        while first <= days[-1]:
            expected.append(first)
            first += dt.timedelta(days=7)
        missing = [d for d in expected if d not in set(days)]
        if missing:
            want[g] = (len(missing), missing[0])
    assert got == want


EVENTS = st.lists(st.tuples(st.sampled_from(["r1", "r2", "r3"]), st.sampled_from(["running", "success", "failed"]),
                            st.integers(0, 5), st.integers(0, 3)), min_size=1, max_size=20)
