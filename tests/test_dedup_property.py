"""De-duplication against a direct Python statement of the rule, on random
made-up events with repeated ids, conflicting copies and nulls."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from matchday.operators.cleaning import clean_events
from matchday.schemas import RAW_EVENT

KINDS = ["registration", "session_ping", "match", "Session_Ping", None]

payload = st.one_of(
    st.none(),
    st.tuples(
        st.sampled_from([None, "DE", "US"]),
        st.sampled_from([None, "u1", "u2"]),
        st.none(), st.none(), st.none(), st.none(), st.none(),
        st.sampled_from([None, 0, 2]),
        st.none(),
    ),
)
event = st.tuples(
    st.sampled_from([None, 1, 2, 3]),
    st.sampled_from(KINDS),
    st.sampled_from([None, 100, 101]),
    st.none(),
    payload,
)


def _rank(row):
    data = row[4]
    fields = tuple((v is not None, v) for v in data) if data is not None else ()
    return (row[2], row[1], data is not None, fields)


def _expected(rows):
    best = {}
    for r in rows:
        if r[0] is None or r[1] is None or r[2] is None:
            continue
        if r[0] not in best or _rank(r) < _rank(best[r[0]]):
            best[r[0]] = r
    return sorted((r[0], r[1], r[2], r[4]) for r in best.values())


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(event, max_size=12), parts=st.integers(1, 4))
def test_clean_events_matches_rule(spark, rows, parts):
    df = spark.createDataFrame(rows, RAW_EVENT).repartition(parts)
    got = sorted(
        (r.event_id, r.event_type, r.event_timestamp, tuple(r.event_data) if r.event_data else None)
        for r in clean_events(df).collect()
    )
    assert got == _expected(rows)
