"""Property tests against brute-force Python models."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sitelens.functions import flag_is_set
from sitelens.operators import messages as msg
from sitelens.plans.jobs import sitecount_table
from sitelens.sources.kafka import LOG_SCHEMA

SLOW = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
FAST = settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))

VALUE_COLS = ["operateur", "region", "nb_sites_2g", "nb_sites_3g", "nb_sites_4g"]


def model_current(puts):
    """Per key and column, the value of the greatest (batch_id, write_id) put
    where it is non-null."""
    best = {}
    for p in puts:
        if p[0] is None:
            continue
        row = best.setdefault(p[0], {})
        for i, c in enumerate(VALUE_COLS):
            v = p[1 + i]
            if v is None:
                continue
            order = (p[6], p[7])
            if c not in row or order > row[c][0]:
                row[c] = (order, v)
    return sorted(
        ((k,) + tuple(row.get(c, (None, None))[1] for c in VALUE_COLS) for k, row in best.items()), key=repr
    )


put = st.tuples(
    st.sampled_from(["a", "b", "B", "b ", None]),
    st.one_of(st.none(), st.sampled_from(["x", "y", ""])),
    st.one_of(st.none(), st.sampled_from(["r1", "r2"])),
    st.one_of(st.none(), st.integers(0, 9)),
    st.one_of(st.none(), st.integers(0, 9)),
    st.one_of(st.none(), st.integers(0, 9)),
    st.integers(0, 3),
)


@SLOW
@given(puts=st.lists(put, min_size=1, max_size=25), cut=st.integers(1, 3), data=st.data())
def test_keyed_upsert_matches_model(spark, tmp_path_factory, puts, cut, data):
    rows = [p + (i,) for i, p in enumerate(puts)]  # write_id unique, in arrival order
    schema = (
        "key string, operateur string, region string, nb_sites_2g int, nb_sites_3g int, nb_sites_4g int,"
        " batch_id bigint, write_id bigint"
    )
    table = sitecount_table(spark, str(tmp_path_factory.mktemp("keyed")))
    # apply the batches in pieces and in a random order, one piece twice
    batch_ids = sorted({r[6] for r in rows})
    order = data.draw(st.permutations(batch_ids))
    pieces = [order[i::cut] for i in range(cut)]
    for piece in pieces + pieces[:1]:
        part = [r for r in rows if r[6] in piece]
        if part:
            table.write_batches(spark.createDataFrame(part, schema))
    got = sorted((tuple(r) for r in table.current().collect()), key=repr)
    assert got == model_current(rows)


INT_RE = re.compile(r"[+-]?[0-9]+")


def model_int(field):
    if field is None or not INT_RE.fullmatch(field):
        return None
    v = int(field)
    return v if -(2**31) <= v < 2**31 else None


def model_parse(value):
    if value is None:
        return (None,) * 5, False
    parts = value.split(";", 4)
    def get(i):
        return parts[i] if i < len(parts) else None

    rec = (model_int(get(0)), get(1), get(2), get(3), model_int(get(4)))
    ok = len(parts) == 5 and rec[0] is not None and rec[4] is not None
    return rec, ok


message = st.one_of(
    st.none(),
    st.text(alphabet="0123456789;+- a\r\"2A", max_size=24),
    st.lists(st.sampled_from(["7", "+7", "-7", "007", "2147483648", "2A", "", " 7", "x"]), min_size=1, max_size=7).map(";".join),
)


@FAST
@given(values=st.lists(message, min_size=1, max_size=40))
def test_parse_matches_model(spark, values):
    import datetime as dt

    rows = [(None, None if v is None else v.encode(), "t", 0, i, dt.datetime(2026, 3, 2), 0) for i, v in enumerate(values)]
    log = spark.createDataFrame(rows, LOG_SCHEMA)
    got = [tuple(r) for r in msg.parse_records(msg.with_validity(log), keep=("offset", "well_formed")).orderBy("offset").collect()]
    for (c, n, d, g, i, _, ok), v in zip(got, values):
        rec, want_ok = model_parse(v)
        assert (c, n, d, g, i) == rec, v
        assert ok == want_ok, v


FLAG_RE = re.compile(r"\+?0*1(\.[0-9]*)?")


@FAST
@given(texts=st.lists(st.text(alphabet="01+.2 ,-na/", max_size=6), min_size=1, max_size=40))
def test_flag_rule_matches_model(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "f string")
    got = [r[0] for r in df.select(flag_is_set("f")).collect()]
    assert got == [bool(FLAG_RE.fullmatch(t)) for t in texts]


coord = st.one_of(st.none(), st.text(alphabet="0 12,.9éÎ😀a", max_size=5))


@FAST
@given(points=st.lists(st.tuples(st.sampled_from(["orange", "ORANGE", "Orange "]), st.sampled_from(["r", None]), coord, coord), min_size=1, max_size=40))
def test_chunked_coordinate_lists_match_sorted(spark, points):
    from sitelens.operators import sites

    df = spark.createDataFrame(points, "nom_op string, nom_reg string, x_lambert_93 string, y_lambert_93 string")

    def text(x, y):
        return ", ".join(v for v in (x, y) if v is not None)

    want = {}
    for op, reg, x, y in points:
        if op.lower() == "orange":
            want.setdefault(reg, []).append(text(x, y))
    got = {r["nom_reg"]: r["coordinates"] for r in sites.site_coordinates(df, "orange").collect()}
    assert got == {k: sorted(v) for k, v in want.items()}

    want_pairs = {}
    for op, reg, x, y in points:
        if op.lower() == "orange":
            want_pairs.setdefault(reg, []).append((x, y))
    got_pairs = {r["nom_reg"]: [tuple(p) for p in r["coordinates"]] for r in sites.site_coordinate_pairs(df, "orange").collect()}

    def key(p):
        return tuple((v is not None, v or "") for v in p)

    assert got_pairs == {k: sorted(v, key=key) for k, v in want_pairs.items()}


@FAST
@given(points=st.lists(st.tuples(st.sampled_from(["r1", "r2", None]), coord, coord), min_size=1, max_size=40), prefix=st.integers(1, 9))
def test_chunks_concatenate_to_the_whole_list(spark, points, prefix):
    from sitelens.operators import sites

    df = spark.createDataFrame([("Orange", r, x, y) for r, x, y in points], "nom_op string, nom_reg string, x_lambert_93 string, y_lambert_93 string")
    whole = {r["nom_reg"]: r["coordinates"] for r in sites.site_coordinates(df, "orange").collect()}
    joined = {}
    chunks = sorted(
        ((r["nom_reg"], r["chunk"], r["coordinates"]) for r in sites.site_coordinate_chunks(df, "orange", prefix).collect()),
        key=lambda t: (repr(t[0]), t[1] is not None, t[1] or ""),
    )
    for reg, _, coords in chunks:
        joined.setdefault(reg, []).extend(coords)
    assert joined == whole
