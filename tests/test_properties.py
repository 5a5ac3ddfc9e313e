"""Property checks: exact CSV round trips of arbitrary text, and partition-independent results."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from postflow.operators import activity, engagement
from postflow.plans.slices import SLICE_POST_SCHEMA
from postflow.sources.csv_slices import read_csv_slices, write_csv_slices
from postflow.sources.tables import read_table
from tests.conftest import data_root, scratch

# Arbitrary text, including quotes, separators, CR/LF, tabs, blanks and non-ASCII.
TEXTS = st.one_of(
    st.none(),
    st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\x00"), max_size=40),
    st.sampled_from(["", " ", '"', '""', ",", "\r\n", "\\", '\\"', "a<nil>", "日本", "😀"]),
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(TEXTS, min_size=1, max_size=60))
def test_csv_round_trip_keeps_every_value(spark, texts):
    base = dt.datetime(2025, 1, 1, 0, 0, 0, 123456)
    rows = [
        (f"2025-01-01-0{2 * (i % 3)}", f"h{i}", i, base + dt.timedelta(seconds=i), t, t, None, t)
        for i, t in enumerate(texts)
    ]
    df = spark.createDataFrame(rows, SLICE_POST_SCHEMA)
    out = scratch()
    write_csv_slices(df, out)
    back = read_csv_slices(spark, out, SLICE_POST_SCHEMA).select(*df.columns)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize(
    "job",
    [
        lambda p, r: activity.channel_daily_activity(p, r),
        lambda p, r: activity.author_activity(p, r),
        lambda p, r: engagement.trending_top_k(p, r),
        lambda p, r: engagement.engagement_curve(p, r),
    ],
)
def test_results_do_not_depend_on_input_partitioning(spark, job):
    data_dir = f"{data_root()}/sf0.01"
    posts, reactions = read_table(spark, data_dir, "posts"), read_table(spark, data_dir, "reactions")
    base = sorted(map(tuple, job(posts, reactions).collect()), key=str)
    moved = sorted(map(tuple, job(posts.repartition(11), reactions.repartition(3)).collect()), key=str)
    assert base == moved
