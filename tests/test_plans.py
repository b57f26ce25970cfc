"""Physical plan checks: no pair explosions, no Python on hot paths, pruned scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from courier.operators import correspondents, search
from courier.plans import archive, language, text, timeline, topics

LAZY = [
    (archive, "folders_per_user"), (archive, "folder_stats"), (archive, "folder_histogram"),
    (archive, "folder_stats_trimmed"), (archive, "sender_counts"), (archive, "top_senders"),
    (archive, "sender_equals"), (archive, "sender_aggregates"), (archive, "mailbox_cogroup"),
    (archive, "owners_left_join"), (text, "letter_ratio"), (text, "mostly_letters_adaptive"),
    (text, "text_before_signature"), (text, "split_sentences"), (text, "word_counts"),
    (text, "approx_top_terms"), (topics, "tfidf"), (topics, "document_summaries"), (topics, "near_terms"),
    (topics, "topic_first_day"), (timeline, "hour_of_week"), (timeline, "weekday_trend_report"),
    (timeline, "series_pct_of_peak"), (language, "markov_model"), (language, "sentence_probability"),
    (language, "most_likely_author"), (language, "top_starting_words"),
]


def physical(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


@pytest.mark.parametrize("module,name", LAZY, ids=[n for _, n in LAZY])
def test_no_cartesian_or_python(spark, sf001, module, name):
    plan = physical(getattr(module, name)(spark, sf001))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert node not in plan, f"{name} plans {node}"


def test_only_the_user_function_runs_python(spark, sf001):
    assert "ArrowEvalPython" in physical(text.letter_ratio_column(spark, sf001))


def test_scans_read_only_needed_columns(spark, sf001):
    plan = physical(timeline.hour_of_week(spark, sf001))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "ReadSchema: struct<uuid:string,date_utc_epoch:bigint>" in scan


def test_literal_sender_filter_reaches_the_scan(spark, sf001):
    plan = physical(archive.sender_equals(spark, sf001, sender="someone@example.com"))
    assert "PushedFilters: [IsNotNull(from_addr), EqualTo(from_addr,someone@example.com)]" in plan


def test_no_window_without_partitioning_on_large_inputs(spark, sf001):
    for df in (topics.document_summaries(spark, sf001), language.top_starting_words(spark, sf001), topics.tfidf(spark, sf001)):
        windows = [line for line in physical(df).splitlines() if "Window [" in line]
        assert windows
        assert not [w for w in windows if "], [], [" in w]


def test_max_tf_window_reuses_uuid_partitioning(spark, sf001):
    lines = physical(topics.tfidf(spark, sf001)).splitlines()
    at = next(i for i, line in enumerate(lines) if "Window [max(tf" in line)
    below = [line for line in lines[at + 1 : at + 6] if "Sort [" not in line and "Project [" not in line]
    assert "Exchange" not in below[0]
    assert "BroadcastHashJoin" in below[0]


@pytest.fixture
def no_small_tables(spark):
    """Every table counts as too large to be broadcast unasked."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_term_counts_stay_with_their_mail_whatever_the_vocabulary(spark, sf0001, no_small_tables):
    assert "SortMergeJoin" not in physical(topics.term_frequency(spark, sf0001))


def test_records_are_attached_to_stored_hits(spark, sf0001):
    assert "regexp_extract_all" not in physical(topics.hits_with_messages(spark, sf0001))


def test_time_spans_are_taken_from_stored_hits(spark, sf0001):
    assert "regexp_extract_all" not in physical(topics.topic_time_span(spark, sf0001))


def test_terms_of_seeds_are_looked_up_where_the_index_stands(spark, no_small_tables):
    index = spark.createDataFrame([("a", "plan", 1.0), ("b", "plan", 2.0)], "uuid string, term string, tfidf double")
    records = spark.createDataFrame([("a", 1, "x"), ("b", 2, "y")], "uuid string, date_utc_epoch long, body string")
    related = search.related_mail(spark.createDataFrame([(1, "a")], "request_id long, uuid string"), records, index)
    assert "SortMergeJoin [term" not in physical(related)
    assert [tuple(r) for r in related.collect()] == [(1, 1, "a", "b", 1.0)]


def test_authors_are_compared_on_asked_states_only(spark, sf0001):
    assert "LeftSemi, BuildRight" in physical(language.most_likely_author(spark, sf0001))


def test_scores_of_correspondents_do_not_pass_through_the_driver(spark):
    links = spark.createDataFrame([("a", "b", 2), ("b", "a", 1)], "sender string, recipient string, n long")
    assert "Broadcast" not in physical(correspondents.key_correspondents(links))
