"""Whole jobs on an archive of six made-up records, with rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import pytest

from courier.operators.bursts import surging_runs, topic_bursts
from courier.plans import archive, language, text, timeline, topics
from courier.session import fresh_dir
from courier.sources import tables as tb

AT = lambda s: dt.datetime.fromisoformat(s)
MS = lambda s: int(AT(s).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
ANN, BOB, CY = "ann@x.example", "bob@x.example", "cy@y.example"
PLAN = "Budget plan for the new plant."
# uuid, message id, sender, recipients, subject, sent, body, mailbox data. All of it is made up.
MAIL = [
    ("a", "m1", ANN, [BOB], "Budget", "2001-10-15 09:00", f"{PLAN}\nAnn", {"UserName": "ann", "FolderName": "sent"}),
    ("b", "m1", ANN, [BOB], "Budget", "2001-10-15 09:00", f"{PLAN}\nAnn", {"UserName": "bob", "FolderName": "inbox"}),
    ("c", "m2", BOB, [f"Ann <{ANN}>", None], " Re: Budget", "2001-10-15 10:00", f"> {PLAN}\r\nLooks good to me\nBob", {"UserName": "ann", "FolderName": "inbox"}),
    ("d", "m3", ANN, [BOB.upper()], "RE: fw: budget ", "2001-10-15 12:00", f">> {PLAN} \nThanks Bob\n Ann", {"UserName": "ann", "FolderName": "sent"}),
    ("e", " ", None, None, None, "2001-11-01 00:00", None, {}),
    ("f", None, CY, [ANN], "Lunch", "2001-11-05 12:00", "123 456 7", {"UserName": "cy"}),
]
BODY = {u: b for u, _, _, _, _, _, b, _ in MAIL}


@pytest.fixture(scope="module")
def small(spark):
    folder = fresh_dir(spark, "small-archive")
    records = [(u, m, s, to, subject, MS(at), body, fields, AT("2001-12-01")) for u, m, s, to, subject, at, body, fields in MAIL]
    owners = [("ann", ANN, "Ann, A", "Ann", "east"), ("bob", BOB, "Bob, B", None, None), ("dan", "dan@x.example", "Dan, D", "D", "east")]
    requests = [(1, ANN, "budget PLAN, for"), (2, None, "plan budget"), (3, ANN, None), (4, ANN, "bob ann")]
    searches = [(1, ["budget", "plan"]), (2, ["lunch"]), (3, [])]
    for name, rows in {"mail_records": [*records, records[0]], "mailbox_owners": owners, "scoring_requests": requests, "topic_requests": searches}.items():
        spark.createDataFrame(rows, tb.SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def plain(value):
    return round(value, 6) if isinstance(value, float) else value


EXPECTED = {
    archive.message_count: [(7, 6, 4)],
    archive.user_folder_pairs: [("a", "ann", "sent"), ("b", "bob", "inbox"), ("c", "ann", "inbox"), ("d", "ann", "sent")],
    archive.lookup_message: [("a", "m1", ANN, "Budget", MS("2001-10-15 09:00"), BODY["a"])],
    archive.sender_equals: [(u, AT(f"2001-10-15 {at}"), BODY[u]) for u, at in (("a", "09:00"), ("b", "09:00"), ("d", "12:00"))],
    archive.sender_prefix: [(u, ANN, AT(f"2001-10-15 {at}")) for u, at in (("a", "09:00"), ("b", "09:00"), ("d", "12:00"))],
    archive.mail_field_entries: sorted((u, k, v) for u, *_, fields in MAIL for k, v in fields.items()),
    archive.users_with_folder_count: [("ann", 2)],
    archive.folder_stats_trimmed: [(2, 1.5, 0.5, 2, 1, 3)],
    archive.folder_totals: [(2, 3, 1, 2, 1.5)],
    archive.sender_aggregates: [(ANN, 3, 118, AT("2001-10-15 09:00"), AT("2001-10-15 12:00")), (BOB, 1, 54, AT("2001-10-15 10:00"), AT("2001-10-15 10:00")), (CY, 1, 9, AT("2001-11-05 12:00"), AT("2001-11-05 12:00"))],
    archive.sender_message_lists: [(ANN, ["a", "b", "d"]), (BOB, ["c"]), (CY, ["f"])],
    archive.owners_left_join: [("ann", ANN, 3), ("bob", BOB, 1), ("dan", "dan@x.example", 0)],
    archive.senders_right_join: [(ANN, "ann", 3), (BOB, "bob", 1), (CY, None, 1)],
    archive.mailbox_cogroup: [("ann", ["a", "b", "d"], ["a", "c", "d"]), ("bob", ["c"], ["b"]), ("cy", [], ["f"]), ("dan", [], [])],
    archive.reply_times: [("c", "a", BOB, ANN, 3_600_000), ("d", "c", ANN, BOB, 7_200_000)],
    archive.unquoted_mail: [("a", BODY["a"], 0), ("c", "Looks good to me\nBob", 1), ("d", "Thanks Bob\n Ann", 1), ("e", None, 0), ("f", BODY["f"], 0)],
    # Bob gets all of Ann's score, Ann all of Bob's and Cy's: ann = 0.05 + 0.85 * (bob + 0.05), bob = 0.05 + 0.85 * ann.
    archive.key_correspondents: [(ANN, 0.486486, 2), (BOB, 0.463514, 2), (CY, 0.05, 0)],
    text.mostly_letters_fixed: [("a", 0.964286), ("b", 0.964286), ("c", 0.952381), ("d", 0.923077)],
    text.letter_ratio_column: [("a", ANN, 0.964286), ("b", ANN, 0.964286), ("d", ANN, 0.923077)],
    text.author_view_sql: [("a", BODY["a"], 0.964286), ("b", BODY["b"], 0.964286), ("d", BODY["d"], 0.923077)],
    text.letter_filter_sql: [("a", BODY["a"]), ("b", BODY["b"]), ("d", BODY["d"])],
    text.sentence_count_stats: [(3, 2.0, 0.0, 2, 2)],
    timeline.between_times: [("a", AT("2001-10-15 09:00")), ("b", AT("2001-10-15 09:00")), ("c", AT("2001-10-15 10:00")), ("d", AT("2001-10-15 12:00"))],
    timeline.same_day: [("a", AT("2001-10-15 09:00")), ("b", AT("2001-10-15 09:00")), ("c", AT("2001-10-15 10:00")), ("d", AT("2001-10-15 12:00"))],
    timeline.series_pct_of_peak: [(dt.date(2001, 10, 15), 4, 100.0, 100), (dt.date(2001, 11, 5), 1, 25.0, 25)],
    timeline.earliest_messages: [(k + 1, u, AT(at)) for k, (u, *_, at, _, _) in enumerate(MAIL)],
    topics.phrase_search: [(1, "a", 1, 1), (1, "b", 1, 1), (1, "c", 1, 1), (1, "d", 1, 1), (4, "d", 1, 8)],
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_rows_worked_out_by_hand(spark, small, job):
    got = sorted((tuple(map(plain, r)) for r in job(spark, small).collect()), key=repr)
    assert got == sorted(EXPECTED[job], key=repr)


def test_people_who_send_nothing_hand_their_score_on_to_everyone(spark):
    from courier.operators.correspondents import key_correspondents

    links = spark.createDataFrame([("a", "b", 3), ("a", "c", 1)], "sender string, recipient string, n long")
    # With a share s for everyone: a = s, b = s + 0.85 * 0.75 * s, c = s + 0.85 * 0.25 * s.
    got = {r.address: (round(r.score, 6), r.n_received) for r in key_correspondents(links).collect()}
    assert got == {"a": (round(1 / 3.85, 6), 0), "b": (round(1.6375 / 3.85, 6), 3), "c": (round(1.2125 / 3.85, 6), 1)}
    assert key_correspondents(links.limit(0)).count() == 0


def test_time_bounds_are_strict(spark, small):
    found = timeline.between_times(spark, small, "2001-10-15T09:00:00Z", "2001-10-15T12:00:00Z")
    assert [r.uuid for r in found.collect()] == ["c"]


def test_adaptive_filter_takes_the_sender_s_own_ratios(spark, small):
    # Mean 0.950549, deviation 0.019426: two ratios of 0.964286 lie above the mean plus half of that.
    assert [r.uuid for r in text.mostly_letters_adaptive(spark, small, 0.5).orderBy("uuid").collect()] == ["a", "b"]
    assert text.mostly_letters_adaptive(spark, small, 1.0).count() == 0


def test_characters_are_code_points(spark, small):
    from courier.operators.words import char_counts

    counts = char_counts(spark.createDataFrame([("1", "aé\U0001f642a\n"), ("2", None)], "uuid string, body string"))
    assert {r.ch: r.n for r in counts.collect()} == {"a": 2, "é": 1, "\U0001f642": 1, "\n": 1}


def test_summaries_survive_storing(spark, small):
    # The plan's words occur in four of six records, cleared of the stop words; no other term is in two bodies but sign-offs.
    scores = {(r.uuid, r.term): round(r.tfidf, 6) for r in topics.tfidf_roundtrip(spark, small).collect()}
    assert scores["a", "budget"] == scores["c", "plant"] == 0.405465 and scores["a", "ann"] == 0.693147
    lines = {r.line for r in topics.text_export(spark, small).collect()}
    assert "a\tann,budget,new,plan,plant" in lines and len(lines) == 4
    hits = topics.hits_with_messages(spark, small).collect()
    assert sorted((r.request_id, r.uuid, r.body) for r in hits) == [(1, u, BODY[u]) for u in "abcd"]


def test_mail_volume_has_every_subtotal(spark, small):
    rows = {tuple(r)[:6]: tuple(r)[6:] for r in archive.mail_volume_report(spark, small).collect()}
    october, november = dt.date(2001, 10, 1), dt.date(2001, 11, 1)
    assert rows[None, None, None, False, False, False] == (6, 3)
    assert rows["ann", None, None, True, False, False] == (3, 2)
    # Mail without a folder, over all users, is not the total.
    assert rows[None, None, None, False, True, False] == (2, 1)
    assert rows[None, None, november, True, True, True] == (1, 0)
    assert rows["ann", "sent", october, True, True, True] == (2, 1)
    for level in {key[3:] for key in rows}:
        assert sum(n for key, (n, _) in rows.items() if key[3:] == level) == 6
    assert len({key[3:] for key in rows}) == 8


def test_whole_attribution_job_runs_without_training_mail(spark, small):
    assert language.author_attribution_test(spark, small, "2001-01-01T00:00:00Z").count() == 0


def cheapest_runs(totals, matches):
    """The runs of surging days of the cheapest labelling, by trying all of them."""
    share, n = sum(matches) / sum(totals), len(totals)
    best = []
    for labels in itertools.product((0, 1), repeat=n):
        starts = sum(a < b for a, b in zip((0, *labels), labels, strict=False))
        cost = starts * math.log(n)
        for label, d, r in zip(labels, totals, matches, strict=True):
            q = share * (1 + label)
            cost -= r * math.log(q) + (d - r) * math.log(1 - q)
        best.append((cost, labels))
    least = min(best)[0]
    labels = min(own for cost, own in best if cost <= least + 1e-9)
    days = [k for k in range(n) if labels[k]]
    return [(k, next(j for j in range(k, n) if j + 1 == n or not labels[j + 1])) for k in days if not k or not labels[k - 1]]


def test_surges_are_the_cheapest_labelling():
    pick, surges = random.Random(3), 0
    for _ in range(300):
        totals = [pick.randint(1, 30) for _ in range(pick.randint(1, 9))]
        matches = [min(d, pick.choice([0, 0, 1, d // 2, d])) for d in totals]
        if 0 < 2 * sum(matches) < sum(totals):
            assert surging_runs(totals, matches) == cheapest_runs(totals, matches)
            surges += bool(surging_runs(totals, matches))
    assert surges > 50


def test_bursts_skip_days_without_mail(spark):
    # Ten mails on each of six dates; a topic fills the third and the fourth, which lie a month apart.
    dates = ["2001-01-01", "2001-01-02", "2001-01-03", "2001-02-03", "2001-02-04", "2001-02-05"]
    mail = [(f"{k}-{j}", MS(day) + j) for k, day in enumerate(dates) for j in range(10)]
    hits = [(7, f"{k}-{j}") for k in (2, 3) for j in range(9)] + [(8, u) for u, _ in mail] + [(9, "0-0")]
    found = topic_bursts(spark.createDataFrame(mail, "uuid string, date_utc_epoch long"), spark.createDataFrame(hits, "request_id long, uuid string"))
    assert [tuple(r) for r in found.collect()] == [(7, dt.date(2001, 1, 3), dt.date(2001, 2, 3), 18)]
