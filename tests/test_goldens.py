"""Small hand-built inputs with known answers, odd rows included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from courier.functions import text as tx
from courier.operators import cleaning as cl
from courier.operators import mailbox as mb
from courier.operators import search as se
from courier.operators import senders as sd
from courier.operators import tfidf as ti
from courier.operators import words as wd

MS = lambda s: int(dt.datetime.fromisoformat(s).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)


def mail(spark, rows):
    return spark.createDataFrame(rows, "uuid string, body string")


def test_words_in_order_and_lengths(spark):
    m = mail(spark, [("1", "Could you send both reports by noon?"), ("2", "In March, invoices, or in April?")])
    got = [(r.uuid, r.pos, r.word) for r in wd.explode_words(m).orderBy("uuid", "pos").collect()]
    assert [w for _, _, w in got] == ["Could", "you", "send", "both", "reports", "by", "noon", "In", "March", "invoices", "or", "in", "April"]
    dist = {r.length: r.n for r in wd.word_length_distribution(m).collect()}
    assert dist == {2: 4, 3: 1, 4: 3, 5: 3, 7: 1, 8: 1}


def test_drop_stopwords_keeps_order_and_repeats(spark):
    m = mail(spark, [("1", "Could you send the reports? In March, invoices, or in April? April")])
    stop = ("in", "it", "let", "no", "or", "the")
    (row,) = wd.drop_stopwords(m, stop).collect()
    assert row.words == ["could", "you", "send", "reports", "march", "invoices", "april", "april"]


def test_odd_bodies(spark):
    # made-up rows: a repeated record, NULL, empty, blank and CRLF bodies
    m = mail(spark, [("1", "ab 1!"), ("1", "ab 1!"), ("2", None), ("3", ""), ("4", " \t\r\n"), ("5", "Hi.\r\nYo")])
    deduped = m.dropDuplicates(["uuid"])
    ratios = {r.uuid: r.ratio for r in cl.letter_ratio(deduped).collect()}
    assert ratios["1"] == 0.5 and ratios["2"] is None and ratios["3"] is None and ratios["4"] is None
    assert wd.blank_body_count(deduped).first().n == 3
    lengths = {r.uuid: (r.n_chars, r.n_words) for r in wd.message_lengths(deduped).collect()}
    assert lengths["2"] == (None, None) and lengths["3"] == (0, 0) and lengths["5"] == (7, 2)
    assert wd.total_body_chars(deduped).first().total == 5 + 0 + 4 + 7


def test_tokenize(spark):
    m = mail(spark, [("1", "Don't e-mail Café 42"), ("2", None), ("3", "a" * 77 + " ok")])
    toks = {r.uuid: r.tokens for r in ti.tokenize(m).collect()}
    assert toks == {"1": ["don", "t", "e", "mail", "caf"], "2": [], "3": ["ok"]}


def test_longest_run(spark):
    df = spark.createDataFrame([("aaaaah",), ("book",), ("",), ("cat",)], "term string")
    got = {r.term: r.r for r in df.select("term", tx.longest_run("term").alias("r")).collect()}
    assert got == {"aaaaah": 5, "book": 2, "": 0, "cat": 1}


def test_signature_cuts(spark):
    body = "Line one.\nLine two.\n\nSam\nrest"
    m = mail(spark, [("1", body), ("2", "none"), ("3", None), ("4", "x Samantha y")])
    through = {r.uuid: r.text for r in cl.text_through_signature(m, "Sam").collect()}
    assert through == {"1": "Line one.\nLine two.\n\nSam", "4": "x Sam"}
    before = {r.uuid: r.text for r in cl.text_before_signature(m, "Sam").collect()}
    assert before == {"1": "Line one. Line two.  ", "4": "x "}


def test_strip_forwarded_needs_22_hyphens(spark):
    fwd = "keep\nthis " + "-" * 22 + " Forwarded by X\nold"
    near = "keep " + "-" * 20 + " Forwarded by X"
    m = mail(spark, [("1", fwd), ("2", near)])
    got = {r.uuid: r.text for r in cl.strip_forwarded(m).collect()}
    assert got == {"1": "keep this ", "2": near}


def test_split_sentences(spark):
    m = mail(spark, [("1", "Ask Mr. Lee. then go! Él vino? Yes."), ("2", "  "), ("3", "One.  \n Two")])
    got = [(r.uuid, r.pos, r.sentence) for r in cl.split_sentences(m).orderBy("uuid", "pos").collect()]
    assert got == [
        ("1", 0, "Ask Mr."), ("1", 1, "Lee. then go! Él vino?"), ("1", 2, "Yes."),
        ("3", 0, "One."), ("3", 1, "Two"),
    ]


def test_folder_stats_and_histogram(spark):
    per_user = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3), ("d", 6)], "user_name string, n_folders long")
    s = mb.folder_stats(per_user).first()
    assert (s.n_users, s.mean, round(s.stdev, 6), s.max, s.min, s.total) == (4, 3.0, 1.870829, 6, 1, 12)
    hist = [r.n for r in mb.histogram(per_user, buckets=5).orderBy("bucket").collect()]
    assert hist == [1, 1, 1, 0, 1]
    same = spark.createDataFrame([("a", 3), ("b", 3)], "user_name string, n_folders long")
    assert [(r.bucket, r.lower, r.upper, r.n) for r in mb.histogram(same, buckets=5).collect()] == [(0, 3.0, 3.0, 2)]
    empty = same.where("false")
    assert mb.histogram(empty).count() == 0
    e = mb.folder_stats(empty).first()
    assert (e.n_users, e.total, e.mean) == (0, 0, None)


def test_folder_names_compare_exactly(spark):
    # made-up mailbox metadata with case and space variants and missing keys
    recs = spark.createDataFrame(
        [
            ("1", {"UserName": "u", "FolderName": "Inbox"}),
            ("2", {"UserName": "u", "FolderName": "inbox"}),
            ("3", {"UserName": "u", "FolderName": "inbox "}),
            ("3", {"UserName": "u", "FolderName": "inbox "}),
            ("4", {"UserName": "v"}),
            ("5", {}),
        ],
        "uuid string, mail_fields map<string,string>",
    )
    assert {(r.user_name, r.n_folders) for r in mb.folders_per_user(recs).collect()} == {("u", 3)}
    assert [r.folder_name for r in mb.folders_of_user(recs).orderBy("pos").collect()] == ["Inbox", "inbox", "inbox "]


def test_topic_first_day_is_strict(spark):
    recs = spark.createDataFrame(
        [
            ("h1", MS("2001-05-01T09:00:00")),
            ("h2", MS("2001-05-03T12:00:00")),
            ("early", MS("2001-05-01T08:00:00")),
            ("late", MS("2001-05-01T10:00:00")),
            ("next", MS("2001-05-02T10:00:00")),
        ],
        "uuid string, date_utc_epoch long",
    )
    summaries = spark.createDataFrame(
        [(u, ["topic"]) for u in ("h1", "h2", "early", "late", "next")], "uuid string, terms array<string>"
    )
    hits = spark.createDataFrame([(1, "h1", ["topic"]), (1, "h2", ["topic"])], "request_id long, uuid string, summary array<string>")
    spans = se.topic_time_span(hits, recs)
    got = [(r.request_id, r.pos, r.uuid) for r in se.topic_first_day(spans, recs, summaries).collect()]
    assert got == [(1, 1, "late")]


def test_search_needs_every_term_exactly(spark):
    summaries = spark.createDataFrame(
        [("a", ["audit", "memo"]), ("b", ["audit"]), ("c", ["memo", "audit", "zeta"])], "uuid string, terms array<string>"
    )
    reqs = spark.createDataFrame(
        [(1, ["audit", "memo", "audit"]), (2, ["Audit"]), (3, []), (4, None), (5, [" memo"])],
        "request_id long, terms array<string>",
    )
    got = {(r.request_id, r.uuid) for r in se.search_summaries(summaries, reqs).collect()}
    assert got == {(1, "a"), (1, "c")}


def test_tfidf_small_corpus(spark):
    recs = spark.createDataFrame(
        [
            ("1", "Audit audit AUDIT report, the memo."),
            ("2", "audit report report zebra"),
            ("3", "memo: report aaaaah"),
            ("4", "aaaaah of the 2001"),
            ("5", ""),
        ],
        "uuid string, body string",
    )
    counts = ti.term_counts(recs)
    doc_freq = ti.document_frequency(counts)
    assert ti.single_document_terms(doc_freq).first().n == 2
    assert sorted(r.term for r in ti.vocabulary(doc_freq).collect()) == ["audit", "memo", "report"]
    scores = ti.score(ti.term_frequency(counts, ti.vocabulary(doc_freq)), F.lit(5))
    got = {(r.uuid, r.term): round(r.tfidf, 6) for r in scores.collect()}
    assert got == {
        ("1", "audit"): 0.916291, ("1", "memo"): 0.61086, ("1", "report"): 0.34055,
        ("2", "audit"): 0.687218, ("2", "report"): 0.510826,
        ("3", "memo"): 0.916291, ("3", "report"): 0.510826,
    }
    summ = {r.uuid: r.terms for r in ti.summaries(scores).collect()}
    assert summ["1"] == ["audit", "memo", "report"]


def test_near_terms(spark):
    probes = spark.createDataFrame([("kitten",), ("Audit",)], "probe string")
    vocab = spark.createDataFrame([("sitting",), ("audit",), ("audits",)], "term string")
    assert {(r.probe, r.term, r.distance) for r in ti.near_terms(probes, vocab, 3).collect()} >= {("kitten", "sitting", 3)}
    assert {(r.probe, r.term) for r in ti.near_terms(probes, vocab, 2).collect()} == {("Audit", "audit"), ("Audit", "audits")}
    assert {(r.probe, r.term, r.distance) for r in ti.near_terms(probes, vocab, 1).collect()} == {("Audit", "audit", 1)}


CORPUS = ["We ship today.", "We ship today.", "We ship late.", "They wait."]


def test_top_senders_ties_and_nulls(spark):
    # made-up senders: a case variant, a padded variant, NULL and an exact repeat
    recs = spark.createDataFrame(
        [("1", "a@x"), ("2", "a@x"), ("3", "A@x"), ("4", " a@x"), ("5", None), ("6", "b@x"), ("7", "b@x"), ("7", "b@x")],
        "uuid string, from_addr string",
    )
    counts = {r.sender: r.n for r in sd.sender_counts(recs).collect()}
    assert counts == {"a@x": 2, "A@x": 1, " a@x": 1, None: 1, "b@x": 2}
    top = [(r.rank, r.sender) for r in sd.top_senders(recs, 3).collect()]
    assert sorted(top) == [(1, "a@x"), (2, "b@x"), (3, " a@x")]


def test_canonical_table_columns(spark, sf0001):
    from courier.sources.mail import CANONICAL_COLUMNS, canonical_mail
    from courier.sources.tables import read_table

    table = canonical_mail(read_table(spark, sf0001, "mail_records"))
    assert tuple(table.columns) == CANONICAL_COLUMNS
    assert table.count() == table.select("uuid").distinct().count()


def test_subject_threads_strip_markers(spark):
    recs = spark.createDataFrame(
        [
            ("1", "a@x", "Budget", 10),
            ("2", "b@x", "RE: Re:  fw: Budget ", 20),
            ("2", "b@x", "RE: Re:  fw: Budget ", 20),
            ("3", "a@x", "FWD:budget", 5),
            ("4", "c@x", "Re:", 7),
            ("5", "c@x", None, 8),
            ("6", None, "Reply needed", 9),
        ],
        "uuid string, from_addr string, subject string, date_utc_epoch long",
    )
    got = {r.thread: (r.n, r.n_senders) for r in sd.subject_threads(recs).collect()}
    assert got == {"budget": (3, 2), "reply needed": (1, 0)}


def test_json_lines_are_valid_only_as_one_strict_object(spark):
    from courier.sources.mail import parse_mail_json

    # Damaged lines made up for the test.
    lines = {
        '{"headers": {"From": "a@example.com"}, "payload": "x"}': True,
        ' {"payload": null} ': True,
        "{}": True,
        '{"payload": "x"} trailing': False,
        '{"payload": "x"}{"payload": "y"}': False,
        '{"payload": "x"}, {"payload": "y"}': False,
        '{"payload": "x"}]': False,
        "{'payload': 'x'}": False,
        '{"payload": NaN}': False,
        '[{"payload": "x"}]': False,
        '{"payload": "x"': False,
        '"text"': False,
        "": False,
        None: False,
    }
    rows = spark.createDataFrame([(line,) for line in lines], "line string")
    assert {r.line: r.valid for r in parse_mail_json(rows).collect()} == lines


def test_first_day_numbers_many_records_of_one_instant(spark):
    from courier.operators.search import topic_first_day

    spans = spark.createDataFrame([(1, 0, 1000)], "request_id long, first_ms long, last_ms long")
    ids = [f"{k * 7919 % 100:03d}-{k}" for k in range(100)]
    records = spark.createDataFrame([(i, 500) for i in ids] + [("zzz", 400), ("000", 1000)], "uuid string, date_utc_epoch long")
    summaries = records.select("uuid").selectExpr("uuid", "array('term') as terms")
    got = sorted((r.pos, r.uuid) for r in topic_first_day(spans, records, summaries).collect())
    assert got == list(enumerate(["zzz", *sorted(ids)], start=1))


def test_export_files_keep_every_line_in_order(spark, tmp_path):
    import gzip

    from courier.plans.archive import load_export_files

    # Made-up lines: an object, an empty line, a carriage return, text after an object, a list.
    odd = ['{"payload": "a"}', "", '{"payload": "b"}\r', '{"a": 1} x', "[1]", " é ", '{"payload": "a"}']
    many = [f'{{"payload": "{k}"}}' for k in range(5000)]
    (tmp_path / "in" / "deep").mkdir(parents=True)
    (tmp_path / "in" / "deep" / "odd +1.json.gz").write_bytes(gzip.compress("".join(f"{x}\n" for x in odd).encode()))
    (tmp_path / "in" / "many.json").write_text("".join(f"{x}\n" for x in many))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    try:
        got = load_export_files(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    valid = [True, False, True, False, False, False, True]
    want = {("odd +1.json", k + 1, x, v) for k, (x, v) in enumerate(zip(odd, valid, strict=True))}
    want |= {("many.json", k + 1, x, True) for k, x in enumerate(many)}
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_merging_a_batch_again_changes_nothing(spark, tmp_path):
    from courier.operators.archive import merge_by_key

    table = lambda rows: spark.createDataFrame(rows, "uuid string, body string")
    table([("a", "old"), ("b", "stays")]).write.parquet(str(tmp_path / "v=00000"))
    batch = table([("a", "new"), ("c", "added"), ("c", "added")])
    for _ in range(2):
        merged = merge_by_key(spark, str(tmp_path), batch, "uuid")
        assert sorted(map(tuple, merged.collect())) == [("a", "new"), ("b", "stays"), ("c", "added")]


def test_sender_spellings_share_one_address(spark):
    # Sender texts made up for the test.
    texts = ["ann@example.com", " ANN@example.com\t", '"B, Ann" <Ann@Example.com>', "a <b> <ann@example.com", "<>", "  ", None]
    records = spark.createDataFrame([(str(k), t) for k, t in enumerate(texts)] + [("0", texts[0])], "uuid string, from_addr string")
    lines = spark.createDataFrame([("Ann <ann@example.com>",), ("Ann <ann@example.com>",), ("x@example.com",), (None,)], "sender string")
    owners = spark.createDataFrame([("b-a", "Ann@example.com"), ("a-a", "ann@example.com")], "user_name string, address string")
    got = {r.address: (r.n_records, r.n_lines, r.spellings, r.user_name) for r in sd.sender_identities(records, lines, owners).collect()}
    assert got == {
        "ann@example.com": (3, 2, [texts[1], texts[2], "Ann <ann@example.com>", texts[0]], "a-a"),
        "a <b> <ann@example.com": (1, 0, [texts[3]], None),
        "x@example.com": (0, 1, ["x@example.com"], None),
    }


def test_copies_of_a_message_become_one_row(spark):
    row = lambda uuid, message_id, body, user: (uuid, message_id, "a@example.com", 1000, "s", body, {"UserName": user} if user else {})
    rows = [row("2", "<m>", "hi", "b"), row("1", "<m>", "hi", "a"), row("3", "<m>", "hi", None), row("1", "<m>", "hi", "a")]
    rows += [row("4", "<n>", None, "a"), row("5", "<n>", "", "a"), row("6", None, None, None), row("7", " ", "x", "c"), row("8", " ", "x", "c")]
    records = spark.createDataFrame(rows, "uuid string, message_id string, from_addr string, date_utc_epoch long, subject string, body string, mail_fields map<string,string>")
    got = sorted((r.uuid, r.body, r.n_copies, r.mailboxes, r.copies_agree) for r in mb.unique_messages(records).collect())
    assert got == [("1", "hi", 3, ["a", "b"], True), ("4", None, 2, ["a"], False), ("6", None, 1, [], True), ("7", "x", 1, ["c"], True), ("8", "x", 1, ["c"], True)]


def test_terms_that_set_a_month_apart(spark):
    rows = [("1", MS("2001-01-05"), "storm storm gas"), ("2", MS("2001-01-31"), "storm"), ("3", MS("2001-02-01"), "gas lunch"), ("4", MS("2001-02-02"), None)]
    topics = ti.monthly_topics(spark.createDataFrame(rows, "uuid string, date_utc_epoch long, body string"))
    # "gas" is in half of the mail of both months, and "lunch" in one mail only.
    assert [tuple(r) for r in topics.collect()] == [(dt.date(2001, 1, 1), 1, "storm", 2, 0.5)]


def test_mail_related_to_the_earliest_hit(spark):
    records = spark.createDataFrame([("a", 1, "x y"), ("b", 2, "x"), ("c", 2, "x"), ("d", 3, "x y"), ("e", 4, "z"), ("f", 0, "y")], "uuid string, date_utc_epoch long, body string")
    index = spark.createDataFrame(
        [("a", "x", 3.0), ("a", "y", 4.0), ("d", "x", 3.0), ("d", "y", 4.0), ("b", "x", 2.0), ("c", "x", 2.0), ("e", "z", 1.0), ("f", "y", 1.0)],
        "uuid string, term string, tfidf double",
    )
    hits = spark.createDataFrame([(1, "d"), (1, "a"), (2, "e")], "request_id long, uuid string")
    got = sorted((r.request_id, r["rank"], r.seed_uuid, r.uuid, round(r.similarity, 9)) for r in se.related_mail(hits, records, index).collect())
    assert got == [(1, 1, "a", "f", 0.8), (1, 2, "a", "b", 0.6)]
