"""Laws the jobs must satisfy on the sample tables."""

from __future__ import annotations

from pyspark.sql import functions as F
from courier.operators import mailbox as mb
from courier.operators.sampling import sample_rows
from courier.plans import archive, language
from courier.sources.tables import read_table


def test_histogram_counts_sum_to_users(spark, sf001):
    per_user = archive.folders_per_user(spark, sf001)
    hist = mb.histogram(per_user)
    assert hist.count() == 100
    assert hist.agg(F.sum("n")).first()[0] == per_user.count()


def test_trigram_count_is_tokens_plus_two(spark, sf001):
    grams = language.trigrams(spark, sf001)
    per_sentence = grams.groupBy("author_addr", "uuid", "pos").agg(F.count("*").alias("rows"))
    corpus = language.author_corpus(spark, sf001).select(
        "author_addr", "uuid", "pos", F.size(F.split(F.trim(F.regexp_replace("sentence", r"\s+", " ")), " ")).alias("k")
    )
    bad = per_sentence.join(corpus, ["author_addr", "uuid", "pos"]).where(F.col("rows") != F.col("k") + 2)
    assert bad.count() == 0


def test_model_shares_sum_to_one(spark, sf001):
    model = language.markov_model(spark, sf001)
    sums = model.groupBy("author_addr", "w1", "w2").agg(F.sum("p").alias("s"))
    assert sums.where(F.abs(F.col("s") - 1.0) > 1e-9).count() == 0
    grams = language.trigrams(spark, sf001)
    assert model.agg(F.sum("n")).first()[0] == grams.count()


def test_sample_does_not_depend_on_partitioning(spark, sf001):
    mail = read_table(spark, sf001, "mail_records").select("uuid", "body").dropDuplicates(["uuid"])
    a = [r.uuid for r in sample_rows(mail.repartition(3), 10, 42).collect()]
    b = [r.uuid for r in sample_rows(mail.repartition(11), 10, 42).collect()]
    assert sorted(a) == sorted(b) and len(a) == 10


def test_finished_random_sentences_score_above_zero(spark, sf0001):
    out = language.author_sentence_generation(spark, sf0001)
    finished = out.where(~F.col("random_truncated"))
    reqs = read_table(spark, sf0001, "generation_requests").where((F.col("w1") == "") & (F.col("w2") == ""))
    starts = finished.join(reqs.select("request_id", "author_addr"), "request_id")
    known = starts.where(F.length("random_sentence") > 0)
    assert known.count() > 0
    assert known.where(F.col("random_log_prob").isNull()).count() == 0
