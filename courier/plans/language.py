"""Jobs for author corpora, trigram models, generation, scoring and attribution.

The requested authors are the distinct author_addr values of the generation
and scoring requests; each author's model is trained on their own signed
prose (see ``operators.cleaning.signed_sentences``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courier.functions import text as tx
from courier.functions.sql import register_letter_ratio
from courier.operators import attribution as at
from courier.operators import cleaning as cl
from courier.operators import generate as gen
from courier.operators import markov as mk
from courier.operators.timeline import epoch_ms
from courier.session import fresh_dir, materialize
from courier.sources.mail import parse_mail_json
from courier.sources.store import write_table
from courier.sources.tables import read_table


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    authors = cl.requested_authors(
        _t(spark, tables_dir, "generation_requests"), _t(spark, tables_dir, "scoring_requests")
    )
    corpus = cl.author_corpus(_t(spark, tables_dir, "mail_records"), _t(spark, tables_dir, "mailbox_owners"), authors)
    return materialize(corpus)


def _model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mk.markov_model(mk.trigrams(_corpus(spark, tables_dir)))


def _counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transition counts of the requested authors: the model without the shares."""
    return mk.transition_counts(mk.trigrams(_corpus(spark, tables_dir)))


def _stored_model(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    return write_table(_model(spark, tables_dir), f"{out}/model")


def author_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _corpus(spark, tables_dir)


def trigrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mk.trigrams(_corpus(spark, tables_dir))


def markov_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir)


def top_starting_words(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return mk.top_starting_words(_counts(spark, tables_dir), k)


def most_likely_next(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mk.most_likely_next(_counts(spark, tables_dir))


def weighted_draws(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One seeded draw per request from its start state."""
    return gen.weighted_draws(_t(spark, tables_dir, "generation_requests"), _counts(spark, tables_dir))


def random_sentences(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One seeded random sentence per request; the transition counts are stored once for the walk."""
    out = out_dir or fresh_dir(spark, "random_sentences")
    counts = write_table(_counts(spark, tables_dir), f"{out}/counts")
    return gen.random_sentences(spark, _t(spark, tables_dir, "generation_requests"), counts, f"{out}/random")


def greedy_sentences(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One greedy sentence per request; only each state's best successor is stored."""
    out = out_dir or fresh_dir(spark, "greedy_sentences")
    best = mk.most_likely_next(_counts(spark, tables_dir))
    return gen.greedy_sentences(spark, _t(spark, tables_dir, "generation_requests"), best, f"{out}/greedy")


def _model_for(spark: SparkSession, tables_dir: str, requests: DataFrame) -> DataFrame:
    """The requested authors' models of the transitions that the sentences of ``requests`` have, stored."""
    grams = mk.of_asked_states(mk.trigrams(_corpus(spark, tables_dir)), requests)
    counts = materialize(mk.transition_counts(mk.merge_unasked(grams, requests)))
    return materialize(mk.with_shares(counts).where("w3 is not null"))


def sentence_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests = _t(spark, tables_dir, "scoring_requests")
    return mk.sentence_scores(requests, _model_for(spark, tables_dir, requests))


def most_likely_author(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests = _t(spark, tables_dir, "scoring_requests")
    return mk.most_likely_author(requests, _model_for(spark, tables_dir, requests))


def author_sentence_generation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build each requested author's model once, generate random and greedy
    sentences, score the random one, and write the sentences table.

    Rerunning with the same ``out_dir`` after a stop reuses the stored model
    and resumes both walks from their last completed step.
    """
    from courier.sources.store import is_complete

    out = out_dir or fresh_dir(spark, "sentence_generation")
    model_path = f"{out}/model"
    if is_complete(spark, model_path):
        model = spark.read.parquet(model_path)
    else:
        model = write_table(_model(spark, tables_dir), model_path)
    requests = _t(spark, tables_dir, "generation_requests")
    rnd = gen.random_sentences(spark, requests, model, f"{out}/random")
    greedy = gen.greedy_sentences(spark, requests, mk.most_likely_next(model), f"{out}/greedy")
    to_score = requests.select("request_id", "author_addr").join(
        rnd.select("request_id", F.col("sentence").alias("random_sentence")), "request_id"
    )
    scores = mk.sentence_scores(to_score, model, "random_sentence")
    result = (
        requests.select("request_id")
        .join(rnd.select("request_id", F.col("sentence").alias("random_sentence"), F.col("truncated").alias("random_truncated")), "request_id", "left")
        .join(greedy.select("request_id", F.col("sentence").alias("greedy_sentence"), F.col("truncated").alias("greedy_truncated")), "request_id", "left")
        .join(scores.select("request_id", F.col("log_prob").alias("random_log_prob")), "request_id", "left")
    )
    return write_table(result, f"{out}/sentences")


def per_author_models(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit and write a trigram model for every mailbox owner with a sign-off."""
    out = out_dir or fresh_dir(spark, "owner_models")
    owners = _t(spark, tables_dir, "mailbox_owners").select("user_name", "address", "sign_off")
    corpus = materialize(cl.signed_sentences(_t(spark, tables_dir, "mail_records"), owners, ("user_name",)))
    model = mk.markov_model(mk.trigrams(corpus, ("user_name",)), ("user_name",))
    return write_table(model, out)


def author_model_build(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, view: str = "author_json_mail"
) -> DataFrame:
    """From a raw JSON-lines export to the most frequent sender's trigram model.

    Lines are parsed against the declared schema and invalid ones skipped; the
    sender's mail is named as a view and filtered in SQL with the registered
    ratio function; the model table is written.
    """
    out = out_dir or fresh_dir(spark, "json_author_model")
    parsed = parse_mail_json(_t(spark, tables_dir, "mail_json_lines")).where(F.col("valid"))
    top = (
        parsed.where(F.col("sender").isNotNull())
        .groupBy("sender")
        .agg(F.count("*").alias("n"))
        .orderBy(F.desc("n"), F.asc("sender"))
        .limit(1)
        .select("sender")
        .scalar()
    )
    name = cl.owner_sign_off(_t(spark, tables_dir, "mailbox_owners"), top)
    parsed.where(F.col("sender").startswith(top)).select("line_id", "payload").createOrReplaceTempView(view)
    register_letter_ratio(spark)
    kept = spark.sql(f"SELECT line_id, payload FROM {view} WHERE letter_ratio(payload) > 0.8")
    text = tx.before_name(tx.strip_forwarded(tx.flatten_lines("payload")), name)
    corpus = kept.select(F.col("line_id").cast("string").alias("uuid"), text.alias("text")).where(
        F.col("text").isNotNull()
    ).select("uuid", F.posexplode(tx.sentences("text")).alias("pos", "sentence"))
    model = mk.markov_model(mk.trigrams(corpus, ()), ())
    return write_table(model, out)


def author_attribution_test(spark: SparkSession, tables_dir: str, cutoff: str = "2001-07-01T00:00:00Z", out_dir: str | None = None) -> DataFrame:
    """Guess the authors of mail sent from ``cutoff`` on by models of what owners wrote before.

    Writes (author, guess, n): how many of an owner's later mails each guess was made for.
    """
    out = out_dir or fresh_dir(spark, "attribution")
    records = _t(spark, tables_dir, "mail_records")
    owners = _t(spark, tables_dir, "mailbox_owners").select("user_name", "address", "sign_off")
    times = records.select("uuid", (F.col("date_utc_epoch") < epoch_ms(cutoff)).alias("early")).distinct()
    grams = mk.trigrams(cl.signed_sentences(records, owners, ("user_name",)), ("user_name",)).join(times, "uuid")
    grams = write_table(grams.select("user_name", "uuid", "w1", "w2", "w3", "early"), f"{out}/grams")
    guesses = at.guess_authors(grams.where("not early"), grams.where("early"))
    return write_table(guesses.groupBy("author", "guess").agg(F.count(F.lit(1)).alias("n")), f"{out}/guesses")
