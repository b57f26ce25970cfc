"""Corpus operators on small made-up texts, against brute force, the tokenizers library and round trips."""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc
import zlib
from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from courier.llm import bpe, exact_dedup, minhash_dedup, packing, substring_dedup, token_files, toxicity
from courier.llm.tokens import LastingIds, library_tokenizer, tokenizer_path, word_encoder
from courier.session import fresh_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Special-token strings, odd white space, combining marks and long runs, made up for the test.
ODD = [None, "", "  ", "\n", "It's  two\tspaces.\nAnd a line", "<|endoftext|>x <|endoftext|>", "é 　日本 \U0001f642", "aaaa " * 9000, "x" * 3000, "İΣ ½ 12", " lead", "trail "]


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("aeioulnrst") for _ in range(pick.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rows = [(k, t) for k, t in enumerate(ODD)] + [(100 + k, prose(k, 40 + 30 * k)) for k in range(12)]
    return [*rows, (200, prose(3, 130)), (201, prose(3, 130).replace(" ", "\n", 5)), (202, None)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # The other columns bear names that the operators use themselves.
    rows = [(i, t, "x", 1, b"y", 2) for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, component string, n long, ids binary, id int").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("doc_id < 0")


def test_prefix_encoding_equals_the_library(docs, texts, empty):
    path = tokenizer_path("word_bpe_49k.json")
    tokenizer = library_tokenizer(path)
    got = {r.doc_id: r for r in bpe.decode_ids(bpe.encode_texts(docs, path), path).collect()}
    for i, text in texts:
        want = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert list(got[i].ids) == want
        assert got[i].decoded == tokenizer.decode(want, skip_special_tokens=False)
    digest = bpe.token_digests(bpe.decode_ids(bpe.encode_texts(docs, path), path)).where("doc_id = 100").first()
    assert digest.ids_sha256 == hashlib.sha256(" ".join(map(str, got[100].ids)).encode()).hexdigest()
    assert bpe.encode_texts(empty, path).count() == 0


def test_packed_pieces_rebuild_documents_without_padding(docs, texts, empty):
    path = tokenizer_path("word_bpe_49k.json")
    tokenizer = library_tokenizer(path)
    pieces, sequences = defaultdict(dict), defaultdict(dict)
    for r in packing.pack_documents(docs, path).collect():
        assert len(r.ids) == 4 * r.length
        pieces[r.doc_id][r.start] = r.ids
        sequences[r.sequence_id][r.offset] = r.length
    for i, text in texts:
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        assert b"".join(p for _, p in sorted(pieces[i].items())) == np.array(want, "<u4").tobytes()
    for places in sequences.values():
        total = 0
        for offset, length in sorted(places.items()):
            assert offset == total
            total += length
        assert total <= packing.CAPACITY and (total == packing.CAPACITY or total & total - 1 == 0)
    assert packing.pack_documents(empty, path).count() == 0


def test_texts_encoded_together_equal_the_library_and_leave_no_table():
    path = tokenizer_path("word_bpe_49k.json")
    tokenizer, encode = library_tokenizer(path), word_encoder(path)
    # Words with marks, accents, digits, apostrophes and special tokens, made up for the test.
    texts = [*ODD, "Don't, STOP!! Été: 1999", "a<|endoftext|>b naïve... ÿ", *(prose(k, 50).title() for k in range(20))]
    want = [np.array(tokenizer.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert encode(pa.array(texts)) == want and encode(pa.array(texts).slice(3, 9)) == want[3:12]
    assert encode(pa.array([], pa.string())) == [] and encode(pa.array([None], pa.string())) == [b""]
    many = pa.array([prose(k, 5000) for k in range(10)])
    tracemalloc.start()
    encode(many)
    kept, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert kept < 1_000_000


def test_text_slices_hold_every_row_once():
    batch = pa.record_batch({"id": range(7), "text": ["x" * 9, None, "", "x" * 50, "yy", "é" * 4, "z"]})
    parts = list(packing.text_slices(batch, 10))
    assert pa.Table.from_batches(parts).to_pylist() == batch.to_pylist() and len(parts) > 2
    assert sum(p.num_rows for p in packing.text_slices(batch.slice(0, 0))) == 0


def test_closest_fill_is_the_best_subset():
    pick = random.Random(5)
    for _ in range(200):
        lengths = [pick.randint(1, 30) for _ in range(pick.randint(1, 9))]
        counts = {n: lengths.count(n) for n in lengths}
        taken = packing.closest_fill(counts, 40)
        assert taken[max(lengths)] >= 1 and all(n <= counts[k] for k, n in taken.items())
        rest = lengths.copy()
        rest.remove(max(lengths))
        sums = {max(lengths)}
        for n in rest:
            sums |= {s + n for s in sums if s + n <= 40}
        assert sum(k * n for k, n in taken.items()) == max(sums)


def test_token_files_round_trip(spark, docs, texts, empty):
    path = tokenizer_path("byte_bpe_50k.json")
    tokenizer = library_tokenizer(path)
    folder = fresh_dir(spark, "tokens")
    token_files.write_token_files(docs, path, folder)
    at = 0
    for r, (i, text) in zip(sorted(token_files.read_token_files(spark, folder).collect()), sorted(texts, key=lambda t: t[0]), strict=True):
        want = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert (r.doc_id, r.start, r.n_tokens) == (i, at, len(want))
        assert zlib.crc32(r.ids) == zlib.crc32(want.tobytes())
        at += len(want)
    folder = fresh_dir(spark, "tokens")
    token_files.write_token_files(empty, path, folder)
    assert token_files.read_token_files(spark, folder).count() == 0


def test_exact_copies_with_repeated_rows_and_a_small_table(spark, docs, texts, empty, monkeypatch):
    monkeypatch.setattr(exact_dedup, "TABLE_BYTES", 100)
    groups = defaultdict(list)
    for i, text in texts:
        groups[re.sub("[\x20\x09-\x0d]+", " ", text or "")].append(i)
    want = {i: (min(g), len(g), i == min(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    got = exact_dedup.exact_groups(docs.select("doc_id", "text")).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in got} == want
    kept = exact_dedup.drop_exact_copies(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(min(g) for g in groups.values())
    assert exact_dedup.drop_exact_copies(empty).count() == 0


def edited(text: str, every: int) -> str:
    words = text.split(" ")
    words[::every] = [f"edit{k}" for k in range(len(words[::every]))]
    return " ".join(words)


def test_near_duplicates_equal_all_pairs(spark, docs, texts, empty):
    base = prose(77, 400)
    more = [(300 + k, edited(base, every)) for k, every in enumerate((400, 90, 60, 45, 35, 25, 15))] + [(299, base)]
    extra = spark.createDataFrame(more, "doc_id long, text string")
    sets = {}
    for i, text in texts + more:
        words = WORD.findall((text or "").lower())
        sets[i] = {tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
    component = {i: i for i in sets}
    for _ in range(3):
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    got = minhash_dedup.near_duplicates(docs.select("doc_id", "text").union(extra), 85, 3).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {i: (len(s), component[i], component[i] == i) for i, s in sets.items()}
    assert sum(component[i] == 299 for i in component) > 3
    assert minhash_dedup.drop_near_duplicates(docs).columns == docs.columns
    assert minhash_dedup.drop_near_duplicates(empty).count() == 0


def test_shared_passages_are_cut_from_all_but_one(spark, docs, empty):
    passage = prose(9, 60)
    rows = [(k, f"{prose(500 + k, 30)} {passage} {prose(600 + k, 30)}") for k in range(5)] + [(7, prose(700, 200)), (8, None), (9, "")]
    table = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, span string")
    found = substring_dedup.repeated_passages(table).collect()
    assert {(r.doc_id, tuple(r.keep_ids)) for r in found} == {(k, (0,)) for k in range(1, 5)}
    assert all(30 <= r.first_word and r.first_word + r.n_words <= 90 for r in found)
    cut = {r.doc_id: r.text for r in substring_dedup.cut_repeated_passages(table).collect()}
    assert {i: cut[i] for i in (0, 7, 8, 9)} == {i: t for i, t in rows if i in (0, 7, 8, 9)}
    for i, text in rows[1:5]:
        assert text.startswith(cut[i][:150]) and text.endswith(cut[i][-150:]) and len(cut[i]) < len(text) - 100
    assert substring_dedup.cut_repeated_passages(empty).columns == docs.columns
    assert substring_dedup.cut_repeated_passages(empty).count() == 0


def test_passages_with_single_edits_are_cut_whole(spark):
    # Every passage of 60 words has one word changed, each at another place.
    rows = []
    for k in range(60):
        passage = prose(2000 + k, 60).split(" ")
        changed = [*passage[:k], "edited", *passage[k + 1 :]]
        rows += [(k, f"{prose(3000 + k, 30)} {' '.join(passage)} {prose(4000 + k, 30)}"), (100 + k, f"{prose(5000 + k, 30)} {' '.join(changed)} {prose(6000 + k, 30)}")]
    found = {r.doc_id: (r.first_word, r.n_words, r.keep_ids) for r in substring_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert set(found) == set(range(100, 160))
    for k in range(60):
        first, n, keepers = found[100 + k]
        # Fewer than five words beyond an edit are no shared shingle, and stay.
        least = 60 if 5 <= k < 55 else max(k, 59 - k)
        assert keepers == [k] and n >= least and 30 <= first and first + n <= 90


def test_exact_passages_are_cut_to_their_ends(spark):
    rows = [(100 * copy + k, f"{prose(7000 + 100 * copy + k, 30)} {prose(8000 + k, 51)} {prose(9000 + 100 * copy + k, 30)}") for k in range(40) for copy in range(2)]
    found = substring_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.first_word, r.n_words, r.keep_ids) for r in found) == [(100 + k, 30, 51, [k]) for k in range(40)]


def test_drawn_labels_are_bounded_and_repeatable(spark):
    rows = [(k, k % 2 if k % 5 else None, "x") for k in range(4000)] + [(None, 1, "x")]
    labels = spark.createDataFrame(rows, "doc_id long, toxic int, text string")
    drawn = sorted(map(tuple, toxicity.draw_labels(labels, most=300).collect()))
    labelled = {r[:2] for r in rows if None not in r}
    assert 250 < len(drawn) <= 300 and set(drawn) <= labelled
    assert drawn == sorted(map(tuple, toxicity.draw_labels(labels.repartition(7), most=300).collect()))
    assert toxicity.draw_labels(labels).count() == len(labelled)
    assert toxicity.draw_labels(labels.where("toxic > 1")).count() == 0


def test_toxicity_is_learned_and_spares_other_texts(spark, docs, empty):
    # Invented insults stand for real ones.
    insults = ["glorbo", "snazzik", "frumpet"]
    rows = [(f"{prose(k, 60)} you are a {insults[k % 3]}, {prose(k + 1, 20)}" if k % 4 == 0 else prose(k, 80), int(k % 4 == 0)) for k in range(400)]
    labelled = spark.createDataFrame([*rows, (None, 0), ("", 0), ("unlabelled", None)], "text string, toxic int")
    model = toxicity.train(labelled)
    unseen = [(f"{prose(k + 9000, 50)} you {insults[k % 3]}", 1) if k % 2 else (prose(k + 9000, 50), 0) for k in range(60)]
    score = toxicity.toxicity_score(model)
    got = spark.createDataFrame(unseen, "text string, toxic int").select("toxic", score("text").alias("score")).collect()
    assert np.mean([(r.score >= 0.5) == bool(r.toxic) for r in got]) >= 0.95
    assert all(0 <= r.s <= 1 for r in docs.select(score("text").alias("s")).collect())
    assert toxicity.drop_toxic(docs, model).columns == docs.columns
    # "snaz" occurs in one labelled word only, so it is no stem.
    assert {f"{w}$" for w in insults} <= model.lexicon.keys() and "snaz" not in model.lexicon
    untrained = toxicity.train(labelled.where("toxic is null"))
    assert toxicity.drop_toxic(empty, untrained).count() == 0


def test_the_clause_around_an_insult_or_threat_decides_its_weight():
    reader = toxicity.ClauseReader({"fool$": 2.0})
    seen = lambda text: reader.clause_sums(text)[:2]
    assert seen("what a fool") == (2.0, 0.0)
    assert seen("you fool") == (3.0, 0.0) and seen("a fool, you see") == (2.0, 0.0)
    assert seen("fool that you are") == (3.0, 0.0)
    assert seen("you are not a fool") == seen("he said you are a fool") == (0.75, 0.0)
    assert seen("he said you are not a fool") == (0.1875, 0.0)
    assert seen("you fool, you fool") == (6.0, 0.0) and seen("you fool you fool") == (4.5, 0.0)
    assert seen("I will kill you") == (0.0, 1.0)
    assert seen("I will kill you fool") == (4.5, 1.0)
    assert seen("frost can kill") == seen("he said I will kill you") == seen("I will never kill you") == (0.0, 0.0)
    assert seen(None) == seen("") == (0.0, 0.0)


def test_a_table_of_chunks_that_fills_up_within_a_text_keeps_its_insults(monkeypatch):
    monkeypatch.setattr(toxicity, "CACHED_CHUNKS", 8)
    reader = toxicity.ClauseReader({"fool$": 2.0})
    text = "you fool, " + prose(5, 30)
    assert [reader.clause_sums(text)[:2] for _ in range(3)] == [(3.0, 0.0)] * 3
    assert reader.clause_sums("a fool")[:2] == (2.0, 0.0) and len(reader) == 2


def test_a_text_with_more_distinct_words_than_a_task_remembers_gets_its_score(spark):
    model = toxicity.Model({"fool$": 2.0}, (1.0, 0.0, -1.0))
    # Numbers stand for distinct words, made up for the test.
    rest = " ".join(map(str, range(toxicity.CACHED_CHUNKS)))
    docs = spark.createDataFrame([(f"you fool, {rest}",), ("you fool",)], "text string")
    assert [r.s for r in docs.select(toxicity.toxicity_score(model)("text").alias("s")).collect()] == pytest.approx([0.595390] * 2, abs=1e-5)


def test_a_task_that_scores_texts_remembers_a_bounded_number_of_words():
    reader = toxicity.ClauseReader({"fool$": 2.0})
    # Numbers stand for distinct words, made up for the test.
    for k in range(0, 300_000, 1000):
        reader.clause_sums(" ".join(map(str, range(k, k + 1000))))
    assert len(reader) <= 201_000


def test_a_batch_without_texts_gets_no_scores(spark):
    score = toxicity.toxicity_score(toxicity.Model({"fool$": 2.0}, (1.0, 0.1, -1.0))).func
    assert [len(s) for s in score(iter([pd.Series([], dtype=str), pd.Series(["a fool", None])]))] == [0, 2]


def test_rows_that_share_an_id_are_judged_by_their_own_text(spark):
    passage = prose(9, 60)
    rows = [(1, f"{prose(10, 30)} {passage}"), (2, f"{prose(11, 10)} {passage}"), (2, "short"), (2, prose(12, 300)), (3, prose(13, 80)), (4, prose(13, 80)), (4, "other")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    cut = sorted(map(tuple, substring_dedup.cut_repeated_passages(docs.where("doc_id < 3")).collect()))
    assert cut == sorted([rows[0], (2, prose(11, 10)), *rows[2:4]])
    assert sorted(map(tuple, minhash_dedup.drop_near_duplicates(docs).collect())) == sorted([*rows[:5], rows[6]])


def test_a_full_table_keeps_what_is_in_use():
    asked = []
    table = LastingIds(lambda chunk: asked.append(chunk) or chunk.encode(), limit=8)
    for k in range(40):
        assert table["often"] == b"often" and table[str(k)] == str(k).encode()
        assert len(table) + len(table._before) <= 8
    assert asked.count("often") == 1 and len(asked) == 41
