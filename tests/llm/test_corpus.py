"""The corpus operators on small rows, against plain Python or an exact round trip.

All texts, credentials and vectors are made up for these tests.
"""

import itertools
import os
import random
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from plancast.llm import bpe, chunks, contamination, jaccard, licences, quality, secrets, suffixes, toxicity, vectors

WORDS = "amber birch cedar delta ember fjord grove heron inlet jetty kelp larch maple north otter pine quay reed".split()
ODD = [(900, None), (901, ""), (902, " \n\t "), (903, "é😀 ß"), (904, "one two")]


def passage(seed: int, words: int = 80) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(90)) for _ in range(words))


def frame(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", None) for i, t in rows], "doc_id long, text string, id string, n string")


def test_near_duplicate_groups_match_all_pairs(spark):
    rows = list(ODD) + [(905, "One TWO"), (1000, passage(99, 6000))]
    for k in range(12):
        base = passage(k).split()
        for copy in range(4):
            changed = [f"new{copy}{n}" if copy and n % (11 * copy) == 5 else w for n, w in enumerate(base)]
            rows.append((10 * k + copy, " ".join(changed)))
    sets = {}
    for i, text in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    part = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((part[a], part[b]))
            part = {i: low if p == high else p for i, p in part.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_groups(frame(spark, rows)).collect()}
    assert got == {i: (len(sets[i]), part[i]) for i in sets}


def test_one_row_stays_of_each_group(spark):
    rows = [(2, passage(1)), (1, passage(1)), (1, passage(1)), (3, passage(2)), (4, None)]
    kept = jaccard.without_near_duplicates(frame(spark, rows)).collect()
    assert sorted(r.doc_id for r in kept) == [1, 3, 4]


def test_rows_without_an_id_and_texts_of_a_repeated_id_stay(spark):
    rows = [(None, passage(1)), (None, passage(1)), (1, passage(1)), (2, passage(1)), (2, passage(2)), (2, passage(3)), (2, passage(3))]
    kept = jaccard.without_near_duplicates(frame(spark, rows)).collect()
    expected = [(None, passage(1)), (None, passage(1)), (1, passage(1)), (2, passage(2)), (2, passage(3))]
    assert [r.doc_id for r in kept].count(None) == 2 and sorted(r.text for r in kept) == sorted(t for _, t in expected)


@pytest.mark.parametrize("operator", [jaccard.similar_groups, jaccard.without_near_duplicates, chunks.repeated_passages])
def test_empty_tables(spark, operator):
    assert operator(frame(spark, [])).count() == 0


def test_repeated_passages_survive_insertions(spark):
    shared = passage(7, 60)
    rows = [(1, passage(1) + " " + shared), (2, "a few other words first " + passage(2) + shared + passage(3)), (3, passage(4)), *ODD]
    found = chunks.repeated_passages(frame(spark, rows)).collect()
    assert {(r.doc_id, r.source) for r in found} == {(2, 1)}
    assert all(rows[1][1].encode()[r.start : r.end] in rows[0][1].encode() for r in found)


def test_tokens_equal_the_reference_encoding(spark):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    expected = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    rows = [*ODD, (1, "It's 12 o'clock\r\n\n  <|endoftext|> naïve 漢字"), (2, "a" * 3000), (3, passage(5, 3000))]
    encode, decode = bpe.encoder(spark, ranks), bpe.decoder(spark, ranks)
    got = frame(spark, rows).withColumn("tokens", encode("text")).withColumn("back", decode("tokens")).collect()
    for row in got:
        assert row.tokens == expected.encode_ordinary(row.text or "") and row.back == (row.text or "")


def test_secrets_keep_the_order_of_matching(spark):
    rows = [
        (1, 'secret=token: abcdefgh é tokEN="abcdef"😀 AKIAAKIA password:=aaaaaaaa'),
        (2, "token=token=abcdef x AKIA" + "A" * 16 + "b " + "0123456789abcdef" * 2),
        *ODD,
    ]
    documents = frame(spark, rows)
    found = secrets.with_secrets(documents, secrets.random_limits(documents)).withColumn("clean", secrets.redacted(F.col("text"), F.col("secrets")))
    for row in found.collect():
        text = row.text or ""
        expected = [(m.start(), 0, m.end()) for m in re.finditer(secrets.ASSIGN.replace("(?i)", "(?ia)"), text) if len(m[2]) >= 6]
        expected += [(m.start(), 1, m.end()) for m in re.finditer(secrets.ACCESS, text) if len(m[0]) >= 20]
        expected += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert [(s.start, s.kind, s.end) for s in row.secrets if s.kind < 3] == sorted(expected)
        assert row.clean == row.text or "[secret]" in row.clean


def test_random_tokens_are_found_and_words_are_not(spark):
    pick = random.Random(3)
    letters = secrets.ALPHABETS[""][:62]
    keys = ["".join(pick.choice(letters) for _ in range(40)) + "7aB" for _ in range(20)]
    rows = [(k, f"value {key} end") for k, key in enumerate(keys)] + [(100 + k, f"see section{k}ofthelongestchapternames") for k in range(20)]
    documents = frame(spark, rows)
    found = secrets.with_secrets(documents, secrets.random_limits(documents)).where(F.size("secrets") > 0).collect()
    assert {r.doc_id for r in found} <= set(range(20)) and len(found) >= 17


def test_random_keys_of_one_case_are_found(spark):
    # Made-up keys.
    pick = random.Random(4)
    keys = ["".join(pick.choice(letters + "0123456789") for _ in range(n)) for letters in ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ") for n in (40, 64, 100, 128) for _ in range(10)]
    documents = frame(spark, [(k, f"value {key} end") for k, key in enumerate(keys)])
    found = secrets.with_secrets(documents, secrets.random_limits(documents)).where(F.size("secrets") > 0).collect()
    # At 40 characters some show too few changes between letters and digits to be told from names.
    got = [sum(k <= r.doc_id < k + 10 for r in found) for k in range(0, 80, 10)]
    assert min(got) >= 5 and min(got[1:4] + got[5:]) >= 9
    judged = documents.select(F.split("text", " ")[1].alias("key")).where(secrets._evidence(F.col("key")) > 0)
    assert judged.count() >= 76


def test_leaks_tolerate_replaced_words(spark):
    item = passage(20, 40)
    changed = item.split()
    changed[7], changed[22] = "other", "words"
    rows = [(1, passage(1) + " " + item.upper() + "!"), (2, " ".join(changed)), (3, passage(2)), *ODD]
    benchmark = spark.createDataFrame([(5, item), (6, "too short"), (7, None)], "item_id long, text string")
    found = contamination.contaminated(frame(spark, rows), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.word, r.matched) for r in found) == [(1, 5, 80, 40), (2, 5, 0, 38)]
    assert contamination.without_leaks(frame(spark, rows), benchmark).count() == len(rows) - 2
    assert contamination.contaminated(frame(spark, rows), benchmark.limit(0)).count() == 0


def test_edited_and_partial_copies_of_items_are_leaks(spark):
    pick, around = random.Random(8), [passage(60, 30), passage(61, 30)]
    long, short = passage(50, 40).split(), passage(51, 15).split()
    replaced = lambda words, n: [f"other{k}" if k in chosen else w for chosen in [set(pick.sample(range(len(words)), n))] for k, w in enumerate(words)]
    copies = [long[:20] + ["more"] + long[20:], long[:18] + long[19:], long[:22], long[18:], replaced(long, 14)]
    copies += [replaced(short, 4) for _ in range(30)]
    rows = [(k, f"{around[0]} {' '.join(words)} {around[1]}") for k, words in enumerate(copies)]
    clean = [(1000, passage(70, 300)), (1001, " ".join(long[:9])), (1002, " ".join(replaced(short, 9)))]
    benchmark = spark.createDataFrame([(None, " ".join(long)), (2, " ".join(short)), (3, " ".join(short))], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in contamination.contaminated(frame(spark, rows + clean), benchmark).collect()}
    assert found == {(k, None) for k in range(5)} | {(k, i) for k in range(5, 35) for i in (2, 3)}


def test_leaks_go_by_row(spark):
    item = passage(50, 40)
    rows = [(1, item), (1, passage(1)), (None, item), (None, passage(2)), (2, None)]
    kept = contamination.without_leaks(frame(spark, rows), spark.createDataFrame([(5, item)], "item_id long, text string"))
    assert sorted(str((r.doc_id, r.text)) for r in kept.collect()) == sorted(map(str, [rows[1], rows[3], rows[4]]))


def test_licence_places_count_words(spark):
    rows = [(1, "Under the MIT-license; cc BY nc"), (2, "apache license, version 2.0 apache License version 2"), (3, "mit under the liKense"), *ODD]
    found = licences.with_licences(frame(spark, rows)).withColumn("labels", licences.labels(F.col("notices"))).collect()
    got = {r.doc_id: (r.n_words, sorted(n.word for n in r.notices), r.labels) for r in found}
    assert got[1] == (7, [0, 4], "cc-by-nc,mit") and got[2] == (9, [0, 5], "apache-2")
    assert got[3] == (4, [], "") and got[900] == got[901] == got[902] == (0, [], "") and got[903][0] == 2


def test_vector_groups_match_all_pairs(spark):
    pick = np.random.default_rng(1)
    centres = pick.normal(size=(12, 16))
    rows = [(i, (centres[i % 12] + pick.normal(size=16) * 0.1 * (i % 4)).tolist(), i % 2) for i in range(300)]
    rows += [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, rows[0][1], None), (904, [None] * 16, 0)]
    got = {r.vec_id: r for r in vectors.near_identical(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = np.array([r[1] for r in rows[:300]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows[:300]])
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    assert [got[i].n_links for i in range(300)] == near.sum(axis=1).tolist()
    root = np.arange(300)
    for _ in range(300):
        root = np.minimum(root, np.where(near, root, 300).min(axis=1))
    assert [got[i].component_id for i in range(300)] == root.tolist()
    assert all(got[i].n_links == 0 and got[i].component_id == i for i in range(900, 905))


def test_large_groups_of_near_copies_keep_their_links(spark, monkeypatch):
    monkeypatch.setattr(vectors, "ROWS_PER_CENTRE", 20)
    pick = np.random.default_rng(2)
    unit = pick.normal(size=(2400, 64))
    # Two large groups, one looser than the other, and pairs.
    unit[:500] = unit[0] + 0.22 * unit[:500]
    unit[500:900] = unit[500] + 0.08 * unit[500:900]
    unit[1000:1200] = unit[1200:1400] + 0.3 * unit[1000:1200]
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    rows = spark.createDataFrame([(i, x.tolist(), 1) for i, x in enumerate(unit)], "vec_id long, embedding array<double>, label int")
    found = vectors.near_identical(rows)
    got = {r.vec_id: r.n_links for r in found.collect()}
    exact = (unit @ unit.T >= 0.93).sum(axis=1) - 1
    assert all(got[i] <= exact[i] for i in got) and sum(got.values()) > 0.99 * exact.sum()
    assert sum(got[i] for i in range(1000, 1400)) > 0.95 * exact[1000:1400].sum() > 300
    sampled = range(0, 2400, 100)
    assert vectors.recall(rows, found) == pytest.approx(sum(got[i] for i in sampled) / sum(exact[i] for i in sampled))


def test_classifiers_on_held_out_rows(spark, data_dir):
    documents, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = quality.quality_score(documents, *quality.train(documents, labels)).withColumn("good", (F.col("score") >= 0.3).cast("int"))
    scored = toxicity.severity(scored, toxicity.train(documents, labels)).join(labels, "doc_id").where(held)
    right = scored.select(F.avg((F.col("good") == F.col("quality")).cast("int")), F.avg((F.round("toxic_probability") == labels.toxic).cast("int"))).first()
    assert right[0] > 0.97 and right[1] > 0.96


def test_repeated_strings_are_removed(spark):
    shared = passage(30, 30)
    rows = [(1, passage(1) + shared), (2, shared[3:] + "é" + passage(2)), (3, passage(1) + shared), (4, "ab " * 60), (5, "ab " * 40), *ODD]
    seen, expected = set(), {}
    for i, text in rows[:5] + ODD:
        data = (text or "").encode()
        strings = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = {n for k, x in enumerate(strings) if x in seen for n in range(k, k + 50)}
        seen.update(strings)
        expected[i] = (len(data), len(gone), bytes(x for n, x in enumerate(data) if n not in gone))
    got = suffixes.without_repeats(frame(spark, rows)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in got} == expected
    assert suffixes.without_repeats(frame(spark, [])).count() == 0


def test_a_line_of_many_documents_is_split(spark, monkeypatch):
    monkeypatch.setattr(suffixes, "SHARD_ROWS", 8)
    sorted_by_array = suffixes._first_holders

    def bounded(table):
        assert len(table) < 40
        return sorted_by_array(table)

    monkeypatch.setattr(suffixes, "_first_holders", bounded)
    line = passage(31, 9)[:64]
    rows = [(i, passage(100 + i, 12) + line + passage(200 + i, 12)) for i in range(60)]
    got = {r.doc_id: r for r in suffixes.without_repeats(frame(spark, rows)).collect()}
    seen = set()
    for i, text in rows:
        strings = [text[k : k + 50] for k in range(len(text) - 49)]
        gone = {n for k, x in enumerate(strings) if x in seen for n in range(k, k + 50)}
        seen.update(strings)
        assert (got[i].n_removed, got[i].n_spans, got[i].kept.decode()) == (len(gone), int(i > 0), "".join(c for n, c in enumerate(text) if n not in gone))
