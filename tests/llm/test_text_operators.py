"""The text operators on small rows, against plain Python or an exact round trip."""

from __future__ import annotations

import hashlib
import os
import random
import sys
import time
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetflow.llm import (
    arrays,
    components,
    contamination,
    language_model,
    near_duplicates,
    quality_classifier,
    quality_rules,
    repeated_bytes,
    repeated_passages,
    sentence_pieces,
    tables,
    token_files,
    toxicity,
)

WORDS = [f"w{i * 7919 % 1000}x{i}" for i in range(400)]  # made up for the tests
PASSAGE = " ".join(WORDS[:70])
ODD_TEXTS = [None, "", " \n\t ", "one", "é ▁ <|endoftext|>\x00", "a a a a a a a a a", PASSAGE + " tail", "head " + PASSAGE, PASSAGE + " tail"]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "x", i) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, label string, part int")


@pytest.fixture(scope="module")
def empty(documents):
    return documents.limit(0)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_words_do_not_cross_texts():
    words = arrays.split_words(pa.array(["Ab c", None, "", "d", "ab"]))
    assert words.counts.tolist() == [2, 0, 0, 1, 1]
    assert words.hashes[0] == words.hashes[3] and len(set(words.hashes.tolist())) == 3


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(40, 30), (7, 7)], "a long, b long")
    found = {r.id: r.component for r in components.connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(21)}, 30: 30, 40: 30}
    assert components.connected_components(links.limit(0)).count() == 0


def test_near_duplicates(documents, empty):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(documents).collect()}
    assert found == {0: (0, 0), 1: (0, 1), 2: (0, 2), 3: (1, 3), 4: (1, 4), 5: (1, 5), 6: (67, 6), 7: (67, 6), 8: (67, 6)}
    kept = near_duplicates.keep_one_of_each(documents)
    assert kept.columns == documents.columns and kept.count() == 7
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_families_of_near_copies_keep_every_link(spark):
    draw = random.Random(3)
    texts = []
    for family in range(3):
        base = [f"{w}f{family}" for w in WORDS[:60]]
        for changes in (1, 2, 4, 6, 8) * 6:
            texts.append(" ".join(draw.choice(WORDS) if draw.random() < changes / 60 else w for w in base))
    sets = [{tuple(t.split()[i : i + 2]) for i in range(59)} for t in texts]
    smallest = list(range(len(texts)))
    links = [(a, b) for b in smallest for a in range(b) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in texts:
        for a, b in links:
            smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_duplicates.near_duplicates(rows, shingle_words=2).collect()
    assert len(set(smallest)) > 3 and {r.doc_id: r.component_id for r in found} == dict(enumerate(smallest))


def test_families_under_the_threshold_leave_few_pairs_to_confirm(spark, monkeypatch):
    draw = random.Random(5)
    texts = [" ".join(f"x{draw.random()}" if draw.random() < 0.06 else w for w in WORDS) for _ in range(100)]
    counted, stored = [], near_duplicates.stored

    def count(df, name):
        out = stored(df, name)
        counted.extend([out.count()] if name == "candidates" else [])
        return out

    monkeypatch.setattr(near_duplicates, "stored", count)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_duplicates.near_duplicates(rows, shingle_words=2).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i for i in range(100)}
    assert sum(counted) < 1000  # of 4950 pairs, most at similarities of 0.6 to 0.7


def test_contamination_phrases_and_proximity(spark, documents, empty):
    items = spark.createDataFrame([("a", " ".join(WORDS[5:20])), ("b", "one"), ("c", None), ("a", "")], "item_id string, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in contamination.contamination_report(documents, items).collect()}
    assert found[3] == (1, 1, ["b"]) and found[0] == (0, 0, []) and found[6] == (71, 15, ["a"]) and found[7] == (71, 15, ["a"])
    assert contamination.remove_contamination(documents, items).count() == 5
    gap = spark.createDataFrame([(1, "p q extra r s")], "doc_id long, text string")
    near = contamination.search(
        contamination.positional_index(gap), spark.createDataFrame([("i", "p q r s")], "item_id string, text string"), slop=1
    ).first()
    assert [tuple(m) for m in near["matches"]] == [(0, 5, "i", False)]
    assert contamination.contamination_report(empty, items).count() == 0


def test_blocks_of_items_give_the_same_matches(spark, documents):
    items = spark.createDataFrame([(str(i), " ".join(WORDS[i : i + 12])) for i in range(9)], "item_id string, text string")
    index = contamination.positional_index(documents)
    whole, parts = (
        {r.doc_id: sorted(map(tuple, r.matches)) for r in contamination.search(index, items, block_bytes=b).collect()}
        for b in (1 << 20, 200)
    )
    assert whole == parts and len(whole[6]) == 27


def test_blocks_of_items_keep_documents_apart(spark):
    items = spark.createDataFrame([(str(i), " ".join(WORDS[i : i + 12])) for i in range(9)], "item_id string, text string")
    rows = [(None, " ".join(WORDS[:12])), (None, " ".join(WORDS[20:32])), (5, " ".join(WORDS[:12])), (5, " ".join(WORDS[:12]))]
    index = contamination.positional_index(spark.createDataFrame(rows, "doc_id long, text string"))
    whole, parts = (
        sorted((r.doc_id or 0, sorted(map(tuple, r.matches))) for r in contamination.search(index, items, block_bytes=b).collect())
        for b in (1 << 20, 200)
    )
    assert whole == parts and len(parts) == 4 and parts[0] == (0, [])


def test_repeated_strings(spark, empty):
    text = "".join(WORDS)
    rows = [(1, text[:500]), (2, "ü" + text[100:350]), (3, text[100:199]), (4, None), (5, "ab" * 100), (6, text[:500])]
    found = {r.doc_id: r for r in repeated_bytes.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    seen, expected = set(), {}
    for doc, t in rows:
        raw = (t or "").encode()
        gone = bytearray(len(raw))
        for p in range(len(raw) - 99):
            if raw[p : p + 100] in seen:
                gone[p : p + 100] = b"\1" * 100
            seen.add(raw[p : p + 100])
        expected[doc] = bytes(b for b, g in zip(raw, gone) if not g)
    assert {d: bytes(r.kept) for d, r in found.items()} == expected
    assert repeated_bytes.without_repeats(empty).count() == 0


def test_index_family_knows_all_earlier_strings():
    rng, family, seen = np.random.default_rng(3), repeated_bytes.IndexFamily(), set()
    for _ in range(30):
        batch = rng.integers(0, 400, 20).astype("S3")
        expected = []
        for x in batch.tolist():
            expected.append(x in seen)
            seen.add(x)
        assert family.add(batch).tolist() == expected
    assert sum(map(len, family.levels)) == len(seen) and len(family.levels) < 8


def test_repeated_passages(spark, documents, empty):
    changed = PASSAGE.split()
    changed[30] = "other"
    rows = [(10, "a b c " + PASSAGE), (11, "d e " + " ".join(changed) + " f g"), (12, " ".join(WORDS[100:180]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    (row,) = repeated_passages.repeated_passages(docs).collect()
    assert (row.doc_id, row.start_word, row.end_word, row.source_id, row.source_start) == (11, 2, 72, 10, 3)
    assert 0.8 <= row.similarity < 1
    left = {r.doc_id: r.text for r in repeated_passages.remove_repeated_passages(docs).collect()}
    assert left == {10: rows[0][1], 11: "d e  f g", 12: rows[2][1]}
    cut = repeated_passages.remove_repeated_passages(documents)
    assert cut.schema == documents.schema and cut.count() == len(ODD_TEXTS)
    assert repeated_passages.remove_repeated_passages(empty).count() == 0


def test_exact_copies_are_found_wherever_their_phrases_stand(spark):
    other = [f"o{i}" for i in range(400)]
    copy, second = WORDS[:50], WORDS[100:160]
    rows = [
        # A phrase of the copy stands 30 words before it as well.
        (1, other[:60] + copy[20:25] + other[60:85] + copy + other[85:150]),
        (2, other[200:230] + copy + other[230:260]),
        # Two passages that follow each other in the later text only.
        (3, WORDS[200:260] + other[300:400] + second),
        (4, WORDS[200:260] + second),
    ]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in rows], "doc_id long, text string")
    found = {(r.doc_id, r.start_word, r.end_word, r.source_start) for r in repeated_passages.repeated_passages(docs).collect()}
    assert found == {(2, 30, 80, 90), (4, 0, 60, 0), (4, 60, 120, 160)}


def family_of_variants(spark):
    """Eight texts with variants of one passage, then eight with a near copy of one of these each."""
    draw = random.Random(4)

    def variant(words, changes):
        words = list(words)
        for at in changes:
            words[at] = f"v{draw.random()}"
        return words

    base = [f"b{i}" for i in range(60)]
    far = [variant(base, range(3 + i, 60, 12)) for i in range(8)]  # each at a similarity far below the limit
    texts = [*far, *(variant(words, [30]) for words in far)]
    texts = [[f"x{i}a{k}" for k in range(20)] + words + [f"y{i}a{k}" for k in range(20)] for i, words in enumerate(texts)]
    return spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")


def test_every_earlier_near_copy_of_a_passage_counts(spark):
    """In a family of variants the only near copy can be neither the first nor the one just before."""
    found = {(r.doc_id, r.source_id) for r in repeated_passages.repeated_passages(family_of_variants(spark)).collect()}
    assert found == {(i + 8, i) for i in range(8)}


def test_near_copies_inside_a_family_are_cut(spark):
    left = {r.doc_id: len(r.text.split()) for r in repeated_passages.remove_repeated_passages(family_of_variants(spark)).collect()}
    assert all(left[i] == 100 and left[i + 8] < 50 for i in range(8))


def test_copies_with_repeated_phrases_are_not_lost():
    draw = np.random.default_rng(5)
    for _ in range(200):
        # Few different shingles, so that those of the copy stand in many other places.
        mine, theirs = (draw.integers(0, 150, n).astype(np.uint64) for n in (160, 220))
        a, c = int(draw.integers(0, 110)), int(draw.integers(0, 170))
        mine[a : a + 46] = theirs[c : c + 46]
        runs = list(repeated_passages._matching_runs(mine, theirs, np.isin(mine, theirs), 46))
        inside = np.zeros(len(mine), bool)
        for first, last, _, _, similarity in runs:
            assert similarity >= 0.8
            inside[first:last] = True
        assert inside[a : a + 46].all()


def test_compact_windows_match_their_definition():
    hashes = arrays.mix(np.arange(200, dtype=np.uint64))
    found = {c: (a, b) for a, c, b in zip(*(x.tolist() for x in repeated_passages.compact_windows(hashes, np.array([0, 120, 200]), 10)))}
    for low, high in ((0, 120), (120, 200)):
        for c in range(low, high):
            a = c
            while a > low and hashes[a - 1] > hashes[c]:
                a -= 1
            b = c
            while b < high - 1 and hashes[b + 1] > hashes[c]:
                b += 1
            assert found.get(c) == ((a, b) if b - a + 1 >= 10 else None)


def test_directly_addressable_codes():
    ids = np.array([0, 255, 256, 65_535, 65_536, 2**32 - 1] * 300 + [7], np.uint32)
    codes = token_files.Codes(token_files.pack(ids))
    assert (codes.all() == ids).all() and [codes[i] for i in range(0, len(ids), 37)] == ids[::37].tolist()
    assert len(token_files.Codes(token_files.pack(ids[:0]))) == 0


def test_ids_of_words_are_those_of_the_text():
    """Every character, also those that only newer Unicode versions define, among letters, spaces and punctuation."""
    path = tokenizer("byte_bpe_50k.json")
    encoder = token_files.Encoder(path)
    characters = [chr(c) for c in range(0x20000) if not 0xD800 <= c < 0xE000]
    texts = [f"a{c}b 1{c} {c}!{c}{c} é{c}, {c} x{c}'s" for c in characters]
    for at in range(0, len(texts), 10_000):
        part = texts[at : at + 10_000]
        own = encoder.tokenizer.encode_batch_fast(part, add_special_tokens=False)
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder(part)] == [e.ids for e in own]


def test_words_of_letters_are_merged_without_being_split():
    encoder = token_files.Encoder(tokenizer("byte_bpe_50k.json"))
    text, own, split = "Plain words, déjà ſeen Ŧwice; it's 3 more  and\tso on", encoder.tokenizer, []

    class Recorder:
        model = own.model

        def encode_batch_fast(self, words, **options):
            split.extend(words)
            return own.encode_batch_fast(words, **options)

    encoder.tokenizer = encoder.known.tokenizer = Recorder()
    assert np.frombuffer(encoder([text])[0], "<u4").tolist() == own.encode(text, add_special_tokens=False).ids
    assert not {"Plain", " words", " déjà", " ſeen", " Ŧwice", " on"} & set(split) and " 3" in split


def test_token_files_round_trip(spark, documents, empty, scratch):
    from tokenizers import Tokenizer

    path = tokenizer("byte_bpe_50k.json")
    token_files.write_tokens(documents, f"{scratch}/tokens", path)
    rows = token_files.read_tokens(spark, f"{scratch}/tokens").orderBy("doc_id").collect()
    encode, start = Tokenizer.from_file(path).encode, 0
    for row, text in zip(rows, ODD_TEXTS, strict=True):
        assert row.tokens == encode(text or "", add_special_tokens=False).ids + [0] and row.start == start
        start += len(row.tokens)
    token_files.write_tokens(empty, f"{scratch}/none", path)
    assert token_files.read_tokens(spark, f"{scratch}/none").count() == 0


def test_sentence_pieces(documents, empty):
    from sentencepiece import SentencePieceProcessor

    path = tokenizer("piece_bpe_32k.model")
    plain = sentence_pieces.encode(documents.where("text not like '%▁%'"), path, dropout=0)
    own = SentencePieceProcessor(model_file=path)
    assert all(r.pieces == own.encode(r.text) for r in plain.collect())
    one, two = (sentence_pieces.encode(documents, path, dropout=0.3, seed=s) for s in (1, 2))
    assert all((r.text or "") == r.decoded for r in sentence_pieces.decode(one, path).collect())
    assert one.exceptAll(sentence_pieces.encode(documents, path, dropout=0.3, seed=1)).count() == 0
    assert one.exceptAll(two).count() > 0 and sentence_pieces.encode(empty, path).count() == 0


def test_dropout_skips_merges_anew_at_each_occurrence():
    encoder = sentence_pieces.Encoder(tokenizer("piece_bpe_32k.model"), 0.1, 1)
    # A space and a letter: one merge, skipped in a tenth of 20,000 occurrences.
    texts = ["a " * 99 + "a"] * 200
    split = sum(len(ids) - 100 for ids in encoder(np.arange(200), texts))
    assert 1800 < split < 2200
    cuts = {tuple(ids) for ids in encoder(np.arange(3000), ["international"] * 3000)}
    assert len(cuts) > 4


def test_dropout_equals_merging_step_by_step():
    encoder = sentence_pieces.Encoder(tokenizer("piece_bpe_32k.model"), 0.3, 7)
    model, mix = encoder.model, lambda x: int(arrays.mix(np.array([x % 2**64], np.uint64))[0])
    merges = dict(zip(model.pairs.tolist(), model.merged.tolist()))
    for doc in range(100):
        drawn = mix(doc + mix(0 + mix(7)))
        parts = list(enumerate(model.first_ids([" unbelievably"])[0].tolist()))
        while True:
            best = None
            for k, ((left, a), (right, b)) in enumerate(zip(parts, parts[1:])):
                piece = merges.get(a * model.size + b)
                if piece is None or mix(drawn + mix((left * 65536 + right) * model.size + piece)) < 0.3 * 2**64:
                    continue
                if best is None or model.scores[piece] > model.scores[best[1]]:
                    best = k, piece
            if best is None:
                break
            parts[best[0] : best[0] + 2] = [(parts[best[0]][0], best[1])]
        assert encoder(np.array([doc]), ["unbelievably"]) == [[p for _, p in parts]]


def test_new_words_cost_no_memory_and_little_time():
    """Encoding a text of words that never come back takes a few array steps, not some for each word."""
    encoder, draw = sentence_pieces.Encoder(tokenizer("piece_bpe_32k.model"), 0.1, 1), random.Random(6)
    text = " ".join("".join(draw.choices("aeinorst", k=7)) for _ in range(30_000))
    calls = 0

    def count(frame, event, _):
        nonlocal calls
        calls += event in ("call", "c_call")

    tracemalloc.start()
    sys.setprofile(count)
    try:
        (ids,) = encoder(np.array([1]), [text])
    finally:
        sys.setprofile(None)
    assert calls < 30_000 < len(ids)
    del ids
    assert tracemalloc.get_traced_memory()[0] < 1 << 20
    tracemalloc.stop()


def test_a_hub_of_many_lists_is_no_join_key(spark):
    # key: (id, part) of the documents in its list
    lists = {1: [(5, 5), (7, 3), (9, 9)], 2: [(5, 5), (8, 8)], 3: [(7, 3), (3, 3)], 4: [(6, 6)], 5: [(5, 5), (5, 5), (9, 9)]}
    posts = spark.createDataFrame([(k, *x) for k, rows in lists.items() for x in rows], "key long, id long, part long")
    for turn in near_duplicates.HUB_TURNS:
        found = near_duplicates._undecided(posts, turn)
        expected = []
        for key, rows in lists.items():
            hub, hub_part = min(rows, key=lambda x: x[0] ^ turn)
            first = min(part for _, part in rows)
            expected += [(key, *x, hub, hub_part, first) for x in rows if len({part for _, part in rows}) > 1]
        got = found.select("key", "id", "part", "hub", "hub_part", "first_part").collect()
        assert sorted(map(tuple, got)) == sorted(expected)
        assert "Join" not in found._jdf.queryExecution().executedPlan().toString()


def test_stored_in_buckets(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b"), (2, None)], "key int, text string")
    kept = tables.stored(rows, "buckets", by="key", parts=3)
    assert kept.schema == rows.schema
    assert sorted(kept.collect(), key=str) == sorted(rows.collect(), key=str)
    sizes = kept.groupBy("key").applyInArrow(lambda x: pa.table({"n": pa.array([len(x)], pa.int64())}), "n bigint")
    assert "Exchange" not in sizes._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.n for r in sizes.collect()) == [1, 1, 2]
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("stored_")]


def test_language_model_shuffles_texts_once(documents):
    plan = language_model.score_texts(documents, F.lit(True))._jdf.queryExecution().executedPlan().toString()
    assert "Bucketed: true" in plan
    assert plan.count("Exchange") == 1  # the answers


def test_language_model(spark, documents, empty):
    found = {r.doc_id: r for r in language_model.score_texts(documents, F.col("doc_id") != 7).collect()}
    assert len(found) == len(ODD_TEXTS) and found[0].n_tokens == 1 and found[7].n_known == 71
    assert found[7].score > found[7].base_score and all(r.score <= 0 for r in found.values())
    assert language_model.score_texts(documents, F.lit(False)).where("n_known > 0").count() == 0
    assert language_model.score_texts(empty, F.lit(True)).count() == 0


def test_rare_words_are_predicted_from_their_contexts(spark):
    """Contexts count however small their share of a large corpus is."""
    rare = "alpha beta gamma delta"  # made up for the test, five times among 60,000 other words
    rows = [(i, rare) for i in range(5)] + [(100 + i, " ".join(f"n{(i * 600 + k) * 7919 % 5003}" for k in range(600))) for i in range(100)]
    rows += [(1000, rare), (1001, "delta gamma beta alpha")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in language_model.score_texts(docs, F.col("doc_id") < 1000).collect()}
    known, reversed_ = found[1000], found[1001]
    assert known.n_known == reversed_.n_known == 5 and abs(known.base_score - reversed_.base_score) < 1e-9
    assert known.score > reversed_.score + 5
    assert known.train_tokens == 60_000 + 20 + 105


def test_stored_tables_leave_no_shuffle_files(spark):
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: {b for b in blocks.getAllBlocks().mkString(" ").split() if b.startswith("shuffle_")}
    before = shuffled()
    numbers = tables.stored(spark.range(1000).repartition(4, "id"), "numbers")
    for _ in range(100):  # they are removed in the background
        if shuffled() <= before:
            break
        time.sleep(0.1)
    assert shuffled() <= before and numbers.count() == 1000


def test_squeezed_numbers_come_back():
    values, cuts = np.array([5, 1 << 40, 7, 0, 2**63], np.uint64), np.array([0, 2, 2, 5])
    rows = pa.table({"n": np.diff(cuts).astype(np.int32), "x": language_model.squeezed(values, cuts), "y": language_model.squeezed(values, cuts, 6)})
    assert language_model.expanded(rows, "x", np.uint64).tolist() == values.tolist()
    assert language_model.expanded(rows, "y", np.uint64, 6).tolist() == [5, 1 << 40, 7, 0, 0]


def test_quality_rules(documents, empty):
    rows = {r.doc_id: r for r in quality_rules.with_measures(documents).collect()}
    assert (rows[5].n_words, rows[5].n_repeat_words, rows[0].n_words, rows[4].n_symbols) == (9, 9, 0, 4)
    rules = quality_rules.default_rules()
    assert {r.name for r in quality_rules.ordered(documents, rules)} == {r.name for r in rules}
    assert {r.name for r in quality_rules.ordered(empty, rules)} == {r.name for r in rules}
    kept = quality_rules.with_measures(documents).where(quality_rules.verdict(rules))
    assert {r.doc_id for r in kept.collect()} == {6, 7, 8}


def test_costs_of_rules_are_those_of_their_work(spark):
    texts = spark.range(1000).selectExpr("id doc_id", "array_join(transform(sequence(1, 500), x -> hex(x * id)), ' ') text")
    found = quality_rules.measured(texts, quality_rules.base_rules())
    assert found["repeated passages"][0] > 2 * found["too few words"][0]
    assert all(0 < share < 0.01 for _, share in found.values())


def test_quality_classifier_learns_from_measures(spark):
    good = [" ".join(WORDS[i : i + 60]) for i in range(120)]  # junk below is made up for the test
    bad = [" ".join(f"{w}###" for w in WORDS[i : i + 60]) for i in range(120)]
    rows = [(i, t, y) for i, (t, y) in enumerate([(t, 1) for t in good] + [(t, 0) for t in bad])]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = quality_classifier.train(labelled.where("doc_id % 3 > 0"))
    scores = quality_classifier.score(labelled, model).join(labelled, "doc_id").where("doc_id % 3 = 0").collect()
    assert all((r.score > 0.5) == (r.label == 1) for r in scores)
    assert quality_classifier.train(labelled.limit(0)).score(np.zeros((1, 12)))[0] == 0.5


def test_toxicity_patterns_and_learned_insults(spark):
    # Insults and threats here are made up for the test.
    assert toxicity.clause_pattern(["target", "insult"]) == "insult+target"
    assert toxicity.clause_pattern(["negation", "insult"]) == "negated insult"
    assert toxicity.clause_pattern(["report", "target", "insult"]) == "reported insult"
    assert toxicity.clause_pattern(["target"]) is None
    rows = [(i, f"{WORDS[i]} {WORDS[i + 1]} zorgling{i % 9} {WORDS[i + 2]}", 1) for i in range(60)]
    rows += [(100 + i, " ".join(WORDS[i : i + 4]), 0) for i in range(200)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = toxicity.train(labelled)
    new = [(1, "a zorglingen b"), (2, "You are an idiot."), (3, None), (4, ""), (5, "plain words")]
    scores = {r.doc_id: r.score for r in toxicity.score(spark.createDataFrame(new, "doc_id long, text string"), model).collect()}
    assert scores[1] > 0.5 and scores[2] > 0.5 and max(scores[3], scores[4], scores[5]) < 0.3


def test_kept_bytes_hash_like_the_text(spark):
    rows = spark.createDataFrame([(1, "héllo")], "doc_id long, text string")
    kept = repeated_bytes.without_repeats(rows).select(F.sha2("kept", 256)).first()[0]
    assert kept == hashlib.sha256("héllo".encode()).hexdigest()
