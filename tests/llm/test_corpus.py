"""Corpus operators against brute force over small tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from clickmart.llm import (
    decontamination,
    exact_dedup,
    language,
    licenses,
    mixing,
    near_dedup,
    personal_data,
    quality,
    repeated_passages,
    token_files,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, keep_id string, _part int"
SPACE = "[\x20\x09-\x0d]"


def invented_words(draw: random.Random, n: int) -> list[str]:
    """Made up for the tests."""
    return ["".join(draw.choices(["ka", "lo", "Mi", "tü", "ren", "s"], k=draw.randint(1, 4))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    draw = random.Random(4)
    base = [" ".join(invented_words(draw, n)) for n in (300, 90, 700, 12, 5, 4, 1)]
    passage = " ".join(invented_words(draw, 120))
    out: list[str | None] = [None, "", " \t\n", *base, base[0], base[0].replace(" ", "\n"), base[2] + "  "]
    for k in range(12):  # near copies with a few changed words
        words = base[0].split(" ")
        for at in draw.sample(range(300), k):
            words[at] = "x" + str(k)
        out.append(" ".join(words))
    out += [" ".join(invented_words(draw, 40)) + " " + passage + " end" + str(k) for k in range(3)]
    out += ["a" * 900, "ab " * 400, passage[50:650], "Ünï's <|endoftext|> don't, 12 'S K", "é" * 300]
    out.append(" ".join(invented_words(draw, 30_000)))
    return dict(enumerate(out))


@pytest.fixture(scope="module")
def documents(spark, texts):
    """Columns beyond the usual ones clash with names of results."""
    rows = [(i, t, "de", None if i % 7 == 0 else f"s{i % 3}", len(t or ""), "x", "y", 1) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_mix_meets_each_budget_and_documents_match_amounts(documents, texts, nothing):
    rows = mixing.mix_amounts(documents).collect()
    sizes = {i: len(re.findall("[^\x20\x09-\x0d]+", t or "")) for i, t in texts.items()}
    assert {r.doc_id: r["size"] for r in rows} == sizes
    assert all(0 <= r.taken <= 2 * r["size"] for r in rows)
    by_source = defaultdict(list)
    for r in rows:
        by_source[r.source].append(r)
    for own in by_source.values():
        assert own[0].source_size == sum(r["size"] for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
    assert sum(own[0].target for own in by_source.values()) == pytest.approx(1.5 * sum(sizes.values()))
    taken = Counter()
    mixed = mixing.mixed_documents(documents)
    assert mixed.columns == documents.columns
    for r in mixed.collect():
        assert texts[r.doc_id].startswith(r.text)
        taken[r.doc_id] += len(re.findall("[^\x20\x09-\x0d]+", r.text))
    assert taken == {r.doc_id: r.taken for r in rows if r.taken}
    assert mixing.mix_amounts(nothing).count() == 0


def test_mix_leaves_other_columns_alone(spark):
    names = ["_part", "_text", "_cut", "_of", "cut", "of", "key", "part", "from", "c1", "a.b"]
    columns = ", ".join(f"`{name}` string" for name in names)
    rows = [(k, f"word{k} and more", f"s{k % 2}", *(f"{name}{k}" for name in names)) for k in range(20)]
    documents = spark.createDataFrame(rows, f"doc_id long, text string, source string, {columns}")
    mixed = mixing.mixed_documents(documents)
    assert mixed.columns == documents.columns
    found = mixed.collect()
    assert len(found) > 20 and all(tuple(r)[3:] == rows[r.doc_id][3:] for r in found)


def test_targets_of_full_sources_are_shared_by_weight(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000), (None, 0)], "source string, size long")
    found = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # 3015 words: a is full at 20, c at 2000, and b takes the rest.
    assert found == {"a": 20.0, "b": pytest.approx(998.3333333), "c": pytest.approx(1996.6666667), None: 0.0}


@pytest.mark.parametrize("primes", [exact_dedup.PRIMES, (2, 3)])
def test_exact_duplicates_even_when_fingerprints_collide(documents, texts, nothing, primes):
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[re.sub(SPACE, "", t or "")].append((-len(t or ""), i))
    expected = {
        i: (min(own)[1], len(own), min(own)[1] == i, hashlib.sha256(text.encode()).hexdigest())
        for text, own in groups.items()
        for _, i in own
    }
    rows = exact_dedup.exact_duplicates(documents, primes).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in rows} == expected
    assert exact_dedup.exact_duplicates(nothing).count() == 0


def test_chunk_hashes_add_up():
    text = bytes(random.Random(1).randbytes(5000))
    assert exact_dedup.Fingerprint(chunk=7)(text) == exact_dedup.Fingerprint(chunk=8192)(text)


def test_token_files_hold_the_ids_of_the_tokenizer(spark, documents, texts, nothing, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    folder = str(tmp_path / "tokens")
    rows = {r.doc_id: r for r in token_files.token_files(documents, path, folder=folder).collect()}
    start, every = 0, []
    for i, t in texts.items():
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]
        assert (rows[i].start, rows[i].n_tokens) == (start, len(ids))
        assert rows[i].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
        every += ids
    files = sorted(f for f in os.listdir(folder) if f.startswith("part-") and os.path.getsize(f"{folder}/{f}"))
    mapped = [token_files.map_token_file(f"{folder}/{f}") for f in files]
    found = [ids[: index["end"][-1]] for ids, index in mapped]
    assert np.concatenate(found).tolist() == every
    assert token_files.token_files(nothing, path).count() == 0


def test_large_inputs_make_more_files_and_copies_stand_apart(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(token_files, "FILE_BYTES", 2000)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [(k, f"text number {k} of many") for k in range(1000)] * 2
    data = spark.createDataFrame(rows, "doc_id long, text string")
    for mixed in (False, True):
        folder = str(tmp_path / f"tokens-{mixed}")
        found = token_files.token_files(data, path, folder=folder, mixed=mixed).orderBy("start").collect()
        ids = [r.doc_id for r in found]
        assert sorted(ids) == sorted(k for k, _ in rows)
        beside_a_copy = sum(a == b for a, b in zip(ids, ids[1:]))
        assert beside_a_copy < 20 if mixed else beside_a_copy == 1000
        assert sum(f.startswith("part-") for f in os.listdir(folder)) > 8


def test_encoder_forgets_words_when_they_fill_its_room(monkeypatch):
    encode = token_files.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    monkeypatch.setattr(token_files.Encoder, "ROOM", 10_000)
    draw = random.Random(5)
    for _ in range(30):
        text = " ".join(invented_words(draw, 60))
        ids = np.frombuffer(encode([text])[0], encode.dtype).tolist()
        assert ids == encode.tokenizer.encode(text, add_special_tokens=False).ids
        assert len(encode.words) + len(encode.pieces) <= 20_000 / encode.ENTRY + 200


def test_words_with_signs_beyond_ascii_have_the_ids_of_the_tokenizer():
    encode = token_files.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = ["said.”", "“Hello,”", "end.»", "¿(que)", "a=\u0338b", "e\u0301.", "İ.", "\u0958, x", "H\u0331 T\u0308", "(½)…", "है,", "5”.", "don’t."]
    # Made up for the test: letters, digits, signs and marks in any order.
    draw = random.Random(8)
    texts += ["".join(draw.choices("aHé\u0958ß5½.=(\"_'”»…\u0338\u0308\u00a0 ", k=9)) for _ in range(3000)]
    for text, packed in zip(texts, encode(texts)):
        assert np.frombuffer(packed, encode.dtype).tolist() == encode.tokenizer.encode(text, add_special_tokens=False).ids, text


def test_encoder_takes_arrow_texts_and_asks_the_tokenizer_once_for_each_new_word():
    encode = token_files.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    # Made up for the test.
    texts = ["", "The ship, the SHIP!", "don't <|endoftext|> don't", "  grün\nGRÜN,", "ship"]
    tokenizer, asked = encode.tokenizer, []

    class Counting:
        def encode_batch_fast(self, texts, **options):
            asked.extend(word for text in texts for word in text.split(" "))
            return tokenizer.encode_batch_fast(texts, **options)

    encode.tokenizer = Counting()
    for _ in range(2):
        found = [np.frombuffer(ids, encode.dtype).tolist() for ids in encode(pa.array(texts))]
        assert found == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert sorted(asked) == sorted({"the", "ship", "don't", "<|endoftext|>", "grün", "GRÜN", ",", "!", "\n"})
    assert encode(pa.array([], pa.string())) == []


def shingles(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("block", [512, 3])
def test_near_duplicates_match_all_pairs(documents, texts, nothing, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "CLUSTER_BLOCK", block)
    monkeypatch.setattr(near_dedup, "LIST_BLOCK", block)
    sets, first = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    first[a] = first[b] = min(first[a], first[b])
    rows = near_dedup.near_duplicates(documents).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(sets[i]), first[i], first[i] == i) for i in texts
    }
    left = near_dedup.without_near_duplicates(documents)
    assert left.columns == documents.columns
    assert {r.doc_id for r in left.collect()} == {i for i in texts if first[i] == i}
    assert near_dedup.near_duplicates(nothing).count() == 0


@pytest.mark.parametrize("percent", [85, 80])
def test_texts_with_more_appended_are_near_duplicates(spark, percent):
    draw = random.Random(5)
    rows = []
    for pair in range(0, 1600, 2):
        words = [str(draw.getrandbits(40)) for _ in range(204)]  # 200 shingles
        rows += [(pair, " ".join(words[: 2 * percent + 4])), (pair + 1, " ".join(words))]
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), percent=percent)
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: i - i % 2 for i, _ in rows}


def test_corpus_keeps_one_of_texts_that_share_four_fifths(spark):
    words = [f"w{k}" for k in range(204)]
    rows = [(1, " ".join(words[:168])), (2, " ".join(words)), (3, " ".join(words[60:]))]
    left = corpus_pipeline.keep_one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert {r.doc_id for r in left.collect()} == {1, 3}


def test_certain_personal_data_matches_plain_patterns():
    # All identifiers are made up for the test.
    text = "a@b.c_d@e.fg x@@y.z 1.2.3.4.5.6.7.8 999.1.1.1; 4111 1111-1111 1111; +1 (555) 010-9999; ++1234567890; 4111111111111112"
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    found = personal_data.certain(text)
    matches = {kind: [m.span() for m in re.finditer(p, text)] for kind, p in patterns.items()}
    assert found["email"] == matches["email"]
    assert found["ip"] == [s for s in matches["ip"] if not text[slice(*s)].startswith("999")]
    assert [text[a:b] for a, b in found["card"]] == ["4111 1111-1111 1111"]
    assert found["phone"] == matches["phone"]
    assert personal_data.certain("1" * 200_000)["ip"] == []


def test_patterns_of_known_entities_find_others(spark):
    # All identifiers are made up for the test.
    rows = [(i, f"please call desk +1 555 010 {1000 + i} today") for i in range(12)]
    rows += [(50, "please call desk 555 010 7777 today"), (51, "we sold 555 010 7777 units"), (52, None), (53, "")]
    found = personal_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    spans = {r.doc_id: [tuple(s) for s in r.spans] for r in found}
    assert spans[50] == [(3, 17, 29)] and spans[51] == spans[52] == spans[53] == []
    assert all(spans[i] == [(3, 17, 32)] for i in range(12))


def test_long_instances_are_told_apart_by_their_ends(spark):
    # Made up for the test: addresses that differ after 300 characters.
    rows = [(k, f"write to {'a' * 300}{k}@b.cd") for k in range(3)]
    entities = personal_data._entities(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len({e.instance for r in entities for e in r.entities}) == 3


def test_language_is_learned_from_whole_texts(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(language.ByteNetwork, "train", lambda self, windows, *_, **__: seen.append(windows) or self)
    rows = [(k, "xa", f"{k}" * 30_000) for k in range(3)] + [(3, "xb", "short")]
    language.fit_language(spark.createDataFrame(rows, "doc_id long, lang string, text string"))
    learned = seen[0].tobytes()
    assert [learned.count(f"{k}".encode()) for k in range(3)] == [30_000] * 3 and b"short" in learned


def test_language_of_held_out_texts(spark, nothing):
    draw = random.Random(9)
    parts = {"xa": ["tion", "the", "ing"], "xb": ["ción", "que", "ndo"], "xc": ["sch", "ung", "eit"]}
    rows = [(i, lang, " ".join(draw.choices(parts[lang], k=40))) for i, lang in enumerate([*parts] * 40)]
    data = spark.createDataFrame(rows + [(900, None, None), (901, "xa", "12 %")], "doc_id long, lang string, text string")
    network = language.fit_language(data.where("doc_id < 90"))
    found = language.predict_language(data, network, {"doc_id": F.col("doc_id"), "lang": F.col("lang")}).collect()
    assert all(r.lang_pred == r.lang and 0 <= r.score <= 1 for r in found if 90 <= r.doc_id < 900)
    assert {r.lang_pred for r in found if r.doc_id >= 900} == {"und"}
    assert language.fit_language(nothing) is None


def test_every_language_is_learned(spark):
    # Made up for the test: 201 languages of one script each, the last one rarest.
    rows = [(3 * k + i, f"l{k:03}", chr(0x4E00 + 64 * k) * 300) for k in range(201) for i in range(3 if k < 200 else 1)]
    network = language.fit_language(spark.createDataFrame(rows, "doc_id long, lang string, text string"))
    assert network.languages == [f"l{k:03}" for k in range(201)]


@pytest.mark.parametrize("part_bytes", [1 << 20, 200])
def test_contamination_matches_a_search_for_every_window(spark, documents, texts, nothing, monkeypatch, part_bytes):
    monkeypatch.setattr(decontamination, "PART_BYTES", part_bytes)
    items = {1: " ".join(texts[3].split()[20:50]), 2: texts[8], 3: None, 4: "", 5: texts[9], 6: " ".join(texts[5].split()[3:90])}
    bench = spark.createDataFrame(list(items.items()), "item_id long, text string")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), t or ""))
    windows = defaultdict(set)
    for item, t in items.items():
        w = words(t)
        for k in range(max(1, len(w) - 12) if w else 0):
            windows[tuple(w[k : k + 13])].add(str(item))
    expected = {}
    for i, t in texts.items():
        w, hit, found = words(t), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if tuple(w[k : k + size]) in windows:
                    hit |= set(range(k, k + size))
                    found |= windows[tuple(w[k : k + size])]
        expected[i] = (len(w), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(w))
    rows = decontamination.contamination(documents, bench).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in rows} == expected
    clean = decontamination.without_contaminated(documents, bench)
    assert clean.columns == documents.columns
    assert {r.doc_id: r.text for r in clean.collect()} == {i: t for i, t in texts.items() if not expected[i][3]}
    assert decontamination.contamination(nothing, bench).count() == 0


def test_repeated_passages_match_a_count_of_every_window(documents, texts, nothing):
    raw = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(t[k : k + 400] for t in raw.values() for k in range(len(t) - 399))
    expected = {}
    for i, t in raw.items():
        gone = np.zeros(len(t) + 1, bool)
        for k in range(len(t) - 399):
            if seen[t[k : k + 400]] > 1:
                gone[k : k + 400] = True
        kept = bytes(b for b, g in zip(t, gone) if not g)
        expected[i] = (len(t), len(t) - len(kept), int((gone[1:] < gone[:-1]).sum()), kept)
    rows = repeated_passages.without_repeats(documents).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows} == expected
    assert repeated_passages.without_repeats(nothing).count() == 0


def test_quality_of_held_out_texts(spark, nothing):
    draw = random.Random(3)
    good = lambda: " ".join(invented_words(draw, 80))
    bad = lambda: " ".join(f"{w}%%% {w}%%%" for w in invented_words(draw, 40))
    rows = [(i, good() if i % 3 else bad()) for i in range(150)] + [(900, None), (901, "")]
    data = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(90)] + [(91, None)], "doc_id long, quality int")
    model = quality.fit_quality(data, labels)
    found = quality.score_quality(data, model, {"doc_id": F.col("doc_id")}).collect()
    assert all((r.score >= 0.3) == (r.doc_id % 3 > 0) for r in found if r.doc_id < 900)
    assert all(0 <= r.score <= 1 for r in found) and len(found) == len(rows)
    assert {r.doc_id for r in quality.good_documents(data, model).collect()} >= {i for i in range(150) if i % 3}
    assert quality.fit_quality(nothing, labels) is None


def test_quality_is_learned_from_whole_texts(spark):
    draw = random.Random(6)
    plain = lambda: " ".join(invented_words(draw, 4000))
    rows = [(i, plain() + (" " + plain() if i % 2 else " x%%%" * 5000)) for i in range(60)]
    data = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int")
    found = quality.score_quality(data, quality.fit_quality(data, labels), {"doc_id": F.col("doc_id")}).collect()
    assert all((r.score >= 0.5) == (r.doc_id % 2 > 0) for r in found)


def test_license_that_every_document_names(spark):
    found = licenses.license_notices(spark.createDataFrame([(1, "MIT License")], "doc_id long, text string")).first()
    assert (found.n_base, found.base_labels, found.labels, found.score) == (1, "mit", "mit", 1.0)


def test_licenses_by_name_and_by_notice(spark):
    rows = [
        (1, "Licensed under the Apache License, Version 2.0. MIT license; mit-license"),
        (2, "cc by"),
        (3, "Permission is hereby granted, free of charge, to any person obtaining a copy of this program"),
        (4, None),
        (5, "license apache by cc MIT LİCENSE K"),
        (6, "Licensed under CC BY-NC 4.0."),
        (7, ""),
    ]
    found = licenses.license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    short = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in found}
    assert short == {
        1: (12, 3, 3, 10, "apache,mit", "apache,mit"),
        2: (2, 1, 0, 0, "cc-by", "cc-by"),
        3: (16, 0, None, None, "", "mit"),
        4: (0, 0, None, None, "", ""),
        5: (7, 0, None, None, "", ""),
        6: (7, 1, 2, 2, "cc-by", "cc-by,cc-by-nc"),
        7: (0, 0, None, None, "", ""),
    }
    assert all(0 <= r.score <= 1 for r in found)
