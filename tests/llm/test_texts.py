"""Text operators on small documents made up for these tests, personal data included."""

from __future__ import annotations

import os
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from loanlens.llm import language_id, license_scan, personal_data, piece_codec, simhash, source_mixing, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, size string, fp string, row string, words string"
WORDS = "river stone garden window paper morning letter bridge silver market winter story orange music ladder candle".split()


def _docs(spark, rows):
    """A documents table with further columns whose names the operators use inside."""
    return spark.createDataFrame([(i, text, lang, source, 0, "a", "b", "c", "d", "e") for i, (text, lang, source) in enumerate(rows)], SCHEMA).repartition(3)


def _prose(rng, n: int) -> str:
    return " ".join(rng.choice(WORDS, n))


ODD = [None, "", " \t ", "x", "12 34", "É ß 漢字 \U0001F600", "a\x00b", "word " * 30_000]


def _signature(text: str | None, size: int = 4) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


@pytest.mark.parametrize("task_variants", [simhash.TASK_VARIANTS, 500])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, task_variants):
    monkeypatch.setattr(simhash, "TASK_VARIANTS", task_variants)
    rng = np.random.default_rng(3)
    texts = list(ODD)
    for _ in range(15):
        words = rng.choice(WORDS, 150)
        for changes in range(5):
            words[rng.integers(0, 150, changes // 2)] = "new"
            texts.append(" ".join(words))
    found = simhash.near_duplicates(_docs(spark, [(t, None, None) for t in texts])).collect()
    signs = [_signature(t) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (signs[i] ^ signs[j]).bit_count() <= 4 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert len(found) == len(texts)
    assert {tuple(r) for r in found} == {(i, f"{s:016x}", group[i]) for i, s in enumerate(signs)}


def test_fingerprint_links_cover_every_distance(spark):
    base = 0x0123456789ABCDEF
    near = [base ^ sum(1 << b for b in bits) for bits in ((), (0,), (63, 1), (5, 20, 40), (0, 21, 42, 63))]
    found = simhash.fingerprint_links(spark.createDataFrame([(f if f < 1 << 63 else f - (1 << 64),) for f in near], "fp long")).collect()
    assert all(((a ^ b) & (1 << 64) - 1).bit_count() <= 4 for a, b in found)
    assert {x & (1 << 64) - 1 for r in found for x in r} >= set(near)


def _best_score(pieces: piece_codec.Pieces, text: str) -> float:
    """The best sum of scores of any split of the whole text, without words or a trie."""
    best = [0.0] + [-np.inf] * len(text)
    for end in range(1, len(text) + 1):
        best[end] = best[end - 1] + pieces.scores.get(text[end - 1], (pieces.unknown,))[0]
        for start in range(max(0, end - 20), end - 1):
            if text[start:end] in pieces.scores:
                best[end] = max(best[end], best[start] + pieces.scores[text[start:end]][0])
    return best[-1]


def test_pieces_round_trip_and_have_the_best_score(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rng = np.random.default_rng(4)
    texts = [*ODD, "  two  spaces ", " ", "▁ mark", "line\nbreak\ttab", *(_prose(rng, 20) for _ in range(20))]
    encode, decode = piece_codec.encoder(spark, model), piece_codec.decoder(spark, model)
    docs = _docs(spark, [(t, None, None) for t in texts])
    rows = docs.select("text", encode("text").alias("ids")).select("text", "ids", decode("ids").alias("back")).collect()
    with open(model, "rb") as f:
        pieces = piece_codec.Pieces(f.read())
    scores = {i: s for s, i in pieces.scores.values()}
    for r in rows:
        assert r.back == r.text
        assert (r.ids is None) == (r.text is None) and (r.text != "" or r.ids == [])
        if r.text and len(r.text) < 300 and r.text.isascii() and "\x00" not in r.text and r.text.isprintable():
            assert sum(scores[i] for i in r.ids) == pytest.approx(_best_score(pieces, " " + r.text))


def test_long_words_take_memory_in_proportion():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        pieces = piece_codec.Pieces(f.read())
    text = "".join(np.random.default_rng(9).choice([*"abcdefghijklmnopqrstuvwxyz0123456789+/", "漢", "字"], 1_000_000))
    tracemalloc.start()
    ids = pieces.encode([text, text[:100] + "x", "short"])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [pieces.decode(i) for i in ids] == [text, text[:100] + "x", "short"]
    assert peak < 500e6 and set(pieces.known) == {"short"}


def test_languages_of_held_out_texts(spark):
    rng = np.random.default_rng(5)
    tongues = {"one": "ka lo mi tura sen".split(), "two": "ƒo øre wist kjem ålt".split(), "three": "zza quil phon eux oit".split()}
    rows = [("".join(rng.choice(words, 3)) + " " + " ".join("".join(rng.choice(words, 2)) for _ in range(12)), name, None)
            for name, words in tongues.items() for _ in range(60)]
    docs = _docs(spark, rows + [(t, None, None) for t in ODD])
    model = language_id.train(docs.filter("doc_id % 3 > 0"))
    found = docs.select("*", language_id.predict(model, "text").alias("p")).select("text", "lang", "doc_id", "p.*").collect()
    known = [r for r in found if r.lang and r.doc_id % 3 == 0]
    assert sum(r.lang == r.lang_pred for r in known) >= 0.95 * len(known)
    assert all((r.lang_pred == "und") == (not re.search(r"[^\W\d_]", r.text or "")) and 0 <= r.score <= 1 for r in found)
    assert language_id.train(docs.filter("lang is null")) is None
    assert docs.select(language_id.predict(None, "text").lang_pred).distinct().collect() == [("und",)]


def test_toxicity_of_held_out_texts(spark):
    rng = np.random.default_rng(6)
    rude = "grobnik smerdle vuntwit".split()
    toxic = rng.random(600) < 0.3
    texts = [f"{_prose(rng, 25)} {rng.choice(rude)} {rng.choice(rude)}" if bad else _prose(rng, 27) for bad in toxic]
    docs = _docs(spark, [(t, None, None) for t in [*texts, *ODD]])
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic)] + [(None, 1), (3, None), (9999, 1)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels.filter("doc_id % 3 > 0"))
    scores = {r[0]: r[1] for r in docs.select("doc_id", toxicity.toxicity(model, "text")).collect()}
    assert len(scores) == len(texts) + len(ODD) and all(0 <= s <= 1 for s in scores.values())
    held = [i for i in range(600) if i % 3 == 0]
    assert sum((scores[i] >= 0.7) == toxic[i] for i in held) >= 0.95 * len(held)
    assert all(scores[i] < 0.7 for i in range(600, len(scores)))
    assert toxicity.train(docs, labels.filter("false")) is None


#: Made-up personal data, and what looks like it.
PRIVATE = [
    "write to ann.lee@mail.example.org, or b@c", "x@y@z.example and a@b.c.d.", "from 10.0.0.1 to 300.1.2.3 and 1.2.3.4.5.6.7.8",
    "card 4111 1111 1111 1111 or 4111-1111-1111-1112", "call +1 (555) 010-9999 or +44 20 7946 0958 now", "+1 2", "4111111111111111" * 3, "@" * 50,
]


def _pattern_spans(text: str) -> list[tuple]:
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(re.sub(r"\D", "", m)) <= 19 and _luhn(re.sub(r"\D", "", m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub(r"\D", "", m)) <= 15),
    ]
    found = [(m.start(), n, f"{kind}:{m.start()}:{m.end()}") for n, (kind, p, good) in enumerate(rules) for m in re.finditer(p, text) if good(m[0])]
    return [s for *_, s in sorted(found)]


def _luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + n % 2), 10)) for n, d in enumerate(reversed(digits))) % 10 == 0


def test_personal_data_keeps_all_pattern_spans(spark):
    texts = [*PRIVATE, *ODD, *(f"{p} then {q}" for p in PRIVATE for q in PRIVATE)]
    docs = _docs(spark, [(t, None, None) for t in texts])
    weights = personal_data.train(docs)
    rows = docs.select("text", personal_data.personal_data(weights, "text").alias("p"), personal_data.redact(weights, "text").alias("clean")).collect()
    for r in rows:
        want = _pattern_spans(r.text or "")
        assert r.p.base == ",".join(want)
        assert set(want) <= set(r.p.spans.split(",")) | {""}
        counts = Counter(s.split(":")[0] for s in want)
        assert [r.p[f"n_{k}"] for k in personal_data.KINDS] == [counts[k] for k in personal_data.KINDS]
        assert (r.clean is None) == (r.text is None) and not _pattern_spans(r.clean or "")
    assert personal_data.train(docs.filter("false")) is None


def test_personal_data_adds_numbers_that_no_pattern_covers(spark):
    rng = np.random.default_rng(7)
    texts = [f"{_prose(rng, 8)} phone +1 555 01{n:02d} {n + 1000} {_prose(rng, 5)} {n} {rng.choice(WORDS)}" for n in range(80)]
    weights = personal_data.train(_docs(spark, [(t, None, None) for t in texts]))
    base, spans = personal_data.find_spans("river phone 555-0100-2000 stone 12 candles", weights)
    assert base == [] and [s[:2] for s in spans] == [(12, 3)]


def test_personal_data_finds_numbers_in_many_groups(spark):
    """Made-up phone numbers in five groups: with a plus sign to learn from, then without one."""
    rng = np.random.default_rng(9)
    texts = [f"{_prose(rng, 8)} phone +1 23 45 67 8{n:02d} {_prose(rng, 5)} {n} {rng.choice(WORDS)}" for n in range(80)]
    weights = personal_data.train(_docs(spark, [(t, None, None) for t in texts]))
    text = "river phone 01 23 45 67 89 stone garden"
    assert personal_data.find_spans(text, weights) == ([], [(12, 3, 26)])


def test_personal_data_knows_other_ways_to_write_phone_numbers(spark):
    """Made-up numbers: with a plus sign to learn from, then without one, and numbers that are none."""
    rng = np.random.default_rng(10)
    number = lambda n: "".join(map(str, rng.integers(0, 10, n)))
    texts = [f"{_prose(rng, 8)} +1 ({number(3)}) {number(3)}-{number(4)} {_prose(rng, 5)} {number(4)}-0{n % 9 + 1}-1{number(1)} {_prose(rng, 3)} {number(3)}" for n in range(300)]
    weights = personal_data.train(_docs(spark, [(t, None, None) for t in texts]))
    found = wrong = 0
    for n in range(100):
        phone = [f"{number(3)} {number(3)} {number(4)}", f"0{number(2)} {number(4)} {number(4)}", f"({number(3)}) {number(3)}-{number(4)}", f"01 {number(2)} {number(2)} {number(2)} {number(2)}"][n % 4]
        text = f"{_prose(rng, 4)} {phone} {_prose(rng, 4)}"
        found += [text[s:e] for s, k, e in personal_data.find_spans(text, weights)[1] if k == 3] == [phone]
        other = [f"{number(2)}:{number(2)}", number(4), f"2024-0{n % 9 + 1}-12", f"{number(1)}.{number(2)}"][n % 4]
        wrong += bool(personal_data.find_spans(f"{_prose(rng, 4)} {other} {_prose(rng, 4)}", weights)[1])
    assert found >= 90 and wrong <= 5


def test_windows_cut_no_word():
    text = " ".join(f"{n}-{n + 7}" + "," * (n % 3) for n in range(1000, 5000)) + " " + "7" * 5000 + " 12 " + "river " * 40 + "1192"
    seen = [text[a:b] for words, own in personal_data.windows(text) for a, b in words[:own]]
    words = [w.rstrip(",") for w in text.split()]
    assert set(seen) <= set(words) and [w for w in seen if w != "river"] == [w for w in words if w != "river"]


def test_licenses_named_and_quoted(spark):
    mit = next(wording for label, _, wording in license_scan.NOTICES if label == "mit")
    texts = ["Under the MIT License, or the mit-license; Apache License", "CC BY 4.0", "accby", f"Notice: {mit.capitalize()}. The end", "permission is hereby granted free of charge, they said",
             "GNU General\nPublic License", "m\u0130t license, apac\u212Ae license", "MIT LICENSE \u212A", *ODD]
    found = {r.doc_id: r for r in license_scan.scan_licenses(_docs(spark, [(t, None, None) for t in texts])).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hits = [(at, label) for name, label in license_scan.NAMES.items() for at in range(len(words)) if words[at : at + len(name.split())] == name.split()]
        places = [at for at, _ in hits]
        r = found[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(hits), min(places, default=None), max(places, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in hits}))
    assert [found[i].labels for i in (0, 3, 4)] == ["apache,mit", "mit", ""]
    assert license_scan.scan_licenses(_docs(spark, [("x", None, None)]).filter("false")).count() == 0


def test_licenses_quoted_together_and_in_long_texts(spark):
    """Every pair of notices in one text, and every notice in a text that has all licence words elsewhere."""
    notices = [(label, wording) for label, _, wording in license_scan.NOTICES]
    rows = [({a, b}, f"{first}. river stone. {second}") for n, (a, first) in enumerate(notices) for b, second in notices[n + 1 :]]
    every_word = " river ".join(sorted({w for _, wording in notices for w in wording.split()}))
    rows += [({label}, f"{every_word}. {wording}. {every_word}") for label, wording in notices]
    found = license_scan.scan_licenses(_docs(spark, [(text, None, None) for _, text in rows])).collect()
    assert {r.doc_id: r.labels for r in found} == {i: ",".join(sorted(labels)) for i, (labels, _) in enumerate(rows)}


def test_mix_meets_its_targets_and_repeats(spark):
    rng = np.random.default_rng(8)
    sizes = {"a": 900, "b": 60, "c": 300, None: 100}
    rows = [(_prose(rng, int(rng.integers(1, 30))), None, source) for source, n in sizes.items() for _ in range(n)]
    docs = _docs(spark, rows + [(t, None, "b") for t in ODD[:7]])
    found = source_mixing.mix_sources(docs).join(docs.select("doc_id", "source", "text"), "doc_id").collect()
    assert len(found) == len(rows) + 7
    total = sum(r["size"] for r in found)
    for source in sizes:
        own = [r for r in found if r.source == source]
        assert {r.source_size for r in own} == {sum(r["size"] for r in own)}
        assert abs(sum(r.taken for r in own) - own[0].target) <= 40
        assert own[0].target <= 3 * own[0].source_size + 1e-6 and all(r.taken <= 3 * r["size"] for r in own)
    assert sum({r.source: r.target for r in found}.values()) == pytest.approx(total)
    again = source_mixing.mix_sources(docs.repartition(7)).collect()
    assert {(r.doc_id, r.taken) for r in again} == {(r.doc_id, r.taken) for r in found}
    assert source_mixing.mix_sources(docs.filter("false")).count() == 0
