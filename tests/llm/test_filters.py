"""Languages, benchmark passages, personal data, URL lists and chats on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa

from assaylake.llm import language
from assaylake.llm.chat import format_chats
from assaylake.llm.decontamination import BenchmarkIndex, benchmark_passages
from assaylake.llm.personal_data import find_personal_data
from assaylake.llm.url_lists import judge_captures


def words(rng: random.Random, parts: str, n: int) -> str:
    """Invented prose from a language's syllables."""
    syllables = parts.split()
    return " ".join("".join(rng.choices(syllables, k=rng.randrange(1, 4))) for _ in range(n))


NORTH, SOUTH = "ska tor vin jul fra gre", "ola mia resa con lune ati"


def test_forward_backward_equals_one_long_pass(monkeypatch):
    monkeypatch.setattr(language, "_CHUNK", 4)
    rng = np.random.default_rng(1)
    lengths, k = np.array([9, 1, 0, 14, 4]), 3
    emission, transition = rng.random((28, k)) + 0.1, rng.random((k, k)) + 0.1
    got, _ = language.marginals(emission, transition, lengths)
    at, want = 0, []
    for n in lengths[lengths > 0]:
        forward, backward = [np.full(k, 1 / k) @ transition * emission[at]], [np.ones(k)]
        for t in range(1, n):
            forward.append(forward[-1] @ transition * emission[at + t])
        for t in range(n - 1, 0, -1):
            backward.insert(0, transition @ (emission[at + t] * backward[0]))
        want += [f * b / (f * b).sum() for f, b in zip(forward, backward)]
        at += n
    assert np.allclose(got, want)


def test_languages_on_held_out_texts(spark):
    rng = random.Random(2)
    rows = [(i, words(rng, (NORTH, SOUTH)[i % 2], rng.randrange(5, 60)), ("no", "es")[i % 2]) for i in range(240)]
    docs = spark.createDataFrame([*rows, (900, None, "no"), (901, "plain text", None)], "doc_id long, text string, lang string")
    model = language.fit_on(docs.where(~language.held_out(docs.doc_id)))
    mixed = words(rng, NORTH, 30) + " " + words(rng, SOUTH, 10)
    odd = spark.createDataFrame([(500, None), (501, " 12 !"), (502, mixed), (502, mixed), (None, "")], "doc_id long, text string")
    got = language.identify_languages(docs.select("doc_id", "text").unionByName(odd), model).collect()
    labels = {r.doc_id: r for r in got}
    assert len(got) == 247
    assert np.mean([labels[i].lang_pred == lang for i, _, lang in rows]) > 0.97
    assert all((labels[i].lang_pred, labels[i].score) == ("und", 0.0) for i in (500, 501, 900, None))
    assert labels[502].lang_pred == "no" and abs(labels[502].score - 0.75) < 0.1
    assert language.fit_on(docs.limit(0)) is None
    assert {r.lang_pred for r in language.identify_languages(odd, None).collect()} == {"und"}


def test_only_letters_make_words(monkeypatch):
    assert language.words_of("x² ½ ① Ⅷ Straße_2été") == ["x", "straße", "été"]
    monkeypatch.setattr(language, "_PART_CHARS", 10)
    monkeypatch.setattr(language, "_PART_WORDS", 3)
    texts = ["one two three four five six", None, "½", "seven", "x" * 15 + " end"]
    found = {}
    for which, parts in language._word_parts(texts):
        for text, words_ in zip(which, parts):
            found.setdefault(text, []).extend(words_)
    assert found == {i: language.words_of(texts[i]) for i in (0, 3, 4)}


def test_rows_fetched_to_fit_are_bounded(spark, monkeypatch):
    """Rows that share an id or have none, and a text beyond the limit."""
    monkeypatch.setattr(language, "fit", lambda texts, languages: list(zip(texts, languages)))
    rows = [(None if i % 2 else 7, f"text {i}", "no") for i in range(3_000)] + [(1, "x" * (language.FIT_CHARS + 1), "es"), (2, "y", "es")]
    fetched = language.fit_on(spark.createDataFrame(rows, "doc_id long, text string, lang string"), docs_per_language=50)
    assert len(fetched) == 51 and fetched[0] == ("y", "es")


def test_all_letters_of_a_long_run_count():
    """Text without spaces that changes its language after the first letters."""
    rng = random.Random(5)
    texts = [words(rng, (NORTH, SOUTH)[i % 2], 40) for i in range(100)]
    model = language.fit(texts, ["no", "es"] * 50)
    run = (words(rng, SOUTH, 10)[:24] + words(rng, NORTH, 60)).replace(" ", "")
    parts = language.words_of(run)
    assert "".join(parts) == run and max(map(len, parts)) <= language.WORD_LETTERS
    label = model.emissions(parts).argmax(1)
    assert model.languages[np.bincount(label).argmax()] == "no" and model.languages[label[0]] == "es"


def test_benchmark_passages(spark):
    rng = random.Random(4)
    item, other, short = words(rng, SOUTH, 60), words(rng, NORTH, 60), words(rng, NORTH, 6)
    prose = lambda n: words(rng, "qua zen pli dor", n)
    edited = list(item)
    for at in range(20, len(edited), 25):  # four edits per hundred characters
        edited[at] = "#"
    half = item[: len(item) // 2]
    rows = [
        (1, prose(50) + " " + item + " " + prose(50)),
        (2, prose(20) + " ".join("".join(edited).upper().split(" "))),
        (3, prose(500)),
        (4, half),
        (5, None),
        (6, ""),
        (7, prose(5) + " " + short + " " + prose(5)),
        (8, item[:60] + prose(30)),
        (9, prose(40_000) + " " + other),
        (3, prose(10)),
    ]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, item_id int")
    items = spark.createDataFrame([(10, item), (11, other), (12, short), (13, None), (14, "tiny")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in benchmark_passages(docs, items).collect()}
    assert set(got) == {(1, 10), (2, 10), (4, 10), (7, 12), (9, 11)}
    first = got[1, 10]
    assert rows[0][1][first.start : first.end] == item and first.edits == 0
    assert benchmark_passages(docs, items.limit(0)).count() == 0
    assert benchmark_passages(docs.limit(0), items).count() == 0


def test_any_part_of_a_benchmark_item_is_found(spark):
    """Passages of 80 characters from the middle of an item, wherever they begin, whole and with edits."""
    rng = random.Random(8)
    item, prose = words(rng, SOUTH, 120), lambda: words(rng, "qua zen pli dor", 20)
    parts = [item[at : at + 80] for at in range(100, 140)]
    parts += [f"{part[:20]}#{part[21:40]}{part[41:60]}%{part[60:]}" for part in parts]
    docs = spark.createDataFrame([(i, f"{prose()} #{part}# {prose()}") for i, part in enumerate(parts)], "doc_id long, text string")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert {r.doc_id for r in benchmark_passages(docs, items).collect()} == set(range(80))


def expected_spans(text: str) -> list[tuple]:
    """The rules in plain Python regular expressions."""
    digits = lambda v: re.sub("[^0-9]", "", v)

    def luhn(v):
        return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(map(int, digits(v)[::-1]))) % 10 == 0

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda v: 14 <= len(digits(v)) <= 19 and luhn(v)),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 10 <= len(digits(v)) <= 15),
    ]
    found = [(m.start(), i, k, m.end()) for i, (k, p, ok) in enumerate(rules) for m in re.finditer(p, text) if ok(m[0])]
    return [(k, a, b) for a, _, k, b in sorted(found)]


def test_personal_data_follows_the_rules(spark):
    """All identifiers here are made up for the test."""
    rng = random.Random(6)
    pieces = ["a.b@c.de", "_x@y.z", "@", "1.2.3.4", ".300", "001.2.3.255", "4111 1111-1111 1111", "4111111111111111", "-1", " ", "+1 (262) 555-7240"]
    pieces += ["+", "(", "é", "😀", "word", "\n", "5", "+4912345678901", "5500005555555559", ".", "a@b.c-d.e_f@g.h"]
    pieces += ["10.0.0.1", "0.000", "127.0.", "00.0256.0.1"]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(1, 14))) for _ in range(400)] + ["", None, "9" * 30_000, "a" * 30_000 + "@b", "1." * 9_000]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans if s.by_rule] for r in find_personal_data(docs).collect()}
    assert got == {i: expected_spans(t or "") for i, t in enumerate(texts)}
    assert find_personal_data(docs.limit(0)).count() == 0


def test_patterns_discover_other_identifiers(spark):
    """Made-up phone numbers: those without a country code follow the word that others follow."""
    rows = [(i, f"please call phone: +1 262 555 7{i:03d} today") for i in range(40)]
    rows += [(100 + i, f"home phone: 262-555-8{i:03d}, thanks") for i in range(10)] + [(200, "the part 262-555-9999 is sold out")]
    got = {r.doc_id: r.spans for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(s.kind, s.value, s.by_rule) for s in got[100]] == [("phone", "262-555-8000", False)]
    assert len(got[0]) == 1 and got[0][0].by_rule and not got[200]


def test_discovered_identifiers_reveal_further_patterns(spark):
    """Made-up phone numbers: only the first word has numbers with a country code behind it.

    Every further word is followed by numbers that the word before it revealed, and by new ones.
    """
    chain = ["phone:", "mobile:", "cell:", "desk:", "lab:", "night:"]
    number = lambda hop, i: f"262-555-{hop}{i:03d}"
    lines = [f"phone: +1 262 555 9{i:03d} today" for i in range(40)]
    for hop, word in enumerate(chain):
        lines += [f"{word} {number(hop, i)} today" for i in range(4)]
        lines += [f"{word} {number(hop - 1, i)} today" for i in range(4) for _ in range(3) if hop]
    lines += [f"part {number(7, i)} today" for i in range(9)]
    rows = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    found = {s.value for r in find_personal_data(rows).collect() for s in r.spans if not s.by_rule}
    assert found == {number(hop, i) for hop in range(len(chain)) for i in range(4)}


def test_captures_meet_the_list_of_their_day(spark):
    day = lambda n: dt.date(2024, 1, n)
    changes = [
        ("Example.org", day(5), "block", "spam"),
        ("example.org", day(10), "remove", None),
        ("example.org", day(20), "block", "scam"),
        ("good.example.org/a/", day(1), "allow", "fine"),
        (None, day(1), "block", "x"),
        ("other.net", None, "block", "x"),
    ]
    captures = [
        (1, "http://www.example.org/x", day(4)),
        (2, "https://u:p@WWW.example.org:80/x?q=1", day(5)),
        (3, "http://example.org", day(10)),
        (4, "http://example.org", day(25)),
        (5, "http://good.example.org/a/b#c", day(25)),
        (6, "http://good.example.org/ab", day(25)),
        (7, "http://notexample.org/", day(25)),
        (8, None, day(25)),
        (9, "no url", day(25)),
        (10, "http://example.org", None),
        (4, "http://example.org", day(25)),
        (11, "http://GOOD.example.org/A/b", day(25)),
    ]
    frame = spark.createDataFrame(captures, "page_id long, url string, fetched_at date")
    lists = spark.createDataFrame(changes, "entry string, changed_at date, action string, category string")
    got = judge_captures(frame, lists).collect()
    assert len(got) == len(captures)
    assert {r.page_id for r in got if r.blocked} == {2, 4, 6, 11}
    assert {r.page_id: r.category for r in got if r.entry} == {2: "spam", 4: "scam", 5: "fine", 6: "scam", 11: "scam"}
    assert not any(r.blocked for r in judge_captures(frame, lists.limit(0)).collect())


def test_only_maximal_chats_are_rendered(spark):
    """Made-up turns: conversation 1 was logged after two, three and three turns, and once more by 4."""
    turns = [("user", "hi"), ("assistant", "hello"), ("user", "bye")]
    rows = [(c, n, *turns[n]) for c, upto in ((1, 3), (2, 2), (3, 1), (4, 3)) for n in range(upto)]
    rows += [(5, 0, "user", "hi"), (5, 1, "assistant", "other"), (5, 1, "assistant", "other"), (6, 0, None, None), (7, None, "system", "<|im_end|>")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in format_chats(frame).collect()}
    assert {c: (r.n_turns, r.n_copies) for c, r in got.items()} == {1: (3, 2), 5: (2, 1), 6: (1, 1), 7: (1, 1)}
    assert got[1].text == "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)
    assert got[6].text == "<|im_start|>user\n<|im_end|>\n"
    assert got[7].text.count("<|im_end|>") == 1
    assert format_chats(frame.limit(0)).count() == 0


def test_language_words_come_in_parts_of_bounded_size():
    texts = [None, *[f"word{'x' * (i % 7)} " * 100 for i in range(1_500)], ""]
    sizes = dict.fromkeys(range(len(texts)), 0)
    for which, parts in language._word_parts(texts):
        assert sum(map(len, parts)) <= 60_000
        for nth, words in zip(which, parts):
            sizes[nth] += len(words)
    assert list(sizes.values()) == [0, *[100] * 1_500, 0]


def test_scattered_common_passages_of_a_benchmark_are_left_out_before_the_sort():
    rng = random.Random(5)
    item = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=400))  # made up for the test
    index = BenchmarkIndex.of([(1, item)])
    place = np.arange(0, 390, 13)
    assert len(index._in_full_bands(place * 2 + 1, place)) == 0
    assert len(index._in_full_bands(np.full(80, 7), np.arange(80))) == 160


def test_texts_of_a_batch_are_not_all_in_memory_twice():
    model = language.fit(["the cat sat", "le chat dort"], ["en", "fr"])
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(200)), "text": ["the cat " + "7" * 100_000] * 200})
    tracemalloc.start()
    try:
        labelled = list(language._label([batch], model))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert labelled[0].column("lang_pred").to_pylist() == ["en"] * 200
    assert peak < 5_000_000
