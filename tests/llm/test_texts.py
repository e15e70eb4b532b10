"""Operators that look at one text at a time, or learn from all of them."""

import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from corpus_rows import docs

from msgtally.llm import (decontamination, language_model, personal_data, quality, repeated_lines, sentencepiece, toxicity,
                          warc)
from msgtally.llm.tables import corpus_table
from msgtally.session import new_workspace

__all__ = ["docs"]
ODD = ["", " ", None, "a  b\n c▁d é\0x", " x", "x   ", "<s> hi </s>", "日本語 テスト  🎉🎉 ok", "a" * 500, "12345 \t\n\n  x"]
FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_pieces_equal_the_library_and_decode(spark, docs):
    from sentencepiece import SentencePieceProcessor

    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=model)
    texts = ODD + [r.text for r in corpus_table(spark, FOLDER, "documents").limit(100).collect()]
    encoded = sentencepiece.encode_documents(docs(list(enumerate(texts))), model)
    for r in sentencepiece.decode_documents(encoded, model).collect():
        assert r.ids == library.encode(texts[r.doc_id] or "")
        assert r.text == (texts[r.doc_id] or "").replace("▁", " ")


def test_tiles_cover_reordered_passages(spark, docs):
    # Made up for the test: an item of three sentences, and documents that use them.
    a, b, c = "the quick brown fox jumps over", "a lazy dog sleeps all day long", "while seven birds sing in trees"
    benchmark = spark.createDataFrame([(1, f"{a}. {b}. {c}."), (2, None), (3, "too short"), (None, a)], "item_id long, text string")
    rows = [(1, f"x y {c}, {a}! and {b.upper()} z"), (2, f"{a} only"), (3, None), (4, ""), (5, f"{a} {a} {a} {a}")]
    found = decontamination.benchmark_overlaps(docs(rows), benchmark).collect()
    assert [(r.doc_id, r.item_id, r.coverage, r.tiles) for r in found] == [(1, 1, 1.0, 3)]
    assert {r.doc_id for r in decontamination.drop_benchmark_documents(docs(rows), benchmark).collect()} == {2, 3, 4, 5}


def test_short_sentences_of_a_reordered_passage_count(spark, docs):
    # Made up for the test: half of the item's words stand in sentences of under five words.
    long, short = "the quick brown fox jumps over", ["a dog sleeps", "seven birds sing", "rain"]
    benchmark = spark.createDataFrame([(1, ". ".join([long, *short]))], "item_id long, text string")
    rows = [(1, f"{short[2]}. {short[0]}. {long}. {short[1]}."), (2, f"{long}. a dog barks. seven fish sing. rain."),
            (3, f"{long}. {'other words ' * 20} {'. '.join(short[::-1])}")]
    found = decontamination.benchmark_overlaps(docs(rows), benchmark).collect()
    assert [(r.doc_id, r.coverage, r.tiles) for r in found] == [(1, 1.0, 4)]


def test_patterns_match_plain_regular_expressions():
    # Invented contact data.
    texts = ["mail a.b@c.de, x@y and p@q@r.st..uv", "+1 (415) 555-0123 / 4111 1111 1111 1111 / 10.0.0.255.7 1.2.3.256", "a@b.c@d.e", ""]
    for text in texts:
        emails = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        ips = [m.span() for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
               if all(int(p) <= 255 for p in m.group().split("."))]
        spans = personal_data.pattern_spans(text)
        assert [s[:2] for s in spans if s[2] == 0] == emails
        assert [s[:2] for s in spans if s[2] == 1] == ips
    assert personal_data.written(personal_data.pattern_spans(texts[1])) == "phone:0:17,card:20:39,ip:42:52"


def test_field_finds_forms_the_patterns_miss(spark, docs):
    field = personal_data.train(corpus_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"), "documents"))
    rows = [(1, "please call (415) 555-0123 today"), (2, None), (3, "version 4.0 of 2024"), (4, "write to x@y.example now")]
    got = {r.doc_id: r for r in personal_data.find_personal_data(docs(rows), field).collect()}
    assert got[1].spans == "phone:12:26" and got[1].n_phone == 0 and got[1].n_added == 1
    assert got[2].spans == got[3].spans == ""
    assert got[4].spans == "email:9:20" and got[4].n_email == 1


def test_byte_model_is_a_distribution_and_word_scores_are_exact(docs):
    rows = [(i, f"the cat {i % 7} sat on the mat {'x' * (i % 5)}") for i in range(60)] + [(60, None), (61, ""), (62, "THE\tend")]
    got = {r.doc_id: r for r in language_model.score_texts(docs(rows)).collect()}
    held = {i for i, _ in rows if zlib.crc32(str(i).encode()) % 5 == 1}
    counts = Counter(w for i, t in rows if i not in held for w in [*(t or "").lower().split(), None])
    n, v = sum(counts.values()), len(counts)
    for i, t in rows:
        words = [*(t or "").lower().split(), None]
        assert got[i].base_score == pytest.approx(sum(math.log10((counts[w] + .5) / (n + .5 * (v + 1))) for w in words))
        assert (got[i].held_out, got[i].n_tokens, got[i].train_tokens) == (i in held, len(words), n)
        assert got[i].n_known == sum(counts[w] > 0 for w in words)
        assert got[i].score < 0
    text = np.frombuffer(b"\0\0\0\0the cat sat on the mat\0", np.uint8)
    lengths = []
    for size in range(1, language_model.ORDER + 2):
        strings = Counter(int.from_bytes(text[i - size + 1:i + 1].tobytes(), "big") for i in range(4, len(text)))
        keys = np.array(sorted(strings), np.uint64)
        lengths.append((keys, np.array([strings[int(k)] for k in keys])))
    model = language_model.ByteModel(lengths)
    for context in (b"\0\0\0\0", b"the ", b" the", b"zzzz"):
        following = np.array([int.from_bytes(context + bytes([b]), "big") for b in range(256)], np.uint64)
        assert (2.0 ** -model.bits(following)).sum() == pytest.approx(1.0)


def plain_bits(counts, text):
    """Code length of a text and its end: each byte from the longest known context, with escapes and exclusion."""
    bits, text = 0.0, b"\0" * language_model.ORDER + text + b"\0"
    for end in range(language_model.ORDER, len(text)):
        excluded = {}
        for start in range(end - language_model.ORDER, end + 1):
            seen = counts.get(text[start:end])
            if seen:
                escape = max(len(seen) - len(excluded), 0.5)
                whole = sum(n for byte, n in seen.items() if byte not in excluded) + escape
                if text[end] in seen:
                    bits += math.log2(whole / seen[text[end]])
                    break
                bits, excluded = bits + math.log2(whole / escape), seen
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("share", [language_model.TRIE_SHARE, 0.002, 1.0])
def test_rare_strings_count_in_full(docs, monkeypatch, share):
    monkeypatch.setattr(language_model, "TRIE_SHARE", share)
    rows = [(i, f"the cat {i * i} sat on {'é' * (i % 4)} mat {chr(97 + i % 26)}{i}") for i in range(80)]
    rows += [(80, None), (81, ""), (82, "zebra quiz " * 300), (None, "zq"), (5, "again")]
    counts = {}
    for i, t in rows:
        if zlib.crc32(str(i).encode()) % 5 != 1:
            text = b"\0" * language_model.ORDER + (t or "").encode() + b"\0"
            for end in range(language_model.ORDER, len(text)):
                for start in range(end - language_model.ORDER, end + 1):
                    counts.setdefault(text[start:end], Counter())[text[end]] += 1
    got = sorted((str(r.doc_id), r.score) for r in language_model.score_texts(docs(rows)).collect())
    want = sorted((str(i), -math.log10(2) * plain_bits(counts, (t or "").encode())) for i, t in rows)
    assert [i for i, _ in got] == [i for i, _ in want]
    assert [s for _, s in got] == pytest.approx([s for _, s in want])


def test_long_texts_are_scored_in_slices(monkeypatch):
    texts = [b"", b"some words " * 50, b"end"]
    buffer, _ = language_model._joined(texts)
    listed = np.unique(language_model._strings(buffer))[::2]
    prices = language_model._PriceList(listed, np.arange(1.0, len(listed) + 1))
    bits, rare = language_model._scored(prices, texts)
    monkeypatch.setattr(language_model, "SLICE", 100)
    sliced, sliced_rare = language_model._scored(prices, texts)
    assert sliced == pytest.approx(bits) and sliced_rare.equals(rare) and len(rare[1]) > 100


def test_texts_are_scored_without_any_to_learn_from(docs):
    held = next(i for i in range(100) if zlib.crc32(str(i).encode()) % 5 == 1)
    row = language_model.score_texts(docs([(held, "ab")])).first()
    assert (row.held_out, row.train_tokens, row.score) == (True, 0, pytest.approx(-3 * math.log10(256)))


def test_archives_give_pages_back(spark):
    long = "<p>é</p>" * 20_000
    rows = [(1, "http://a/ b\r\nc", "x"), (2, None, "x"), (3, "u", None), (4, "u", long), (5, "u", long), (6, "u", "\r\n\r\n"), (None, "u", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    path = new_workspace(spark, "test_warc")
    warc.write_archives(pages, path)
    got = {r.page_id: r for r in warc.read_archives(spark, path).collect()}
    assert {i: r.refers_to for i, r in got.items()} == {1: None, 2: 1, 3: None, 4: None, 5: 4, 6: None, None: 1}
    for i, _, html in rows:
        assert got[i].payload_digest == warc.payload_digest((html or "").encode())
        assert got[i].payload is None if got[i].refers_to else bytes(got[i].payload) == (html or "").encode()
    sizes = {r.page_id: r.payload_bytes for r in warc.archive_round_trip(pages).collect()}
    assert sizes == {i: len((html or "").encode()) for i, _, html in rows}
    assert {r.record_type for r in warc.archive_round_trip(pages, min_revisit_bytes=10 ** 9).collect()} == {"response"}


def test_edit_distance_matches_the_table():
    def table(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            before, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
        return row[-1]
    pick = np.random.default_rng(5)
    for _ in range(300):
        a, b = ("".join(pick.choice(list("abc"), pick.integers(0, 12))) for _ in "ab")
        assert repeated_lines.edit_distance(a, b) == table(a, b)


def test_repeated_lines_stay_once(docs):
    line = "Subscribe to our newsletter for the latest news, offers and updates, 2024!"
    rows = [(2, f"own words here\n{line}\n{line}"), (1, f"{line}\nshort"), (3, line.upper().replace("2024", "1999")), (4, None), (None, line)]
    got = {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in repeated_lines.drop_repeated_lines(docs(rows)).collect()}
    assert got == {1: (f"{line}\nshort", 2, 0), 2: ("own words here", 3, 2), 3: ("", 1, 1), 4: ("", 1, 0), None: (line, 1, 0)}


def test_short_and_unspaced_lines_repeat_too(docs):
    unspaced = "この行は空白なしで書かれています"
    rows = [(1, f"Menu\n\n{unspaced}\nx"), (2, f"menu:\n\nMenus\n---\n{unspaced}"), (3, "Read more\nX")]
    got = {r.doc_id: r.text for r in repeated_lines.drop_repeated_lines(docs(rows)).collect()}
    assert got == {1: rows[0][1], 2: "\nMenus\n---", 3: "Read more"}


def test_lines_with_a_changed_word_are_repeats(docs):
    # Made up for the test: random words, and each line again with one of them replaced.
    pick = np.random.default_rng(3)
    lines = [["".join(pick.choice(list("abcdefgh"), 5)) for _ in range(8 + i % 30)] for i in range(100)]
    edited = [[*words[:i % 8], "other", *words[i % 8 + 1:]] for i, words in enumerate(lines)]
    rows = [(1, "\n".join(map(" ".join, lines))), (2, "\n".join(map(" ".join, edited)))]
    got = {r.doc_id: r.n_removed for r in repeated_lines.drop_repeated_lines(docs(rows)).collect()}
    assert got[1] == 0 and got[2] >= 97


def test_lines_of_one_fingerprint_and_many_lengths_are_linked(docs):
    # Only neighbouring lengths are similar, so all must be reached step by step.
    rows = [(n, "ha " * n) for n in range(5, 90)] + [(200, "a quite different line of seven words")]
    got = {r.doc_id: r.n_removed for r in repeated_lines.drop_repeated_lines(docs(rows)).collect()}
    assert got == {n: int(5 < n < 200) for n, _ in rows}


def test_spelt_out_addresses_are_found_without_digits(spark, docs):
    # Invented addresses.
    field = personal_data.train(corpus_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"), "documents"))
    got = {r.doc_id: r.spans for r in personal_data.find_personal_data(
        docs([(1, "write to jane [at] example [dot] org today"), (2, "look at the dot on the map"),
              (3, "he arrived at nine on the dot. Then")]), field).collect()}
    assert got == {1: "email:9:36", 2: "", 3: ""}


def test_toxicity_on_held_out_labels(spark, docs):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    texts, labels = corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "labels")
    model = toxicity.train(texts, labels.where("doc_id % 3 <> 1"))
    rows = model.score(texts).join(labels.where("doc_id % 3 = 1"), "doc_id").collect()
    called = [r.toxic for r in rows if r.score >= 0.7]
    # With a few hundred toxic labels many insults are never seen; thousands bring both above 0.99.
    assert sum(called) / len(called) > 0.9 and sum(called) / sum(r.toxic for r in rows) > 0.6
    odd = {r.doc_id: r.score for r in model.score(docs([(1, None), (2, ""), (3, "you idiot, you stupid moron " * 9)])).collect()}
    assert odd[1] == odd[2] < odd[3]
    assert toxicity.train(texts, labels.limit(0)).score(docs([(1, "x")])).first().score == 0.0


def test_quality_agrees_with_labels_it_never_saw(spark, docs):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    texts, labels = corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "labels")
    weights = quality.train(texts)
    rows = quality.score_quality(texts, weights).withColumnRenamed("quality", "score").join(labels, "doc_id").collect()
    good = [r.score >= quality.KEEP_FROM for r in rows if r.quality == 1]
    poor = [r.score >= quality.KEEP_FROM for r in rows if r.quality == 0]
    assert sum(good) / len(good) > 0.99 and sum(poor) / len(poor) < 0.15
    odd = docs([(1, None), (2, ""), (3, "buy buy buy buy buy buy buy buy buy buy buy buy buy buy buy buy buy")])
    assert quality.drop_poor_documents(odd, weights).count() == 0


def test_empty_tables(spark, docs):
    none = docs([])
    assert toxicity.train(none, none.selectExpr("doc_id", "key as toxic")).score(none).count() == 0
    assert quality.score_quality(none, quality.train(none)).count() == 0
    assert language_model.score_texts(none).count() == 0
    assert repeated_lines.drop_repeated_lines(none).count() == 0
    assert personal_data.find_personal_data(none, personal_data.train(none)).count() == 0
    assert decontamination.benchmark_overlaps(none, none, item_col="doc_id").count() == 0
    assert warc.archive_round_trip(none.selectExpr("doc_id as page_id", "label as url", "text as html")).count() == 0
