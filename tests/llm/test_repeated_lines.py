import random

import pyarrow as pa
import pytest
from corpus_rows import docs

from msgtally.llm import repeated_lines
from msgtally.llm.repeated_lines import drop_repeated_lines, normalised_lines, similar
from msgtally.llm.tables import id_and_text

__all__ = ["docs"]
PICK = random.Random(5)
WORDS = ["".join(PICK.choices("abcdefghijklmnopqrstuvwxyz", k=PICK.randint(2, 9))) for _ in range(3000)]


def removed(table):
    return {r.doc_id: r.n_removed for r in drop_repeated_lines(table).collect()}


def plainly_removed(rows):
    """The same by comparing every line with every other one; each row is one line."""
    lines = [b" ".join(normalised_lines(text.encode())[0]) for _, text in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i in range(len(rows)):
        for j in range(i):
            if similar(lines[i], lines[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: int(find(n) != n) for n, (i, _) in enumerate(rows)}


def edited(words, changes):
    words = list(words)
    for place in PICK.sample(range(len(words)), changes):
        words[place] = PICK.choice(WORDS)
    return words


def test_edited_lines_are_found_as_by_comparing_all(docs):
    rows = []
    for size in (5, 8, 10, 15, 25, 50, 120):
        for n in range(12):
            line = PICK.choices(WORDS, k=size)
            rows += [line, edited(line, 1), edited(line, max(1, size // 10))]
    rows = [(i, " ".join(line)) for i, line in enumerate(rows)]
    got, right = removed(docs(rows)), plainly_removed(rows)
    assert not [i for i in got if got[i] and not right[i]]
    assert sum(got.values()) >= 0.95 * sum(right.values()) > 100


@pytest.mark.parametrize("pairs", [20, 150])
def test_lines_of_one_template_lose_no_links(docs, pairs):
    # Made-up addresses: one template, and one changed word in each pair.
    rows = []
    for n in range(pairs):
        address = PICK.choices(WORDS, k=14)
        rows += [(2 * n, "please send all your letters to " + " ".join(address)),
                 (2 * n + 1, "please send all your letters to " + " ".join(edited(address, 1)))]
    assert removed(docs(rows)) == {i: i % 2 for i, _ in rows}


def test_a_crowd_that_shares_every_block_but_one(docs):
    # Short lines that differ in their last word only, so that their one common mark is crowded.
    rows = [(i, f"visitors of the town hall today {WORDS[i]}") for i in range(200)]
    right = plainly_removed(rows)
    got = removed(docs(rows))
    assert not [i for i in got if got[i] and not right[i]]
    assert sum(got.values()) >= 0.95 * sum(right.values())


def test_odd_lines(docs):
    long = " ".join(PICK.choices(WORDS, k=30_000))
    rows = [(1, long), (2, long + " end"), (3, None), (4, ""), (5, "\n\n"), (6, "ok"), (7, "OK!"), (8, "ok"), (8, "ok"),
            (None, "ok"), (9, "word " * 400), (10, "word " * 399 + "other")]
    got = {(r.doc_id, r.n_lines, r.n_removed) for r in drop_repeated_lines(docs(rows)).collect()}
    assert got == {(1, 1, 0), (2, 1, 1), (3, 1, 0), (4, 1, 0), (5, 3, 0), (6, 1, 0), (7, 1, 1), (8, 1, 1), (None, 1, 0),
                   (9, 1, 0), (10, 1, 1)}
    assert drop_repeated_lines(docs([])).count() == 0


@pytest.mark.parametrize("part", [repeated_lines.PART, 50])
def test_similar_lines_meet_in_a_crowd(docs, monkeypatch, part):
    # Made-up signatures: six words are the same everywhere, and similar signatures neither begin nor end alike.
    monkeypatch.setattr(repeated_lines, "PART", part)
    rows = []
    for n in range(150):
        core = "".join(PICK.choices("abcdefghijklmnopqrstuvwxyz", k=40))
        rows += [(2 * n + i, "message signed by the town clerk " + "".join(PICK.choices("abcdefghijklmnopqrstuvwxyz", k=3)) + core
                  + "".join(PICK.choices("abcdefghijklmnopqrstuvwxyz", k=3))) for i in range(2)]
    assert removed(docs(rows)) == {i: i % 2 for i, _ in rows}


def test_fingerprints_are_sent_once_a_line_not_with_every_mark():
    lines = [" ".join(PICK.choices(WORDS, k=40)) for _ in range(50)]
    texts = pa.RecordBatch.from_pydict({"id": [1, 2], "text": [text.encode() for text in ("\n".join(lines), lines[0])]})
    rows = pa.Table.from_batches(repeated_lines._mark_rows(iter([texts]))).to_pylist()
    assert len([r for r in rows if r["line"]]) == len({r["key"] for r in rows}) == 50
    assert len(rows) > 500


def test_short_lines_are_paired_only_if_similar(docs):
    # Made-up greetings that share their common words, and so their marks; every tenth comes again with a changed letter.
    starts = ["".join(PICK.choices("abcdefghijklmnopqrstuvwxyz", k=25)) for _ in range(100)]
    rows = [(i, f"the of and in to {start}") for i, start in enumerate(starts)]
    rows += [(100 + i, f"the of and in to {start[:-1]}0") for i, start in enumerate(starts[::10])]
    found = repeated_lines._found_marks(id_and_text(docs(rows), "doc_id", "text")).cache()
    shared, about = found.where("line is null"), found.where("line is not null").select("key", "line")
    none = shared.select(shared.key.alias("node"), shared.key.alias("label")).limit(0)
    pairs = repeated_lines._pairs_with_first(shared, about).union(repeated_lines._open_pairs(shared, about, none))
    assert shared.groupBy("mark").count().agg({"count": "max"}).first()[0] >= 100
    assert pairs.distinct().count() == 10


def test_the_quick_way_accepts_only_similar_lines():
    accepted = 0
    for _ in range(500):
        line = PICK.choices(WORDS, k=PICK.randint(1, 30))
        other = edited(line, PICK.randint(0, len(line) // 3))
        other = other[PICK.randint(0, 2):] + PICK.choices(WORDS, k=PICK.randint(0, 2))
        a, b = " ".join(line), " ".join(other)
        distance = repeated_lines.edit_distance(a, b)
        assert distance <= repeated_lines._edits_of_words(line, other)
        assert similar(a.encode(), b.encode()) == (distance <= 0.2 * max(len(a), len(b)) + 1e-9)
        accepted += similar(a.encode(), b.encode())
    assert accepted > 50
