import hashlib
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from corpus_rows import docs

from msgtally.llm import token_alignment
from msgtally.llm.conversation_tries import conversation_trie, end_digests
from msgtally.llm.quality_rules import judge_quality
from msgtally.llm.tables import stored
from msgtally.llm.token_alignment import align_tokenizers, tokenizer_files

__all__ = ["docs"]
TURNS = "conv_id long, turn int, role string, text string, shard int, n long, ends string"


def plain_trie(conversations):
    """Every node by (smallest conversation, depth), from whole lists of turns."""
    members = {}
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    nodes = {}
    for path, convs in members.items():
        below = [p for p in members if p[:len(path)] == path]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in below if p)
        ends = ",".join(str(c) for c in convs if len(conversations[c]) == len(path))
        nodes[convs[0], len(path)] = (
            members[path[:-1]][0] if path else None, len(convs), sum(len(p) == len(path) + 1 for p in below),
            sum(not any(q[:-1] == p for q in members if q) for p in below), saved,
            hashlib.sha256(ends.encode()).hexdigest() if ends else None)
    return nodes


def trie_of(spark, conversations, **sizes):
    # Made-up chat turns.
    rows = [(c, i if i else None, role, text, 1, 2, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    rows.append((None, 1, "user", "without a conversation", 1, 2, "x"))
    ids = spark.createDataFrame([(c,) for c in conversations] * 2, "key long")
    trie = conversation_trie(spark.createDataFrame(rows, TURNS), ids, **sizes)
    digests = {(r.conv_id, r.depth): r.ends_sha256 for r in end_digests(trie.ends).collect()}
    return {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_words,
                                   digests.get((r.conv_id, r.depth))) for r in trie.nodes.collect()}


@pytest.mark.parametrize("sizes", [{}, {"shard": 7, "positions": 2}])
def test_trie_matches_plain_lists(spark, sizes):
    pick = random.Random(5)
    said = [("user", "hello there"), ("user", "hello"), ("assistant", "hello"), ("", ""), ("assistant", "one two three")]
    conversations = {c: [pick.choice(said[:2 + c % 4]) for _ in range(pick.randrange(7))] for c in range(-3, 60)}
    conversations[4_000_000_000] = [said[0]] * 40  # one long conversation far away
    assert trie_of(spark, conversations, **sizes) == plain_trie(conversations)


def test_trie_of_nothing(spark):
    trie = conversation_trie(spark.createDataFrame([], TURNS))
    assert trie.nodes.count() == 0 and end_digests(trie.ends).count() == 0


def test_null_role_and_text_are_empty_and_repeated_turns_count(spark):
    rows = [(1, 1, None, None, 1, 2, "x"), (1, 1, None, None, 1, 2, "x"), (2, 1, "", "", 1, 2, "x")]
    nodes = conversation_trie(spark.createDataFrame(rows, TURNS)).nodes.collect()
    assert {(r.conv_id, r.depth, r.n_convs, r.n_leaves) for r in nodes} == {(1, 0, 2, 1), (1, 1, 2, 1), (1, 2, 1, 1)}


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = list(zip(words, words[1:], words[2:]))
    often = Counter(windows)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": sum(text.count(c) for c in "#*$%&|<>"),
            "n_lines": len(lines), "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": len({i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)})}


PROSE = "It was the best of rules that a text of plain words is kept by, for it has much to say and no line twice over. "
TEXTS = [None, "", " \n\t ", "a", "a b", "a a a", "a a a a", "x y z x y z", "one\ntwo\none\r\none\n\n \n one", "# a | b\x0b<c>",
         "é è ü", "🙂 & 🙂\n🙂 & 🙂", " ".join(f"w{i % 700}" for i in range(100_000)), PROSE * 3]


def test_rule_measures_match_plain_counts(docs):
    got = {r.doc_id: r for r in judge_quality(docs(list(enumerate(TEXTS)) * 2)).collect()}
    for i, text in enumerate(TEXTS):
        want = plain_measures(text)
        assert {name: got[i][name] for name in want} == want, text and text[:50]
    assert judge_quality(docs(list(enumerate(TEXTS)) * 2)).count() == 2 * len(TEXTS)
    assert judge_quality(docs([])).count() == 0


def test_rules_keep_prose_and_name_what_is_broken(docs):
    some = [f"{PROSE} Case {i} of these is about {' '.join(f'thing{i}x{k}' for k in range(30))}." for i in range(3)]
    bad = {10: ("few_words", PROSE), 11: ("repeated_phrases", PROSE * 9), 12: ("symbols", some[0].replace(" ", " | ")),
           13: ("stop_words", " ".join(f"item{i}" for i in range(80))), 14: ("exclamations", some[1].replace(" ", "! ")),
           15: ("bullet_lines", some[2].replace(" ", "\n- ", 90).replace("It\n", "- It\n"))}
    got = {r.doc_id: r for r in judge_quality(docs([*enumerate(some), *((i, t) for i, (_, t) in bad.items())])).collect()}
    assert all(got[i].kept and not got[i].broken_rules for i in range(3))
    for i, (name, _) in bad.items():
        assert not got[i].kept and name in got[i].broken_base_rules + got[i].broken_rules


def plain_alignments(texts):
    """Groups and links of whole texts, from both libraries' own encoders."""
    from sentencepiece import SentencePieceProcessor

    rank_file, piece_file = tokenizer_files()
    both = token_alignment.Aligner(rank_file, piece_file)
    pieces = SentencePieceProcessor(model_file=piece_file)
    found = {}
    for key, text in texts:
        a, b = (both.encode_a(" " + text), pieces.encode(text)) if text else ([], [])
        tokens_a, tokens_b = [both.bytes_a[i] for i in a], [both.bytes_b[i] for i in b]
        if not text or not b"".join(tokens_a) == b"".join(tokens_b) == b" " + text.encode():
            found[key] = (0, 0, "", [])
            continue
        owner_a = [i for i, t in enumerate(tokens_a) for _ in t]
        owner_b = [i for i, t in enumerate(tokens_b) for _ in t]
        links = list(dict.fromkeys(zip(owner_a, owner_b)))
        groups, start = [], 0
        for end in range(1, len(owner_a) + 1):
            if end == len(owner_a) or owner_a[end] != owner_a[end - 1] and owner_b[end] != owner_b[end - 1]:
                groups.append("|".join(",".join(str(ids[i]) for i in dict.fromkeys(owner[start:end]))
                                       for ids, owner in ((a, owner_a), (b, owner_b))))
                start = end
        found[key] = (len(a), len(b), ";".join(groups), [(a[i], b[j]) for i, j in links])
    return found


def test_alignment_matches_whole_texts(docs, monkeypatch):
    pick = random.Random(3)
    parts = ["the", "alignment", " ", "  ", "\n", " \n ", "\t", "naïve", "日本語", "🙂", "don't", "x=1;", " ", "<|endoftext|>", "</s>", "é", "1234"]
    texts = [None, "", " ", "\n", "a", " a", "a ", "▁", "a ▁b", "<0x0A>", "\x00", "unaffable " * 20_000, "z" * 5_000]
    texts += ["".join(pick.choice(parts) + pick.choice(["", " ", " "]) for _ in range(pick.randrange(60))) for _ in range(150)]
    rows = list(enumerate(texts))
    want = plain_alignments(rows)
    usual = Counter(link for *_, links in want.values() for link in links)
    most = {b: max(n for (_, other), n in usual.items() if other == b) for b in {b for _, b in usual}}
    got = align_tokenizers(docs(rows), *tokenizer_files()).collect()
    assert len(got) == len(rows)
    for r in got:
        n_a, n_b, groups, links = want[r.doc_id]
        assert (r.n_a, r.n_b, r.groups, r.n_links) == (n_a, n_b, groups, len(links)), texts[r.doc_id]
        assert r.n_groups == (groups.count(";") + 1 if groups else 0)
        assert (r.count_sum, r.n_best) == (sum(usual[x] for x in links), sum(usual[x] == most[x[1]] for x in links))


def test_blocks_are_held_a_few_at_a_time(spark):
    rows = spark.range(0, 50, 1, 1).selectExpr("id", "sequence(id, id + 1000) as links")
    table = stored(rows, "test_blocks", token_alignment.BLOCKS_HELD)
    file = pq.ParquetFile(table.inputFiles()[0].removeprefix("file:"))
    sizes = [file.metadata.row_group(i).num_rows for i in range(file.num_row_groups)]
    assert sum(sizes) == table.count() == 50 and max(sizes) <= token_alignment.BLOCKS_HELD


def test_alignment_of_repeated_rows_and_none(docs):
    once, twice = (align_tokenizers(docs([(1, "some words")] * n), *tokenizer_files(), digests=True).collect() for n in (1, 2))
    assert len(twice) == 2 and twice[0].count_sum == 2 * once[0].count_sum
    assert twice[0].groups == hashlib.sha256(align_tokenizers(docs([(1, "some words")]), *tokenizer_files()).first().groups.encode()).hexdigest()
    assert align_tokenizers(docs([]), *tokenizer_files()).count() == 0
