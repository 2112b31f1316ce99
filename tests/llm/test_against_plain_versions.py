"""Operators on random rows, compared with short versions that try everything. All texts are made up for the tests."""

import random
import re

import pytest

from rowgate.llm import decontamination
from rowgate.llm.personal_data import find_personal_data
from rowgate.llm.preferences import preference_examples

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(x) * (1 + k % 2) for k, x in enumerate(reversed(digits))]
    return sum(x - 9 if x > 9 else x for x in doubled) % 10 == 0


def holds(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {
        "email": True,
        "ip": kind == "ip" and all(int(x) <= 255 for x in value.split(".")),
        "card": 13 <= len(digits) <= 19 and luhn(digits),
        "phone": 9 <= len(digits) <= 15,
    }[kind]


def test_certain_spans(spark):
    draw = random.Random(7)
    parts = ["a.b", "@", "mail-1", ".com", ".", " ", " ", "+", "4111", "1111", "-", "10.0.0.", "255", "256", "0007", "7", "(", ")", "é", "😀", "\n", "%", "_", "word"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(60))) for _ in range(1500)]
    texts += ["4111 1111 1111 1111", "+1 (555) 010-9999", "1.2.3.4.5.6.7.8.9", "a@b.c@d.e", None, "", ""]
    rows = find_personal_data(spark.createDataFrame([(k, x, "clash") for k, x in enumerate(texts)], "doc_id long, text string, certain string")).collect()
    assert len(rows) == len(texts)
    found = 0
    for x in rows:
        expected = [(kind, m.start(), m.end()) for kind, pattern in PATTERNS.items() for m in re.finditer(pattern, texts[x.doc_id] or "") if holds(kind, m[0])]
        assert [tuple(y) for y in x.certain] == expected, texts[x.doc_id]
        assert set(expected) <= {tuple(y) for y in x.spans}
        found += len(expected)
    assert found > 300


@pytest.mark.parametrize("block_words", [decontamination.BLOCK_WORDS, 60])
def test_benchmark_passages(spark, monkeypatch, block_words):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", block_words)
    draw = random.Random(11)
    text = lambda most: draw.choice([" ", ", ", "--"]).join(draw.choices(["a", "B", "c3", "é", "Dd", "e", "f", "g"], k=draw.randrange(most)))
    docs = [text(50) for _ in range(150)] + [None, "", "?!", "a " * 3000]
    items = [text(7) for _ in range(40)] + [None, "", "a a a a"]
    words = lambda x: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda y: y[0].lower(), x or ""))
    windows = [{tuple(w[k : k + 4]) for k in range(max(1, len(w) - 3))} - {()} for w in map(words, items)]
    table = lambda rows, name: spark.createDataFrame(list(enumerate(rows)), f"{name} long, text string")
    got = {x.doc_id: x for x in decontamination.find_contamination(table(docs, "doc_id"), table(items, "item_id"), window=4).collect()}
    for k, w in enumerate(map(words, docs)):
        hit, named = set(), []
        for item, own in enumerate(windows):
            at = [(a, len(x)) for x in own for a in range(len(w) - len(x) + 1) if tuple(w[a : a + len(x)]) == x]
            hit.update(a + b for a, n in at for b in range(n))
            named += [item] if at else []
        assert (got[k].n_words, got[k].n_hit, got[k].items) == (len(w), len(hit), named)
        assert got[k].contaminated == (len(hit) > 0 and 20 * len(hit) >= len(w))


def test_preference_pairs(spark):
    draw = random.Random(13)
    turn = lambda: (draw.choice(["user", "assistant", None]), draw.choice(["yes", "no", "", None, "é" * 3]))
    pairs = {}
    for k in range(200):
        shared = [turn() for _ in range(draw.randrange(4))]
        pairs[k] = {side: shared + [turn() for _ in range(draw.randrange(3))] for side in ("chosen", "rejected")}
    pairs[200] = {"chosen": [("user", "long " * 50_000)], "rejected": [("user", "long " * 50_000), ("assistant", "end")]}
    rows = [(k, side, n, *x, "clash") for k, sides in pairs.items() for side, turns in sides.items() for n, x in enumerate(turns)]
    table = spark.createDataFrame(rows, "pair_id long, side string, turn int, role string, text string, prompt string").repartition(3)
    render = lambda turns: "".join(f"<|{role or ''}|>\n{text or ''}<|end|>\n" for role, text in turns)
    got = {x.pair_id: x for x in preference_examples(table).collect()}
    assert set(got) == {x[0] for x in rows}
    for k, x in got.items():
        a, b = ([(role or "", text or "") for role, text in pairs[k][side]] for side in ("chosen", "rejected"))
        common = next((n for n, (y, z) in enumerate(zip(a, b, strict=False)) if y != z), min(len(a), len(b)))
        assert (x.common_turns, x.prompt, x.chosen, x.rejected) == (common, render(a[:common]), render(a[common:]), render(b[common:]))
        for text, mask, turns in ((x.chosen, x.chosen_mask, a[common:]), (x.rejected, x.rejected_mask, b[common:])):
            trained, at = [], 0
            for length, counts in mask:
                trained += [text[at : at + length]] if counts else []
                at += length
            assert at == len(text) and trained == [f"{said}<|end|>\n" for role, said in turns if role == "assistant"]
    assert preference_examples(table.limit(0)).count() == 0
