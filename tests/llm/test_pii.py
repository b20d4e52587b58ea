"""Patterns against plain regular expressions, and the model on sentences it has not seen.

All addresses and numbers are made up for the tests.
"""

import random
import re

from parlor.llm import pii

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, match):
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        total = sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits)))
        return 14 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def plain(text):
    found = [(m.start(), k, m.end()) for k, (kind, p) in enumerate(PLAIN.items()) for m in re.finditer(p, text)
             if valid(kind, m.group())]
    return sorted(found)


def made_texts():
    rng = random.Random(3)
    parts = ["a", "b.c", "@", "x@y.z", ".", "-", "+", "1", "255", "256", "10.0.0.1", "4111111111111111", " ", "  ", "\n",
             "+1 (212) 555-0147", "é", "🙂", "٣", "(", ")", "00", "4111-1111 1111-1111", "%"]
    return ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(4000)]


def test_patterns_equal_plain_expressions():
    for text in made_texts():
        assert pii.pattern_spans(text) == plain(text), text


def test_address_with_many_leading_zeros():
    assert pii.pattern_spans("0" * 5000 + "1.2.3.4") == [(0, pii.KINDS.index("ip"), 5007)]


def test_model_on_new_sentences():
    cases = {
        "Her card 4929 1234 5678 9012 was lost": ["card:9:28"], "pay 8123456789012345, then go": ["card:4:20"],
        "call (617) 555-0190 today": ["phone:5:19"], "In 2021 there were 340 of them, 12.5 each": [],
        "Version 5.1 of 2019-11-02, page 88": [], "no numbers here": [], "": [],
        "write to joe.doe@site.example now": ["email:9:29"], "see section 3.4 and 1200 more": [],
    }
    found = pii.all_spans(pii.standard_model(), list(cases))
    assert {text: [f"{pii.KINDS[k]}:{a}:{b}" for a, k, b in spans] for text, (_, spans) in zip(cases, found)} == cases


# Labelled like the training table, whose sentences these are not, and made up for the test.
LABELLED = """
Mail [email j.q.public@inbox.example] or ring [phone (512) 555-0117] at 9.
[phone 617-555-0164] is the old number, [phone (617) 555-0165] the new one.
[card 2222 4444 6666 8889], [card 7070707070707071] and [card 3333-2222-1111-0001] were blocked.
Paid 20.00 with [card 8181818181818182] on 3 May 2021.
secret: "[secret 5e4d3c2b1a0f9e8d7c6b5a493827160f5e4d3c2b]" and key [secret 0123abcd4567ef890123abcd4567ef89]
export KEY=[secret 77aa88bb99cc00dd11ee22ff33aa44bb55cc66dd]###
From [ip 198.51.100.33] at 11:45, 17 times.
Rooms 12, 14 and 16 seat 45, 60 and 125 people.
Section 12.4.1 of 2018 lists 1,204 towns; see pages 201-219.
Build 20210412 took 3.5 hours on 64 cores.
The 1990s, the 2000s and 2015 saw 4% growth.
""".strip().splitlines()


def test_precision_and_recall_on_labelled_sentences():
    right = found = wanted = 0
    for sentence in LABELLED:
        text, marks, at = "", set(), 0
        for match in re.finditer(r"\[(\w+) ([^\]]+)\]", sentence):
            text += sentence[at:match.start()]
            marks.add((len(text), pii.KINDS.index(match.group(1)), len(text) + len(match.group(2))))
            text, at = text + match.group(2), match.end()
        base, spans = pii.all_spans(pii.standard_model(), [text + sentence[at:]])[0]
        added, marks = set(spans) - set(base), marks - set(base)
        right, found, wanted = right + len(added & marks), found + len(added), wanted + len(marks)
    print(f"added spans: precision {right / found:.2f}, recall {right / wanted:.2f} of {wanted}")
    assert right >= 0.9 * found and right >= 0.9 * wanted


def test_report(spark):
    texts = [None, "", "a" * 300000, "1 " * 100000, "@" * 50000, "1" * 20000, "x@y.example +1 (212) 555-0147", *made_texts()[:200]]
    docs = spark.createDataFrame([(i, t, "", "x") for i, t in enumerate(texts)] + [(None, texts[6], None, None)],
                                 "doc_id long, text string, base string, found string")
    rows = pii.report(docs).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        base = [(s.start, pii.KINDS.index(s.kind), s.end) for s in r.base]
        if r.doc_id is None or r.doc_id >= 6:
            assert base == plain(texts[6 if r.doc_id is None else r.doc_id])
        assert set(r.base) <= set(r.spans) and [s.start for s in r.spans] == sorted(s.start for s in r.spans)
        assert r.n_email == sum(s.kind == "email" for s in r.base)
    assert pii.report(docs.where("false")).count() == 0
