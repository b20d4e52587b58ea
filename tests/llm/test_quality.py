"""Quality measures and verdicts against a plain Python version."""

import random
import re
from collections import Counter

from parlor.llm import quality

SCHEMA = "doc_id long, text string, h string, n_words string"


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if seen[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    n = len(words)
    return (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered), n < 50 or 100 * len(covered) > 50 * n)


def texts():
    rng = random.Random(3)
    vocabulary = ["ab", "cdé", "x", "日本", "|", "#1", "stop.", "\x1c", "\xa0y", "🙂"]
    made = ["".join(rng.choice(vocabulary) + rng.choice(" \t\n\r\x0b\f ") * rng.randrange(1, 3)
                    for _ in range(rng.randrange(0, 140))) for _ in range(60)]
    prose = " ".join(f"word{i}" for i in range(80))
    return made + [None, "", " \n", "a", "\n\n", "a b c a b c", prose, prose, prose + "\nline\nline",
                   " ".join(f"w{i % 9000}" for i in range(20000)), "y " * 3000]


def test_measures_match(spark):
    rows = [(i, t, "h", "n") for i, t in enumerate(texts())]
    found = {r.doc_id: tuple(r)[1:7] for r in quality.judge(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {i: plain(t) for i, t, *_ in rows}


def test_prose_stays_and_junk_goes(spark):
    prose = " ".join(f"word{i}," for i in range(80)) + " costs $5 & more."
    cases = {0: prose, 1: "too short", 2: " ".join(f"w{i}***" for i in range(80)),
             3: " ".join(f"W{i}!!" for i in range(80)), 4: None, 5: "again and " * 60}
    docs = spark.createDataFrame([(i, t, None, "x") for i, t in cases.items()] + [(None, prose, None, None)], SCHEMA)
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["0", "None"]


def test_order_never_changes_verdicts(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts())], "doc_id long, text string")
    kept = [{r.doc_id for r in docs.where(quality.passes(quality.measure(docs.text), rules)).collect()}
            for rules in (quality.RULES, quality.RULES[::-1])]
    assert kept[0] == kept[1]


def test_rules_are_ordered_by_rows_from_all_over(spark):
    # Only the last rows are rejected, and only by the rule on symbols.
    docs = spark.range(0, 20000, 1, 4).selectExpr("if(id < 15000, 'plain words', '# # #') text")
    symbols = quality.Rule("symbols", lambda m: m.n_symbols > 0)
    never = quality.Rule("never", lambda m: m.n_words < 0)
    assert [r.name for r in quality.order_rules(docs, [never, symbols], sample_rows=400)] == ["symbols", "never"]


def test_no_rows(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert quality.judge(docs).count() == 0 and quality.keep_good(docs).count() == 0
