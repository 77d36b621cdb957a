"""Quality rules against a plain Python version, on small made-up texts."""

import random
import re
from collections import Counter

from silverline.llm import quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, n_words string"


def plain_counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    covered = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered), failed)


def test_counts_equal_plain_python(spark):
    rng = random.Random(3)
    texts = [None, "", " ", "a", "a b c", "a b c a b c", "é x y", "\n\na\na\n", "x " * 60, "\x0b\x0cä|<>\r\n" * 3]
    for _ in range(60):
        texts.append("".join(rng.choice(["a", "b", "ü#", "cc", "dd", "e"]) + rng.choice([" ", "  ", "\n", "\t"]) for _ in range(rng.randrange(1, 90))))
    texts.append(" ".join(str(rng.randrange(10**6)) for _ in range(30000)))
    rows = [(i, t, None, "clash") for i, t in enumerate(texts)]
    found = {r.doc_id: tuple(r)[1:7] for r in quality_rules.judge(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {i: plain_counts(t) for i, t in enumerate(texts)}


def test_depleted_documents_are_rejected_and_clean_ones_kept(spark):
    rng = random.Random(4)
    fresh = lambda n: " ".join(f"w{rng.randrange(10**9)}" for _ in range(n))
    banner = fresh(60)
    rows = [(i, f"{banner.upper() if i % 2 else banner}\n{fresh(10)}", "h", "") for i in range(130)]  # mostly the host's banner
    rows += [(1000 + i, f"{banner}\n{fresh(200)}", "h", "") for i in range(30)]  # mostly their own text
    rows += [(2000 + i, f"{banner}\n{fresh(10)}", "other", "") for i in range(30)]  # not common on that host
    copied = fresh(80)
    rows += [(3000 + i, copied, "h", "") for i in range(150)]  # one text, copied
    kept = {r.doc_id for r in quality_rules.judge(spark.createDataFrame(rows, SCHEMA)).where("kept").collect()}
    assert kept == {0} | {r[0] for r in rows if r[0] >= 1000}


def test_common_lines_leave_the_texts(spark):
    rng = random.Random(6)
    fresh = lambda n: " ".join(f"w{rng.randrange(10**9)}" for _ in range(n))
    own = [(fresh(40), fresh(40)) for _ in range(130)]
    rows = [(i, f"{a}\n\n  Page {i % 10} of Example News\t\n{b}\npage 7 of example news", "h", "same") for i, (a, b) in enumerate(own)]
    docs = spark.createDataFrame(rows + [(500, rows[5][1], "other", "same"), (501, None, "h", "same")], SCHEMA)
    expected = {i: f"{a}\n\n{b}" for i, (a, b) in enumerate(own)} | {0: rows[0][1], 500: rows[5][1]}  # the first text keeps the line
    good = quality_rules.good_documents(docs)
    assert good.columns == docs.columns
    assert {r.doc_id: r.text for r in good.where("n_words = 'same'").collect()} == expected
    assert {r.doc_id: r.text for r in quality_rules.judge(docs).collect()} == expected | {501: None}


def test_small_hosts_have_common_lines_too(spark):
    rng = random.Random(8)
    fresh = lambda n: " ".join(f"w{rng.randrange(10**9)}" for _ in range(n))
    banner = fresh(60)
    rows = [(i, f"{banner}\n{fresh(10)}", "small", "") for i in range(60)]
    rows += [(1000 + i, f"{fresh(60)}" + (f"\n{banner}" if i < 40 else ""), "large", "") for i in range(1000)]  # 4 % of that host
    judged = quality_rules.judge(spark.createDataFrame(rows, SCHEMA))
    assert {r.doc_id for r in judged.where("NOT kept").collect()} == set(range(1, 60))
    assert judged.where("doc_id >= 1000 AND common_line_chars > 0").count() == 0


def test_empty_table(spark):
    assert quality_rules.judge(spark.createDataFrame([], SCHEMA)).count() == 0


def test_lines_are_not_shuffled_again_while_few_are_common(spark):
    rows = [(i, f"the host's banner\nline {chr(97 + i % 26) * (i + 1)}", "h", "") for i in range(200)]
    plan = quality_rules.boilerplate(spark.createDataFrame(rows, SCHEMA))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning(host_key" in plan
    assert not re.search(r"Exchange hashpartitioning\([^)]*line_key", plan)


def test_copies_of_a_text_are_merged_before_its_lines_are_listed(spark, monkeypatch):
    written = {}
    save = quality_rules.saved
    monkeypatch.setattr(quality_rules, "saved", lambda df, name: written.setdefault(name, save(df, name)))
    rows = [(i, "".join(f"line {chr(97 + k) * (i % 20 + 1)}\n" for k in range(9)), "h", "") for i in range(60)]
    quality_rules.boilerplate(spark.createDataFrame(rows, SCHEMA))
    assert max(df.count() for df in written.values()) == 20


def test_one_text_keeps_a_common_line_when_ids_are_null_or_repeated(spark):
    texts = [f"the host's banner\nown {chr(97 + i % 26) * (i + 1)}" for i in range(120)]
    for ids in ([None, None, *range(118)], [7] * 120):
        rows = [(n, t, None, "") for n, t in zip(ids, texts)] * 2 + [(1, None, None, ""), (None, " \n", None, "")]
        judged = quality_rules.judge(spark.createDataFrame(rows, SCHEMA)).where("text LIKE '%own%'").collect()
        kept = [r for r in judged if "banner" in r.text]
        assert len(judged) == 240 and len(kept) == 2 and kept[0] == kept[1] and kept[0].doc_id == ids[0]
