"""License scans compared with regular expressions built from the same templates."""

import random
import re

from tradelake.llm.licenses import PHRASES, TEMPLATES, TokenAutomaton, licenses_of_documents, words_of

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def expression(markup):
    """A template as an expression over words that each end in a blank."""
    made = ""
    for part in re.split("(<<.*?>>)", markup):
        if part.startswith("<<var"):
            made += r"(?:\S+ ){0,%s}" % part[6:-2]
        elif part.startswith("<<"):
            made += "(?:" if "begin" in part else ")?"
        else:
            made += "".join(re.escape(w) + " " for w in re.findall(WORD, part.lower()))
    return re.compile(made)


def filled(markup, draw):
    """A text that a template accepts, with made-up names and some optional regions left out."""
    while "<<beginOptional>>" in markup:
        inner = re.compile(r"<<beginOptional>>((?:(?!<<beginOptional>>).)*?)<<endOptional>>", re.S)
        markup = inner.sub(lambda m: m[1] if draw.random() < 0.6 else " ", markup, count=1)
    return re.sub(r"<<var (\d+)>>", lambda m: " ".join(["Någon", "2020", "the"] * 7)[: 4 * int(m[1])], markup)


def test_automaton_equals_expressions():
    draw = random.Random(2)
    small = (("a", "x <<beginOptional>> y <<beginOptional>> z <<endOptional>> <<endOptional>> x"), ("b", "y <<var 2>> z"), ("c", "x y"))
    small += (("d", "<<beginOptional>> z <<endOptional>> x <<var 3>> <<beginOptional>> y <<endOptional>> y"),)
    automaton = TokenAutomaton(small)
    for _ in range(3000):
        words = [draw.choice("xyzo") for _ in range(draw.randint(0, 12))]
        want = []
        for begin in range(len(words)):
            for number, (_, markup) in enumerate(small):
                ends = [e for e in range(begin + 1, len(words) + 1) if expression(markup).fullmatch(" ".join(words[begin:e]) + " ")]
                want += [(begin, number, max(ends))] if ends else []
        assert automaton.accepted([w.encode() for w in words]) == want, words


def test_every_template_accepts_its_text_and_no_changed_one():
    draw = random.Random(4)
    automaton = TokenAutomaton(TEMPLATES)
    for number, (_, markup) in enumerate(TEMPLATES):
        for _ in range(5):
            words = words_of(filled(markup, draw))
            assert (0, number, len(words)) in automaton.accepted(words), (TEMPLATES[number][0], words)
        least = words_of(re.sub("<<beginOptional>>.*<<endOptional>>", "", re.sub("<<var.*?>>", "", markup), flags=re.S))
        changed = [*least[:-1], b"other"]
        assert all(n != number for _, n, _ in automaton.accepted(changed))


def test_documents(spark, tmp_path):
    draw = random.Random(5)
    pieces = ["MIT", "License", "apache", "general public", "LICENSE", "é", "-", "\n", ",", "The", "mit license", "licensemit", "漢"]
    texts = [" ".join(draw.choices(pieces, k=draw.randint(0, 20))) for _ in range(500)]
    texts += [None, "", "word " * 300_000 + "MIT-License", "Licensed under CC BY-NC 4.0.", "Released under the MIT License."]
    rows = [(n, text, "en", "s", 0) for n, text in enumerate(texts)]
    spark.createDataFrame(rows, DOCUMENTS).repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in licenses_of_documents(spark, str(tmp_path)).collect()}
    assert len(got) == len(texts)
    for n, text in enumerate(texts):
        words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(i, label) for label, name in PHRASES for i in range(len(words)) if words[i : i + len(name.split())] == name.lower().split()]
        begins = [i for i, _ in places]
        want = (n, len(words), len(places), min(begins, default=None), max(begins, default=None), ",".join(sorted({p[1] for p in places})))
        assert tuple(got[n])[:6] == want
        assert 0 <= got[n].score <= 1 and set(got[n].base_labels.split(",")) <= {"", *got[n].labels.split(",")}
    assert [(got[n].labels, got[n].score) for n in range(len(texts) - 2, len(texts))] == [("CC-BY-NC-4.0", 1.0), ("MIT,mit", 1.0)]


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    assert licenses_of_documents(spark, str(tmp_path)).collect() == []
