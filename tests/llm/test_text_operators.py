"""Text operators against plain Python, on small rows that include odd ones."""
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardwatch.llm import decontamination, language, line_dedup, line_quality, mixing, near_dedup, page_text, token_files

WORDS = [a + b for a in "ba ke li mo nu pra sto".split() for b in "den far gim hul jop kat".split()]


def prose(seed, n):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + ("." if i % 9 == 8 else "") for i in range(n)) + "."


ODD = [(900, None, None, None), (901, "", "en", None), (902, " \t\n", None, "a"), (903, "word", "en", "a"), (903, "word", "en", "a")]


def test_repeated_lines_stay_in_the_largest_document(docs):
    line = "This line stands in many documents."
    rows = [(i, f"own text number {i} here\n  {line.upper() if i % 2 else line}\nshort", "en", "a") for i in range(4)]
    got = {r.doc_id: r for r in line_dedup.dedup_lines(docs(rows + ODD)).collect()}
    assert [got[i].n_dropped for i in range(4)] == [1, 1, 1, 0]
    assert got[0].text == "own text number 0 here\nshort"
    assert got[3].text == rows[3][1]
    assert (got[900].n_lines, got[900].n_dropped, got[900].text) == (1, 0, "")
    assert line_dedup.dedup_lines(docs([])).count() == 0


def plain_line_dedup(rows, min_chars=20, min_docs=3):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    holders = {}
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(doc_id)
    out = []
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        gone = lambda k: len(k) >= min_chars and len(holders[k]) >= min_docs and max(holders[k]) > doc_id
        kept = [line for line in lines if not gone(key(line))]
        out.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out)


def test_line_dedup_equals_brute_force(docs):
    """Among them a text of 200,000 lines, half of them shared."""
    pick, shared = random.Random(8), [prose(i, 5) for i in range(40)]
    line = lambda: pick.choice([lambda: pick.choice(shared), lambda: f" {pick.choice(shared).upper()}\t", lambda: prose(pick.random(), 4),
                                lambda: "", lambda: "short"])()
    rows = [(i, "\n".join(line() for _ in range(pick.randrange(12))), "en", "a") for i in range(60)]
    many = [f"line number {i} of a very long text" for i in range(100_000)]
    rows += [(70 + i, "\n".join(many), None, None) for i in range(3)] + [(69, "\n".join(many + many[::-1]), None, None)] + ODD
    started = time.monotonic()
    table = docs(rows).withColumns({"n_lines": F.lit("x"), "place": F.lit(1), "version": F.lit(2), "line": F.lit(3)})
    got = [(r.doc_id, r.n_lines, r.n_dropped, r.text) for r in line_dedup.dedup_lines(table).collect()]
    assert sorted(got) == plain_line_dedup(rows)
    assert time.monotonic() - started < 120


def plain_quality(text):
    words = lambda t: re.findall(r"[^\x20\x09-\x0D]+", t)
    text, seen, repeats = text or "", set(), 0
    for line in filter(words, text.split("\n")):
        repeats += line in seen
        seen.add(line)
    held = words(text)
    windows = [tuple(held[i:i + 8]) for i in range(len(held) - 7)]
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(8)}
    return len(held), sum(map(len, held)), len(re.findall(r"[#*$%&|<>]", text)), repeats, len(covered)


def test_line_quality_counts_equal_brute_force(docs):
    pick = random.Random(9)
    def text():
        parts = [prose(pick.randrange(5), pick.randrange(1, 20)) for _ in range(pick.randrange(9))]
        return pick.choice(["\n", " ", "\t\n", "\r\n# "]).join(parts)
    rows = [(i, text(), "en", "a") for i in range(150)] + [(200, prose(1, 20_000), None, None)] + ODD
    got = [(r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
           for r in line_quality.clean_lines(docs(rows)).collect()]
    assert sorted(got) == sorted((i, *plain_quality(t)) for i, t, *_ in rows)


@pytest.mark.parametrize("end", [".\t", "!\r", "؟", "।", "。 "])
def test_good_lines_stay_whatever_ends_them(docs, end):
    line = prose(1, 30)[:-1] + end
    assert line_quality.clean_lines(docs([(1, line, "en", "a")])).first().clean_text == line


def test_line_quality_counts_and_verdict(docs):
    clean, menu = prose(1, 60), " | ".join(WORDS[:40])
    window = " ".join(WORDS[:8])
    rows = [(1, clean, "en", "a"), (2, menu, "en", "a"), (3, f"{window} x {window}", "en", "a"), (4, "a b.\na b.\n\n\n", "en", "a")]
    got = {r.doc_id: r for r in line_quality.clean_lines(docs(rows + ODD)).collect()}
    assert got[1].kept and got[1].clean_text == clean
    assert not got[2].kept and not got[2].base_failed and got[2].n_symbols == 39
    assert (got[3].n_words, got[3].n_repeat_words) == (17, 16)
    assert (got[4].n_dup_lines, got[4].word_chars) == (1, 6)
    assert (got[900].n_words, got[900].kept) == (0, False)


def test_mix_meets_targets_and_repeats(docs):
    rows = [(i, prose(i, 30 + i % 40), "en", "big" if i % 3 else "small") for i in range(600)] + ODD
    got = mixing.fair_mix(docs(rows)).toPandas()
    again = mixing.fair_mix(docs(rows[::-1])).toPandas()
    order = ["doc_id", "source", "size", "copies"]
    assert got[order].sort_values(order).values.tolist() == again[order].sort_values(order).values.tolist()
    assert (got.taken <= 2 * got["size"]).all()
    for _, source in got.groupby("source", dropna=False):
        assert abs(source.taken.sum() - source.target.iloc[0]) <= source["size"].max()
    assert abs(got.taken.sum() - 1.5 * got["size"].sum()) <= got["size"].max()
    plain = docs(rows[:600])
    assert mixing.mix_documents(plain).count() == mixing.fair_mix(plain).agg(F.sum("copies")).first()[0]
    assert mixing.fair_mix(docs([])).count() == 0


def test_near_duplicates_equal_brute_force(docs):
    rows, pick = [], random.Random(5)
    for group in range(12):
        base = prose(group, 80).split()
        for copy in range(1 + group % 5):
            words = list(base)
            for _ in range(copy):
                words[pick.randrange(80)] = f"edit{pick.random()}"
            rows.append((len(rows), " ".join(words), "en", "a"))
    rows += [(800, rows[0][1].upper(), "en", "a")] + ODD
    got = {r.doc_id: r for r in near_dedup.near_duplicates(docs(rows), shingle_words=3, similarity=0.85).collect()}
    sets = {}
    for doc_id, text, *_ in rows:
        words = (text or "").lower().split()
        sets[doc_id] = {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()
    component = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    assert {d: (r.n_shingles, r.component_id) for d, r in got.items()} == {d: (len(sets[d]), component[d]) for d in sets}
    assert near_dedup.near_duplicates(docs([])).count() == 0


def test_blocks_find_the_same_links(docs, monkeypatch):
    """A group dealt into many blocks is still one component."""
    base = prose(3, 100)
    rows = docs([(i, f"{base} tail{i}", "en", "a") for i in range(60)])
    monkeypatch.setattr(near_dedup.near_links, "__defaults__", (500,))
    assert {r.component_id for r in near_dedup.near_duplicates(rows).collect()} == {0}


def test_blocks_of_short_texts_are_bounded(spark):
    members = spark.range(9000).selectExpr("1L AS hub", "id AS doc_id", "12L AS n_shingles", "array(id) AS coords")
    blocks = near_dedup._blocks(members, near_dedup.BLOCK_SHINGLES).groupBy("low", "high").count().collect()
    parts = 1 + max(b.high for b in blocks)
    assert len(blocks) == parts * (parts + 1) // 2
    assert max(b["count"] for b in blocks) < 2.2 * near_dedup.BLOCK_DOCUMENTS


def test_new_words_are_encoded_together(monkeypatch):
    """Few, long texts go to the tokenizer, and the ids are those of whole texts."""
    model, handed = token_files.tokenizer_model(), []
    whole = Tokenizer.from_str(model)

    class Counting:
        from_str = staticmethod(lambda model: Counting())

        def __getattr__(self, name):
            return getattr(whole, name)

        def encode_batch_fast(self, texts, **options):
            handed.extend(texts)
            return whole.encode_batch_fast(texts, **options)

    monkeypatch.setattr(token_files, "Tokenizer", Counting)
    texts = [" ".join(f"{a}{b}é{c}" for a in WORDS[:9] for b in WORDS[:9]) + f"  it's {c}'.&& 3,5%\n\n$ x." for c in WORDS[:9]]
    # Another text of the same model, so that nothing is known yet.
    got = token_files.encode(texts, model + " ")
    assert got == [np.array(whole.encode(t, add_special_tokens=False).ids, dtype="<u4").tobytes() for t in texts]
    assert len(handed) < 60


def test_token_files_round_trip(docs):
    model = token_files.tokenizer_model()
    texts = [prose(1, 50), "a  b", " \n x.\t y", "don't, it's 5.5. _.", "é. ½, a b", "x\0 y", None, "",
             "end<|endoftext|>. And <|endoftext|> x", prose(3, 30_000)]
    plain = Tokenizer.from_str(model)
    want, start = [], 0
    for doc_id, text in enumerate(texts):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        want.append((doc_id, start, ids))
        start += len(ids)
    table = docs([(i, t, None, None) for i, t in enumerate(texts)])
    folder = token_files.scratch.new_folder(table.sparkSession, "test-tokens")
    token_files.write_token_files(table, folder, model, chunk_ids=20)
    rows = token_files.read_token_files(table.sparkSession, folder).orderBy("doc_id").collect()
    assert [(r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in rows] == want


def test_language_held_out_accuracy_and_rejection(docs):
    alphabets = {"xx": "abcdefgh", "yy": "klmnopqrst"}
    pick = random.Random(2)
    word = lambda letters: "".join(pick.choice(letters) for _ in range(5))
    rows = [(i, " ".join(word(alphabets[lang]) for _ in range(40)), lang, "a") for i in range(60) for lang in alphabets]
    model = language.fit(docs(rows[:80]))
    got = language.identify(docs(rows[80:]), model).collect()
    assert all(r.lang == r.lang_pred and 0 <= r.score <= 1 and not r.rejected for r in got)
    odd = language.identify(docs([(1, None, None, None), (2, "12 + 3", None, None)]), model).collect()
    assert [(r.lang_pred, r.rejected) for r in odd] == [("und", True)] * 2
    assert language.fit(docs([])).nearest("text")[0] == "und"


@pytest.mark.parametrize("question,leaks,same", [
    ("A train leaves the station with 40 passengers and each of the 40 pays a fare of 3 euros to the guard.", True, True),
    ("A train leaves the station with 55 passengers and each of the 55 pays a fare of 7 euros to the guard.", True, False),
    ("A train leaves the station with 55 passengers and each of the 60 pays a fare of 7 euros to the guard.", True, False),
    ("A train leaves the station with 40 passengers and each of the 60 pays a fare of 3 euros to the guard.", True, False),
])
def test_reparameterised_questions(docs, spark, question, leaks, same):
    item = "A train leaves the station with 40 passengers and each of the 40 pays a fare of 3 euros to the guard."
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "short")], "item_id long, text string")
    found = decontamination.leaked_items(docs([(1, f"{prose(1, 30)}\n{question}\n{prose(2, 30)}", "en", "a"), *ODD]), benchmark).collect()
    assert bool(found) == leaks
    if leaks:
        assert found[0].same_values == same


def test_copies_with_one_changed_slot_are_found(docs, spark):
    """Questions made up from words, names and numbers; each copy changes one."""
    pick = random.Random(11)
    names, items, copies = ["Ada", "Ben", "Cleo", "Dov"], [], []
    for i in range(60):
        words = prose(100 + i, pick.randrange(16, 40))[:-1].replace(".", "").split()
        slots = pick.sample(range(2, len(words)), 4)
        for k in slots:
            words[k] = pick.choice([pick.choice(names), str(pick.randrange(2, 40))])
        items.append((i, " ".join(words) + "?"))
        k = pick.choice(slots)
        words[k] = "Emil" if words[k].isalpha() else str(pick.randrange(50, 90))
        copies.append((i, f"{prose(i, 20)}\n{' '.join(words)}?\n{prose(i + 500, 20)}", "en", "a"))
    clean = [(100 + i, prose(1000 + i, 90), "en", "a") for i in range(60)]
    found = {(r.doc_id, r.item_id) for r in decontamination.leaked_items(
        docs(copies + clean), spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert len(found & {(i, i) for i in range(60)}) >= 0.9 * 60
    assert not {d for d, _ in found if d >= 100}


def test_edited_partial_and_renamed_questions(docs, spark):
    item = prose(7, 39).split()
    named = "Natalia sold 48 clips to her friends. Natalia then sold 24 more. How many did Natalia sell?"
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, named)], "item_id long, text string")
    edited = [*item[:12], "other", *item[13:25], "words", *item[26:]]
    texts = [" ".join(edited), " ".join(item[:29]), " ".join(item[:9]), named.replace("Natalia", "Maria"),
             named + " We saw How and Natalia."]
    rows = docs([(i, f"{prose(20 + i, 30)}.\n{t}\n{prose(40 + i, 30)}", "en", "a") for i, t in enumerate(texts)])
    found = {(r.doc_id, r.item_id): r.same_values for r in decontamination.leaked_items(rows, benchmark).collect()}
    assert found == {(0, 1): True, (1, 1): True, (3, 2): False, (4, 2): True}


def test_page_text_leaves_the_frame_out(spark):
    frame = ("<html><body><nav><a>Menu</a></nav><div class='ad'>Buy</div><article><h1>T &amp; {0}</h1><p>First  {0}<br>line"
             "<p>a < b</article><section id=comments><p>Well said, and a long comment it is.</section></body>")
    rows = [(i, "http://h.example/x", frame.format(i)) for i in range(4)] + [(9, None, None), (10, "http://one.example/", "plain")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in page_text.extract_text(pages).collect()}
    assert got[2] == "T & 2\nFirst 2 line\na < b"
    assert (got[9], got[10]) == ("", "plain")
