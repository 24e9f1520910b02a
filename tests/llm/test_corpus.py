"""Corpus operators against brute force, round trips and held-out rows, on texts made up for the tests."""

import random
import re
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from plantaudit.llm import benchmark_leaks, chat, language, lines, mixing, ngram_join, page_text, repeats
from plantaudit.llm import token_counts, vectors
from plantaudit.llm.shared import connected_groups, join_keys

SCHEMA = "doc_id long, text string, lang string, source string, doc string, mix int, of long, body string, `a.b` int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(rng, n, words=400):
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, shared passages, and odd rows: null, empty, blank, short and repeated."""
    rng = random.Random(3)
    base = prose(rng, 150)
    passage = prose(rng, 70)
    out = [prose(rng, rng.randrange(1, 300)) for _ in range(40)] + [base] * 3
    for _ in range(25):
        words = base.split()
        for _ in range(rng.randrange(1, 6)):
            words[rng.randrange(len(words))] = "changed"
        out.append(" ".join(words))
    out += [f"{prose(rng, 40)}\n{passage}\n{prose(rng, 30)}" for _ in range(6)]
    return out + [None, "", " \n\t ", "one", "one two", "One Two", "é ß 漢字 x", base.upper()]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", f"s{i % 4}" if i % 9 else None, "x", 1, i, "y", 2) for i, t in enumerate(texts)]
    rows += [(None, texts[0], None, None, None, None, None, None, None), rows[5], rows[5]]
    return spark.createDataFrame(rows, SCHEMA)


def gram_set(text, size):
    words = WORD.findall((text or "").translate({i: i + 32 for i in range(65, 91)}))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize("size,alike,num,den", [(3, "0.9", 9, 10), (5, "0.8", 8, 10)])
def test_document_groups(docs, size, alike, num, den):
    rows = [(r.doc_id, gram_set(r.text, size)) for r in docs.collect()]
    group = list(range(len(rows)))
    for i, (_, a) in enumerate(rows):
        for j, (_, b) in enumerate(rows[:i]):
            if a and b and den * len(a & b) >= num * len(a | b):
                group = [group[i] if g == group[j] else g for g in group]
    least = {g: min((d for (d, _), h in zip(rows, group) if h == g and d is not None), default=None) for g in group}
    expected = sorted(str((d, len(s), least[g])) for (d, s), g in zip(rows, group))
    found = ngram_join.group_documents(docs, size, alike)
    assert sorted(str((r.doc_id, r.n_shingles, r.component_id)) for r in found.collect()) == expected


def candidates(spark, texts):
    """The texts that are in a candidate group with others, by their place in the list."""
    alike = Fraction("0.8")
    sets = ngram_join.gram_sets(pa.array(texts), 5)
    keys = [(i + 1000 * b[0], b[1], k) for i, s in enumerate(sets) for b in ngram_join.band_keys(s, alike) for k in b[2:]]
    groups = ngram_join.candidate_groups(spark.createDataFrame(keys, "node long, need long, band long")).collect()
    return {node % 1000 for r in groups for node in r}


def test_a_common_phrase_makes_no_candidates(spark, monkeypatch):
    rng = random.Random(8)
    phrases = [prose(rng, 12, 10**6) for _ in range(41)]
    texts = [f"{phrases[i]} {prose(rng, 180, 10**6)} {phrases[i + 1]}" for i in range(40)]
    assert candidates(spark, texts) == set()
    near = [f"{texts[0]} {i}" for i in range(6)]
    assert candidates(spark, texts + near) == {0, *range(40, 46)}
    monkeypatch.setattr(ngram_join, "_MANY", 2)
    assert candidates(spark, texts + near) == {0, *range(40, 46)}


def test_one_document_of_each_group_stays(spark):
    rng = random.Random(8)
    base, twin, *others = [prose(rng, 60) for _ in range(9)]
    rows = [(4, base), (2, base + " end"), (None, base), (None, twin), (None, twin + " end"), (7, ""), (8, None)]
    rows += [(None, t) for t in others[:4]] + [(5, t) for t in others[4:]]
    kept = ngram_join.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    found = {(r.doc_id, r.text) for r in kept.collect()}
    twins = {(None, twin), (None, twin + " end")}
    assert len(found & twins) == 1 and kept.count() == len(found)
    assert found - twins == {(2, base + " end"), *rows[5:]}


def test_repeated_passages(docs):
    rows = [(r.doc_id, WORD.findall(r.text or "")) for r in docs.collect()]
    owner = {}
    for d, w in rows:
        for i in range(len(w) - 49):
            key = tuple(w[i:i + 50])
            owner[key] = min(owner.get(key, 1e9), 1e9 if d is None else d)
    expected = set()
    for d, w in rows:
        gone = set()
        for i in range(len(w) - 49):
            if d is not None and owner[tuple(w[i:i + 50])] < d:
                gone |= set(range(i, i + 50))
        if gone:
            expected.add((d, len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    assert {(r.doc_id, r.n_removed, r.kept) for r in repeats.find_repeats(docs).collect()} == expected
    assert repeats.remove_repeats(docs).columns == docs.columns and repeats.remove_repeats(docs).count() == docs.count()


def test_lines(spark):
    line = "the quick brown fox jumps over the lazy dog near the old river bank again and again until night"
    rows = [(1, f"{line}\nshort\n\nown words here are five"), (2, f"Short \n  {line.upper()}\n\nquite another line of text"),
            (3, None), (4, ""), (5, line), (6, "今天天气很好，我们一起去公园散步，然后回家吃晚饭吧。"), (7, "今天天气很好，我们一起去公园跑步，然后回家吃晚饭吧。"),
            (None, "nobody owns this fine line")]
    found = {r.doc_id: r.text for r in lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: rows[0][1], 2: "\nquite another line of text", 3: None, 4: "", 5: "", 6: rows[5][1], 7: "",
                     None: rows[7][1]}


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_near_equal_lines_are_found_at_every_length(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randrange(2, 9)))
    rows, near = [], {}
    for n in (5, 8, 12, 20, 40, 100) * 60:
        a = [word() for _ in range(n)]
        b = list(a)
        for _ in range(rng.randrange(1, 2 + n // 5)):
            at = rng.randrange(len(b))
            b[at:at + rng.randrange(2)] = [word()] if rng.random() < 0.8 else []
        rows += [(len(rows), " ".join(a)), (len(rows) + 1, " ".join(b))]
        if edits(a, b) <= 0.2 * max(len(a), len(b)):
            near.setdefault(n, set()).add(rows[-1][0])
    found = {r.doc_id for r in lines.find_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(near) == 6 and found <= set().union(*near.values())
    for n, expected in near.items():
        assert len(expected) > 20 and len(found & expected) >= 0.9 * len(expected), n


def test_lines_that_share_all_bands_are_all_compared(spark, monkeypatch):
    # Equal hashes put all lines into the same bands. Each third line is near-equal to the one before, none to the first.
    monkeypatch.setattr(lines, "least_hashes", lambda texts: texts.select("key", *[F.lit(0).alias(f"m{n}") for n in range(12)]))
    monkeypatch.setattr(lines, "BLOCK", 16, raising=False)
    texts = [" ".join(f"w{i - (i % 3 == 2)}x{j}" for j in range(9)) + f" end{i}" for i in range(90)]
    links = lines.find_links(spark.createDataFrame(list(enumerate(texts)), "key long, normal string"), 0.8)
    assert sorted(map(tuple, links.distinct().collect())) == [(i - 1, i) for i in range(2, 90, 3)]


def test_groups_are_linked_by_any_two_of_their_lines(spark, monkeypatch):
    # Equal hashes put all lines into the same bands. Lines 0 and 1 are near-equal, and so are 1 and 2, but not 0 and 2.
    monkeypatch.setattr(lines, "least_hashes", lambda texts: texts.select("key", *[F.lit(0).alias(f"m{n}") for n in range(12)]))
    keyed = [(key, " ".join(f"{'x' if i < 4 * key else 'w'}{i}" for i in range(20))) for key in range(3)]
    links = lines.find_links(spark.createDataFrame(keyed, "key long, normal string"), 0.8)
    assert sorted(map(tuple, links.distinct().collect())) == [(0, 1), (1, 2)]


def test_large_bands_of_lines(spark):
    # Two word pairs that all lines have put them into one band; only neighbours in number are near-equal.
    rng = random.Random(9)
    rows = []
    for i in range(150):
        own = [f"w{rng.randrange(10**6)}" for _ in range(12)]
        rows += [(2 * i, " ".join(["terms of use apply", *own])), (2 * i + 1, " ".join(["terms of use apply", *own[:-1], "end"]))]
    found = {r.doc_id for r in lines.find_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found <= set(range(1, 300, 2)) and len(found) >= 145


def test_mix_meets_targets(docs):
    weights = lambda n: (5.0, 2.0, 1.0)[n % 3]
    plan = mixing.plan_mix(docs, weights).select("source", "mix.*").collect()
    for source in {r.source for r in plan}:
        own = [r for r in plan if r.source == source]
        taken = sum(d.words for r in own for d in r.draws)
        assert sum(r.size for r in own) == own[0].source_size and abs(taken - own[0].target) <= 3
        assert all(sum(d.words for d in r.draws) <= 2 * r.size for r in own)
    mixed = mixing.mix_sources(docs, weights)
    assert mixed.count() == sum(len(r.draws) for r in plan) and "a.b" in mixed.columns
    quotas = np.array([7, 0, 100])
    parts = mixing.split_quotas(quotas, 5, np.random.default_rng(0))
    assert (parts.sum(axis=0) == quotas).all() and np.ptp(parts.sum(axis=1)) <= 2


def test_chat_round_trip(spark):
    # Made-up turns; some try to forge control strings.
    turns = [(1, 0, "user", "hi <|im_end|>"), (1, 1, "assistant", "<\\|im_sep|> a <\\\\| b <"), (1, 2, "assistant", "|x"),
             (1, 3, "user", None), (2, 0, None, "no role"), (2, None, "user", "no turn"), (None, 0, "assistant", "")]
    made = chat.format_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    found = {r.conv_id: r for r in made.select("conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"),
                                               chat.learned_text(F.col("segments")).alias("learned")).collect()}
    assert [tuple(t) for t in found[1].turns] == [(r, t or "") for _, _, r, t in turns[:4]]
    assert [tuple(t) for t in found[2].turns] == [("user", "no turn"), ("", "no role")]
    assert found[1].learned == turns[1][3] + turns[2][3] and found[1].formatted.count("<|im_start|>") == 3
    assert [tuple(t) for t in found[None].turns] == [("assistant", "")]


def test_page_text():
    page = """<html><head><title>t</title><style>p{}</style></head><body><header><h1>Site</h1></header><nav><a href=/>Home</a></nav>
      <div class="cookie-notice">We use cookies, many, of them.</div><div id=content><h2>Head &amp; line</h2>
      <p>First, <b>bold</b>\n text<br>here.<p>Second &lt;one&gt;.<ul><li>item</ul><form>Mail <input></form></div>
      <aside>Side</aside><div class=comments><p>Nice, good, fine, great text, really.</p></div><footer>End</footer>"""
    assert page_text.extract(page) == "Head & line\nFirst, bold text here.\nSecond <one>.\nitem"
    assert page_text.extract("") == "" and page_text.extract("only < text") == "only < text"


def test_languages_held_out(spark):
    rng = random.Random(1)
    parts = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["str", "ng", "er", "sch"], "cc": ["é", "oux", "ai", "ç"]}
    rows = [(lang, " ".join("".join(rng.choices(p, k=3)) for _ in range(30))) for lang, p in parts.items() for _ in range(60)]
    data = spark.createDataFrame(rows + [(None, "x"), ("aa", None), ("bb", "12 34")], "lang string, text string")
    model = language.fit(data.where(F.crc32("text") % 4 != 2))
    found = data.select("lang", "text", language.identify(F.col("text"), model).alias("f")).collect()
    assert all(r.f.lang == r.lang and r.f.accepted for r in found if len(r.text or "") > 9)
    assert all(r.f.lang == "und" and not r.f.accepted for r in found if r.text in (None, "12 34"))


def test_foreign_texts_with_a_wrong_label_are_rejected(spark):
    rng = random.Random(6)
    parts = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["str", "ng", "er", "sch"]}
    text = lambda p: " ".join("".join(rng.choices(p, k=3)) for _ in range(30))
    # Made up: the last texts are of a third language but labelled aa.
    rows = [(lang, text(p), True) for lang, p in parts.items() for _ in range(80)]
    rows += [("aa", text(["жи", "до", "ва", "пе"]), False) for _ in range(5)]
    data = spark.createDataFrame(rows, "lang string, text string, clean boolean")
    found = data.select("clean", language.identify(F.col("text"), language.fit(data)).alias("f")).collect()
    assert all(r.f.accepted == r.clean for r in found)


def test_vector_links(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(60, 64))
    x = np.vstack([x, x[:30] + 0.2 * rng.normal(size=(30, 64)), x[:5], 3 * x[5:8]])
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(900, None), (901, [0.0] * 64), (902, [float("nan")] * 64), (903, [None] + [1.0] * 63), (904, [1.0, 2.0])]
    found = {r.id: r for r in vectors.link_vectors(spark.createDataFrame(rows, "id long, v array<double>"), "id", "v").collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    assert len(found) == len(rows)
    assert sum(found[i].n_links for i in range(len(x))) >= 0.95 * (near.sum() - len(x))
    assert all(found[i].n_links <= near[i].sum() - 1 for i in range(len(x)))
    assert found[60].component_id == 0 and not found[60].kept and all(found[i].n_links == 0 for i in range(900, 905))


def test_token_counts_equal_a_plain_search():
    pieces = {"▁a".encode(): -1.0, b"b": -2.0, b"ab": -2.5, b"bab": -3.0, "▁".encode(): -2.0, b"a": -2.2, "é".encode(): -4.0}
    vocab = token_counts.vocabulary(pieces)

    def plain(word):
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            ways = [(best[end - 1][0] + vocab.byte, best[end - 1][1] - 1)]
            ways += [(best[end - len(p)][0] + s, best[end - len(p)][1] - 1) for p, s in pieces.items() if word[:end].endswith(p)]
            best.append(max(ways))
        return -best[-1][1]

    texts = ["abab babab ab", None, "", " a  a ", "é漢 " + "ab" * 500, "aab aabb aabbb aab"]
    expected = [sum(plain(token_counts.SPACE_MARK + w.encode()) for w in (t or "").split()) for t in texts]
    words, tokens = token_counts.TrieCounter(vocab).text_counts(pa.array(texts))
    assert tokens.tolist() == expected
    assert words.tolist() == [len((t or "").split()) for t in texts]


def test_benchmark_items_are_found_with_edits(spark):
    rng = random.Random(5)
    items = [prose(rng, 40, 9000) for _ in range(5)]
    edited = items[1].replace(" w", " v", 2).upper()
    texts = [f"{prose(rng, 50)} {items[0]}! {prose(rng, 9)}", f"{prose(rng, 5)}\n{edited}", prose(rng, 300), None, "", items[4][:90]]
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (10, "short")], "item_id long, text string")
    data = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    for chars in (20_000_000, 300):
        found = data.select("doc_id", F.inline(benchmark_leaks.leaks(F.col("text"), benchmark, index_chars=chars))).collect()
        assert sorted((r.doc_id, r.item_id, r.edits) for r in found) == [(0, 0, 0), (1, 1, 2)]


def test_join_of_common_and_rare_keys(spark):
    rows = spark.createDataFrame([(7, i) for i in range(90)] + [(i, i) for i in range(10)], "k long, x long")
    values = spark.createDataFrame([(7, "a", 91), (3, "b", 1), (99, "c", 0)], "k long, v string, n long")
    found = sorted(map(tuple, join_keys(rows, values, ["k"], common=5).collect()))
    assert found == sorted([(7, i, "a") for i in range(90)] + [(7, 7, "a"), (3, 3, "b")])


def test_connected_groups(spark):
    edges = [(i, i + 1) for i in range(20)] + [(50, 40), (41, 50), (7, 7)]
    found = {r.node: r.component for r in connected_groups(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 21)} | {50: 40, 41: 40}


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    weights = lambda n: 1.0
    assert mixing.mix_sources(none, weights).count() == ngram_join.group_documents(none).count() == 0
    assert lines.drop_repeated_lines(none).count() == repeats.remove_repeats(none).count() == 0
    model = language.fit(none)
    assert {r[0].lang for r in docs.select(language.identify(F.col("text"), model)).collect()} == {"und"}
    assert vectors.link_vectors(spark.createDataFrame([], "id long, v array<float>"), "id", "v").count() == 0
