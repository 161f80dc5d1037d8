"""Operators that judge or count single texts, against plain re-computations and held-out rows."""

import base64
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import zstandard

from basketlens.llm import compression, html_extraction, language_id, token_counts, url_filter
from basketlens.llm.sample_pages import MARK, PageMaker


def words_of(rng, syllables, n):
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n))


# Made-up languages for the test.
SYLLABLES = {"aa": ["the", "ing", "er", "and", "on"], "bb": ["sch", "ung", "ein", "ü", "ich"], "cc": ["eau", "ou", "é", "que", "tre"]}


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(3)
    rows = [(i, words_of(rng, SYLLABLES[lang], rng.randint(5, 60)), lang) for i in range(240) for lang in [sorted(SYLLABLES)[i % 3]]]
    rows += [(None, None, "aa"), (900, "text without a label", None), (901, "", "bb")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_languages_of_unseen_texts(spark, labelled):
    model = language_id.learn_languages(labelled)
    rng = random.Random(4)
    rows = [(i, words_of(rng, SYLLABLES[lang], 8), lang, 1.5) for i in range(90) for lang in [sorted(SYLLABLES)[i % 3]]]
    unseen = spark.createDataFrame(rows, "doc_id long, text string, want string, score double")
    found = language_id.identify_language(unseen, model).collect()
    assert sum(r.want == r.lang_pred for r in found) >= 88
    assert all(0 < r.score <= 1 and r.bits_per_byte > 0 for r in found)


def test_texts_without_letters_have_no_language(spark, labelled):
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",), ("the " * 100_000,)], "text string")
    found = language_id.identify_language(odd, language_id.learn_languages(labelled)).collect()
    assert [r.lang_pred for r in found] == ["und", "und", "und", "aa"]
    nothing = language_id.learn_languages(labelled.limit(0))
    assert {r.lang_pred for r in language_id.identify_language(odd, nothing).collect()} == {"und"}


def test_code_lengths_belong_to_a_distribution(labelled):
    tree = language_id.learn_languages(labelled)
    for context in (b"", b"the", b"zz\xff"):
        before = tree.code_lengths([context])
        chances = 2.0 ** -(tree.code_lengths([context + bytes([b]) for b in range(256)]) - before)
        assert np.allclose(chances.sum(0), 1, atol=1e-3)


RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


def test_url_rules_and_parts(spark):
    cases = [
        ("https://a.Example.NET/en/x?y", "a.example.net", "/en/x", "example.net/en/", "allow"),
        ("http://example.net/de/", "example.net", "/de/", "net/", "block"),
        ("http://notexample.com/de/", "notexample.com", "/de/", None, "allow"),
        ("http://x.org/fr/#a/b", "x.org", "/fr/", "org/fr/", "allow"),
        ("http://x.net", "x.net", "", None, "allow"),
        ("x.net/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = spark.createDataFrame([(i, c[0], "kept") for i, c in enumerate(cases)], "id int, url string, other string")
    found = url_filter.judge_urls(pages, RULES[:0] + RULES).orderBy("id").collect()
    assert [(r.url, r.host, r.path, r.rule) for r in found] == [c[:4] for c in cases]
    ruled = [(r.verdict, c[4]) for r, c in zip(found, cases, strict=True) if c[3]]
    assert all(got == want for got, want in ruled)
    assert url_filter.judge_urls(pages.limit(0), RULES).count() == 0


def test_url_models_tell_unseen_urls_apart(spark):
    rng = random.Random(5)
    good, bad = ["news", "wiki", "docs", "blog"], ["casino", "pills", "win", "bets"]
    make = lambda names, end: f"http://{'-'.join(rng.sample(names, 2))}{rng.randint(1, 99)}.{end}/{rng.randint(1, 999)}"
    rows = [(make(good, "ok"), "allow") for _ in range(300)] + [(make(bad, "no"), "block") for _ in range(300)]
    rows += [(make(good, "xy"), "good") for _ in range(50)] + [(make(bad, "xy"), "bad") for _ in range(50)]
    pages = spark.createDataFrame(rows, "url string, kind string")
    found = url_filter.judge_urls(pages, (("allow", "ok/"), ("block", "no/"))).where("rule is null").collect()
    assert sum((r.kind == "good") == (r.verdict == "allow") for r in found) >= 95


def test_url_models_count_every_url(spark):
    rows = [(f"http://a{i}.ok/{'~' if i == 77 else i % 7}", "allow") for i in range(30_000)] + [(f"http://b{i}.no/", "block") for i in range(99)]
    table = spark.createDataFrame(rows, "url string, verdict string")
    tree = url_filter.learn_urls(table).tree
    learned = table.where("verdict = 'allow' and pmod(xxhash64('calibrate', url), 4) != 0").collect()
    seen = Counter(b for r in learned for b in r.url.encode())
    for byte in b"a7/~":
        chance = (seen[byte] + len(seen) / 256) / (seen.total() + len(seen))
        assert 2.0 ** -tree.bits[tree.symbol_of[byte], 0] == pytest.approx(chance, rel=1e-4)


def quality_by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_quality_statistics_equal_a_plain_count(spark):
    rng = random.Random(6)
    texts = [None, "", " \n\t", "a b c d e a b c d e", "x " * 3000, "é ü\x1cz w|<&>", "one\n\none\n one\none"]
    texts += ["".join(rng.choice(["a ", "b ", "c\n", "dd ", "#", "\t", "ß "]) for _ in range(rng.randint(1, 200))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "id int, text string, n_words int")
    for row in compression.assess_quality(docs).collect():
        counts = quality_by_hand(texts[row.id])
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == counts
        assert row.base_failed == (counts[0] < 10 or 100 * counts[4] > 20 * counts[0])
        assert not (row.kept and row.base_failed)


def test_compression_bands_reject_repetitive_and_random_text():
    rng = random.Random(7)
    compress = zstandard.ZstdCompressor(level=3).compress
    syllables = ["th", "er", "on", "an", "re", "he", "in", "ed", "nd", "ha", "at", "en", "es", "of", "or", "nt", "ea", "ti", "to", "it"]
    prose = lambda n: words_of(rng, syllables, n)
    random_words = " ".join("".join(rng.choices([chr(c) for c in range(33, 1200)], k=30)) for _ in range(300))
    phrase = [f"{a} {b}" for a in ("alpha", "beta") for b in ("one", "two", "three")]
    formulaic = " ".join(f"{rng.choice(phrase)} {i}" for i in range(4000))
    kept = lambda text: compression.assess(text, compress)[6]
    assert all(kept(prose(n)) for n in (12, 60, 400, 3000, 20_000))
    assert not kept(random_words)
    assert not kept(formulaic) or compression.assess(formulaic, compress)[7] < 7


def test_compression_bands_part_short_encoded_text_from_prose():
    rng = random.Random(8)
    compress = zstandard.ZstdCompressor(level=3).compress
    for size in [*range(400, 800, 50), *range(800, 4001, 100)]:
        # Random bytes made up for the test.
        encoded = base64.encodebytes(rng.randbytes(size))[:size].decode()
        assert not compression.assess(encoded, compress)[6]
    prose = (
        "人人生而自由,在尊严和权利上一律平等。他们赋有理性和良心,并应以兄弟关系的精神相对待。 人人有资格享有本宣言所载的一切权利和自由,不分种族、肤色、性别、语言、"
        "宗教、政治或其他见解、国籍或社会出身、财产、出生或其他身份等任何区别。 人人有权享有生命、自由和人身安全。 任何人不得使为奴隶或奴役;一切形式的奴隶制度和奴隶买卖,"
        "均应予以禁止。 任何人不得加以酷刑,或施以残忍的、不人道的或侮辱性的待遇或刑罚。 人人在任何地方有权被承认在法律前的人格。"
    ).encode()
    assert all(compression.in_band(n, len(compress(prose[:n]))) for n in range(400, len(prose), 20))


needs_tokenizer = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")


@needs_tokenizer
def test_token_count_of_every_prefix_equals_the_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    count = lambda s: len(library.encode(s, add_special_tokens=False).ids)
    rng = random.Random(8)
    parts = ["a", "'", "s", " ", "  ", "\n", "é", "12", "!", "'ll", "the", " of", "\t", "ß", "😀", "語", "　", "<|endoftext|>"]
    texts = [None, "", "   ", "a" * 300, "<|endoftext|> x"] + ["".join(rng.choices(parts, k=25)) for _ in range(60)]
    with open(path, encoding="utf-8") as file:
        tokenizer = file.read()
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "id int, text string, n_tokens int")
    found = token_counts.count_tokens(docs, tokenizer, limit=9, keep_prefixes=True)
    for row in found.collect():
        text = texts[row.id] or ""
        counts = np.cumsum(np.frombuffer(row.token_steps, np.int8)).tolist()
        assert counts == [count(text[:n]) for n in range(1, len(text) + 1)]
        assert row.n_tokens == count(text) and row.n_bytes == len(text.encode()) and row.over_limit == (count(text) > 9)
        assert row.fit_chars == max((n for n in range(len(text) + 1) if count(text[:n]) <= 9), default=0)


def test_main_text_of_unseen_pages(spark):
    maker = PageMaker(seed=77)
    pages, wanted = [maker.page() for _ in range(150)], []
    for page in pages:
        nodes = html_extraction.Nodes()
        nodes.add_page(page)
        wanted.append("\n\n".join(t for t in nodes.run_text if MARK in t))
    rows = spark.createDataFrame(list(enumerate(pages)), "id int, html string")
    found = {r.id: r.text for r in html_extraction.extract_text(rows).collect()}
    assert sum(found[i] == w for i, w in enumerate(wanted)) >= 135


def test_odd_pages(spark):
    article = "<article><h1>A &amp; B</h1><p>One,  two\n<b>thr</b>ee.<br>Four &lt;p&gt;.<p>Five, six and seven.</article>"
    pages = {
        0: None, 1: "", 2: "<", 3: f"<nav><a href=x>menu</a></nav>{article}<script>x='</p>'</script><footer>&copy; us</footer>",
        4: "<div " * 500, 5: "<div>" * 3000 + "deep",
    }
    rows = spark.createDataFrame([(k, v, "old") for k, v in pages.items()], "id int, html string, text string")
    found = {r.id: r for r in html_extraction.extract_text(rows).collect()}
    assert found[3].text == "A & B\n\nOne, two three. Four <p>.\n\nFive, six and seven."
    assert found[0].text == found[1].text == "" and all(r.n_chars == len(r.text) for r in found.values())


def test_pages_with_unfamiliar_names():
    # Pages made up for the test.
    text = "Der Rat der Stadt hat gestern nach langer Debatte beschlossen, die alte Brücke zu sanieren. Die Arbeiten dauern zwei Jahre, sagte die Sprecherin."
    article = ["Brücke wird saniert", f"{text} {text}", text, f"{text} {text} {text}"]
    inner = f"<h1>{article[0]}</h1>" + "".join(f"<p>{t}</p>" for t in article[1:])
    menu = '<div class="kopfzeile"><ul class="navi"><li><a href=/>Startseite</a></li><li><a href=/p>Politik</a></li><li><a href=/s>Sport</a></li></ul></div>'
    side = '<div class="seitenleiste"><h3>Meistgelesen</h3><ul><li><a href=/1>Neues Bad</a></li><li><a href=/2>Alter Turm</a></li></ul></div>'
    comments = (
        '<div class="kommentare"><h3>Kommentare</h3><div class="beitrag"><b>Anna</b><p>Das wurde aber auch Zeit.</p></div>'
        '<div class="beitrag"><b>Uwe</b><p>Und wer bezahlt das alles am Ende wieder?</p></div></div>'
    )
    imprint = '<div class="fusszeile"><p>Impressum | <a href=/d>Datenschutz</a> © 2024 Stadtblatt</p></div>'
    blog = (
        f"<div id=hd><a href=/>My blog</a></div><div id=c1><h2>On bridges</h2><p>{article[1]}</p><p>{text}</p></div>"
        "<div id=c2><h4>Archives</h4><ul><li><a href=/1>May 2020</a></li><li><a href=/2>June 2020</a></li></ul></div><div id=ft>Powered by nothing</div>"
    )
    pages = [
        f'<html><body>{menu}<div class="inhalt">{inner}</div>{comments}{side}{imprint}</body></html>',
        f'<html><body><div class=rahmen>{menu}{side}<div class="x7f">{inner}</div>{comments}{imprint}</div></body></html>', blog,
    ]
    found = html_extraction.main_texts(pages, html_extraction.train())
    assert found == ["\n\n".join(article)] * 2 + ["\n\n".join(["On bridges", article[1], text])]


def runs_of(page):
    nodes = html_extraction.Nodes()
    nodes.add_page(page)
    return nodes.run_text


@pytest.mark.parametrize("tag", ["button", "video", "audio", "canvas", "select", "svg", "object", "noscript", "video-player", "title-bar"])
def test_elements_without_end_tag_leave_the_rest_of_the_page(tag):
    after = ["One.", "Two.", "Three."]
    assert runs_of(f"<div><p>One.</p><{tag} id=x><p>Two.</p></div><p>Three.</p>") == after
    assert runs_of(f"<p>One.<{tag} id=x></p><p>Two.<p>Three.<{tag}></{tag}>") == after


def test_unseen_elements_are_left_out():
    assert runs_of("<p>One <button><div>Share<p>it</div></button>two <svg><title>x</title><text>y</text></svg>three.</p><p>Four.") == ["One two three.", "Four."]
    assert runs_of("<p>One.<video><object>a</video><p>Two.<button>b<button>c</button></p><script>if (a<b) '</p>'</script >Three.") == ["One.", "Two.b", "Three."]
    assert runs_of("One.<textarea><p>typed") == ["One."]
