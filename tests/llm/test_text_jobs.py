"""Text jobs on small rows made up for these tests, against brute force where there is one."""

import hashlib
import itertools
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidemark.llm import language, licenses, main_text, ngram_join, packing, quality, repeats, templates, token_files, toxicity
from tidemark.llm.bytewords import blocks

SCHEMA = "doc_id long, text string, lang string, n long, digest string, shingle string"


def words(seed: int, n: int, kinds: int = 400) -> str:
    """Invented words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(kinds)}x" for _ in range(n))


@pytest.fixture(scope="module")
def documents(spark):
    base = words(1, 120)
    near = base.split()
    near[60] = "changed"
    rows = [
        (1, base), (2, base), (3, " ".join(near)), (4, words(2, 90)), (5, None), (6, ""), (7, "one two"), (8, "ONE  two"),
        (9, "a" * 450), (10, words(3, 3000)), (11, words(4, 40) + " " + " ".join(base.split()[:60])), (12, "é" * 130), (13, " \n\t "),
    ]
    # Extra columns whose names the jobs use inside.
    return spark.createDataFrame([(i, t, "en", 1, "x", "y") for i, t in rows], SCHEMA)


def shingles(text, size=4):
    w = (text or "").encode().lower().split()
    return {tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()


def test_near_duplicates_match_all_pairs(documents):
    sets = {r.doc_id: shingles(r.text) for r in documents.collect()}
    root = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if sets[a] and 100 * both >= 85 * len(sets[a] | sets[b]) and root[a] != root[b]:
            old, new = max(root[a], root[b]), min(root[a], root[b])
            root = {i: new if r == old else r for i, r in root.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(documents).collect()}
    assert found == {i: (len(sets[i]), root[i]) for i in sets}
    assert found[3][1] == 1 and found[8][1] == 7


def without_repeats_by_hand(documents):
    seen, expected = set(), {}
    for r in documents.orderBy("doc_id").collect():
        raw = (r.text or "").encode()
        covered = bytearray(len(raw))
        for p in range(len(raw) - 99):
            if raw[p : p + 100] in seen:
                covered[p : p + 100] = b"\1" * 100
            seen.add(raw[p : p + 100])
        expected[r.doc_id] = bytes(c for c, k in zip(raw, covered) if not k)
    return expected


def test_repeated_windows_match_brute_force(documents):
    expected = without_repeats_by_hand(documents)
    rows = repeats.without_repeats(documents).collect()
    assert {r.doc_id: bytes(r.kept) for r in rows} == expected
    assert len(expected[2]) == 0 and len(expected[9]) < 450


def test_a_common_line_does_not_gather_in_one_group(spark, monkeypatch):
    line = "this short line stands in every text, whatever is around it."
    rows = [(i, f"{words(i, 20, 10**6)} {line} {words(i % 50, 7, 10**6)} {words(-i, 12, 10**6)}") for i in range(3000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    merge_group, limit = repeats._merge_group, 1 << 18

    def bounded(rows):
        if rows["content"].str.len().sum() > limit:
            raise MemoryError("too many segments in one group")
        return merge_group(rows)

    monkeypatch.setattr(repeats, "GROUP_BYTES", 1 << 16)
    monkeypatch.setattr(repeats, "_merge_group", bounded)
    expected = without_repeats_by_hand(documents)
    assert {r.doc_id: bytes(r.kept) for r in repeats.without_repeats(documents).collect()} == expected
    assert sum(len(t) for _, t in rows) > sum(map(len, expected.values()))


def test_token_files_round_trip(spark, documents, scratch_dir):
    path, vocabulary = f"{scratch_dir}/ids", os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY)
    token_files.write_token_files(documents, path, vocabulary)
    tokenizer = token_files.Tokenizer.from_file(vocabulary)
    start = 0
    rows = {r.doc_id: r for r in token_files.read_token_files(spark, path).collect()}
    for r in documents.orderBy("doc_id").collect():
        ids = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, token_files.END_ID]
        got = rows[r.doc_id]
        assert (got.start, got.n_tokens, np.frombuffer(got.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)


@pytest.mark.parametrize("text", ["Don't I'LL '''s a_b ½ x² “Hi”", "é́ İ ΣΑΣ <|endoftext|> end", "\x85a\x1cb \xa0 c", "日本語 😀!!"])
def test_encoder_equals_tokenizer(text):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY)
    expected = token_files.Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(token_files.encoder(path).encode(text), "<u4").tolist() == expected


def test_large_ids_survive_packing():
    ids = np.array([5, 2**32 - 1, 70_000, 5, 0], np.uint32)
    assert token_files.unpack_ids(5, *token_files.pack_ids(ids)).tolist() == ids.tolist()


def test_bucket_boundaries_are_optimal():
    rng = random.Random(5)
    waste = lambda lengths, counts, ends: sum(c * (min(e for e in ends if e >= x) - x) for x, c in zip(lengths, counts))
    for _ in range(100):
        lengths = sorted(rng.sample(range(1, 60), rng.randint(1, 8)))
        counts, k = [rng.randint(1, 20) for _ in lengths], rng.randint(1, 4)
        best = min(waste(lengths, counts, [*c, lengths[-1]]) for c in itertools.combinations(lengths[:-1], min(k, len(lengths)) - 1))
        assert waste(lengths, counts, packing.best_boundaries(np.array(lengths), np.array(counts), k)) == best


def test_packing_places_every_row(documents):
    rows = packing.packed(packing.token_lengths(documents), buckets=3, batch_tokens=256).collect()
    assert sorted(r.doc_id for r in rows) == list(range(1, 14))
    assert all(r.n_tokens <= r.padded_length for r in rows)
    assert len({(r.batch, r.place) for r in rows}) == len(rows)


def test_repeated_words_are_counted_once(spark):
    texts = ["a b c a b c", "a a a a", "a b", None, "x y z q"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.n_repeat_words for r in quality.measures(rows).collect()}
    assert found == {0: 6, 1: 4, 2: 0, 3: 0, 4: 0}


def test_rules_reject_symbol_noise(spark):
    clean = [(i, " ".join(["the and of", words(i, 80)])) for i in range(60)]
    noise = [(100 + i, words(i, 80).replace(" ", "### ")) for i in range(6)]
    rows = spark.createDataFrame(clean + noise, "doc_id long, text string")
    kept = {r.doc_id for r in quality.judged(rows).where("kept").collect()}
    assert not kept & {i for i, _ in noise}


def test_licences(spark):
    texts = ["Released under the MIT License.", "licensed under CC BY-NC 4.0", "Licensed under the GNU General Public License, version 3", "the license of the mit", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: (r.n_base, r.first_word, r.labels) for r in licenses.licence_notices(rows).collect()}
    assert found == {0: (1, 1, "mit"), 1: (1, 2, "cc-by-nc"), 2: (0, None, "gpl-3"), 3: (0, None, ""), 4: (0, None, "")}


def test_licences_side_by_side(spark):
    gpl, lgpl = "licensed under the GNU General Public License version 3", "licensed under the GNU Lesser General Public License version 3"
    by, by_sa, by_nc = (f"licensed under CC BY{x} 4.0" for x in ("", "-SA", "-NC"))
    expected = {
        f"{gpl}; its library is {lgpl}": "gpl-3,lgpl-3", lgpl: "lgpl-3", f"{lgpl}, {lgpl}": "lgpl-3", gpl: "gpl-3",
        f"Texts are {by}, pictures are {by_sa}": "cc-by,cc-by-sa", f"{by_sa} and {by_nc}": "cc-by-nc,cc-by-sa", f"{by_nc}; the rest is {by}": "cc-by,cc-by-nc",
    }
    rows = spark.createDataFrame(list(enumerate(expected)), "doc_id long, text string")
    assert {r.doc_id: r.labels for r in licenses.licence_notices(rows).collect()} == dict(enumerate(expected.values()))


def test_languages_are_told_apart(spark):
    rows = [(i, words(i, 60, 30), "aa") for i in range(8)] + [(20 + i, words(i, 60, 30)[::-1].replace("w", "q"), "bb") for i in range(8)] + [(50, "123 !", None), (51, None, "aa")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in language.predicted_languages(docs, F.col("doc_id") % 2 == 0).collect()}
    assert all(found[i] == lang for i, _, lang in rows[:16])
    assert found[50] == found[51] == "und"


def test_every_sampled_document_has_its_share(spark):
    # Invented texts; the extra column is named like one that the job uses inside.
    rows = [(1, "a" * 90_000 + "b" * 90_000, "x", 7), (2, "c" * 50_000, "x", 7), (3, "short", "x", 7), (4, None, "x", 7)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, rank long")
    ((name, text),) = language.language_samples(documents, F.lit(True))
    third = language.SAMPLE_LETTERS // 3
    assert name == "x" and "short" in text
    assert all(abs(text.count(c) - n) < 5 for c, n in [("a", third // 2), ("b", third // 2), ("c", third)])
    assert {r.lang_pred for r in language.predicted_languages(documents, F.lit(True)).collect()} == {"x", "und"}


def test_reparameterised_question_is_found(spark):
    item = "A train from Paris leaves with 12 people and 30 bags, then 12 people leave it. How many people are on the train now?"
    docs = [(1, "intro text here. " + item.replace("12", "47").replace("30", "8").replace("Paris", "Rome")), (2, words(1, 50)), (3, None)]
    found = templates.leaked_items(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string")
    ).collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(1, 7)]


def leaks(item: str, *texts: str) -> list[int]:
    """Indexes of the texts that give the item away."""
    known = templates.Items([0], [item], templates.WINDOW)
    return [b.first + found[0] for b in blocks(pa.array(texts)) for found in known.find(b)]


def test_variants_do_not_hide_a_verbatim_question():
    item = "A train leaves the station at 5 and travels 60 miles in 3 hours, then 60 miles in 5 hours. When does it arrive?"
    variants = [item.replace("60", a).replace("5", b).replace("3", c) for a, b, c in [("70", "8", "2"), ("90", "2", "8"), ("40", "70", "9")]]
    assert leaks(item, item, f"{item} {variants[0]}", " ".join([*variants, item]), " ".join(variants), words(1, 50)) == [0, 1, 2, 3]
    pattern = "so kam der Hans und die Anna und der Anna und die Hans und der Otto und die Anna"
    assert leaks(pattern, f"{pattern} und der Emil und die Ida und der Ida und die Emil und der Hans und die Ida") == [0]


def test_names_that_open_sentences_may_change():
    item = "Tom has 12 apples. Tom gives 5 apples to Ann. How many apples does Tom have left?"
    mixed = item.replace("does Tom", "does Eva").replace("Tom gives", "Ida gives")
    assert leaks(item, item.replace("Tom", "Mia"), "So " + item.replace("Tom", "Mia"), item, mixed) == [0, 1, 2]


def test_quoted_parts_and_short_items_are_found():
    item = words(5, 59, 10**6)
    part = lambda n: words(6, 20) + " " + " ".join(item.split()[:n]) + " " + words(7, 20)
    assert leaks(item, part(30), part(8), part(59)) == [0, 2]
    plain = "which of these old wooden boats can carry the most sheep over the wide river today"
    assert leaks(plain, plain.replace("carry", "bring"), plain[:40]) == [0]
    assert leaks("Who wrote Hamlet?", "They asked: who wrote Hamlet? Who wrote Hamlet?", "Who wrote it?", "Hamlet") == [0]
    assert leaks("?", "?", "a") == []


def test_toxicity_without_labels_is_defined(spark, documents):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r.score for r in toxicity.score_toxicity(documents, labels, F.lit(True)).collect()} == {0.0}


def test_toxicity_on_held_out_rows(spark):
    from tests.conftest import data_dir

    rows = toxicity.toxicity_scores(spark, data_dir("sf0.01")).where("held_out")
    judged = rows.join(spark.read.parquet(data_dir("sf0.01") + "/labels.parquet"), "doc_id").toPandas()
    assert judged[judged.predicted == 1].toxic.mean() > 0.7


def test_main_text():
    page = """<body class="has-sidebar"><header><h1>Site</h1></header><div class="cookie-notice"><p>We use cookies.</p></div><main>
    <h1>Title &amp; more</h1><p>First <i>par</i>agraph<br>here.<p>Short.<aside>Read also</aside>
    <section class="comments"><article><p>I think this is great.</p></article></section></main><footer>c</footer>"""
    assert main_text.main_text(page) == "Title & more First paragraph here. Short."
    assert main_text.main_text(None) == main_text.main_text("<nav><a href=x>x</a></nav>") == ""


def test_main_text_inside_a_form():
    state = '<form method="post"><input type="hidden" name="state" value="x"><nav><a href="/">Home</a></nav><input name="q">'
    short = "<p>A short article inside the form of its page.</p>"
    long = "".join(f"<p>Paragraph {i} of an article that stands in the one form around the whole page.</p>" for i in range(8))
    login = '<form><p>Enter your name and password to go on reading here.</p><input name="a"><input name="b"><select><option>c</select></form>'
    assert main_text.main_text(f"<body>{state}<main>{short}</main></form>") == "A short article inside the form of its page."
    assert main_text.main_text(f"<body>{state}<div>{long}</div></form>").count("Paragraph") == 8
    assert main_text.main_text(f"<body><div>{long}</div>{login}").count("password") == 0


@pytest.mark.parametrize("tag", ['<svg class="icon"/>', "<svg/>", '<svg data-x="a>b" />', "<title-bar></title-bar>", "<template-card>", "<svg><path d='M0'/><text>x</text></svg>"])
def test_main_text_after_icons_and_custom_elements(tag):
    assert main_text.main_text(f"<body><main>{tag}<p>The article goes on after the tag.</p></main>") == "The article goes on after the tag."


@pytest.mark.parametrize("job", [
    ngram_join.near_duplicates, repeats.without_repeats, quality.judged, licenses.licence_notices,
    lambda d: packing.packed(packing.token_lengths(d)), lambda d: language.predicted_languages(d, F.lit(True)),
])
def test_empty_tables(spark, job):
    assert job(spark.createDataFrame([], SCHEMA)).count() == 0


def test_licence_scan_of_a_long_text_without_digits(spark):
    text = "permitted use under many terms " * 30_000 + "under the MIT License"
    row = licenses.licence_notices(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_words, row.n_base, row.first_word) == (150_004, 1, 150_000)


def test_token_memory_is_bounded(monkeypatch):
    encoder = token_files.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY))
    monkeypatch.setattr(token_files, "KNOWN_BYTES", 2000)
    texts = [words(i, 30) for i in range(20)]
    limited = [encoder.encode(t) for t in texts]
    assert encoder.known.bytes < 2000 + 60 * 300
    monkeypatch.undo()
    assert limited == [encoder.encode(t) for t in texts]
