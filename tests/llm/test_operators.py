"""The operators against plain models of what they compute. All texts are made up for the tests."""

import itertools
import random
import os
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from loadcurve.llm import contamination, hosts, jaccard, language, likelihood, lines, markup, packing, shards, vectors

SYLLABLES = ["ba", "ke", "lo", "mi", "nu", "ra", "so", "ti", "vé", "zu"]


def sentence(words: int, seed: int) -> list[str]:
    r = random.Random(seed)
    return ["".join(r.choices(SYLLABLES, k=r.randint(1, 4))) for _ in range(words)]


def table(spark, texts):
    """Documents with odd rows: nulls, an empty text, repeated rows, and columns whose names clash with inner ones."""
    rows = [(i, t, "x", 1, 2) for i, t in enumerate(texts)]
    rows += [(None, texts[0], None, 3, 4), (900, None, "x", 1, 2), (901, "", "x", None, 2), (902, " .\n ", "x", 1, 2), rows[1], rows[1]]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, finger int, id int")


@pytest.fixture(scope="module")
def texts():
    made = []
    for family in range(12):
        base = sentence(80, family)
        for copy in range(5):
            words, r = list(base), random.Random(family * 10 + copy)
            for at in r.sample(range(80), copy * 2):
                words[at] = "new" + str(r.random())
            made.append(" ".join(words))
    return made + [" ".join(sentence(3000, 99)), "two Words", "TWO words", "one"]


def sets(text, size=5):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if len(words) >= size else {tuple(words)} - {()}


def test_near_copies_hand_few_texts_at_once_to_python(spark, monkeypatch):
    """10,000 whole texts in one batch take hundreds of MB of an executor."""
    name, seen = "spark.sql.execution.arrow.maxRecordsPerBatch", []
    before, stage = spark.conf.get(name), jaccard.stage_table
    monkeypatch.setattr(jaccard, "stage_table", lambda df, label: seen.append(int(spark.conf.get(name))) or stage(df, label))
    docs = spark.createDataFrame([(1, "a b c d e f"), (2, "a b c d e f")], "doc_id long, text string")
    assert {r["component_id"] for r in jaccard.ngram_groups(docs).collect()} == {1}
    assert set(seen) == {1_000} and spark.conf.get(name) == before


def test_ngram_groups_are_those_of_all_pairs(spark, texts):
    docs = table(spark, texts)
    rows = [(r.doc_id, sets(r.text)) for r in docs.collect()]
    group = list(range(len(rows)))
    for _ in rows:
        for a, b in itertools.combinations(range(len(rows)), 2):
            x, y = rows[a][1], rows[b][1]
            if x and y and 100 * len(x & y) >= 80 * len(x | y):
                group[a] = group[b] = min(group[a], group[b])
    least = {}
    for (i, _), g in zip(rows, group):
        if i is not None:
            least[g] = min(i, least.get(g, i))
    expected = sorted(((i, len(s), least.get(g)) for (i, s), g in zip(rows, group)), key=str)
    found = jaccard.ngram_groups(docs)
    assert sorted(((r.id, r.n_shingles, r.component_id) for r in found.collect()), key=str) == expected
    assert {r.component_id for r in found.where("first and n_shingles > 0").collect()} == {c for _, n, c in expected if n}
    assert jaccard.ngram_groups(docs.limit(0)).count() == 0


def test_one_document_of_each_group_stays(spark, texts):
    rows = [(1, texts[0], "x")] * 3 + [(None, texts[5], "x")] * 4 + [(2, texts[0], "x"), (3, texts[60], "x"), (4, "", "x"), (4, "", "x"), (None, None, "x")]
    kept = corpus_pipeline.one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string, source string"), "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [(1, texts[0], "x"), (None, texts[5], "x"), (3, texts[60], "x"), (4, "", "x"), (4, "", "x"), (None, None, "x")], key=str)


def test_contamination_matches_a_scan_for_every_window(spark, texts):
    items = [(0, " ".join(texts[0].split()[:30]).upper()), (1, "two words"), (2, None), (3, ""), (4, "one"), (5, " ".join(texts[8].split()[50:63]))]
    docs = table(spark, texts + ["x " + texts[0][:200] + " two, WORDS " + texts[8]])
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def split(text):
        return word.findall("".join(c.lower() if c.isascii() else c for c in text or ""))

    expected = []
    for r in docs.collect():
        words, hit, seen = split(r.text), set(), set()
        for i, text in items:
            own = split(text)
            n = min(13, len(own))
            windows = {tuple(own[k:k + n]) for k in range(len(own) - n + 1)} if n else set()
            for k in range(len(words) - n + 1):
                if tuple(words[k:k + n]) in windows:
                    hit.update(range(k, k + n))
                    seen.add(str(i))
        expected.append((r.doc_id, len(words), len(hit), sorted(seen), len(hit) > 0 and 20 * len(hit) >= len(words)))
    bench = spark.createDataFrame(items, "item_id long, text string")
    for per_block in (200_000, 3):
        found = contamination.contamination(docs, bench, keys_per_block=per_block).collect()
        assert sorted(((r.id, r.n_words, r.n_hit, r["items"], r.contaminated) for r in found), key=str) == sorted(expected, key=str)
    assert contamination.contamination(docs, bench.limit(0)).where("n_hit > 0 or contaminated").count() == 0


def test_edit_distance_and_similar_lines(spark):
    r = random.Random(3)
    made = {"".join(r.choices("abé😀 ", k=r.randint(20, 30))) for _ in range(60)}
    for line in list(made) * 3:
        chars = list(line)
        for _ in range(r.randint(1, 3)):
            at = r.randrange(len(chars))
            chars[at:at + r.randint(0, 1)] = r.choice(["", "z", "é"])
        made.add("".join(chars))
    found = spark.createDataFrame([(x,) for x in made], "line string").withColumn("hash", F.xxhash64("line"))
    close = found.alias("a").join(found.alias("b"), F.expr("a.hash < b.hash and levenshtein(a.line, b.line) <= 2")).select("a.hash", "b.hash")
    assert {tuple(x) for x in lines.similar_lines(found).collect()} == {tuple(x) for x in close.collect()}


def test_repeated_lines_go_but_copies_stay_whole(spark):
    notice = "All of these rights are reserved since 2001."
    own = [" ".join(sentence(40, 50 + i)) for i in range(4)]
    docs = table(spark, [own[0] + "\n" + notice, own[1] + "\n" + notice.replace("2001", "2003"), own[2] + "\nok\n" + own[3], own[2] + "\nok\n" + own[3]])
    found = {r.doc_id: r for r in lines.drop_repeated_lines(docs).collect() if r.doc_id is not None}
    assert found[0].text == own[0] + "\n" + notice and found[1].text == own[1] and found[1].n_dropped == 1
    assert found[3].text == own[2] + "\nok\n" + own[3] and found[3].n_repeated == 2
    assert found[900].text is None and found[901].text == "" and found[1].key == "x"
    assert lines.drop_repeated_lines(docs.limit(0)).count() == 0


def test_repeated_lines_go_from_documents_that_equal_no_earlier_one(spark):
    a, b, c, d, e, f = (" ".join(sentence(20, 70 + i)) for i in range(6))
    made = [a + "\n" + b, c + "\n" + a, d + "\n" + d + "\n" + d, e + "\n" + a + "\n" + c, "\n".join((e, f, "x")), "\n".join((e, f, "y"))]
    found = lines.drop_repeated_lines(spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.text for r in found] == [a + "\n" + b, c, d, e, f + "\nx", "y"]
    copy = [b + "\n" + " ".join(sentence(60, 81)) + "\n" + c, b + "\n" + " ".join([*sentence(60, 81)[:-1], "changed", "words"]) + "\n" + c]
    found = lines.drop_repeated_lines(spark.createDataFrame(list(enumerate(copy)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.text for r in found] == copy and found[1].n_repeated == 2


def test_vector_links_equal_brute_force(spark):
    r = np.random.default_rng(1)
    centres = r.normal(size=(40, 16))
    x = np.concatenate((centres, np.repeat(centres[:6], 30, axis=0) + r.normal(size=(180, 16)) * 0.25))
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(500, None), (501, []), (502, [0.0] * 16), (503, [float("nan")] * 16), (504, [None] * 16)]
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = unit @ unit.T >= 0.95
    found = {r.id: r for r in vectors.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert [found[i].n_links for i in range(len(x))] == (near.sum(axis=1) - 1).tolist()
    least = np.arange(len(x))
    for _ in x:
        least = np.array([least[row].min() for row in near])
    assert [found[i].component_id for i in range(len(x))] == least.tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i in range(500, 505))


def test_packing_is_an_exact_round_trip(spark, texts):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    odd = ["x<|endoftext|>y", "İstanbul ΣΑΣ don't he'll 1½ ,,. a.", "á b\tc\n", "word, word. word., Don't. É,"]
    docs = table(spark, texts + odd).where("doc_id != 1").repartition(3)
    pieces = packing.pack(docs).toPandas().sort_values(["doc_id", "start"])
    for row in docs.collect():
        own = pieces[pieces.doc_id == row.doc_id]
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == ids and set(own.doc_tokens) == {len(ids)}
        assert own.start.tolist() == (own.length.cumsum() - own.length).tolist()
    for _, window in pieces.sort_values("offset").groupby("sequence_id"):
        size = int(window.length.sum())
        assert window.offset.tolist() == (window.length.cumsum() - window.length).tolist() and size & size - 1 == 0 and size <= 2048


def test_shards_are_equal_runs_of_the_curve(spark, texts, tmp_path):
    grid = np.array(list(itertools.product(range(8), repeat=3)))
    order = grid[np.argsort(shards.hilbert_index(grid, 3))]
    assert set(np.abs(np.diff(order, axis=0)).sum(axis=1)) == {1}
    docs = table(spark, texts)
    found = shards.write_shards(docs, f"{tmp_path}/out", ["key", "finger"], ["doc_id", "text"]).collect()
    assert sorted(((r.doc_id, r.text) for r in found), key=str) == sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)
    slots = {s: sorted(r.slot for r in found if r.shard == s) for s in range(8)}
    assert all(x == list(range(len(x))) for x in slots.values()) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_hosts_are_judged_by_rules_then_reputation(spark):
    outcomes = [("bad.example.net", False)] * 60 + [(f"h{i}.example.org", True) for i in range(60)] + [(None, True), ("x", None)]
    reputation = hosts.host_reputation(spark.createDataFrame(outcomes, "host string, good boolean"))
    urls = ["http://BAD.example.net/a?b", "https://h1.example.org", "http://new.example.org/es/1#x", None, "no url", "http://sub.bad.example.net/ok/1", "ftp://é.com?q"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, host string")
    judged = {r.page_id: r for r in hosts.judge_urls(pages, reputation, {"org/es/": "block", "example.net/ok/": "allow"}).collect()}
    assert [judged[i].verdict for i in (0, 1, 2, 5)] == ["block", "allow", "block", "allow"]
    assert [(judged[i].host, judged[i].path) for i in range(7)] == [
        ("bad.example.net", "/a"), ("h1.example.org", ""), ("new.example.org", "/es/1"), ("", ""), ("", ""), ("sub.bad.example.net", "/ok/1"), ("é.com", "")]
    assert hosts.host_reputation(spark.createDataFrame([], "host string, good boolean")).count() == 1


def test_language_of_held_out_texts(spark):
    r = random.Random(5)
    kinds = {"aa": "ba be bi bo bu da".split(), "bb": "szcz rz prz ści ą ę".split()}
    rows = [(i, " ".join("".join(r.choices(kinds[k], k=3)) for _ in range(30)), k) for i in range(200) for k in kinds]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.predict(docs.where("doc_id >= 150"), language.train(docs.where("doc_id < 150"))).collect()
    assert np.mean([x.lang == x.lang_pred for x in found]) > 0.98 and not any(x.lang_rejected for x in found)
    odd = language.predict(spark.createDataFrame([(None,), ("",), ("12 !",)], "text string"), language.train(docs)).collect()
    assert all(x.lang_pred == "und" and x.lang_rejected and x.lang_score == 0 for x in odd)
    assert language.predict(docs.limit(2), language.train(docs.limit(0))).where("lang_pred = 'und'").count() == 2


def test_languages_are_learned_from_different_texts_however_often_one_is_copied(spark):
    r = random.Random(6)
    kinds = {"aa": "ba be bi bo bu da".split(), "bb": "szcz rz prz ści ą ę".split()}
    rows = [(" ".join("".join(r.choices(kinds[k], k=3)) for _ in range(30)), k, 1) for _ in range(60) for k in kinds]
    rows[0] = (*rows[0][:2], 200_000)
    docs = spark.createDataFrame(rows, "text string, lang string, copies int")
    model = language.train(docs.withColumn("copy", F.explode(F.expr("sequence(1, copies)"))), texts_per_language=60)
    found = language.predict(docs.where("lang = 'aa'"), model).collect()
    assert model.languages == ["aa", "bb"] and np.mean([x.lang_pred == "aa" for x in found]) > 0.95


def test_likelihood_prefers_texts_like_the_corpus(spark):
    r = random.Random(2)
    rows = [(i, " ".join(f"a{k % 10} b{k % 10} c{k % 10}" for k in (r.randrange(10) for _ in range(60)))) for i in range(4000)]
    docs = spark.createDataFrame(rows + [(None, None), (900, "")], "doc_id long, text string")
    model = likelihood.train(docs)
    mixed = [(i, " ".join(r.sample(t.split(), len(t.split())))) for i, t in rows]
    plain = {x.id: x for x in likelihood.score(docs, model).collect()}
    shuffled = {x.id: x for x in likelihood.score(spark.createDataFrame(mixed, "doc_id long, text string"), model).collect()}
    assert np.mean([plain[i].log_likelihood > shuffled[i].log_likelihood for i, _ in rows]) > 0.95
    assert plain[900].n_words == 0 and plain[900].per_word is None and plain[None].log_likelihood == 0


def test_training_masks_every_word_once():
    hashes, bounds = np.random.default_rng(4).integers(0, 1 << 63, 1000).astype(np.uint64), np.array([0, 0, 400, 1000])
    turns = likelihood._turns(hashes, bounds, likelihood.ROUNDS)
    assert set(turns) == set(range(likelihood.ROUNDS)) and np.bincount(turns).min() > 400
    assert np.array_equal(turns[400:], likelihood._turns(hashes[400:], np.array([0, 600]), likelihood.ROUNDS))


def test_rarer_words_keep_their_counts(spark):
    docs = spark.createDataFrame([(i, "often often common common" + " seldom" * (i < 48) + f" once{i}") for i in range(100)], "doc_id long, text string")
    made = spark.createDataFrame([(1, "seldom"), (2, "once7"), (3, "sedlom"), (3, "seldom seldom")], "doc_id long, text string")
    found = [r.log_likelihood for r in likelihood.score(made, likelihood.train(docs, vocabulary=2)).orderBy("id", "n_words").collect()]
    assert found[0] - found[1] == pytest.approx(np.log(48), abs=1e-4) and found[1] == pytest.approx(found[2], abs=1e-4) and found[3] < found[0]


def test_main_text(spark):
    shared = "Welcome to this site please read all of our great terms now"
    pages = [(i, f"http://a.b/{i}", f"<body><div>{shared}</div><div>Text {i} about {i * 7} &amp; more</div></body>") for i in range(4)]
    article = ("<html><head><title>t</title><script>var a='</p>';</script></head><nav><li>menu</li></nav><article><h1>A  &lt; B</h1><p><b>one<br>two<p>three"
               "<div class='comments'><p>first!</p></div></article><footer>&copy;</footer")
    pages += [(10, "http://a.b/x", article), (11, None, None), (12, "x", "")]
    found = {r.id: r.text for r in markup.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert [found[i] for i in range(4)] == [f"Text {i} about {i * 7} & more" for i in range(4)]
    assert found[10] == "A < B\n\none two\n\nthree" and found[11] == found[12] == ""


def test_passages_of_two_pages_are_found_on_a_large_host(spark):
    pages = [(i, f"http://a.b/{i}", f"<div>{' '.join(sentence(10, i // 2))}</div><div>Text {i}</div>" if i < 60 else f"<div>Text {i}</div>") for i in range(20_000)]
    found = markup.main_text(spark.createDataFrame(pages, "page_id long, url string, html string"))
    assert {r.id: r.text for r in found.collect()} == {i: f"Text {i}" for i in range(20_000)}


def test_links_in_a_dense_region_are_found(spark):
    r = np.random.default_rng(8)
    centre, x = r.normal(size=64) / 8, r.normal(size=(12_000, 64)) / 8
    x[:6000] = centre * 0.92 + x[:6000] * 0.39  # at a cosine of about 0.85 to each other
    pairs = r.choice(6000, (500, 2), replace=False)
    units = x / np.linalg.norm(x, axis=1, keepdims=True)
    for a, b in pairs:
        away = r.normal(size=64)
        away -= away @ units[a] * units[a]
        units[b] = 0.955 * units[a] + np.sqrt(1 - 0.955 ** 2) * away / np.linalg.norm(away)
    near = units @ units.T >= 0.95
    expected = near.sum() - len(units)
    rows = spark.createDataFrame([(i, u.tolist()) for i, u in enumerate(units)], "vec_id long, embedding array<double>")
    found = vectors.similar_vectors(rows).agg(F.sum("n_links")).first()[0]
    assert expected >= 1000 and 0.99 * expected <= found <= expected


def test_long_texts_are_searched_in_linear_time(spark):
    items = spark.createDataFrame([("a", " ".join(f"q{i}" for i in range(200, 230)))], "item_id string, text string")
    took = []
    for size in (40_000, 40_000, 160_000):
        docs = spark.createDataFrame([(1, " ".join(f"q{i}" for i in range(size)))], "doc_id long, text string")
        began = time.time()
        assert contamination.contamination(docs, items).select("n_words", "n_hit").collect() == [(size, 30)]
        took.append(time.time() - began)
    assert took[2] < 5 * took[1]


def test_only_letters_make_a_language(spark):
    model = language.train(spark.createDataFrame([("le chat est là", "fr"), ("the cat is here", "en")] * 3, "text string, lang string"))
    got = language.predict(spark.createDataFrame([("½ ² ③ 12",), ("_",), ("là",)], "text string"), model)
    assert [row.lang_pred == "und" for row in got.collect()] == [True, True, False]


def test_lines_of_one_template_are_told_apart(spark):
    r = random.Random(6)
    made = ["This report was made for the customer and month named here: " + "".join(r.choices("abcdefghijklmnopqrstuvwxyz ", k=40)) for _ in range(4000)]
    edited = [x[:70] + "#" + x[70:-1] for x in made[:5]]
    rows = spark.createDataFrame([(k, x) for k, x in enumerate(made + edited)], "hash long, line string")
    assert {tuple(x) for x in lines.similar_lines(rows).collect()} == {(k, 4000 + k) for k in range(5)}
