"""Corpus operators against brute force and round trips, on small rows made up for the tests."""

from __future__ import annotations

import itertools
import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlens.llm import extraction, language, mixing, neighbours, packing, quality, secrets, similarity, toxicity, urls
from churnlens.llm.storage import fixed_choice

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row long, set_id long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def documents(spark, texts):
    """Documents with columns whose names the operators use themselves."""
    rows = [(i, t, "en", None if i % 5 == 4 else f"s{i % 5}", len(t or ""), 1, 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def near_copies(n=60, words=150):
    """A base text, copies with a few changed words, unrelated texts and odd ones."""
    draw = random.Random(4)
    base = [f"w{draw.randrange(5000)}" for _ in range(words)]
    texts = []
    for i in range(n):
        own = list(base)
        for _ in range(i % 6):
            own[draw.randrange(words)] = f"x{draw.randrange(9000)}"
        texts.append(" ".join(own))
    texts += [" ".join(f"y{draw.randrange(5000)}" for _ in range(80)) for _ in range(10)]
    return texts + [None, "", " \n\t ", "one two", "ONE  two", "a b c d e", texts[0].upper(), texts[3]]


def test_similarity_groups_equal_brute_force(spark):
    texts = near_copies()
    sets = []
    for text in texts:
        words = WORD.findall((text or "").lower())
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    for long_list in (2, 32):
        found = similarity.jaccard_groups(documents(spark, texts), params=similarity.JaccardParams(long_list=long_list)).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {
            i: (len(s), group[i]) for i, s in enumerate(sets)
        }


def test_similarity_of_empty_table_and_missing_ids(spark):
    docs = documents(spark, ["a b", "a b"])
    assert similarity.jaccard_groups(docs.limit(0)).count() == 0
    found = similarity.jaccard_groups(docs.withColumn("doc_id", F.when(F.col("doc_id") > 0, F.col("doc_id")))).collect()
    assert {(r.doc_id, r.component_id) for r in found} == {(None, None), (1, 1)}


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    texts = [None, "", "a  b\n\n c ", "word " * 300, "x<|endoftext|> y", "don't   stop", *["some more words here"] * 20]
    docs = documents(spark, texts)
    rows = packing.pack_documents(docs, os.path.join(folder, packing.RANK_FILE), capacity=64, keep_ids=True).toPandas()
    whole = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for doc, own in rows.sort_values("piece").groupby("doc_id"):
        assert np.concatenate(own["ids"].tolist()).tolist() == whole.encode(texts[doc] or "", add_special_tokens=False).ids + [0]
        assert own["length"].iloc[1:].eq(64).all()
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum().tolist()[:-1]] and own["length"].sum() <= 64
    assert packing.pack_documents(docs.limit(0), os.path.join(folder, packing.RANK_FILE)).count() == 0


def test_long_white_space_has_the_same_ids():
    whole = packing.ByteTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], packing.RANK_FILE))
    for text in ("a" + " " * 12_000 + "b", "a" + " " * 12_000, "\n" * 15_001 + "x", "a" + "\t" * 11_000 + "\u3000!" + " " * 10_001 + "b"):
        assert whole.encode(text) == whole._bpe.encode_ordinary(text)
    assert len(whole.encode("a" + " " * 2_000_000 + "b")) == 2_000_001


def test_mix_comes_near_targets(spark):
    docs = documents(spark, ["w " * (i % 40) for i in range(3000)] + [None, ""])
    params = mixing.MixParams(shard_words=5000)
    mix = mixing.mix_documents(docs, params=params).toPandas()
    assert len(mix) == 3002 and (mix["taken"] <= 2 * mix["size"]).all()
    by_source = mix.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert by_source["target"].sum() == pytest.approx(1.5 * by_source["size"].sum())
    assert ((by_source["taken"] - by_source["target"]).abs() < 0.03 * by_source["target"] + 200).all()
    again = mixing.mix_documents(docs.repartition(7), params=params).toPandas()
    assert again.sort_values("doc_id")["taken"].tolist() == mix.sort_values("doc_id")["taken"].tolist()


def test_small_sources_reach_their_targets(spark):
    rows = [(i, "w " * 70, f"s{i:02}") for i in range(60)] + [(100, "w " * 200_000, "t"), (101, None, "t"), (None, "w " * 30, "s00")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mixing.mix_documents(docs).toPandas()
    small = mix[mix["source"].str.startswith("s")]
    assert small["taken"].tolist() == (2 * small["size"]).tolist() and small["taken"].sum() == 8_460
    assert abs(mix["taken"].sum() - 1.5 * mix["size"].sum()) <= 128
    assert mixing.repeated_documents(docs).where("source like 's%'").count() == 122


def test_mix_of_nothing(spark):
    docs = documents(spark, [None, "", " "])
    assert [r.taken for r in mixing.mix_documents(docs).collect()] == [0, 0, 0]
    assert mixing.mix_documents(docs.limit(0)).count() == 0 and mixing.repeated_documents(docs).count() == 0


def test_quotas_equal_the_highest_quotients(spark):
    votes = [5000.0, 5000.0, 1230.0, 77.0, 0.0, 3.5]
    table = spark.createDataFrame([(f"s{i}", v, 97) for i, v in enumerate(votes)], "source string, votes double, seats long")
    found = {r.source: r.quota for r in mixing.apportion(table, [], "votes", "seats", "quota").collect()}
    seats = [0] * len(votes)
    for _ in range(97):
        seats[max(range(len(votes)), key=lambda i: (votes[i] / (2 * seats[i] + 1), -i))] += 1
    assert found == {f"s{i}": n for i, n in enumerate(seats)}


def test_neighbours_equal_brute_force(spark):
    draw = np.random.default_rng(1)
    vectors = draw.normal(size=(400, 8))
    vectors[7] = vectors[9]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8)]
    params = neighbours.SearchParams(neighbours=5, factor=1.0, shard_rows=150, query_rows=20, leaf_rows=16)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 10 == 0, params=params).toPandas()
    for query, own in found.sort_values("rank").groupby("query_id"):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        assert own["vec_id"].tolist() == np.lexsort((np.arange(400), -scores))[:5].tolist()
    assert found["query_id"].nunique() == 40


def test_neighbours_are_found_with_little_work(spark):
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(60, 24))[draw.integers(0, 60, 6000)] + 0.5 * draw.normal(size=(6000, 24))
    vectors[:700] = vectors[0]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    params = neighbours.SearchParams(shard_rows=3000)
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0, params=params).toPandas()
    scores = vectors[::20] @ vectors.T
    scores[np.arange(300), np.arange(0, 6000, 20)] = -np.inf
    last = np.sort(scores, axis=1)[:, -20]
    assert len(found) == 300 * 20
    assert (found["score"] >= last[found["query_id"] // 20] - 1e-9).mean() >= 0.9

    tree = neighbours.VantagePointTree(vectors, params.leaf_rows, params.vantage_points, params.seed)
    nearest, compared = np.full((300, 20), np.inf), []

    def visit(rows, a, b):
        compared.append(len(rows) * (b - a))
        distance = np.linalg.norm(vectors[::20][rows][:, None] - vectors[tree.order[a:b]], axis=2)
        nearest[rows] = np.sort(np.column_stack([nearest[rows], distance]), axis=1)[:, :20]
        return nearest[rows, -1]

    tree.search(vectors[::20], np.arange(300), 1.0, visit)
    whole = np.linalg.norm(vectors[::20][:, None] - vectors, axis=2)
    assert np.allclose(nearest, np.sort(whole, axis=1)[:, :20], atol=1e-6)
    assert sum(compared) < 0.5 * 300 * 6000


def test_secrets_and_their_links():
    # Credentials made up for the test.
    text = "password: token: abcdefgh\napi_key='Zz9+/x_y' AKIA" + "A1" * 10 + " " + "0a" * 12
    assert [s[0] for s in secrets.base_spans(text)] == ["assign", "access", "hex"]
    key = "Ab3dEf7hIj1kLm5nOp9qRs2t"
    near = f"user: maria {key} https://db.example.com/x"
    assert {s[0] for s in secrets.linked_spans(near, [], 300)} == {"identifier", "weak_key", "endpoint"}
    assert secrets.linked_spans(f"alone {key}", [], 300) == []
    assert secrets.linked_spans(f"user: maria\n\n{key}\n\nhttps://db.example.com/x", [], 300) == []


def test_access_key_pair_without_endpoint(spark):
    # Credentials made up for the test.
    key = "wJq7" + "Ab3/dEf+hI" * 3 + "kLmNoP"
    text = f"[default]\naws_access_key_id = AKIA{'B2' * 8}\naws_secret_access_key = {key}\n"
    assert ("weak_key", text.index(key), text.index(key) + len(key)) in secrets.linked_spans(text, secrets.base_spans(text), 300)
    assert key not in secrets.redact_secrets(documents(spark, [text])).first().text
    assert secrets.linked_spans("client_id: Ab3dEf7hIj1kLm5nOp9qRs2t", [], 300) == []


def test_identifier_is_not_its_own_secret_and_long_texts_end():
    # Credentials made up for the test.
    assert secrets.linked_spans("client_id: Ab3dEf7hIj1kLm5nOp9qRs2t https://db.example.com/x", [], 300) == []
    text = "user: maria " + "abcdefgh.-" * 100_000
    started = time.process_time()
    assert secrets.linked_spans(text, secrets.base_spans(text), 300) == []
    assert time.process_time() - started < 20


def test_text_statistics(spark):
    rows = quality.text_statistics(documents(spark, ["a b c a b c\nx\nx\n", None, "é# |"])).collect()
    picked = [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows]
    assert picked == [(8, 8, 0, 1, 6), (0, 0, 0, 0, 0), (2, 3, 2, 0, 0)]


def test_toxicity_on_held_out_texts(spark):
    # Plain and toxic texts made up for the test.
    draw = random.Random(2)
    def text(toxic):
        words = [f"word{draw.randrange(300)}" for _ in range(40)]
        for _ in range(3 * toxic):
            words[draw.randrange(40)] = draw.choice(["idiot", "moron", "scum"])
        return " ".join(words)
    marks = [i % 2 for i in range(300)]
    model = toxicity.fit_toxicity([text(m) for m in marks], np.array(marks) == 1)
    docs = documents(spark, [text(m) for m in marks] + [None])
    scores = [r.score >= 0.5 for r in toxicity.score_toxicity(docs, model).orderBy("doc_id").collect()]
    assert np.mean(np.array(scores[:-1]) == np.array(marks)) > 0.97 and not scores[-1]
    assert toxicity.without_toxic(docs, model).columns == docs.columns


def test_url_rules(spark):
    cases = {
        "https://WWW.example.org/es/1?q": ("www.example.org", "/es/1", "example.org/es/"), "http://a.org#x": ("a.org", "", None),
        "http://a.org/": ("a.org", "/", "org/"), "nothing": ("", "", None), "http://x.com/de/4": ("x.com", "/de/4", "com/de/"), None: ("", "", None),
    }
    pages = spark.createDataFrame([(i, u, "") for i, u in enumerate(cases)], "page_id long, url string, html string")
    found = urls.judge_urls(pages).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule) for r in found] == list(cases.values())


def test_page_text_and_language(spark):
    page = '<html lang="en"><nav><a href=1>Home</a></nav><article><h1>Big &amp; bold</h1><p>the <b>cat</b> sat<p>on the mat</article><footer>the end</footer>'
    pages = spark.createDataFrame([(1, "http://a.org/", page), (2, None, None)], "page_id long, url string, html string")
    found = extraction.extract_text(pages, None).orderBy("page_id").collect()
    assert [r.text for r in found] == ["Big & bold the cat sat on the mat", ""]
    docs = spark.createDataFrame([("the cat and the dog", "en"), ("le chat et le chien", "fr")], "text string, lang string")
    assert language.identify_languages(pages, docs).where("page_id = 1").first().language == "en"


def test_article_with_category_names_is_main_text(spark):
    # Pages made up for the test.
    def page(i):
        text = "".join(f"<p class='information'>Sentence {i} of part {k}, with some more words in it.</p>" for k in range(6))
        return (
            "<nav><a href=1>Home</a> <a href=2>News</a></nav><article class='post format-standard hentry category-social'>"
            f"<div class='football president'>{text}</div></article><div class='ad'>Buy {i} now</div><footer>Imprint {i}</footer>"
        )
    pages = spark.createDataFrame([(i, "", page(i)) for i in range(40)], "page_id long, url string, html string")
    trees = extraction.fit_nodes(pages)
    assert trees
    for row in extraction.extract_text(pages, trees).collect():
        assert row.text.count("Sentence") == 6 and "Buy" not in row.text and "Home" not in row.text


def test_mark_alone_does_not_label_article_text():
    html = "<article><div class='social'>Long text.</div><div class='related'><a href=1>More</a></div><aside>Note</aside><p>End.</article><p>Out"
    labels = [extraction.training_label(node) for node in extraction.read_page(html) if node.own]
    assert labels == [None, 0.0, 0.0, 1.0, 0.0]


def test_toxicity_learns_from_long_documents_only(spark):
    # Plain and toxic texts made up for the test.
    draw = random.Random(5)
    texts = [" ".join([f"word{draw.randrange(300)}" for _ in range(900)] + ["idiot moron scum"] * (5 * (i % 2))) for i in range(120)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(120)], "doc_id long, toxic int")
    docs = documents(spark, texts)
    model = toxicity.train_on_corpus(docs, labels)
    scores = [r.score >= 0.5 for r in toxicity.score_toxicity(docs, model).orderBy("doc_id").collect()]
    assert min(map(len, texts)) > 5000 and np.mean(np.array(scores) == (np.arange(120) % 2 == 1)) > 0.95


def test_toxicity_without_labels_scores_all_alike(spark):
    docs = documents(spark, ["some text", "", None])
    model = toxicity.train_on_corpus(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    found = toxicity.score_toxicity(docs, model).collect()
    assert len({r.score for r in found}) == 1 and found[0].score < 0.001 and not any(r.spans for r in found)
    assert toxicity.without_toxic(docs, model).count() == 3


def test_every_language_of_the_documents_is_found(spark):
    # Languages and their words made up for the test.
    def text(i):
        return " ".join(f"{chr(97 + i % 26)}{chr(97 + i // 26)}{k}x" for k in range(20))
    docs = spark.createDataFrame([(text(i), f"l{i:03}") for i in range(130)], "text string, lang string")
    pages = spark.createDataFrame([(i, None, f"<p>{text(i)}</p>") for i in (0, 99, 100, 129)], "page_id long, url string, html string")
    found = language.identify_languages(pages, docs).collect()
    assert {r.page_id: r.language for r in found} == {i: f"l{i:03}" for i in (0, 99, 100, 129)}


def test_addresses_without_host_get_the_trees_verdict(spark):
    rows = [(i, f"https://a{i}.org/{i}" if i % 4 else f"http://b{i}.com/de/{i}", "") for i in range(80)] + [(80, None, ""), (81, "nothing", "")]
    found = urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string")).where("host = ''").collect()
    assert [r.verdict for r in found] == ["block" if r.block_probability >= 0.5 else "allow" for r in found] and len(found) == 2


def test_hidden_text_and_stray_end_tags():
    hidden = "<noscript><p>Turn it on</p></noscript><select><option>Red</select><template><div>Later</div></template>"
    page = f"<html><head><title>T</title><body><article><p>Kept {hidden}<p>too</article>"
    nodes = extraction.read_page(page)
    assert extraction.decode(nodes, np.ones(len(nodes)), 1.0) == "Kept too"
    began = time.time()
    nodes = extraction.read_page("<div>" * 10_000 + "text" + "</section>" * 10_000)
    assert extraction.decode(nodes, np.ones(len(nodes)), 1.0) == "text" and time.time() - began < 5


def test_content_marks_are_whole_words():
    assert [extraction.telling_marks(own)[0] for own in ("div history", "div domain", "div compost", "div entry-content")] == [False] * 3 + [True]


def test_fixed_choice_takes_the_lowest_hashes(spark):
    rows = spark.range(5000)
    every = [r.id for r in rows.orderBy(F.xxhash64("id", F.lit(3))).collect()]
    assert [r.id for r in fixed_choice(rows, 100, "id", 3).collect()] == every[:100]
    assert fixed_choice(rows, 9000, "id", 3).count() == 5000 and fixed_choice(rows.limit(0), 10, "id", 3).count() == 0


def test_language_equals_plain_sums(spark):
    """Priors and reliabilities of a few pages, worked out page by page."""
    docs = spark.createDataFrame([("the cat and the dog ran home", "en"), ("le chat et le chien", "fr"), ("der hund und die katze", "de")], "text string, lang string")
    bodies = ["the cat", "le chat et", "der hund", "", "the dog", "die katze und"]
    rows = [(i, f"http://h{i % 3}.a{i % 2}.org/", f'<html lang="{("en", "fr")[i % 2]}"><p>{body}') for i, body in enumerate(bodies)]
    pages = spark.createDataFrame([*rows, (6, None, None)], "page_id long, url string, html string")
    params = language.LanguageParams()
    names, table = language.fit_text_model(docs, params=params)
    keyed = pages.select(F.col("page_id").alias("row"), F.regexp_replace(F.coalesce("html", F.lit("")), "<[^>]*>", " ").alias("visible"))
    evidence = {r.row: np.array(r.text_evidence) for r in language._text_evidence(keyed, names, table, params).collect()}
    texts = {i: int(np.argmax(e)) for i, e in evidence.items()}
    keys = {i: (f"h{i % 3}.a{i % 2}.org", f"a{i % 2}.org", "org", ("en", "fr")[i % 2]) for i in range(6)} | {6: ("", "", "", "")}

    def counts(place, value):
        return np.bincount([texts[i] for i in keys if place is None or keys[i][place] == value], minlength=len(names))

    a, every = params.smoothing, counts(None, None)
    found = {r.page_id: r for r in language.identify_languages(pages, docs).collect()}
    for i, (host, domain, suffix, declared) in keys.items():
        prior = (every + 1) / (len(keys) + len(names))
        for place, value in ((1, domain), (0, host)):
            prior = (counts(place, value) + a * prior) / (counts(place, value).sum() + a)
        weights = evidence[i] + np.log(prior) + sum(np.log((counts(p, v) + 1) / (every + a)) for p, v in ((3, declared), (2, suffix)))
        shares = np.exp(weights - weights.max())
        assert found[i].probability == pytest.approx(1 / shares.sum()) and weights[names.index(found[i].language)] == pytest.approx(weights.max())


def test_operators_on_empty_tables(spark):
    docs, pages = documents(spark, []), spark.createDataFrame([], "page_id long, url string, html string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert secrets.find_secrets(docs).count() == secrets.redact_secrets(docs).count() == 0
    assert quality.judge_quality(docs, labels).count() == 0
    assert toxicity.score_toxicity(docs, toxicity.train_on_corpus(docs, labels)).count() == 0
    assert urls.judge_urls(pages).count() == language.identify_languages(pages, docs).count() == 0
    assert extraction.fit_nodes(pages) is None and extraction.extract_text(pages, None).count() == 0
    assert neighbours.nearest_neighbours(vectors, F.lit(True)).count() == 0


def test_quality_forest_rejects_unusual_texts(spark):
    """Texts made up for the test: plain ones with few symbols, and as many full of them, half of each labelled."""
    draw = random.Random(8)
    plain = [" ".join("abcdefgh"[: draw.randrange(2, 8)] + str(draw.randrange(99)) for _ in range(200)) + " &" * (i % 7) for i in range(200)]
    texts = plain + [text.replace("a", "#|$%") for text in plain]
    labels = spark.createDataFrame([(i, int(i < 200)) for i in range(0, 400, 2)], "doc_id long, quality int")
    found = {r.doc_id: r.kept for r in quality.judge_quality(documents(spark, texts), labels).collect()}
    assert np.mean([found[i] for i in range(1, 200, 2)]) > 0.9 and not any(found[i] for i in range(201, 400, 2))


def test_base_findings_equal_patterns_in_plain_order():
    """Text made up for the test, with credentials that never were any."""
    draw = random.Random(2)
    parts = ["password: hunter22", "API_key='ab.cd=ef'", "token=abc", "AKIA" + "Q7" * 9, "AKIAQ7", "0a" * 14, "0a" * 11, "secret token = x12345", "\n\n", "né"]
    for _ in range(50):
        text = " ".join(draw.choices(parts, k=12))
        assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
        plain = [(m.start(), 0, m.end()) for m in re.finditer(assign, text, re.I | re.A) if len(m[2]) >= 6]
        plain += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        plain += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert secrets.base_spans(text) == [(("assign", "access", "hex")[k], a, b) for a, k, b in sorted(plain)]


def test_field_equals_sums_over_all_labellings():
    """Marginals and the gradient of the likelihood, against every way to label three short texts."""
    draw = np.random.default_rng(3)
    bounds = np.array([0, 4, 4, 5, 8])
    scores, moves, marks = draw.normal(size=8), draw.normal(size=(2, 2)), np.array([0, 1, 1, 0, 1, 0, 0, 1.0])

    def weight(y, a, scores, moves):
        return sum(scores[a + i] * s for i, s in enumerate(y)) + sum(moves[s, t] for s, t in zip(y, y[1:]))

    def likelihood(scores, moves):
        total = 0.0
        for a, b in zip(bounds, bounds[1:]):
            every = [weight(y, a, scores, moves) for y in itertools.product((0, 1), repeat=b - a)]
            total += weight(marks[a:b].astype(int), a, scores, moves) - np.log(np.exp(every).sum())
        return total

    def numeric(values, of):
        found = np.zeros(values.shape)
        for i in np.ndindex(values.shape):
            step = np.zeros(values.shape)
            step[i] = 1e-5
            found[i] = (of(values + step) - of(values - step)) / 2e-5
        return found

    by_score, by_move = toxicity.likelihood_slope(marks, scores, bounds, np.exp(moves))
    assert np.allclose(by_score, numeric(scores, lambda x: likelihood(x, moves)), atol=1e-6)
    assert np.allclose(by_move, numeric(moves, lambda x: likelihood(scores, x)), atol=1e-6)
    for a, b in zip(bounds, bounds[1:]):
        odds = {y: np.exp(weight(y, a, scores, moves)) for y in itertools.product((0, 1), repeat=b - a)}
        plain = [sum(v for y, v in odds.items() if y[i]) / sum(odds.values()) for i in range(b - a)]
        assert np.allclose(toxicity.marginals(scores, bounds, np.exp(moves))[a:b], plain)
