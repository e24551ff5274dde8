"""Corpus operators on small tables with odd rows, against brute force, the tokenizer libraries and exact round trips."""

import collections
import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from fillwatch.llm import fingerprints, language, near_duplicates, sentence_pieces, source_mix, token_counts, token_files, toxicity, url_filter, vector_search
from fillwatch.llm.components import smallest_linked

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no tokenizers")
WORD_LEVEL, PIECES = os.path.join(TOKENIZERS, "word_bpe_49k.json"), os.path.join(TOKENIZERS, "piece_bpe_32k.model")

# Texts made up for the tests: empty, blank, one word, odd white space, several scripts, special tokens, one very long.
ODD_TEXTS = [
    None, "", " \n\t ", "word", "Two  words", "The cat's hat, isn't it? 3.14", "é́ İstanbul ΣΑΣ ﬁne\x1cx", "漢字 と かな ▁x", "a<|endoftext|>b <|startoftext|>",
    "Same text twice", "Same text twice", "ab cd " * 20_000,
]
ODD = "doc_id long, text string, score string, lang string"


def odd_documents(spark):
    """Clashing column names, a missing id and a repeated row."""
    rows = [(None if i == 3 else i * 10, t, "x", None) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[5]], ODD)


def empty(spark, schema=ODD):
    return spark.createDataFrame([], schema)


@needs_tokenizers
def test_token_counts_equal_the_library(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(WORD_LEVEL)
    found = token_counts.token_counts(odd_documents(spark), WORD_LEVEL).collect()
    expected = [(None if i == 3 else i * 10, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(ODD_TEXTS)]
    assert sorted((r[:3] for r in found), key=str) == sorted([*expected, expected[5]], key=str)
    assert [r.doc_id for r in found if r.over_limit] == [110]
    assert token_counts.token_counts(empty(spark), WORD_LEVEL).count() == 0


@needs_tokenizers
def test_token_files_give_back_every_document(spark, tmp_path):
    from pyarrow import fs
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(WORD_LEVEL)
    files = token_files.write_token_files(odd_documents(spark), WORD_LEVEL, str(tmp_path), end_id=1, docs_per_file=4)
    found = sorted(token_files.read_token_files(files).collect(), key=lambda r: r.start)
    docs = sorted(((r.doc_id is not None, r.doc_id, r.text or "") for r in odd_documents(spark).collect()), key=lambda d: (d[0], d[1] or 0))
    start = 0
    for row, (_, doc_id, text) in zip(found, docs, strict=True):
        ids = [*library.encode(text, add_special_tokens=False).ids, 1]
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    path = files.orderBy("start").first().path
    store, name = fs.FileSystem.from_uri(path)
    with store.open_input_file(name) as source:
        file = token_files.TokenFile(source)
        assert [file.ids(i)[-1] for i in range(file.count)] == [1] * file.count
    assert token_files.read_token_files(token_files.write_token_files(empty(spark), WORD_LEVEL, str(tmp_path / "none"), 1)).count() == 0


def test_elias_fano_selects_every_value():
    random.seed(1)
    for values in ([0], [0, 0, 0], [5], sorted(random.choices(range(10**6), k=3000)), list(range(1000)), [0, 2**40]):
        code = token_files.EliasFano(token_files.EliasFano.encode(np.array(values)))
        assert code.values().tolist() == values == [code.select(i) for i in range(len(values))]


@needs_tokenizers
def test_pieces_equal_the_library_and_decode(spark):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=PIECES)
    rows = sentence_pieces.decode_pieces(sentence_pieces.encode_pieces(odd_documents(spark), PIECES), PIECES).collect()
    assert len(rows) == len(ODD_TEXTS) + 1
    for row in rows:
        assert row.ids == library.encode(row.text or "")
        assert row.decoded == (row.text or "").replace("▁", " ")


def test_best_path_of_a_unigram_model():
    """The automaton's path has the highest score of all ways to cut a word."""
    model = object.__new__(sentence_pieces.PieceModel)
    pieces = {"a": -3.0, "b": -3.5, "ab": -4.0, "ba": -5.0, "aba": -8.5, "bab": -7.0}
    model._pieces, model._by_merging, model._least, model._byte_ids, model._unknown_id = pieces, False, -20, {}, 99
    model._automaton = sentence_pieces.ahocorasick.Automaton()
    for i, (piece, score) in enumerate(pieces.items()):
        model._automaton.add_word(piece, (i, len(piece), score))
    model._automaton.make_automaton()

    def ways(text):
        return [[]] if not text else [[p, *rest] for p in pieces if text.startswith(p) for rest in ways(text[len(p):])]

    for text in ("ababba", "bbabab", "aaaabab"):
        best = max(sum(pieces[p] for p in way) for way in ways(text))
        assert sum(list(pieces.values())[i] for i in model.encode_chunk(text)) == best
    assert model.encode_chunk("axb") == [0, 99, 1]


def test_search_equals_brute_force(spark):
    random.seed(2)
    rows = [(i, [random.randint(-50, 50) for _ in range(6)]) for i in range(300)] + [(300 + i, [7] * 6) for i in range(40)]
    odd = [(None, [1] * 6), (900, None), (901, [1, 2]), (0, [9] * 6)]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, vector array<long>")
    found = vector_search.top_by_inner_product(table.where("vec_id % 50 = 0"), table, k=10, rows_per_block=64, queries_per_block=3).collect()
    everything = [r for r in [*rows, odd[3]]]
    expected = []
    for query, vector in [r for r in rows if r[0] % 50 == 0]:
        vector = min(v for i, v in everything if i == query)
        scores = sorted((-sum(a * b for a, b in zip(vector, v)), i) for i, v in everything if i != query)[:10]
        expected += [(query, place + 1, i, -s) for place, (s, i) in enumerate(scores)]
    assert sorted(map(tuple, found)) == sorted(expected)
    assert vector_search.top_by_inner_product(table.where("false"), table).count() == 0


def test_search_tells_blocks_with_equal_ids_apart(spark):
    rows = [(i, [sign * i, 1]) for sign in (1, -1) for i in range(1, 9)]
    table = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), "vec_id long, vector array<long>")
    asked = spark.createDataFrame([(0, [1, 0])], "vec_id long, vector array<long>")
    found = vector_search.top_by_inner_product(asked, table, k=16).collect()
    assert sorted(r.score for r in found) == sorted(v[0] for _, v in rows)


def test_languages_of_held_out_texts(spark):
    random.seed(3)
    words = {"xx": ["bala", "bolo", "bili", "balo"], "yy": ["krsk", "trsk", "krst", "drst"]}
    text = lambda lang: " ".join(random.choices(words[lang], k=12))
    train = spark.createDataFrame([(i, text(lang), lang) for i, lang in enumerate(["xx", "yy", None] * 20) if lang], "doc_id long, text string, lang string")
    model = language.fit_language_model(train)
    rows = [("xx", text("xx")), ("yy", text("yy")), ("xx", "bolabila"), ("yy", "Drskt!"), ("und", "12 ½ ..."), ("und", None), ("und", "")]
    docs = spark.createDataFrame([(i, t, lang, 1) for i, (lang, t) in enumerate(rows)], "doc_id long, text string, lang_pred string, score int")
    found = {r.doc_id: r for r in language.identify_languages(docs, model).collect()}
    assert [found[i].lang_pred for i in range(len(rows))] == [lang for lang, _ in rows]
    assert all(0 <= r.score <= 1 for r in found.values())
    nothing = language.fit_language_model(empty(spark))
    assert {r.lang_pred for r in language.identify_languages(docs, nothing).collect()} == {"und"}


def test_rare_languages_are_learned_beside_common_ones(spark):
    rows = [(i, "bala bolo", "xx") for i in range(3000)] + [(3000 + i, "krsk trsk", "yy") for i in range(4)]
    model = language.fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"), max_docs=20)
    assert model.languages == ["xx", "yy"] and "krsk" in model.words


def brute_groups(docs, size):
    """Smallest linked id by comparing all pairs."""
    sets = {}
    for doc_id, text in docs:
        words = (text or "").lower().split()
        sets[doc_id] = {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = sorted((group[a], group[b]), reverse=True)
                group = {i: new if g == old else g for i, g in group.items()}
    return group


def test_near_duplicates_equal_all_pairs(spark):
    random.seed(4)
    word = lambda: random.choice("abcdefghijklmnopqrstuvwxyz") + str(random.randint(0, 99))
    docs = [(i, " ".join(word() for _ in range(random.randint(1, 60)))) for i in range(60)]
    base = [word() for _ in range(80)]  # a crowd: copies of one text with none to many words changed
    for i in range(100, 260):
        docs.append((i, " ".join(word() if random.random() < (i % 8) / 100 else w for w in base)))
    docs += [(i, docs[3][1]) for i in range(300, 340)] + [(400, None), (401, ""), (402, " \n "), (403, "A b"), (404, "a B")]
    table = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, component_id int")
    found = near_duplicates.near_duplicates(table, shingle_words=4).collect()
    assert {r.doc_id: r.component_id for r in found} == brute_groups(docs, 4)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    assert near_duplicates.near_duplicates(empty(spark)).count() == 0
    assert [tuple(r) for r in near_duplicates.near_duplicates(spark.createDataFrame([(None, "a b")], "doc_id long, text string")).collect()] == [(None, 1, None, True)]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(300, 200), (300, 250), (5, 5)]
    found = {r.node: r.component for r in smallest_linked(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}, 200: 200, 250: 200, 300: 200}


def filled_by_hand(sizes, weights, total, epochs):
    """Targets by raising all sources together and stopping each at its limit."""
    targets, rest, raised = {}, min(total, epochs * sum(sizes)), set(range(len(sizes)))
    while raised:
        each = rest / sum(weights[i] for i in raised)
        full = {i for i in raised if each * weights[i] >= epochs * sizes[i]}
        targets |= {i: epochs * sizes[i] if full else each * weights[i] for i in full or raised}
        rest -= sum(epochs * sizes[i] for i in full)
        raised = raised - full if full else set()
    return targets


def test_targets_are_filled_and_capped(spark):
    table = lambda rows: spark.createDataFrame(rows, "source string, source_size long, docs long")
    few = source_mix.fill_targets(table([("c", 100, 1), (None, 0, 1), ("a", 10, 1), ("b", 100, 1)]), (3, 1, 2), 1.5, 2)
    assert {r.source: r.target for r in few.collect()} == {"a": 20, "b": pytest.approx(295 / 3), "c": pytest.approx(590 / 3), None: 0}
    assert source_mix.fill_targets(table([]), (3, 1, 2), 1.5, 2).count() == 0
    random.seed(8)
    sizes = [random.randint(0, 10) ** 5 for _ in range(500)]
    for share in (0.3, 1.5, 2.5):
        expected = filled_by_hand(sizes, [(3, 1, 2)[i % 3] for i in range(500)], share * sum(sizes), 2)
        many = source_mix.fill_targets(table([(f"s{i:03d}", n, 1) for i, n in enumerate(sizes)]), (3, 1, 2), share, 2).collect()
        assert {int(r.source[1:]): r.target for r in many} == pytest.approx(expected)


def test_mix_meets_its_targets_and_repeats(spark):
    random.seed(5)
    rows = [(i, None if i % 7 == 0 else f"s{i % 3 if i % 2 else 0}", random.randint(0, 90)) for i in range(3000)]
    table = spark.createDataFrame([*rows, rows[1], (None, "s1", 4)], "doc_id long, source string, size long")
    first, again = (sorted(map(tuple, source_mix.mix_sources(t).collect()), key=str) for t in (table, table.repartition(5)))
    assert first == again and len(first) == 3002
    taken, target = collections.Counter(), {}
    for _, source, size, _, goal, copies, words in first:
        assert words == size * copies and copies <= 2
        taken[source] += words
        target[source] = goal
    assert all(abs(taken[s] - t) <= 0.005 * t for s, t in target.items())
    assert source_mix.mix_sources(table.where("false")).count() == 0


def test_fingerprints_estimate_generalised_jaccard(spark):
    random.seed(6)
    words = [f"w{i}" for i in range(30)]
    docs = [(i, " ".join(random.choices(words, k=300))) for i in range(40)] + [(50, None), (51, ""), (52, docs_text := "one two"), (53, docs_text)]
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("part", F.lit("x"))
    found = sorted(fingerprints.fingerprint_with_edits(table, docs_per_part=7).collect(), key=lambda r: -r.doc_id)
    texts = [t or "" for _, t in sorted(docs, reverse=True)]
    bag = lambda t: collections.Counter(zip(t.split(), t.split()[1:])) or collections.Counter(t.split())
    errors = []
    for row, text, following in zip(found, texts, texts[1:] + texts[:1], strict=True):
        edited = text[:len(text) - len(text) // 3] + following[:len(text) // 3]
        assert row.n_chars == len(text) and row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        if len(text) > 100:
            a, b = bag(text), bag(edited)
            errors.append(row.near_edited - sum((a & b).values()) / sum((a | b).values()))
    assert abs(np.mean(errors)) < 0.04 and np.std(errors) < 0.1
    assert found[0].fingerprint == found[1].fingerprint and found[2].fingerprint == found[3].fingerprint
    assert fingerprints.fingerprint_with_edits(empty(spark)).count() == 0


def test_fingerprints_of_long_texts():
    """Long texts without a common word pair are unlike; those with a half in common are half alike, whatever the counts."""
    fingerprints_of = fingerprints.Fingerprinter()
    unlike = fingerprints_of([" ".join(f"{side}{i}" for i in range(100_000)) for side in "ab"])
    assert fingerprints.likeness(*unlike) < 0.05
    sampler, random_state, found = fingerprints.WeightedSampler(), np.random.default_rng(3), []
    for _ in range(200):
        terms = random_state.integers(0, 2**64, 50, np.uint64)
        a, b = random_state.integers(1, 9, (2, 50))
        found.append(fingerprints.likeness(sampler(terms, a), sampler(terms, b)) - np.minimum(a, b).sum() / np.maximum(a, b).sum())
    assert abs(np.mean(found)) < 0.015 and np.std(found) < 0.08


def test_network_gradients_match_differences():
    random_state = np.random.default_rng(7)
    model = toxicity.ToxicityModel()
    model.parameters = {k: v * 3 for k, v in model.parameters.items()}
    inputs = random_state.normal(size=(5, 3, 2 * toxicity.GATES)).astype(np.float32)
    mask = (np.arange(5)[:, None] < [5, 3, 1]).astype(np.float32)[..., None]
    logits, kept = model.forward(inputs, mask)
    dense, _ = model.gradients(np.ones(3, np.float32), mask, kept)
    for name, grad in dense.items():
        at = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        sides = []
        for step in (1e-2, -1e-2):
            model.parameters[name][at] += step
            sides.append(model.forward(inputs, mask)[0].sum())
            model.parameters[name][at] -= step
        assert (sides[0] - sides[1]) / 2e-2 == pytest.approx(grad[at], rel=0.05)


def test_toxicity_of_held_out_texts(spark):
    random.seed(8)
    plain, insults = [f"{a}{b}" for a in ("ba", "lo", "mi", "tu") for b in ("ra", "ne", "so", "ki")], ["blockhead", "numskull"]  # made up for the test

    def text(toxic, n):
        words = random.choices(plain, k=n)
        return " ".join(words[:n // 2] + [random.choice(insults)] * toxic + words[n // 2:])

    rows = [(text(i % 2, random.randint(5, 120)), i % 2) for i in range(160)]
    model = toxicity.train([t for t, _ in rows], [y for _, y in rows])
    held_out = [(text(i % 2, 200), i % 2) for i in range(20)] + [("", 0), (None, 0), ("a Numskulls!", 1)]
    docs = spark.createDataFrame([(i, t, "x") for i, (t, _) in enumerate(held_out)], "doc_id long, text string, score string")
    found = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert [int(found[i] >= 0.5) for i in range(len(held_out))] == [y for _, y in held_out]
    assert toxicity.train([], []).parameters["offset"][0] < 0


def test_urls_by_rule_and_by_classifier(spark):
    rules = [("net/", "block"), ("site.net/en/", "allow")]
    labelled = [(f"http://{name}{i}.org/", int(name == "pills")) for i in range(8) for name in ("pills", "garden")] + [(None, 1), ("http://x.org", None)]
    model = url_filter.fit_url_classifier(spark.createDataFrame(labelled, "url string, blocked int"))
    urls = {
        "http://a.net/x?y": ("a.net", "/x", "net/", "block"), "https://WWW.Site.net/en/a#b": ("www.site.net", "/en/a", "site.net/en/", "allow"),
        "http://mysite.net/en/": ("mysite.net", "/en/", "net/", "block"), "http://pills99.org/a": ("pills99.org", "/a", None, "block"),
        "http://garden99.org?q=://z/": ("garden99.org", "", None, "allow"), "no scheme": ("", "", None, None), None: ("", "", None, None),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    for row, expected in zip(sorted(url_filter.judge_urls(pages, rules, model).collect()), urls.values(), strict=True):
        assert (row.host, row.path, row.rule) == expected[:3]
        assert row.verdict == expected[3] or expected[3] is None and row.verdict in ("allow", "block")
